"""Classifier laws on the sample archive: split, accuracy, AUC, save and reload."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fraudlens.model import training as M
from fraudlens.model.retraining import retrain, split_newest
from fraudlens.plans import model as MO


def exact_auc(labels, scores) -> float:
    """Rank-based area under the ROC curve (ties share their mean rank)."""
    df = pd.DataFrame({"y": labels, "s": scores})
    df["r"] = df["s"].rank(method="average")
    pos, neg = (df["y"] == 1).sum(), (df["y"] == 0).sum()
    return (df.loc[df["y"] == 1, "r"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_split_counts_are_whole_and_near_80_20(spark, small_dir):
    rows = {r["split"]: r["row_count"] for r in MO.split_counts(spark, small_dir).collect()}
    total = spark.read.parquet(f"{small_dir}/txn_archive.parquet").count()
    assert rows["all"] == total and rows["train"] + rows["test"] == total
    assert abs(rows["test"] - 0.2 * total) <= 4 * math.sqrt(0.16 * total)


def test_holdout_predictions_and_auc(spark, small_dir):
    archive = spark.read.parquet(f"{small_dir}/txn_archive.parquet")
    prepared = M.prepared_split(spark, archive, str(spark.sparkContext.getCheckpointDir()) + "/model-test")
    train = prepared.where("split = 'train'")
    model = M.fit(train)
    scored = M.predictions(model, prepared.where("split = 'test'"))
    pdf = scored.select("amount", "label", "prediction", "p1", F.col("rawPrediction")).toPandas()
    assert ((pdf["amount"] > 5000) == (pdf["label"] == 1.0)).all()
    assert (pdf["prediction"] == pdf["label"]).mean() >= 0.98
    assert ((pdf["prediction"] == 1.0) == (pdf["p1"] > 0.5)).all()
    auc = M.area_under_roc(scored)
    exact = exact_auc(pdf["label"], pdf["rawPrediction"].map(lambda v: float(v[1])))
    assert auc >= 0.99 and abs(auc - exact) <= 0.002


def test_save_reload_scores_identically(spark, small_dir):
    row = MO.model_save_reload(spark, small_dir).collect()[0]
    assert row["compared_rows"] > 0 and row["mismatched_rows"] == 0


def test_unseen_categories_take_the_extra_code(spark):
    frame = spark.createDataFrame(
        [("a", 1.0, "m1", "x", "USD", 0.0), ("b", 9000.0, "m1", "y", "EUR", 1.0), ("c", 2.0, "m2", "x", "USD", 0.0)],
        "id STRING, amount DOUBLE, merchantId STRING, location STRING, currency STRING, label DOUBLE",
    )
    fitted = M.indexer().fit(frame)
    unseen = spark.createDataFrame([("d", 3.0, "zzz", "x", "USD", 0.0)], frame.schema)
    got = fitted.transform(unseen).collect()[0]
    assert got["merchantIndex"] == 2.0 and got["locationIndex"] == 0.0


def test_topic_scoring_follows_the_threshold(spark, small_dir):
    scored = MO.model_score_topic(spark, small_dir)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((F.col("prediction") == 1.0) == (F.col("amount") > 5000)).cast("double")).alias("agree"),
        F.count_if((F.col("p1") < 0) | (F.col("p1") > 1)).alias("outside"),
    ).collect()[0]
    assert row["n"] == MO.decode_topic(spark, MO.topic_source(small_dir)).count()
    assert row["agree"] >= 0.98 and row["outside"] == 0


def test_training_jobs_and_coefficients(spark, small_dir):
    for job in (MO.fraud_model_training_job, MO.topic_to_model):
        row = job(spark, small_dir).first()
        assert row["total_rows"] == row["train_rows"] + row["test_rows"] and row["auc"] >= 0.99
    assert [r["term"] for r in MO.logistic_model_fit(spark, small_dir).collect()] == [*M.FEATURE_NAMES, "intercept"]
    preview = MO.prediction_preview(spark, small_dir).collect()
    assert len(preview) == 10 and all(0 <= r["p1"] <= 1 for r in preview)


def test_feature_vectors_hold_amount_and_codes(spark, small_dir):
    frame = MO.training_frame(spark, small_dir)
    want = M.assembler().transform(M.indexer().fit(frame).transform(frame)).select("id", "label", M.vector_to_array("features").alias("features"))
    got = MO.feature_vectors(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retraining_counts_all_rows(spark, small_dir):
    row = MO.model_retraining_job(spark, small_dir).first()
    live, archived = MO.decode_topic(spark, MO.topic_source(small_dir)).count(), spark.read.parquet(f"{small_dir}/txn_archive.parquet").count()
    assert row["test_rows"] == live // 5 and row["train_rows"] + row["test_rows"] == live + archived
    assert row["candidate_auc"] >= 0.99 and row["promoted"] == (row["candidate_auc"] >= row["current_auc"])


def test_newest_fifth_by_all_order_columns(spark, tmp_path):
    rows = spark.createDataFrame([(i % 3, i) for i in range(14)], "at int, n int").repartition(5)
    newest = {r["n"] for r in split_newest(rows, ["at", "n"], str(tmp_path)).where("newest").collect()}
    assert newest == {8, 11}


def test_only_a_model_that_is_no_worse_replaces_the_current_one(spark, tmp_path):
    """Made-up payments: a current model fitted on reversed labels is replaced, a good one survives test rows of one label."""
    frame = spark.range(400).selectExpr(
        "id AS n", "CAST(id * 37 % 400 * 25 AS DOUBLE) AS amount", "'m' AS merchantId", "'x' AS location", "CAST(NULL AS STRING) AS currency")
    path = str(tmp_path / "model")
    labelled = M.training_frame(frame)
    coefficients = lambda: M.model_coefficients(PipelineModel.load(path))
    M.fit(labelled.withColumn("label", 1 - F.col("label"))).save(path)
    reversed_model = coefficients()
    one_label = retrain(frame, frame.where("amount < 5000"), ["n"], path, str(tmp_path / "one"))
    assert one_label["current_auc"] is None and not one_label["promoted"] and coefficients() == reversed_model
    better = retrain(frame, frame, ["n"], path, str(tmp_path / "two"))
    assert better["promoted"] and better["current_auc"] < 0.1 and better["candidate_auc"] >= 0.99 and coefficients() != reversed_model
    good = coefficients()
    # Until the newest payments there was no large amount, so the candidate cannot tell them apart.
    small = frame.where("amount <= 5000")
    worse = retrain(small, frame.where("amount <= 5000 OR n >= 380"), ["n"], path, str(tmp_path / "three"))
    assert worse["candidate_auc"] < worse["current_auc"] and not worse["promoted"] and coefficients() == good
