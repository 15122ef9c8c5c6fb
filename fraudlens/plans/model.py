"""Model jobs over the transaction archive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import ensure_utc, run_dir
from fraudlens.model import training as M
from fraudlens.model.retraining import retrain
from fraudlens.plans.archive import write_snapshot
from fraudlens.plans.transactions import POSITION, decode_topic, topic_source
from fraudlens.sources.tables import read_archive, table_path

PREDICTION_COLUMNS = ["userId", "amount", "label", "prediction", "p1"]


def _archive(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_archive(spark, table_path(base, "txn_archive"))


def _summary(spark: SparkSession, result: dict) -> DataFrame:
    return spark.createDataFrame(
        [(result["total_rows"], result["train_rows"], result["test_rows"], result["auc"])],
        "total_rows BIGINT, train_rows BIGINT, test_rows BIGINT, auc DOUBLE",
    )


def run_training_job(spark: SparkSession, archive_path: str, model_path: str, work_dir: str, log_amount: bool = False) -> dict:
    """The training job: read the archive, fit, evaluate, log and save the model."""
    ensure_utc(spark)
    return M.train_and_evaluate(spark, read_archive(spark, archive_path), work_dir, model_path, log_amount)


def fraud_model_training_job(spark: SparkSession, base: str) -> DataFrame:
    work = run_dir(spark, "training")
    result = run_training_job(spark, table_path(base, "txn_archive"), f"{work}/model", work)
    return _summary(spark, result)


def run_retraining_job(spark: SparkSession, archive_path: str, topic: str, model_path: str, work_dir: str) -> dict:
    """Retrain with the topic's payments; the model at ``model_path`` is replaced only by one that is no worse."""
    ensure_utc(spark)
    return retrain(read_archive(spark, archive_path), decode_topic(spark, topic), ["arrival_ts", *POSITION], model_path, work_dir)


def model_retraining_job(spark: SparkSession, base: str) -> DataFrame:
    """Train the current model on the archive, then retrain it with live payments."""
    work, archive = run_dir(spark, "retraining"), table_path(base, "txn_archive")
    run_training_job(spark, archive, f"{work}/model", f"{work}/current")
    result = run_retraining_job(spark, archive, topic_source(base), f"{work}/model", f"{work}/candidate")
    return spark.createDataFrame(
        [tuple(result.values())], "train_rows BIGINT, test_rows BIGINT, current_auc DOUBLE, candidate_auc DOUBLE, promoted BOOLEAN")


def topic_to_model(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot the topic to Parquet, then train and evaluate on the snapshot. The raw
    topic may hold absurd amounts, so the model sees their logarithm."""
    work = run_dir(spark, "topic-model")
    snapshot = write_snapshot(spark, topic_source(base), f"{work}/snapshot")
    result = run_training_job(spark, snapshot, f"{work}/model", work, log_amount=True)
    return _summary(spark, result)


def training_frame(spark: SparkSession, base: str) -> DataFrame:
    return M.training_frame(_archive(spark, base))


def category_indices(spark: SparkSession, base: str) -> DataFrame:
    return M.category_codes(M.training_frame(_archive(spark, base)), run_dir(spark, "category-codes"))


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return M.feature_vectors(M.training_frame(_archive(spark, base)), run_dir(spark, "feature-codes"))


def split_counts(spark: SparkSession, base: str) -> DataFrame:
    prepared = M.prepared_split(spark, _archive(spark, base), run_dir(spark, "split"))
    return M.split_counts(prepared)


def _fitted(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame]:
    prepared = M.prepared_split(spark, _archive(spark, base), run_dir(spark, "fit"))
    train = prepared.where(F.col("split") == "train")
    model = M.fit(train)
    return model, prepared.where(F.col("split") == "test")


def logistic_model_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fitted coefficients (amount and the three codes) and the intercept."""
    model, _ = _fitted(spark, base)
    return spark.createDataFrame(M.model_coefficients(model), "term STRING, value DOUBLE")


def holdout_predictions(spark: SparkSession, base: str) -> DataFrame:
    model, test = _fitted(spark, base)
    return M.predictions(model, test).select(*PREDICTION_COLUMNS)


def model_auc(spark: SparkSession, base: str) -> DataFrame:
    model, test = _fitted(spark, base)
    auc = M.area_under_roc(M.predictions(model, test))
    return spark.createDataFrame([(auc,)], "auc DOUBLE")


def prediction_preview(spark: SparkSession, base: str) -> DataFrame:
    return holdout_predictions(spark, base).limit(10)


def model_save_reload(spark: SparkSession, base: str) -> DataFrame:
    """Save (overwriting), reload, and compare both models' scores on the test rows."""
    model, test = _fitted(spark, base)
    path = f"{run_dir(spark, 'saved-model')}/model"
    # Saving twice exercises replacing an existing model at the same path.
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    first = M.predictions(model, test).select(
        *[c for c in test.columns], F.col("prediction").alias("pa"), F.col("p1").alias("qa")
    )
    both = M.predictions(reloaded, first).select("pa", "qa", F.col("prediction").alias("pb"), F.col("p1").alias("qb"))
    differs = ~F.col("pa").eqNullSafe(F.col("pb")) | ~F.col("qa").eqNullSafe(F.col("qb"))
    return both.agg(F.count(F.lit(1)).alias("compared_rows"), F.count_if(differs).alias("mismatched_rows"))


def model_score_topic(spark: SparkSession, base: str) -> DataFrame:
    model, _ = _fitted(spark, base)
    txns = decode_topic(spark, topic_source(base))
    scored = M.score_transactions_with_model(model, txns)
    return scored.select(*POSITION, "amount", "prediction", "p1")
