"""Training and evaluation of the logistic-regression fraud classifier.

The label is a threshold on the amount (a demonstration label, so the model is
expected to separate it almost perfectly). Categorical columns are indexed by
descending frequency, ties alphabetical, with unseen values kept as one extra
code, and enter the model as plain numbers next to the amount.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.config import UNKNOWN_CATEGORY

log = logging.getLogger(__name__)

CATEGORY_COLUMNS = ["merchantId", "location", "currency"]
INDEX_COLUMNS = ["merchantIndex", "locationIndex", "currencyIndex"]
FEATURE_NAMES = ["amount"] + INDEX_COLUMNS
LABEL_LIMIT = 5000.0
SEED = 42
TRAIN_FRACTION = 0.8


def training_frame(archive: DataFrame) -> DataFrame:
    """Label (amount > 5000, taken before filling), UNKNOWN for null categories, 0.0 for null amounts."""
    labelled = archive.withColumn(
        "label", F.when(F.col("amount") > F.lit(LABEL_LIMIT), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return labelled.fillna(UNKNOWN_CATEGORY, CATEGORY_COLUMNS).fillna(0.0, ["amount"])


def category_codes(frame: DataFrame, work_dir: str) -> DataFrame:
    """Per column and value: frequency and code (descending frequency, ties by value).

    Counts are partial aggregates. Codes are a distributed rank: the distinct
    values are globally sorted (range partitioned, so no column's values sit in
    one task), each sorted partition numbers its rows, and per-partition
    offsets (one row per partition) turn those into global positions. The
    sorted values are written once so both passes see the same partitions.
    """
    spark = frame.sparkSession
    stacked = frame.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    ordered = counts.orderBy("column_name", F.col("frequency").desc(), F.col("value").asc())
    path = f"{work_dir}/ranked-values"
    ordered.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).write.mode("overwrite").parquet(path)
    ranked = spark.read.parquet(path)
    # Rows per (partition, column) and where each begins in the global order.
    sizes = ranked.groupBy("_pid", "column_name").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("_first"))
    before_pid = Window.partitionBy("column_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "column_name", "_first", F.coalesce(F.sum("n").over(before_pid), F.lit(0)).alias("_offset")
    )
    return ranked.join(F.broadcast(offsets), ["_pid", "column_name"]).select(
        "column_name", "value", "frequency",
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("double").alias("code_index"),
    )


def indexer() -> StringIndexer:
    return StringIndexer(
        inputCols=CATEGORY_COLUMNS, outputCols=INDEX_COLUMNS, handleInvalid="keep", stringOrderType="frequencyDesc"
    )


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features")


def classifier() -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.8
    )


def amount_compressor() -> SQLTransformer:
    return SQLTransformer(
        statement="SELECT *, signum(amount) * ln(1 + abs(amount)) AS logAmount FROM __THIS__"
    )


def pipeline(log_amount: bool = False) -> Pipeline:
    """Indexer, assembler and elastic-net logistic regression.

    With ``log_amount`` the model sees the amount through a signed log, so one
    absurd amount cannot flatten all others when features are scaled.
    """
    if not log_amount:
        return Pipeline(stages=[indexer(), assembler(), classifier()])
    logged = VectorAssembler(inputCols=["logAmount", *INDEX_COLUMNS], outputCol="features")
    return Pipeline(stages=[indexer(), amount_compressor(), logged, classifier()])


def feature_vectors(frame: DataFrame, work_dir: str) -> DataFrame:
    """Four-number feature vectors with codes ranked over the same rows."""
    codes = category_codes(frame, work_dir)
    for column, index in zip(CATEGORY_COLUMNS, INDEX_COLUMNS, strict=True):
        own = codes.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("code_index").alias(index))
        frame = frame.join(own, column)
    return frame.select("id", "label", F.array(*FEATURE_NAMES).alias("features"))


def with_split(frame: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Each row independently goes to train with probability ``train_fraction``."""
    return frame.withColumn("split", F.when(F.rand(seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def prepared_split(spark: SparkSession, archive: DataFrame, work_dir: str) -> DataFrame:
    """Training frame with its split, written once so fit and evaluation see the same rows."""
    path = f"{work_dir}/prepared"
    used = training_frame(archive).select("userId", "amount", *CATEGORY_COLUMNS, "label")
    with_split(used).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit(train: DataFrame, log_amount: bool = False) -> PipelineModel:
    return pipeline(log_amount).fit(train)


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("p1", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(scored))


def split_counts(prepared: DataFrame) -> DataFrame:
    """Rows of the input and of each split, from one aggregation."""
    by_split = prepared.groupBy("split").agg(F.count(F.lit(1)).alias("row_count"))
    total = prepared.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("all").alias("split"), "row_count")
    return total.unionByName(by_split)


def train_and_evaluate(spark: SparkSession, archive: DataFrame, work_dir: str, model_path: str | None = None, log_amount: bool = False) -> dict:
    """Fit on the training split, evaluate AUC on the test split, optionally save the model."""
    prepared = prepared_split(spark, archive, work_dir)
    counts = {r["split"]: r["row_count"] for r in split_counts(prepared).collect()}
    total, train_rows, test_rows = counts.get("all", 0), counts.get("train", 0), counts.get("test", 0)
    log.info("training input rows=%d train=%d test=%d", total, train_rows, test_rows)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    model = fit(train, log_amount)
    scored = predictions(model, test)
    auc = area_under_roc(scored) if test_rows else float("nan")
    log.info("test AUC=%.6f", auc)
    preview = scored.select("userId", "amount", "label", "prediction", "p1").limit(10)
    log.info("sample predictions:\n%s", "\n".join(str(r.asDict()) for r in preview.collect()))
    if model_path:
        model.write().overwrite().save(model_path)
    return {
        "total_rows": total, "train_rows": train_rows, "test_rows": test_rows, "auc": auc,
        "model": model, "prepared": prepared,
    }


def model_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    terms = [(name, float(v)) for name, v in zip(model.stages[-2].getInputCols(), lr.coefficients.toArray(), strict=True)]
    return terms + [("intercept", float(lr.intercept))]


def score_transactions_with_model(model: PipelineModel, txns: DataFrame) -> DataFrame:
    """Apply a fitted model to decoded transactions (amount as double, UNKNOWN fills)."""
    rows = txns.withColumn("amount", F.col("amount").cast("double")).fillna(UNKNOWN_CATEGORY, CATEGORY_COLUMNS)
    rows = rows.withColumn("label", F.when(F.col("amount") > F.lit(LABEL_LIMIT), 1.0).otherwise(0.0))
    return predictions(model, rows)
