"""How far the inputs of a model have moved from the data it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.model.training import CATEGORY_COLUMNS
from fraudlens.operators.ranking import running_totals


def _counts() -> list[Column]:
    return [F.sum("old").alias("old"), F.sum("new").alias("new")]


def _share_gap(old: str, new: str) -> Column:
    """Difference of two counts as shares of both sides; an empty side has no shares."""
    return F.abs(F.coalesce(F.try_divide(old, "all_old"), F.lit(0.0)) - F.coalesce(F.try_divide(new, "all_new"), F.lit(0.0)))


def input_drift(trained: DataFrame, live: DataFrame, work_dir: str) -> DataFrame:
    """``distance`` (0 to 1) of each model input between ``trained`` and ``live`` rows, and
    ``unseen_share``, the live rows with a category that no trained row has.

    For a category the distance is half the sum of all differences between shares; for the amount, the
    largest difference between the shares up to any value. Each distinct value is counted before it is
    moved; amounts are then put in order over range partitions and summed within each.
    """
    spark = trained.sparkSession
    columns = ["amount", *CATEGORY_COLUMNS]
    rows = trained.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        live.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new")))

    features = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS)))
    counts = rows.select(features.alias("f"), "old", "new").groupBy("f.feature", "f.value").agg(*_counts())
    counts.write.mode("overwrite").parquet(f"{work_dir}/category-counts")
    counts = spark.read.parquet(f"{work_dir}/category-counts")
    sizes = counts.groupBy("feature").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    categories = counts.join(F.broadcast(sizes), "feature").groupBy("feature").agg(  # one row for each feature
        (F.sum(_share_gap("old", "new")) / 2).alias("distance"),
        F.coalesce(F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)) / F.max(F.nullif("all_new", F.lit(0))), F.lit(0.0)).alias("unseen_share"))

    reached = running_totals(rows.groupBy("amount").agg(*_counts()), [], ["amount"], ["old", "new"], f"{work_dir}/amount-counts")
    amount = reached.agg(F.max(_share_gap("up_to_old", "up_to_new")).alias("distance"))
    return amount.select(F.lit("amount").alias("feature"), "distance", F.lit(None).cast("double").alias("unseen_share")).unionByName(categories)
