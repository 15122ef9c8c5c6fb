"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import shared_dir


def assign_shards(rows: DataFrame, size: str, order: Sequence[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0.

    The rows are put in the order of the ``order`` columns (nulls first) and
    cut where the running sum of ``size`` passes equal shares of the total, so
    shards differ by no more than one row's size. The running sum is taken
    within range partitions and shifted by the sums of the partitions before,
    one row for each. Columns named shard or slot are replaced. Rows equal in
    all ``order`` columns are interchangeable. A null or negative size counts
    as nothing, and so does an empty table; all rows without any size go to
    shard 0.
    """
    shared_dir(rows.sparkSession)
    rows = rows.drop("shard", "slot", "__part", "__size")
    keys = [F.col(c).asc_nulls_first() for c in [*order, "__size"]]
    placed = (
        rows.withColumn("__size", F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)))
        .repartitionByRange(*keys).withColumn("__part", F.spark_partition_id()).checkpoint()
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("__part").agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "__part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__rows_before"))
    total = placed.agg(F.sum("__size")).first()[0] or 0

    here = Window.partitionBy("__part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum("__size").over(here) - F.col("__size") + F.col("__bytes_before")
    # The middle of a row decides, so that no shard is off by a whole row on one side.
    shard = F.least(F.expr(f"(2 * __start + __size) * {shards}D / {max(2 * total, 1)}D").cast("int"), F.lit(shards - 1))
    cut = (
        placed.join(F.broadcast(offsets), "__part")  # one row for each partition
        .withColumn("__start", start).withColumn("__row", F.row_number().over(here) + F.col("__rows_before"))
        .withColumn("shard", shard)
    )
    first = cut.groupBy("shard").agg(F.min("__row").alias("__first"))
    return cut.join(F.broadcast(first), "shard").select(  # one row for each shard
        *(F.col(f"`{c}`") for c in rows.columns), "shard", (F.col("__row") - F.col("__first")).alias("slot"))
