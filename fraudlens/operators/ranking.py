"""Running totals over a whole table in order, without a single long partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: list[str], order: list[str], columns: list[str], work_dir: str) -> DataFrame:
    """``rows`` with ``up_to_<c>``, the sum of each of ``columns`` up to and including the row, and ``all_<c>``, that of all rows.

    Both are kept for each value of ``keys``, of which there must be few; ``order`` tells its rows apart. Rows are put in
    order over range partitions and summed within each; one row for each partition carries the sums before it. They are
    written to ``work_dir`` first, so that both steps see the same partitions.
    """
    rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).write.mode("overwrite").parquet(work_dir)
    placed = rows.sparkSession.read.parquet(work_dir)
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_part").agg(*(F.sum(c).alias(c) for c in columns)).select(
        *keys, "_part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns),
        *(F.sum(c).over(whole).alias(f"all_{c}") for c in columns))
    here = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(F.broadcast(parts), [*keys, "_part"]).select(
        *rows.columns, *((F.sum(c).over(here) + F.col(f"_before_{c}")).alias(f"up_to_{c}") for c in columns), *(f"all_{c}" for c in columns))
