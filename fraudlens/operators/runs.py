"""Runs: rows of one key that follow each other closely, such as alerts within a
minute or consecutive offsets.

A busy key is cut into buckets. Runs are found in each bucket by itself; only those
that may go on in the next bucket are then joined at the seams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_runs(rows: DataFrame, keys: list[str], at: str, gap: int, bucket: int, sums: list[Column]) -> DataFrame:
    """Runs within each bucket: ``keys``, ``bucket``, ``first``, ``last`` and ``sums``. A row belongs to the
    run of the row before it if it comes less than ``gap`` after it. ``at`` is a whole number."""
    placed = rows.withColumn("bucket", F.expr(f"({at} - pmod({at}, {bucket}L)) div {bucket}L"))
    order = Window.partitionBy(*keys, "bucket").orderBy(at)
    starts = F.coalesce(F.col(at) - F.lag(at).over(order) >= gap, F.lit(True)).cast("int")
    numbered = placed.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "bucket", "_run").agg(F.min(at).alias("first"), F.max(at).alias("last"), *sums).drop("_run")


def merge_runs(runs: DataFrame, keys: list[str], gap: int, sums: list[Column]) -> DataFrame:
    """Join runs (``first`` to ``last``) that overlap or lie less than ``gap`` apart; ``sums`` add up their other columns."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - reached >= gap, F.lit(True)).cast("int")
    numbered = runs.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums).drop("_run")


def find_runs(
    rows: DataFrame, keys: list[str], at: str, gap: int, bucket: int, sums: list[Column], merged: list[Column],
) -> DataFrame:
    """All runs of ``rows``: ``keys``, ``first``, ``last`` and the columns of ``sums``, which ``merged`` adds up
    for runs over several buckets. A bucket must be longer than ``gap``."""
    if bucket <= gap:
        raise ValueError("bucket must be longer than gap")
    pieces = bucket_runs(rows, keys, at, gap, bucket, sums)
    open_ = F.expr(f"pmod(first, {bucket}L) < {gap}L OR {bucket}L - pmod(last, {bucket}L) < {gap}L")
    whole = pieces.where(~open_).drop("bucket")
    return whole.unionByName(merge_runs(pieces.where(open_).drop("bucket"), keys, gap, merged))
