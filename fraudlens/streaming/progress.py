"""How far a stream has read each topic partition.

The offsets read so far are kept as ranges, so what is kept grows with the gaps between
them and not with the messages. They tell a captured copy of a message from a new one, and how far
back in time messages may still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.runs import bucket_runs, merge_runs

RANGES_SCHEMA = "source_partition INT, first BIGINT, last BIGINT, newest TIMESTAMP"
_BUCKET_OFFSETS = 1 << 20


def slot(path: str, batch_id: int) -> str:
    """Where a batch keeps its state. Two slots take turns: a batch reads the one of the batch before
    and replaces the other, so running a batch again gives the same state, and no more than two are kept."""
    return f"{path}/slot={batch_id % 2}"


def earlier_ranges(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The offsets read before a batch."""
    if batch_id == 0:
        return spark.createDataFrame([], RANGES_SCHEMA)
    return spark.read.schema(RANGES_SCHEMA).parquet(slot(path, batch_id - 1))


def unseen(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages outside ``ranges``. Copies within ``messages`` are still there."""
    by_partition = ranges.groupBy("source_partition").agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    seen = F.expr("exists(_ranges, r -> source_offset BETWEEN r.first AND r.last)")
    # One row for each topic partition.
    return messages.join(F.broadcast(by_partition), "source_partition", "left").where(~F.coalesce(seen, F.lit(False))).select(*messages.columns)


def save_ranges(messages: DataFrame, ranges: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add the messages of a batch to the offsets read before it, and return all."""
    newest = F.max("arrival_ts").alias("newest")
    read = bucket_runs(messages.select("source_partition", "source_offset", "arrival_ts"), ["source_partition"], "source_offset", 2, _BUCKET_OFFSETS, [newest])
    merged = merge_runs(ranges.unionByName(read.drop("bucket")), ["source_partition"], 2, [F.max("newest").alias("newest")])
    merged.coalesce(1).write.mode("overwrite").parquet(slot(path, batch_id))  # a few rows
    return messages.sparkSession.read.schema(RANGES_SCHEMA).parquet(slot(path, batch_id))


def low_water(ranges: DataFrame, partitions: int, in_order: bool) -> int | None:
    """The time, in microseconds, before which no more messages can arrive: the oldest of the newest arrivals of all partitions.

    Within a partition arrival times grow with offsets. A live topic is read ``in_order``. Files of a captured one may come in any
    order, so only what is read without a gap from offset 0 counts. None until each of ``partitions`` has such messages.
    """
    known = ranges if in_order else ranges.where("first = 0")
    newest = known.groupBy("source_partition").agg(F.max("newest").alias("newest"))
    seen, oldest = newest.agg(F.count("*"), F.unix_micros(F.min("newest"))).first()
    highest = ranges.agg(F.max("source_partition")).first()[0]
    if seen == 0 or seen < max(partitions, highest + 1):
        return None
    return oldest
