"""Archive jobs: permissive decode of the topic, topic replay, the snapshot
archive, day reads and scoring of the archived history."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, ensure_utc, run_dir
from fraudlens.functions.json_fields import ISO_INSTANT, PLAIN_DECIMAL
from fraudlens.operators.decode import TXN_FIELDS, decode_archive_records
from fraudlens.operators.rules import ALERT_COLUMNS
from fraudlens.plans.transactions import POSITION, score_transactions, topic_source
from fraudlens.sources.tables import distinct_messages, read_archive, read_topic, table_path

log = logging.getLogger(__name__)

ARCHIVE_FIELDS = TXN_FIELDS


def archive_records(messages: DataFrame) -> DataFrame:
    """One row per distinct message in the archive's flat record, malformed ones as nulls."""
    decoded = decode_archive_records(messages.select(*POSITION, "msg_value"))
    return distinct_messages(decoded.select(*POSITION, *ARCHIVE_FIELDS))


def archive_decode(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return archive_records(read_topic(spark, topic_source(base)))


def archive_corrupt_rows(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    decoded = decode_archive_records(read_topic(spark, topic_source(base)).select(*POSITION, "msg_value"))
    return distinct_messages(decoded.where(F.col("is_corrupt")).select(*POSITION, F.col("msg_value").alias("raw_value")))


def topic_replay(spark: SparkSession, base: str) -> DataFrame:
    """Bounded replay from earliest to latest offset, one row per message."""
    ensure_utc(spark)
    msgs = read_topic(spark, topic_source(base))
    return distinct_messages(msgs).select(
        *POSITION, "msg_key", "msg_value", F.col("arrival_ts").alias("broker_ts")
    )


def write_snapshot(spark: SparkSession, topic: str, path: str) -> str:
    """Replay the whole topic into an unpartitioned Parquet snapshot, replacing any previous one."""
    ensure_utc(spark)
    records = archive_records(read_topic(spark, topic)).select(*ARCHIVE_FIELDS)
    records.write.mode("overwrite").parquet(path)
    return path


def archive_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    path = write_snapshot(spark, topic_source(base), f"{run_dir(spark, 'snapshot')}/archive")
    return spark.read.parquet(path)


def read_day(archive: DataFrame, day: str) -> DataFrame:
    """Rows of one ingestion day; prunes partitions or pushes the filter to Parquet."""
    return archive.where(F.col("date_partition") == F.lit(day))


def archive_day_read(spark: SparkSession, base: str, day: str = "2026-02-14") -> DataFrame:
    return read_day(read_archive(spark, table_path(base, "txn_archive")), day)


def history_alerts(archive: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """The rules over archived rows, clock = ingestion time.

    Per-user order is (processing_time, id, then the other columns); identical
    rows each count as a transaction and get their own alerts, told apart by
    their rank among the copies.
    """
    cols = ["id", "userId", "amount", "merchantId", "location", "currency", "category", "timestamp", "date_partition"]
    txns = archive.where(F.col("userId").isNotNull() & F.col("amount").isNotNull()).withColumn(
        "amount", F.col("amount").try_cast("decimal(18,2)")
    ).where(F.col("amount").isNotNull()).withColumn("clock_micros", F.unix_micros(F.col("processing_time")))
    alerts = score_transactions(
        txns, rules, clock="processing_time", tie_break=cols, keep=[],
        id_parts=cols + ["clock_micros"], collapse_copies_of=None, copy_ordinal_over=["processing_time"] + cols,
    )
    return alerts.select(*ALERT_COLUMNS)


def archive_history_scoring(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return history_alerts(read_archive(spark, table_path(base, "txn_archive")))


def event_time(text: Column) -> Column:
    """The instant that a producer's timestamp names: ISO-8601 with a zone, or epoch seconds; null for anything else."""
    seconds = F.when(text.rlike(PLAIN_DECIMAL), F.expr("try_multiply(try_cast(_text AS decimal(38,9)), 1000000)"))
    iso = F.when(text.rlike(ISO_INSTANT), F.expr("try_cast(_text AS timestamp)"))
    return F.coalesce(iso, F.timestamp_micros(seconds.try_cast("bigint")))


def compact_archive(spark: SparkSession, archive: DataFrame, out_dir: str, work_dir: str) -> dict[str, int]:
    """Rewrite the archive as one typed history by event day, in few files a day.

    Rows without any field are unreadable messages and are left out, and so are exact repeats; the counts of both
    are returned. The whole result is worked out in ``work_dir`` before it replaces the earlier one in ``out_dir``,
    so a job that fails leaves that as it was. Days are split or joined to files of even size.
    """
    ensure_utc(spark)
    readable = F.coalesce(*(F.col(c).cast("string") for c in ARCHIVE_FIELDS)).isNotNull()
    columns = [*ARCHIVE_FIELDS, "processing_time", "date_partition"]
    total, unreadable = archive.agg(F.count("*"), F.count_if(~readable)).first()
    timed = archive.where(readable).select(*columns).distinct().withColumn("_text", F.col("timestamp"))
    timed = timed.withColumn("event_time", event_time(F.col("_text"))).drop("_text")
    dated = timed.withColumn("event_date", F.to_date(F.coalesce("event_time", "processing_time")))
    dated.write.mode("overwrite").parquet(f"{work_dir}/history")
    staged = spark.read.parquet(f"{work_dir}/history")
    staged.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(out_dir)
    left_out = {"unreadable": unreadable, "repeats": total - unreadable - staged.count()}
    log.info("archive history: left out %(unreadable)d unreadable rows and %(repeats)d repeats", left_out)
    return left_out


def archive_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The archive's many small files as one history by event day, written and read back."""
    work = run_dir(spark, "compaction")
    compact_archive(spark, read_archive(spark, table_path(base, "txn_archive")), f"{work}/by-day", work)
    return spark.read.parquet(f"{work}/by-day")
