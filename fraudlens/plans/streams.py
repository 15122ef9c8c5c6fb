"""Streaming jobs run to completion over the captured tables (backfill mode).

Each function starts the job with an ``availableNow`` trigger on a fresh
output and checkpoint folder, waits until every message has been processed
and returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import ensure_utc, run_dir
from fraudlens.operators.rules import ALERT_COLUMNS
from fraudlens.plans.intake import PUBLISHED_COLUMNS
from fraudlens.plans.transactions import POSITION, topic_source
from fraudlens.sources.tables import table_path
from fraudlens.streaming import jobs as S
from fraudlens.streaming.scoring import read_alerts


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoints"


def _scored(spark: SparkSession, base: str, clock: str) -> DataFrame:
    out, ck = _dirs(spark, f"scoring-{clock}")
    S.run_to_end(S.start_scoring(spark, topic_source(base), out, ck, trigger=S.BACKFILL_TRIGGER, clock=clock))
    return read_alerts(spark, out)


def fraud_scoring_stream(spark: SparkSession, base: str) -> DataFrame:
    return _scored(spark, base, "arrival").select(*POSITION, *ALERT_COLUMNS)


def fraud_scoring_stream_event_time(spark: SparkSession, base: str) -> DataFrame:
    return _scored(spark, base, "event").select(*POSITION, *ALERT_COLUMNS)


def late_payment_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Event-time alerts with both times of each payment, to see how late it came."""
    return _scored(spark, base, "event").select(*POSITION, "arrival_ts", F.col("clock_ts").alias("event_time"), *ALERT_COLUMNS)


def alert_service_ingest(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "alert-ingest")
    S.run_to_end([S.start_alert_ingest(spark, table_path(base, "alert_topic"), out, ck, trigger=S.BACKFILL_TRIGGER)])
    return S.read_batches(spark, f"{out}/alerts")


def alert_stats_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "alert-stats")
    S.run_to_end([S.start_alert_stats(spark, table_path(base, "alert_topic"), out, ck, trigger=S.BACKFILL_TRIGGER)])
    return spark.read.parquet(f"{out}/stats")


def archive_streaming_job(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "archive-stream")
    S.run_to_end([S.start_archive(spark, topic_source(base), out, ck, trigger=S.BACKFILL_TRIGGER)])
    return spark.read.parquet(out).select(
        "id", "userId", "amount", "merchantId", "location", "currency", "category", "timestamp",
        "processing_time", F.col("date_partition").cast("string").alias("date_partition"),
    )


def transaction_intake_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "intake-stream")
    S.run_to_end([S.start_intake(spark, table_path(base, "payment_requests"), out, ck, trigger=S.BACKFILL_TRIGGER)])
    return S.read_batches(spark, f"{out}/published").select(*PUBLISHED_COLUMNS)


def tumbling_window_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    out, ck = _dirs(spark, "tumbling-stream")
    ensure_utc(spark)
    S.run_to_end([S.start_tumbling_totals(spark, topic_source(base), out, ck, trigger=S.BACKFILL_TRIGGER)])
    return S.read_tumbling_totals(spark, out)
