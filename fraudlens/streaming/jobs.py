"""Structured Streaming jobs.

Every job reads its source from the earliest position, keeps its checkpoint
in a folder apart from its output, and writes each batch to a folder named by the batch
id, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.config import DEFAULT_RULES, RuleSet, ensure_utc
from fraudlens.operators.alerts import severity_counts
from fraudlens.operators.decode import TXN_FIELDS, decode_alerts, decode_archive_records, decode_transactions
from fraudlens.operators.intake import decode_requests, fill_defaults, receipts, rejected_requests
from fraudlens.plans.alerts import ALERT_ROW
from fraudlens.plans.intake import published_messages
from fraudlens.plans.transactions import tumbling_totals
from fraudlens.sources.sinks import write_messages
from fraudlens.sources.tables import (
    PAYMENT_REQUESTS_SCHEMA, distinct_messages, evenly_spread, read_table_stream, read_topic_stream)
from fraudlens.streaming.progress import earlier_ranges, low_water, save_ranges, slot, unseen
from fraudlens.streaming.scoring import score_arrivals, score_events

log = logging.getLogger(__name__)

POSITION = ["source_partition", "source_offset"]
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}
# Partitions of the transaction topic.
TOPIC_PARTITIONS = 3
# A batch is shuffled into so many parts, which Spark then joins to tasks of this size.
SHUFFLE_PARTS, TASK_SIZE = 1000, "16m"


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def batch_target(target: str, batch_id: int) -> str:
    """Where a batch's messages go: a topic as it is, or the batch's own folder, so that a rerun replaces it."""
    return target if target.startswith("kafka://") else f"{target}/batch={batch_id}"


def size_tasks(batch: DataFrame) -> None:
    """Have Spark use more tasks the larger a batch is, also for rows that are kept for later steps. Their number would
    otherwise be fixed, so that each task grew with the batch. This holds for the stream's own session, not for the caller's."""
    conf = batch.sparkSession.conf
    parts = max(SHUFFLE_PARTS, int(conf.get("spark.sql.shuffle.partitions")))
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_SIZE)
    conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)


def one_per_message(batch: DataFrame, batch_id: int, topic: str, state_dir: str) -> DataFrame:
    """The messages of a batch that no earlier one had, spread over tasks of like size. A live topic delivers each position once. A captured one
    may hold a message twice, however far apart: the offsets read so far are kept as ranges.
    Copies within the batch are left to the decoded rows, which are smaller."""
    size_tasks(batch)
    if topic.startswith("kafka://"):
        return batch
    ranges = earlier_ranges(batch.sparkSession, state_dir, batch_id)
    save_ranges(batch, ranges, state_dir, batch_id)
    return evenly_spread(unseen(batch, ranges))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written batch by batch, without the batch column."""
    return spark.read.parquet(path).drop("batch")


# ---------------------------------------------------------------------------
# Continuous scoring.


def start_scoring(
    spark: SparkSession, topic: str, out_dir: str, checkpoint_dir: str, rules: RuleSet = DEFAULT_RULES,
    trigger: dict = DEFAULT_TRIGGER, clock: str = "arrival", max_files_per_trigger: int | None = None,
    alert_topic: str | None = None, max_offsets_per_trigger: int | None = None, topic_partitions: int = TOPIC_PARTITIONS,
) -> list[StreamingQuery]:
    """Start the detector: it scores payments and quarantines unusable messages.

    ``clock='arrival'`` uses broker time (the live detector), ``'event'`` the
    payment's own time where it has one. By arrival, history expires one window after all
    ``topic_partitions`` have passed it; while one of them has not been heard of, nothing expires.
    :func:`fraudlens.streaming.scoring.read_alerts` reads the alert table. New and corrected alerts also go out as unkeyed
    JSON messages to ``alert_topic`` (a Kafka topic, at least once, so alert ids are
    stable) or to a folder that gets one folder for each batch.
    """
    ensure_utc(spark)
    live = topic.startswith("kafka://")
    messages = read_topic_stream(spark, topic, max_files_per_trigger, max_offsets_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        size_tasks(batch)
        ranges = earlier_ranges(batch.sparkSession, f"{out_dir}/offsets", batch_id)
        before = low_water(ranges, topic_partitions, live)
        new = batch if live else unseen(batch, ranges)
        decoded = decode_transactions(evenly_spread(new.select(*POSITION, "arrival_ts", "msg_value")))
        unusable = F.col("reject_reason").isNotNull()
        decoded = decoded.withColumn("msg_value", F.when(unusable, F.col("msg_value"))).persist()  # only these need their text
        rejected = decoded.where(unusable).select(
            *POSITION, F.col("msg_value").alias("raw_value"), F.col("reject_reason").alias("reason"))
        rejected.dropDuplicates(POSITION).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        after = low_water(save_ranges(decoded, ranges, f"{out_dir}/offsets", batch_id), topic_partitions, live)
        valid, target = decoded.where(F.col("reject_reason").isNull()), batch_target(alert_topic or f"{out_dir}/alert_topic", batch_id)
        if clock == "arrival":
            score_arrivals(valid.withColumn("clock_ts", F.col("arrival_ts")), batch_id, out_dir, rules, target, before, after)
        else:
            score_events(valid.withColumn("clock_ts", F.coalesce("timestamp", "arrival_ts")), batch_id, out_dir, rules, target)
        decoded.unpersist()

    return [_start(messages.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/scoring"), trigger)]


# ---------------------------------------------------------------------------
# Alert service.


def start_alert_ingest(spark: SparkSession, topic: str, out_dir: str, checkpoint_dir: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Consume the alert topic into an alert table; skipped messages are logged and kept."""
    ensure_utc(spark)
    def ingest(messages: DataFrame, batch_id: int) -> None:
        new = one_per_message(messages, batch_id, topic, f"{out_dir}/offsets")
        batch = distinct_messages(decode_alerts(new.select(*POSITION, "arrival_ts", "msg_value"))).persist()
        batch.where(F.col("is_readable")).select(*ALERT_ROW).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        skipped = batch.where(~F.col("is_readable")).select(*POSITION, F.col("msg_value").alias("raw_value"))
        skipped.write.mode("overwrite").parquet(f"{out_dir}/skipped/batch={batch_id}")
        n = spark.read.parquet(f"{out_dir}/skipped/batch={batch_id}").count()
        if n:
            log.warning("batch %d: skipped %d unreadable alert messages", batch_id, n)
        batch.unpersist()

    messages = read_topic_stream(spark, topic)
    return _start(messages.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{checkpoint_dir}/alert-ingest"), trigger)


def start_alert_stats(spark: SparkSession, topic: str, out_dir: str, checkpoint_dir: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Running dashboard statistics; each batch adds its counts, and the complete row is rewritten."""
    ensure_utc(spark)

    def count(messages: DataFrame, batch_id: int) -> None:
        new = one_per_message(messages, batch_id, topic, f"{out_dir}/stats_offsets")
        readable = decode_alerts(new.select(*POSITION, "arrival_ts", "msg_value")).where(F.col("is_readable"))
        stats = distinct_messages(readable.select(*POSITION, "severity")).agg(*severity_counts())
        if batch_id:
            stats = stats.unionByName(spark.read.parquet(slot(f"{out_dir}/stats_so_far", batch_id - 1)))
        total = stats.agg(*(F.sum(c).alias(c) for c in stats.columns))
        total.write.mode("overwrite").parquet(slot(f"{out_dir}/stats_so_far", batch_id))
        spark.read.parquet(slot(f"{out_dir}/stats_so_far", batch_id)).write.mode("overwrite").parquet(f"{out_dir}/stats")

    messages = read_topic_stream(spark, topic)
    return _start(messages.writeStream.foreachBatch(count).option("checkpointLocation", f"{checkpoint_dir}/alert-stats"), trigger)


# ---------------------------------------------------------------------------
# Archive, intake and tumbling totals.


def start_archive(spark: SparkSession, topic: str, out_dir: str, checkpoint_dir: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """Archive the raw topic as Parquet partitioned by the ingestion date (UTC), and within it by batch."""
    ensure_utc(spark)
    # Taken in the stream's own plan, the clock gives a repeated batch the time of its first run.
    messages = read_topic_stream(spark, topic).withColumn("processing_time", F.current_timestamp())

    def archive(batch: DataFrame, batch_id: int) -> None:
        new = one_per_message(batch, batch_id, topic, f"{checkpoint_dir}/archive-offsets")
        records = decode_archive_records(new.select(*POSITION, "processing_time", "msg_value"))
        records = distinct_messages(records.select(*POSITION, *TXN_FIELDS, "processing_time")).drop(*POSITION)
        dated = records.withColumns({"date_partition": F.date_format("processing_time", "yyyy-MM-dd"), "batch": F.lit(batch_id).cast("bigint")})
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_partition", "batch").parquet(out_dir)

    return _start(messages.writeStream.foreachBatch(archive).option("checkpointLocation", f"{checkpoint_dir}/archive"), trigger)


def start_intake(spark: SparkSession, requests_path: str, out_dir: str, checkpoint_dir: str, trigger: dict = DEFAULT_TRIGGER, max_files_per_trigger: int | None = None, publish_to: str | None = None) -> StreamingQuery:
    """Continuous intake: quarantine, receipts and published messages per batch.
    ``publish_to`` is a Kafka topic or a folder that gets one folder for each batch."""
    ensure_utc(spark)
    requests = read_table_stream(spark, requests_path, PAYMENT_REQUESTS_SCHEMA, max_files_per_trigger)
    decoded = decode_requests(requests)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejected_requests(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        defaulted = fill_defaults(batch)
        receipts(defaulted).write.mode("overwrite").parquet(f"{out_dir}/receipts/batch={batch_id}")
        write_messages(published_messages(defaulted), batch_target(publish_to or f"{out_dir}/published", batch_id))
        batch.unpersist()

    return _start(decoded.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/intake"), trigger)


def start_tumbling_totals(spark: SparkSession, topic: str, out_dir: str, checkpoint_dir: str, trigger: dict = DEFAULT_TRIGGER) -> StreamingQuery:
    """One-minute per-user totals, whatever the order of arrival: each batch adds
    the sums of its own payments, and :func:`read_tumbling_totals` adds them up."""
    ensure_utc(spark)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = one_per_message(batch, batch_id, topic, f"{out_dir}/offsets")
        valid = decode_transactions(new.select(*POSITION, "arrival_ts", "msg_value")).where(F.col("reject_reason").isNull())
        payments = distinct_messages(valid.select(*POSITION, "arrival_ts", "userId", "amount"))
        tumbling_totals(payments).write.mode("overwrite").parquet(f"{out_dir}/sums/batch={batch_id}")

    return _start(read_topic_stream(spark, topic).writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint_dir}/tumbling-sums"), trigger)


def read_tumbling_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals as they stand; late payments still raise those of earlier minutes."""
    return read_batches(spark, f"{out_dir}/sums").groupBy("userId", "window_start", "window_end").agg(
        F.sum("window_total").cast("decimal(28,2)").alias("window_total"), F.sum("txn_count").alias("txn_count"))


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for backfill (availableNow) queries to finish; an error of theirs is raised."""
    for q in queries:
        q.awaitTermination()
