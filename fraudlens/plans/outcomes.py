"""What became of each submitted payment: intake, scoring and alert collection in one run.

Messages pass through folders of captured topics, in the format that the readers of live jobs take.
A request's number is the offset of its message. Alert ids are made from that offset,
so an alert found at the end belongs to one request, even where payment ids or whole bodies repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import CRITICAL, HIGH, MEDIUM, ensure_utc, run_dir
from fraudlens.functions.ids import stable_uuid
from fraudlens.operators.decode import decode_alerts
from fraudlens.operators.encode import alert_json
from fraudlens.plans.alerts import ALERT_ROW
from fraudlens.plans.intake import run_intake
from fraudlens.plans.transactions import POSITION, run_detector
from fraudlens.sources.tables import distinct_messages, read_payment_requests, read_topic, table_path

SEVERITIES = (HIGH, CRITICAL, MEDIUM)


def _capture(messages: DataFrame, offset: Column, at: str, path: str) -> None:
    """Write messages as a captured topic of one partition."""
    messages.select(
        F.lit(0).alias("topic_partition"), offset.alias("topic_offset"), "msg_key", "msg_value", F.col(at).alias("broker_ts"),
    ).write.mode("overwrite").parquet(path)


def trace_requests(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Send ``requests`` through the whole system, each step writing under ``out_dir``, and report on each.

    Requests whose body cannot be decoded are quarantined and not accepted. Accepted payments are published, keyed by user, and
    scored with their receipt time as the clock, if they have a user and an amount. The alerts are published without a key and
    collected in an alert table. Columns: ``request_id``, ``source_app``, ``accepted``, ``scored``, ``high``, ``critical``, ``medium``.
    """
    ensure_utc(spark)
    paths = run_intake(spark, requests, f"{out_dir}/intake")
    published = spark.read.parquet(paths["published"]).join(requests.select("request_id", "received_at"), "request_id")
    _capture(published, F.col("request_id"), "received_at", f"{out_dir}/transaction_topic")

    found = run_detector(spark, f"{out_dir}/transaction_topic", f"{out_dir}/scoring")
    alerts = spark.read.parquet(found["alerts"]).withColumns({"msg_key": F.lit(None).cast("string"), "msg_value": alert_json()})
    rule = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    _capture(alerts, F.col("source_offset") * len(SEVERITIES) + rule, "detectedAt", f"{out_dir}/alert_topic")

    received = read_topic(spark, f"{out_dir}/alert_topic").select(*POSITION, "arrival_ts", "msg_value")
    collected = distinct_messages(decode_alerts(received).where("is_readable").select(*ALERT_ROW))
    collected.write.mode("overwrite").parquet(f"{out_dir}/alerts")
    collected = spark.read.parquet(f"{out_dir}/alerts").select("alertId")

    scored = spark.read.parquet(found["decoded"]).where("outcome = 'valid'").select(F.col("source_offset").alias("request_id"))
    possible = scored.select("request_id", F.explode(F.array(*map(F.lit, SEVERITIES))).alias("severity"))
    raised = possible.withColumn("alertId", stable_uuid(F.lit(0), F.col("request_id"), F.col("severity"))).join(
        collected.withColumn("raised", F.lit(True)), "alertId", "left")
    outcomes = raised.groupBy("request_id").agg(
        *(F.coalesce(F.bool_or(F.col("raised") & (F.col("severity") == s)), F.lit(False)).alias(s.lower()) for s in SEVERITIES))
    accepted = spark.read.parquet(paths["published"]).select("request_id", F.lit(True).alias("accepted"))
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return requests.join(accepted, "request_id", "left").join(outcomes.withColumn("scored", F.lit(True)), "request_id", "left").select(
        "request_id", "source_app", *map(flag, ("accepted", "scored", "high", "critical", "medium")))


def submission_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """What became of each payment request."""
    requests = read_payment_requests(spark, table_path(base, "payment_requests"))
    return trace_requests(spark, requests, run_dir(spark, "submissions"))
