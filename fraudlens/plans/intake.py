"""Submission API jobs over logged payment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, ensure_utc, run_dir
from fraudlens.operators.decode import TXN_FIELDS
from fraudlens.operators.encode import transaction_json
from fraudlens.operators.intake import DEFAULTED_COLUMNS, decode_requests, fill_defaults, receipts, rejected_requests
from fraudlens.operators.rules import ALERT_COLUMNS
from fraudlens.plans.transactions import score_transactions
from fraudlens.sources.sinks import write_messages
from fraudlens.sources.tables import read_payment_requests, table_path, with_parallelism_floor

PUBLISHED_COLUMNS = ["request_id", "msg_key", "msg_value"] + TXN_FIELDS


def _requests(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return with_parallelism_floor(read_payment_requests(spark, table_path(base, "payment_requests")))


def defaulted_requests(spark: SparkSession, base: str) -> DataFrame:
    return fill_defaults(decode_requests(_requests(spark, base)))


def request_defaults(spark: SparkSession, base: str) -> DataFrame:
    return defaulted_requests(spark, base).select(*DEFAULTED_COLUMNS)


def requests_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable requests, written to a quarantine table and read back."""
    out = run_dir(spark, "requests-quarantine")
    rejected_requests(decode_requests(_requests(spark, base))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def transaction_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Receipts for accepted requests, written as a table and read back."""
    out = run_dir(spark, "receipts")
    receipts(defaulted_requests(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def published_messages(defaulted: DataFrame) -> DataFrame:
    """Keyed wire messages: key = userId, value = the transaction JSON."""
    return defaulted.select(
        "request_id", F.col("userId").alias("msg_key"), transaction_json().alias("msg_value"), *TXN_FIELDS
    )


def run_intake(spark: SparkSession, requests: DataFrame, out_dir: str, publish_to: str | None = None) -> dict[str, str]:
    """Decode once, then write quarantine, receipts and the published messages.

    Every output is written with overwrite to its own folder of this run, so a
    retried run replaces rather than duplicates what it publishes. Messages go
    to ``publish_to`` (a topic or folder) when given, else to ``out_dir/published``.
    """
    ensure_utc(spark)
    staging = f"{out_dir}/decoded"
    decode_requests(requests).write.mode("overwrite").parquet(staging)
    decoded = spark.read.parquet(staging)
    paths = {k: f"{out_dir}/{k}" for k in ("quarantine", "receipts", "published")}
    if publish_to:
        paths["published"] = publish_to
    rejected_requests(decoded).write.mode("overwrite").parquet(paths["quarantine"])
    defaulted = fill_defaults(decoded)
    receipts(defaulted).write.mode("overwrite").parquet(paths["receipts"])
    write_messages(published_messages(defaulted), paths["published"])
    return paths


def transaction_intake(spark: SparkSession, base: str) -> DataFrame:
    paths = run_intake(spark, _requests(spark, base), run_dir(spark, "intake"))
    return spark.read.parquet(paths["published"]).select(*PUBLISHED_COLUMNS)


def intake_then_scoring(spark: SparkSession, base: str) -> DataFrame:
    """The rules over accepted requests, clock = receipt time, order = (received_at, request_id)."""
    txns = defaulted_requests(spark, base).where(F.col("userId").isNotNull() & F.col("amount").isNotNull())
    alerts = score_transactions(
        txns, DEFAULT_RULES, clock="received_at", tie_break=["request_id"], keep=["request_id"],
        id_parts=["request_id"], collapse_copies_of=None,
    )
    return alerts.select("request_id", *ALERT_COLUMNS)
