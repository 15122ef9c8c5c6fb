"""Wire-format jobs: encode transactions and alerts as topic messages and
check that encoding then decoding returns the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import ensure_utc
from fraudlens.operators.decode import TXN_FIELDS, decode_transactions
from fraudlens.operators.encode import alert_json, transaction_json
from fraudlens.plans.transactions import POSITION, decode_topic, detector_alerts, topic_source


def encode_transactions(txns: DataFrame) -> DataFrame:
    return txns.select(*POSITION, F.col("userId").alias("msg_key"), transaction_json().alias("msg_value"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select(*POSITION, "severity", F.lit(None).cast("string").alias("msg_key"), alert_json().alias("msg_value"))


def roundtrip_check(txns: DataFrame) -> DataFrame:
    """One row: rows checked and rows whose re-decoded fields differ."""
    encoded = txns.select(*[F.col(n).alias(f"in_{n}") for n in TXN_FIELDS], transaction_json("in_").alias("msg_value"))
    back = decode_transactions(encoded, require_user_and_amount=False)
    differs = F.lit(False)
    for n in TXN_FIELDS:
        differs = differs | ~F.col(n).eqNullSafe(F.col(f"in_{n}"))
    differs = differs | F.col("reject_reason").isNotNull()
    return back.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(differs).alias("mismatched_rows"),
    )


def transactions_encode(spark: SparkSession, base: str) -> DataFrame:
    return encode_transactions(decode_topic(spark, topic_source(base)))


def alerts_encode(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return encode_alerts(detector_alerts(spark, topic_source(base)))


def transactions_json_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    return roundtrip_check(decode_topic(spark, topic_source(base)))
