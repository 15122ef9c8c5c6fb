"""Encoding laws: decoding what was encoded gives the same fields back."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlens.operators.decode import ALERT_FIELDS, TXN_FIELDS, decode_alerts, decode_transactions
from fraudlens.plans import intake as IN
from fraudlens.plans import wire as W


def mismatches(df, fields):
    cond = F.lit(False)
    for n in fields:
        cond = cond | ~F.col(n).eqNullSafe(F.col(f"in_{n}"))
    return df.where(cond).count()


def test_alert_messages_decode_to_the_alerts(spark, small_dir):
    encoded = W.alerts_encode(spark, small_dir)
    alerts = W.detector_alerts(spark, W.topic_source(small_dir))
    expected = alerts.select("source_partition", "source_offset", *[F.col(c).alias(f"in_{c}") for c in ALERT_FIELDS])
    joined = encoded.join(expected, ["source_partition", "source_offset"]).where(
        F.col("severity") == F.col("in_severity")
    ).drop("severity")
    decoded = decode_alerts(joined)
    assert joined.count() == alerts.count()
    assert decoded.where(~F.col("is_readable")).count() == 0
    assert encoded.where(F.col("msg_key").isNotNull()).count() == 0
    assert mismatches(decoded, ALERT_FIELDS) == 0


def test_published_intake_messages_decode_to_their_rows(spark, small_dir):
    published = IN.transaction_intake(spark, small_dir)
    renamed = published.select("msg_key", "msg_value", *[F.col(n).alias(f"in_{n}") for n in TXN_FIELDS])
    decoded = decode_transactions(renamed, require_user_and_amount=False)
    assert decoded.where(F.col("reject_reason").isNotNull()).count() == 0
    assert mismatches(decoded, TXN_FIELDS) == 0
    assert published.where(~F.col("msg_key").eqNullSafe(F.col("userId"))).count() == 0


def test_transaction_roundtrip_query(spark, small_dir):
    row = W.transactions_json_roundtrip(spark, small_dir).collect()[0]
    assert row["checked_rows"] > 0 and row["mismatched_rows"] == 0
