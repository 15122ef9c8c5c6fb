"""Group alerts into incidents, one case for each burst."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.runs import find_runs

GAP_SECONDS = 60.0
_BUCKET_GAPS = 60


def alert_incidents(alerts: DataFrame, payment: list[str], at: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row for each run of a user's alerts in which each comes less than ``gap_seconds`` after the one before.

    ``payment`` names the columns that tell payments apart and ``at`` the time of an alert. A payment's
    amount counts once, however many rules it fired; ``top_severity`` is that of the highest-scored alert.
    """
    gap = round(gap_seconds * 1_000_000)
    fired = alerts.groupBy("userId", *payment).agg(
        F.unix_micros(F.min(at)).alias("_at"), F.count("*").alias("_alerts"), F.max("transactionAmount").alias("_amount"),
        F.max(F.struct("score", "severity")).alias("_top"))
    merged = [
        F.sum("alerts").alias("alerts"), F.sum("payments").alias("payments"),
        F.sum("alerted_amount").cast("decimal(28,2)").alias("alerted_amount"), F.max("top").alias("top")]
    runs = find_runs(fired, ["userId"], "_at", gap, gap * _BUCKET_GAPS, [
        F.sum("_alerts").alias("alerts"), F.count("*").alias("payments"), F.sum("_amount").cast("decimal(28,2)").alias("alerted_amount"),
        F.max("_top").alias("top")], merged)
    return runs.select(
        "userId", F.timestamp_micros("first").alias("incident_start"), F.timestamp_micros("last").alias("incident_end"),
        "alerts", "payments", "alerted_amount", F.col("top.severity").alias("top_severity"))
