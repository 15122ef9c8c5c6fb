"""The three fraud rules and the alert record they emit.

Rules are independent and strict and fire in the order high-value,
trailing-total, velocity; one transaction yields zero to three alerts. A rule
is data (predicate, severity, score, window total, reason), so the rows are
produced by one ``explode`` over an array of optional alerts in a single pass.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.config import CRITICAL, CRITICAL_SCORE, HIGH, HIGH_SCORE, MEDIUM, MEDIUM_SCORE, RuleSet
from fraudlens.functions.ids import stable_uuid

ALERT_COLUMNS = [
    "alertId", "transactionId", "userId", "reason", "score", "transactionAmount",
    "windowTotal", "merchantId", "location", "detectedAt", "severity",
]


def _number_text(value: Decimal | int | float) -> str:
    d = Decimal(str(value))
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def window_phrase(seconds: float) -> tuple[str, str]:
    """('1 minute', '1-minute') style phrases for a window length."""
    for unit, size in (("day", 86400), ("hour", 3600), ("minute", 60), ("second", 1)):
        if seconds >= size and seconds % size == 0:
            n = int(seconds // size)
            return (f"{n} {unit}" + ("s" if n != 1 else ""), f"{n}-{unit}")
    return (f"{_number_text(seconds)} seconds", f"{_number_text(seconds)}-second")


def reason_texts(rules: RuleSet, total: Column, count: Column) -> tuple[Column, Column, Column]:
    phrase, adjective = window_phrase(rules.window_seconds)
    high = F.lit(f"Single transaction exceeds ${_number_text(rules.single_limit)} threshold")
    critical = F.concat(
        F.lit("Window total $"), total.cast("decimal(28,2)").cast("string"),
        F.lit(f" exceeds ${_number_text(rules.total_limit)} in {phrase}"),
    )
    medium = F.concat(F.lit("High velocity: "), count.cast("string"), F.lit(f" transactions in {adjective} window"))
    return high, critical, medium


def apply_rules(
    scored: DataFrame,
    rules: RuleSet,
    *,
    keep: list[str],
    id_parts: list[str],
    detected_at: str,
    transaction_id: str = "id",
    amount: str = "amount",
    severities: tuple[str, ...] = (HIGH, CRITICAL, MEDIUM),
) -> DataFrame:
    """Alert rows for transactions carrying ``window_total`` and ``window_count``.

    ``keep`` columns are carried through (source position and the like);
    ``alertId`` is a stable hash of ``id_parts`` and the severity;
    ``severities`` selects which rules run.
    """
    amt = F.col(amount)
    total = F.col("window_total")
    count = F.col("window_count")
    high_reason, critical_reason, medium_reason = reason_texts(rules, total, count)

    def alert(cond: Column, severity: str, score: float, window_total: Column, reason: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(severity).alias("severity"),
                F.lit(score).cast("double").alias("score"),
                window_total.cast("decimal(28,2)").alias("windowTotal"),
                reason.alias("reason"),
            ),
        )

    candidates = {
        HIGH: lambda: alert(amt > F.lit(rules.single_limit), HIGH, HIGH_SCORE, amt, high_reason),
        CRITICAL: lambda: alert(total > F.lit(rules.total_limit), CRITICAL, CRITICAL_SCORE, total, critical_reason),
        MEDIUM: lambda: alert(count > F.lit(rules.count_limit), MEDIUM, MEDIUM_SCORE, total, medium_reason),
    }
    fired = F.filter(F.array(*[candidates[s]() for s in (HIGH, CRITICAL, MEDIUM) if s in severities]), lambda a: a.isNotNull())
    exploded = scored.select(
        *keep,
        F.col(transaction_id).alias("_transactionId"),
        F.col("userId").alias("_userId"),
        F.col("merchantId").alias("_merchantId"),
        F.col("location").alias("_location"),
        amt.cast("decimal(18,2)").alias("_amount"),
        F.col(detected_at).cast("timestamp").alias("_detectedAt"),
        *[F.col(c).alias(f"_id_{i}") for i, c in enumerate(id_parts)],
        F.explode(fired).alias("_alert"),
    )
    return exploded.select(
        *keep,
        stable_uuid(*[F.col(f"_id_{i}") for i in range(len(id_parts))], F.col("_alert.severity")).alias("alertId"),
        F.col("_transactionId").alias("transactionId"),
        F.col("_userId").alias("userId"),
        F.col("_alert.reason").alias("reason"),
        F.col("_alert.score").alias("score"),
        F.col("_amount").alias("transactionAmount"),
        F.col("_alert.windowTotal").alias("windowTotal"),
        F.col("_merchantId").alias("merchantId"),
        F.col("_location").alias("location"),
        F.col("_detectedAt").alias("detectedAt"),
        F.col("_alert.severity").alias("severity"),
    )
