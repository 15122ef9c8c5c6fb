"""Alert-service queries: search by user or severity, statistics and count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.text import equals_ignore_case, is_blank, is_blank_text


def by_user(alerts: DataFrame, user: str) -> DataFrame:
    """Exact, case-sensitive match; a null user never matches."""
    return alerts.where(F.col("userId") == F.lit(user))


def by_severity(alerts: DataFrame, severity: str) -> DataFrame:
    """Case-insensitive match without trimming; a null severity never matches."""
    return alerts.where(equals_ignore_case(F.col("severity"), F.lit(severity)))


def search(alerts: DataFrame, user: str | None = None, severity: str | None = None) -> DataFrame:
    """The dashboard search: a non-blank user wins, else a non-blank severity, else all."""
    if not is_blank_text(user):
        return by_user(alerts, user)
    if not is_blank_text(severity):
        return by_severity(alerts, severity)
    return alerts


def search_condition(user: Column, severity: Column) -> Column:
    """The search rule as one predicate over an alert row and request columns."""
    return (
        F.when(~is_blank(user), F.col("userId") == user)
        .when(~is_blank(severity), equals_ignore_case(F.col("severity"), severity))
        .otherwise(F.lit(True))
    )


def severity_counts() -> list[Column]:
    is_ = lambda severity: equals_ignore_case(F.col("severity"), F.lit(severity))
    return [
        F.count(F.lit(1)).alias("totalAlerts"),
        F.count_if(is_("CRITICAL")).alias("critical"),
        F.count_if(is_("HIGH")).alias("high"),
        F.count_if(is_("MEDIUM")).alias("medium"),
    ]


def alert_stats(alerts: DataFrame) -> DataFrame:
    """One row: total and case-insensitive counts of CRITICAL, HIGH and MEDIUM (zeros when empty)."""
    return alerts.agg(*severity_counts())


def alert_count(alerts: DataFrame) -> DataFrame:
    return alerts.agg(F.count(F.lit(1)).alias("alert_count"))
