"""Rule limits that keep the number of alerts within what analysts can review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import CRITICAL, HIGH, MEDIUM, RuleSet
from fraudlens.operators.ranking import running_totals

ONE_IN = 200


def alert_limits(features: DataFrame, rules: RuleSet, work_dir: str, one_in: int = ONE_IN) -> DataFrame:
    """For each rule, the lowest limit at which it alerts on at most one payment in ``one_in``.

    ``features`` holds one row for each payment with ``amount``, ``window_total`` and ``window_count``. A limit is always
    a value that occurs, and alerts lie strictly above it. ``current_alerts`` counts what ``rules`` raise and
    ``new_alerts`` what the new limit would. Without payments the limit is null and both counts are 0.
    """
    compared = {HIGH: ("amount", rules.single_limit), CRITICAL: ("window_total", rules.total_limit), MEDIUM: ("window_count", rules.count_limit)}
    each = F.explode(F.array(*(
        F.struct(F.lit(severity).alias("severity"), F.col(name).cast("decimal(28,2)").alias("value"), (F.col(name) > F.lit(limit)).alias("alerts"))
        for severity, (name, limit) in compared.items())))
    values = features.select(each.alias("v")).groupBy("v.severity", "v.value").agg(
        F.count("*").alias("payments"), F.count_if("v.alerts").alias("alerts"))
    above = F.col("all_payments") - F.col("up_to_payments")
    allowed = above * one_in <= F.col("all_payments")
    found = running_totals(values, ["severity"], ["value"], ["payments"], work_dir).groupBy("severity").agg(
        F.sum("alerts").alias("current_alerts"), F.min(F.when(allowed, F.col("value"))).alias("new_limit"),
        F.max(F.when(allowed, above)).alias("new_alerts"))
    rule_names = features.sparkSession.createDataFrame([(severity,) for severity in compared], "severity string")
    return rule_names.join(found, "severity", "left").fillna(0, ["current_alerts", "new_alerts"])
