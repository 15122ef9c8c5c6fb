"""Jobs for analysts and model owners: incidents, suspicious merchants, rule limits, payment history and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, UNKNOWN_CATEGORY, RuleSet, ensure_utc, run_dir
from fraudlens.model.drift import input_drift
from fraudlens.model.training import CATEGORY_COLUMNS, training_frame
from fraudlens.operators import compromise, crowds, history, incidents, limits
from fraudlens.plans.transactions import (
    POSITION, decode_topic, detector_alerts, score_transactions, topic_source, trailing_window_features, valid_transactions)
from fraudlens.sources.tables import read_archive, read_topic, table_path


def alert_incidents(spark: SparkSession, base: str, gap_seconds: float = incidents.GAP_SECONDS) -> DataFrame:
    """The detector's alerts as one case for each burst of a user's alerts."""
    ensure_utc(spark)
    payments = valid_transactions(read_topic(spark, topic_source(base)))
    alerts = score_transactions(payments, DEFAULT_RULES, keep=[*POSITION, "arrival_ts"])
    return incidents.alert_incidents(alerts, POSITION, "arrival_ts", gap_seconds)


def payment_history_features(spark: SparkSession, base: str) -> DataFrame:
    """Each live payment compared with its user's archived history, as input for fraud models."""
    payments = decode_topic(spark, topic_source(base))
    archive = read_archive(spark, table_path(base, "txn_archive"))
    return history.history_features(payments, archive).select(
        *POSITION, "userId", "amount", "past_payments", "past_mean", "past_max", "new_merchant", "new_location", "new_currency")


def model_input_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far live payments have moved from the archive that the fraud model is trained on."""
    live = decode_topic(spark, topic_source(base)).withColumn("amount", F.col("amount").cast("double"))
    trained = training_frame(read_archive(spark, table_path(base, "txn_archive")))
    return input_drift(trained, live.fillna(UNKNOWN_CATEGORY, CATEGORY_COLUMNS), run_dir(spark, "drift"))


def card_testing_peaks(spark: SparkSession, base: str, window_seconds: float = crowds.WINDOW_SECONDS) -> DataFrame:
    """When the most different users paid one merchant at once: many more than usual suggest that stolen cards were tested there."""
    return crowds.largest_crowds(decode_topic(spark, topic_source(base)), run_dir(spark, "crowds"), window_seconds)


def compromise_points(spark: SparkSession, base: str) -> DataFrame:
    """Merchants whose customers later raised unusually many alerts, where their card data may have been stolen."""
    alerts = detector_alerts(spark, topic_source(base))
    return compromise.compromise_points(read_archive(spark, table_path(base, "txn_archive")), alerts, run_dir(spark, "compromise"))


def rule_limit_tuning(spark: SparkSession, base: str, one_in: int = limits.ONE_IN, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """The limit at which each fraud rule alerts on at most one payment in ``one_in``."""
    return limits.alert_limits(trailing_window_features(spark, base, rules), rules, run_dir(spark, "limits"), one_in).select(
        "severity", "current_alerts", "new_limit", "new_alerts")
