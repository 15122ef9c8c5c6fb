"""Transaction-topic jobs against DuckDB reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from fraudlens.plans import reference_sql as RS
from fraudlens.plans import transactions as T
from tests.conftest import assert_same_rows, duck_for


def test_decode_matches_reference(spark, small_dir, duck):
    n = assert_same_rows(T.transactions_decode(spark, small_dir), duck, RS.VALID_TRANSACTIONS_SQL)
    assert n > 0


def test_rejected_matches_reference(spark, small_dir, duck):
    assert assert_same_rows(T.transactions_rejected(spark, small_dir), duck, RS.REJECTED_TRANSACTIONS_SQL) > 0


def test_decode_and_rejects_partition_all_messages(spark, small_dir, duck):
    total = duck.execute("SELECT count(*) FROM (SELECT DISTINCT topic_partition, topic_offset FROM txn_topic)").fetchone()[0]
    good = T.transactions_decode(spark, small_dir).count()
    bad = T.transactions_rejected(spark, small_dir).count()
    assert good + bad == total


def test_trailing_features_match_self_join(spark, small_dir, duck):
    assert_same_rows(T.trailing_window_features(spark, small_dir), duck, RS.TRAILING_FEATURES_SQL)


def test_detector_alerts_match_reference(spark, small_dir, duck):
    assert assert_same_rows(T.fraud_scoring_batch(spark, small_dir), duck, RS.DETECTOR_ALERTS_SQL) > 0


def test_odd_tables_match_reference(spark, odd_dir):
    con = duck_for(odd_dir)
    assert_same_rows(T.transactions_decode(spark, odd_dir), con, RS.VALID_TRANSACTIONS_SQL)
    assert_same_rows(T.fraud_scoring_batch(spark, odd_dir), con, RS.DETECTOR_ALERTS_SQL)


@pytest.mark.parametrize("severity", ["HIGH", "CRITICAL", "MEDIUM"])
def test_single_rules_are_slices_of_the_detector(spark, small_dir, severity):
    fn = {"HIGH": T.rule_high_value, "CRITICAL": T.rule_window_total, "MEDIUM": T.rule_velocity}[severity]
    full = T.detector_alerts(spark, T.topic_source(small_dir)).where(f"severity = '{severity}'")
    single = fn(spark, small_dir)
    assert single.exceptAll(full).count() == 0 and full.exceptAll(single).count() == 0


def test_quarantine_summary(spark, small_dir, duck):
    got = T.quarantine_summary(spark, small_dir)
    assert_same_rows(got, duck, RS.QUARANTINE_SUMMARY_SQL)
    assert got.agg({"messages": "sum"}).collect()[0][0] == T.transactions_rejected(spark, small_dir).count()


def test_merchant_alert_rates(spark, small_dir, duck):
    got = T.merchant_alert_rates(spark, small_dir)
    assert_same_rows(got, duck, RS.MERCHANT_ALERT_RATES_SQL, float_cols=("alert_rate",))
    total = got.agg({"alerts": "sum"}).collect()[0][0]
    assert total == T.detector_alerts(spark, T.topic_source(small_dir)).count()
