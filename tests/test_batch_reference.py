"""Archive, intake, history and detector-variant jobs against DuckDB reference SQL."""

from __future__ import annotations

from fraudlens.plans import archive as AR
from fraudlens.plans import intake as IN
from fraudlens.plans import model as MO
from fraudlens.plans import reference_sql as RS
from fraudlens.plans import transactions as T
from tests.conftest import assert_same_rows, duck_for


def test_detector_variants(spark, small_dir, duck):
    assert_same_rows(T.fraud_scoring_event_time(spark, small_dir), duck, RS.EVENT_TIME_ALERTS_SQL)
    assert_same_rows(T.fraud_scoring_custom_rules(spark, small_dir), duck, RS.CUSTOM_RULE_ALERTS_SQL)
    assert_same_rows(T.scoring_alerts_for_user(spark, small_dir), duck, RS.DETECTOR_ALERTS_FOR_USER_SQL)
    assert_same_rows(T.scoring_alert_stats(spark, small_dir), duck, RS.DETECTOR_ALERT_STATS_SQL)


def test_history_and_tumbling(spark, small_dir, duck):
    assert_same_rows(T.live_user_history(spark, small_dir), duck, RS.LIVE_USER_HISTORY_SQL)
    assert_same_rows(T.tumbling_window_totals(spark, small_dir), duck, RS.TUMBLING_TOTALS_SQL)


def test_archive_decode_and_replay(spark, small_dir, duck):
    assert_same_rows(AR.archive_decode(spark, small_dir), duck, RS.ARCHIVE_RECORDS_SQL)
    assert_same_rows(AR.archive_corrupt_rows(spark, small_dir), duck, RS.ARCHIVE_CORRUPT_SQL)
    assert_same_rows(AR.topic_replay(spark, small_dir), duck, RS.TOPIC_REPLAY_SQL)
    assert_same_rows(AR.archive_day_read(spark, small_dir), duck, RS.ARCHIVE_DAY_SQL)


def test_snapshot_is_archive_decode(spark, small_dir, duck):
    snap = AR.archive_snapshot_job(spark, small_dir)
    assert_same_rows(snap, duck, "SELECT id, userId, amount, merchantId, location, currency, category, timestamp FROM ("
                     + RS.ARCHIVE_RECORDS_SQL + ")")


def test_archive_history_scoring(spark, small_dir, duck):
    assert_same_rows(AR.archive_history_scoring(spark, small_dir), duck, RS.ARCHIVE_HISTORY_ALERTS_SQL)


def test_intake(spark, small_dir, duck):
    assert_same_rows(IN.request_defaults(spark, small_dir), duck, RS.REQUEST_DEFAULTS_SQL)
    assert_same_rows(IN.requests_rejected(spark, small_dir), duck, RS.REJECTED_REQUESTS_SQL)
    assert_same_rows(IN.transaction_receipts(spark, small_dir), duck, RS.RECEIPTS_SQL)
    assert_same_rows(IN.intake_then_scoring(spark, small_dir), duck, RS.INTAKE_ALERTS_SQL)


def test_training_inputs(spark, small_dir, duck):
    assert_same_rows(MO.training_frame(spark, small_dir), duck, RS.TRAINING_FRAME_SQL)
    assert_same_rows(MO.category_indices(spark, small_dir), duck, RS.CATEGORY_CODES_SQL)


def test_odd_batch_tables(spark, odd_dir):
    con = duck_for(odd_dir)
    assert_same_rows(AR.archive_decode(spark, odd_dir), con, RS.ARCHIVE_RECORDS_SQL)
    assert_same_rows(AR.archive_history_scoring(spark, odd_dir), con, RS.ARCHIVE_HISTORY_ALERTS_SQL)
    assert_same_rows(IN.request_defaults(spark, odd_dir), con, RS.REQUEST_DEFAULTS_SQL)
    assert_same_rows(IN.intake_then_scoring(spark, odd_dir), con, RS.INTAKE_ALERTS_SQL)
    assert_same_rows(MO.category_indices(spark, odd_dir), con, RS.CATEGORY_CODES_SQL)
