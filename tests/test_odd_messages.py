"""Messages, archives and events with values that once stopped or misled a job. All are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from fraudlens.config import ensure_utc
from fraudlens.operators.alerts import alert_stats, by_severity
from fraudlens.operators.decode import decode_archive_records, decode_transactions
from fraudlens.plans import archive, transactions
from fraudlens.sources.tables import TOPIC_SCHEMA, read_archive
from fraudlens.streaming import jobs

PAYMENT = '{"userId":"u","amount":1}'


@pytest.mark.parametrize(("text", "reason"), [
    (PAYMENT, None), (f"  {PAYMENT}\n", None), (PAYMENT + " {}", "malformed"), (PAYMENT + "}", "malformed"), (PAYMENT + " xx }", "malformed"),
    (PAYMENT + ",0],[" + PAYMENT, "malformed"), (PAYMENT + "]", "malformed"), (PAYMENT + "," + PAYMENT, "malformed"), ("[]", "malformed"),
    ('{"userId":"u","amount":1,"x":1,"x":2}', None), ('{"userId":"u","amount":1,"timestamp":1e28}', "bad_field"), ("", "malformed"), (None, "malformed"),
])
def test_what_counts_as_an_object(spark, text, reason):
    ensure_utc(spark)
    assert decode_transactions(spark.createDataFrame([(text,)], "msg_value string")).first()["reject_reason"] == reason


@pytest.mark.parametrize(("text", "id_"), [
    ('{"id":1e30}', "1e30"), ('{"x":{"id":1.0},"id":1.00}', "1.00"), ('{"id":"a","id":"b"}', "b"), ('{"id":7,"id":7.10}', "7.10"), ('{"id":-0}', "-0")])
def test_numbers_in_text_fields_keep_their_text(spark, text, id_):
    ensure_utc(spark)
    assert decode_archive_records(spark.createDataFrame([(text,)], "msg_value string")).first()["id"] == id_


def test_severities_match_character_by_character(spark):
    alerts = spark.createDataFrame([("straße",), ("CRÍTICO",), ("high",), (" HIGH",), (None,)], "severity string")
    count = lambda severity: by_severity(alerts, severity).count()
    assert [count(s) for s in ("STRASSE", "STRAßE", "Crítico", "High")] == [0, 1, 1, 1]
    assert alert_stats(alerts).first()["high"] == 1


def test_archived_topic_can_be_read_by_day_and_scored(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 12)
    values = ['{"userId":"u","amount":1e30}', '{"userId":"u","amount":6000}', "broken"]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "archive")
    spark.createDataFrame([(0, i, None, v, at) for i, v in enumerate(values)], TOPIC_SCHEMA).write.parquet(topic)
    jobs.run_to_end([jobs.start_archive(spark, topic, out, str(tmp_path / "ck"), jobs.BACKFILL_TRIGGER)])
    rows = read_archive(spark, out)
    assert dict(rows.dtypes)["date_partition"] == "string"
    assert archive.read_day(rows, rows.first()["date_partition"]).count() == 3
    assert [r["severity"] for r in archive.history_alerts(rows).collect()] == ["HIGH"]


def test_plans_without_needless_shuffles(spark, small_dir):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan(transactions.rule_high_value(spark, small_dir))
    for df in (archive.archive_decode(spark, small_dir), transactions.transactions_decode_failfast(spark, small_dir)):
        keys = [line for line in plan(df).splitlines() if "Aggregate [" in line]
        assert keys and not any("msg_value" in line for line in keys)


def test_tumbling_stream_totals(spark, tmp_path):
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(0, i, None, '{"userId":"u","amount":2.50}', at + dt.timedelta(seconds=20 * i)) for i in range(6)] + [(0, 9, None, PAYMENT, at + dt.timedelta(hours=1))]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    spark.createDataFrame(rows + rows[:2], TOPIC_SCHEMA).write.parquet(topic)
    jobs.run_to_end([jobs.start_tumbling_totals(spark, topic, out, str(tmp_path / "ck"), jobs.BACKFILL_TRIGGER)])
    got = sorted((r["window_start"], float(r["window_total"]), r["txn_count"]) for r in jobs.read_tumbling_totals(spark, out).collect())
    assert got == [(at, 7.5, 3), (at + dt.timedelta(minutes=1), 7.5, 3), (at + dt.timedelta(hours=1), 1.0, 1)]
