"""JSON decoding policies on hand-written messages (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlens.operators.decode import decode_alerts, decode_archive_records, decode_transactions

U = '"userId":"u1",'


def decode(spark, values, fn=decode_transactions):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n INT, msg_value STRING")
    return {r["n"]: r for r in fn(df).collect()}


def test_transaction_reasons(spark):
    values = [
        '{"id":"a",' + U + '"amount":5000.004,"x":1}',
        '{"id":7,' + U + '"amount":"12.50","timestamp":1704067200}',
        '{"id":"e",' + U + '"amount":"1,000"}',
        '{"id":"c",' + U + '"amount":"abc"}',
        '{"id":"c",' + U + '"amount":1e30}',
        '{' + U + '"amount":1,"timestamp":1704067200.5}',
        "{bad", "null", '[{"id":"z"}]', "{}", "", None, "{'id':'q'}",
        '{"amount":5}', '{"userId":"u","amount":null}', '{"userId":" ","amount":1}',
        '{"userId":{"a":1},"amount":1}', '{"userId":"u","amount":1,"timestamp":"yesterday"}',
        '{"userId":"u","amount":1} trailing',
    ]
    got = decode(spark, values)
    assert got[0]["reject_reason"] is None and got[0]["amount"] == Decimal("5000.00")
    assert got[1]["id"] == "7" and got[1]["amount"] == Decimal("12.50")
    assert got[1]["timestamp"] == dt.datetime(2024, 1, 1)
    assert got[2]["reject_reason"] == "bad_field"
    assert got[3]["reject_reason"] == "bad_field"
    assert got[4]["reject_reason"] == "bad_field"
    assert got[5]["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    for i in (6, 7, 8, 10, 11, 12, 18):
        assert got[i]["reject_reason"] == "malformed", values[i]
    assert got[9]["reject_reason"] == "missing_user"
    assert got[13]["reject_reason"] == "missing_user"
    assert got[14]["reject_reason"] == "missing_amount"
    assert got[15]["reject_reason"] is None and got[15]["userId"] == " "
    assert got[16]["reject_reason"] == "bad_field"
    assert got[17]["reject_reason"] == "bad_field"


def test_archive_decode_is_permissive(spark):
    values = ['{"id":"a","amount":"12.50","timestamp":1704067200.5}', '{"id":{"x":1},"amount":1e30}', "{}", "oops", None]
    got = decode(spark, values, decode_archive_records)
    assert got[0]["id"] == "a" and got[0]["amount"] is None and got[0]["timestamp"] == "1704067200.5"
    assert got[0]["is_corrupt"]
    assert got[1]["id"] is None and got[1]["amount"] == 1e30 and got[1]["is_corrupt"]
    assert not got[2]["is_corrupt"]
    assert got[3]["is_corrupt"] and got[4]["is_corrupt"]


def test_alert_decode(spark):
    values = ['{"severity":" HIGH","transactionAmount":"9500.005"}', '{"score":"0.5"}', '{"score":true}', "null", "{}"]
    got = decode(spark, values, decode_alerts)
    assert got[0]["is_readable"] and got[0]["score"] == 0.0 and got[0]["severity"] == " HIGH"
    assert got[0]["transactionAmount"] == Decimal("9500.01")
    assert got[1]["score"] == 0.5
    assert not got[2]["is_readable"] and not got[3]["is_readable"]
    assert got[4]["is_readable"] and got[4]["alertId"] is None


def test_failfast_stops_each_partition_at_first_bad_message(spark, tmp_path):
    import pytest

    from fraudlens.plans.transactions import failfast_transactions

    # Messages made up for the test: partition 0 breaks at offset 2, partition 1 never.
    rows = [
        (0, 0, '{"userId":"a","amount":1}'), (0, 1, '{"userId":"a","amount":2}'),
        (0, 2, "{broken"), (0, 3, '{"userId":"a","amount":3}'),
        (1, 0, '{"userId":"b","amount":1}'), (1, 1, '{"amount":1}'), (1, 2, '{"userId":"b","amount":2}'),
    ]
    df = spark.createDataFrame(
        [(p, o, None, v, __import__("datetime").datetime(2026, 3, 1)) for p, o, v in rows],
        "topic_partition INT, topic_offset BIGINT, msg_key STRING, msg_value STRING, broker_ts TIMESTAMP",
    )
    path = str(tmp_path / "topic")
    df.write.parquet(path)
    kept = sorted((r["source_partition"], r["source_offset"]) for r in failfast_transactions(spark, path).collect())
    assert kept == [(0, 0), (0, 1), (1, 0), (1, 2)]
    with pytest.raises(Exception):
        failfast_transactions(spark, path, raise_on_malformed=True).collect()


def test_text_that_ends_in_a_newline_is_no_number_and_no_instant(spark):
    values = ['{' + U + '"amount":"12.50\\n"}', '{' + U + '"amount":1,"timestamp":"2026-03-01T00:00:00Z\\n"}', '{' + U + '"amount":"12.50"}']
    got = decode(spark, values)
    assert [got[i]["reject_reason"] for i in range(3)] == ["bad_field", "bad_field", None]
    alerts = decode(spark, ['{"score":"0.5\\n"}', '{"detectedAt":"2026-03-01T00:00:00Z\\n"}', '{"score":"5e-1"}'], decode_alerts)
    assert [alerts[i]["is_readable"] for i in range(3)] == [False, False, True]
