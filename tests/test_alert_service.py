"""Alert search, statistics and intake defaults on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from fraudlens.operators import alerts as A
from fraudlens.operators.intake import decode_requests, fill_defaults, receipts

ALERT_SCHEMA = "userId STRING, severity STRING"


def alerts(spark):
    rows = [("fraudster-user-1", "HIGH"), ("u2", "high"), ("u3", " HIGH"), ("u4", "LOW"), ("u5", None), ("u6", "Critical")]
    return spark.createDataFrame(rows, ALERT_SCHEMA)


def users(df):
    return sorted(r["userId"] for r in df.collect())


def test_search_rules(spark):
    df = alerts(spark)
    assert users(A.search(df, "fraudster-user-1", "LOW")) == ["fraudster-user-1"]
    assert users(A.search(df, None, "high")) == ["fraudster-user-1", "u2"]
    assert users(A.search(df, " \t", "HIGH")) == ["fraudster-user-1", "u2"]
    assert users(A.search(df, "non-existent-user", None)) == []
    assert len(users(A.search(df, None, " "))) == 6
    assert users(A.search(df, " ", None)) == []


def test_stats_count_case_insensitively(spark):
    r = A.alert_stats(alerts(spark)).collect()[0]
    assert (r["totalAlerts"], r["critical"], r["high"], r["medium"]) == (6, 1, 2, 0)
    empty = A.alert_stats(spark.createDataFrame([], ALERT_SCHEMA)).collect()[0]
    assert tuple(empty) == (0, 0, 0, 0)


def test_intake_defaults(spark):
    received = dt.datetime(2026, 3, 1, 9, 0, 0)
    # Request bodies made up for the test.
    bodies = [
        '{"id":"given","userId":"user-integration-test","amount":7500.00,"merchantId":"merch-001","location":"New York","currency":"USD","timestamp":"2026-03-01T08:00:00Z"}',
        '{"userId":"user-no-id","amount":150.00,"merchantId":"merch-002","location":"London"}',
        '{"id":" ","userId":"u","amount":1,"currency":"\\t"}',
        '{"id":" ","userId":"u","amount":1,"currency":" eur"}',
        '{"amount":"1,000"}',
        '{"userId":null,"amount":null}',
    ]
    df = spark.createDataFrame([(i, received, b) for i, b in enumerate(bodies)], "request_id BIGINT, received_at TIMESTAMP, body STRING")
    decoded = decode_requests(df)
    got = {r["request_id"]: r for r in fill_defaults(decoded).collect()}
    assert got[0]["id"] == "given" and not got[0]["id_generated"] and got[0]["currency"] == "USD"
    assert got[0]["timestamp"] == dt.datetime(2026, 3, 1, 8, 0, 0)
    assert got[1]["id_generated"] and got[1]["id"].startswith("gen-") and got[1]["currency"] == "USD"
    assert got[1]["timestamp"] == received
    assert got[2]["id_generated"] and got[2]["currency"] == "USD"
    assert got[3]["id"] == " " and got[3]["currency"] == " eur"
    assert 4 not in got and 5 in got
    rec = {r["request_id"]: r for r in receipts(fill_defaults(decoded)).collect()}
    assert rec[1]["status"] == "ACCEPTED" and rec[1]["transactionId"] == got[1]["id"]
    assert rec[0]["message"] == "Transaction submitted for fraud detection processing"


def test_severity_equals_its_upper_case_form(spark):
    """Small letters that share a capital: dotless i, long s and the micro sign are made up as severities."""
    df = spark.createDataFrame([("a", "HIGH"), ("b", "hıgh"), ("c", "ſtrong"), ("d", "STRONG"), ("e", "µ"), ("f", "Μ"), ("g", "straße")], ALERT_SCHEMA)
    for severity in ("hıgh", "ſtrong", "µ"):
        assert users(A.by_severity(df, severity)) == users(A.by_severity(df, severity.upper()))
    assert users(A.by_severity(df, "high")) == ["a", "b"] and users(A.by_severity(df, "STRASSE")) == []
