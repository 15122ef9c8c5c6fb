"""Incidents, payment history, drift, compaction and request outcomes: reference SQL, and cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from fraudlens.config import RuleSet
from fraudlens.operators.compromise import compromise_points
from fraudlens.operators.crowds import largest_crowds
from fraudlens.operators.history import history_features
from fraudlens.operators.incidents import alert_incidents
from fraudlens.operators.limits import alert_limits
from fraudlens.operators.runs import find_runs, merge_runs
from fraudlens.plans import archive as AR
from fraudlens.plans import monitoring as MO
from fraudlens.plans import outcomes as OU
from fraudlens.plans import reference_sql_monitoring as RS
from fraudlens.plans import transactions as TX
from pyspark.sql import functions as F
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize(("job", "sql", "floats"), [
    (MO.alert_incidents, RS.ALERT_INCIDENTS_SQL, ()), (MO.payment_history_features, RS.PAYMENT_HISTORY_SQL, ("past_mean", "past_max")),
    (MO.model_input_drift, RS.MODEL_INPUT_DRIFT_SQL, ("distance", "unseen_share")), (AR.archive_compaction, RS.ARCHIVE_HISTORY_SQL, ()),
    (OU.submission_outcomes, RS.SUBMISSION_OUTCOMES_SQL, ()), (MO.card_testing_peaks, RS.CARD_TESTING_PEAKS_SQL, ("usual_users",)),
    (MO.compromise_points, RS.COMPROMISE_POINTS_SQL, ("lift",)), (MO.rule_limit_tuning, RS.RULE_LIMITS_SQL, ())])
def test_job_equals_reference_sql(spark, small_dir, duck, job, sql, floats):
    assert assert_same_rows(job(spark, small_dir), duck, sql, floats)


def test_incidents_over_buckets_and_exact_gaps(spark):
    """A run over several hours stays one incident; a gap of exactly a minute parts two."""
    at = [0, 59.999999, 119.999998, 179.999998, *(300 + 59 * i for i in range(200)), 300 + 59 * 199 + 60]
    rows = [("u", i, T0 + dt.timedelta(seconds=s), "HIGH", 0.85, 10) for i, s in enumerate(at)]
    rows += [("u", 0, T0, "CRITICAL", 0.95, 10), ("v", 900, T0, "MEDIUM", 0.6, 1)]
    alerts = spark.createDataFrame(rows, "userId string, n int, at timestamp, severity string, score double, transactionAmount int")
    got = sorted((r["userId"], r["alerts"], r["payments"], int(r["alerted_amount"]), r["top_severity"]) for r in alert_incidents(alerts, ["n"], "at").collect())
    assert got == [("u", 1, 1, 10, "HIGH"), ("u", 1, 1, 10, "HIGH"), ("u", 4, 3, 30, "CRITICAL"), ("u", 200, 200, 2000, "HIGH"), ("v", 1, 1, 1, "MEDIUM")]


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_a_plain_scan(spark, seed):
    draw = random.Random(seed)
    points = [(draw.choice("ab"), draw.randrange(-300, 900)) for _ in range(250)]
    want = set()
    for key in "ab":
        run = []
        for at in sorted(p for k, p in points if k == key) + [10**9]:
            if run and at - run[-1] >= 5:
                want.add((key, run[0], run[-1], len(run)))
                run = []
            run.append(at)
    rows = spark.createDataFrame(points, "key string, at long")
    got = find_runs(rows, ["key"], "at", 5, 7, [F.count("*").alias("n")], [F.sum("n").alias("n")])
    assert {tuple(r) for r in got.collect()} == want
    ranges = spark.createDataFrame([("a", 0, 9), ("a", 3, 4), ("a", 10, 12), ("a", 14, 15)], "key string, first long, last long")
    assert {tuple(r) for r in merge_runs(ranges, ["key"], 2, [F.count("*").alias("n")]).collect()} == {("a", 0, 12, 3), ("a", 14, 15, 1)}


def test_history_equals_brute_force_with_ties(spark):
    draw = random.Random(4)
    when = lambda: T0 + dt.timedelta(hours=draw.randrange(40))
    text = lambda: draw.choice(["x", "X", "x ", "", None])
    archive = [(draw.choice(["u", "v", None]), when(), draw.choice([None, 1.5, 2.0, -3.0]), text(), text(), text()) for _ in range(150)]
    payments = [(i, draw.choice(["u", "v", "w"]), when(), text(), text(), text()) for i in range(80)]
    got = history_features(
        spark.createDataFrame(payments, "n int, userId string, arrival_ts timestamp, merchantId string, location string, currency string"),
        spark.createDataFrame(archive, "userId string, processing_time timestamp, amount double, merchantId string, location string, currency string"),
        bucket_micros=5 * 3600 * 1_000_000).collect()
    assert len(got) == len(payments)
    for r in got:
        _, user, at, *values = payments[r["n"]]
        past = [h for h in archive if h[0] == user and h[1] < at]
        amounts = [h[2] for h in past if h[2] is not None]
        assert r["past_payments"] == len(past) and r["past_max"] == max(amounts, default=None)
        assert r["past_mean"] == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)
        assert [r["new_merchant"], r["new_location"], r["new_currency"]] == [
            None if v is None else v not in {h[3 + i] for h in past} for i, v in enumerate(values)]


def test_compaction_replaces_and_merges(spark, small_dir, tmp_path):
    """Many small files become few; a second run gives the same rows."""
    many = str(tmp_path / "many")
    AR.read_archive(spark, os.path.join(small_dir, "txn_archive.parquet")).repartition(40).write.partitionBy("date_partition").parquet(many)
    out, results = str(tmp_path / "history"), []
    for run in range(2):
        left_out = AR.compact_archive(spark, AR.read_archive(spark, many), out, str(tmp_path / f"work{run}"))
        history = spark.read.parquet(out)
        results.append((left_out, history.count(), history.agg(F.sum(F.xxhash64(*sorted(history.columns)).cast("decimal(38,0)"))).first()[0]))
    assert results[0] == results[1] and min(left_out.values()) > 0
    assert all(sum(n.endswith(".parquet") for n in names) <= 2 for _, _, names in os.walk(out))


def test_requests_with_the_same_body_get_their_own_alerts(spark, tmp_path):
    body = '{"id": "same", "userId": "u", "amount": 4000}'
    rows = [(i, T0 + dt.timedelta(seconds=i), "web", body) for i in range(4)] + [(9, T0, "web", "{"), (10, T0, "ios", '{"id": "same", "amount": 9000}')]
    requests = spark.createDataFrame(rows, "request_id long, received_at timestamp, source_app string, body string")
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in OU.trace_requests(spark, requests, str(tmp_path)).collect())
    assert got == [(i, True, True, False, i >= 2, False) for i in range(4)] + [(9, *[False] * 5), (10, True, *[False] * 4)]


@pytest.mark.parametrize("window", [60, 1800])
def test_crowds_equal_brute_force(spark, tmp_path, window):
    """Ties, gaps of exactly one window, stays over many spans, and merchants that differ by case or spaces only."""
    draw = random.Random(window)
    rows = [(draw.choice(["m", "M", "m ", "", None]), draw.choice("abcdefg"), T0 + dt.timedelta(seconds=30 * draw.randrange(400))) for _ in range(500)]
    got = largest_crowds(spark.createDataFrame(rows, "merchantId string, userId string, arrival_ts timestamp"), str(tmp_path), window).collect()
    assert len(got) == 4
    for r in got:
        here = [(u, t) for m, u, t in rows if m == r["merchantId"]]
        crowds = {t: len({u for u, s in here if dt.timedelta(0) <= t - s < dt.timedelta(seconds=window)}) for _, t in here}
        most = max(crowds.values())
        assert (r["peak_users"], r["peak_at"]) == (most, min(t for t, n in crowds.items() if n == most))
        assert r["usual_users"] == pytest.approx(sum(crowds[t] for _, t in here) / len(here))


def test_compromise_points_with_repeats_ties_and_no_alerts(spark, tmp_path):
    at = lambda h: T0 + dt.timedelta(hours=h)
    visits = [("a", "m", at(1)), ("a", "m", at(1)), ("a", "m", at(9)), ("b", "m", at(5)), ("b", "n", at(1)), ("c", "n", at(1)), ("d", "", at(1)), (None, "m", at(0)), ("a", None, at(0))]
    archive = spark.createDataFrame(visits, "userId string, merchantId string, processing_time timestamp")
    alerts = spark.createDataFrame([("a", at(2)), ("a", at(2)), ("b", at(5)), ("x", at(9))], "userId string, detectedAt timestamp")
    got = {r["merchantId"]: tuple(r)[1:] for r in compromise_points(archive, alerts, str(tmp_path / "some")).collect()}
    assert got == {"m": (2, 1, 1.0), "n": (2, 1, 1.0), "": (1, 0, 0.0)}
    none = compromise_points(archive, alerts.limit(0), str(tmp_path / "none")).collect()
    assert len(none) == 3 and all(r["later_alerted"] == 0 and r["lift"] is None for r in none)


def test_tuned_limits_raise_the_alerts_they_promise(spark, small_dir):
    tuned = {r["severity"]: r for r in MO.rule_limit_tuning(spark, small_dir, one_in=50).collect()}
    rules = RuleSet(tuned["HIGH"]["new_limit"], tuned["CRITICAL"]["new_limit"], int(tuned["MEDIUM"]["new_limit"]))
    fired = {r["severity"]: r["count"] for r in TX.fraud_scoring_custom_rules(spark, small_dir, rules).groupBy("severity").count().collect()}
    assert {s: fired.get(s, 0) for s in tuned} == {s: r["new_alerts"] for s, r in tuned.items()}


def test_limits_with_many_equal_values_and_no_payments(spark, tmp_path):
    features = spark.createDataFrame([(v, v, 1) for v in [1, 2, 3, 9, 9, 9]], "amount int, window_total int, window_count int")
    rules = RuleSet(2, 8, 5)
    got = {r["severity"]: tuple(r)[1:] for r in alert_limits(features, rules, str(tmp_path / "some"), 3).collect()}
    assert got == {"HIGH": (4, 9, 0), "CRITICAL": (3, 9, 0), "MEDIUM": (0, 1, 0)}
    none = alert_limits(features.limit(0), rules, str(tmp_path / "none")).collect()
    assert sorted(tuple(r) for r in none) == [("CRITICAL", 0, None, 0), ("HIGH", 0, None, 0), ("MEDIUM", 0, None, 0)]
