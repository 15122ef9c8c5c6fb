"""Rule semantics on small hand-built inputs, and a brute-force comparison."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from fraudlens.config import DEFAULT_RULES, RuleSet
from fraudlens.plans.transactions import score_transactions
from fraudlens.operators.trailing import trailing_window

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = (
    "source_partition INT, source_offset BIGINT, arrival_ts TIMESTAMP, id STRING, userId STRING, "
    "amount DECIMAL(18,2), merchantId STRING, location STRING"
)


def rows(spec, user="u1"):
    """spec: list of (amount, seconds) in arrival order."""
    out = []
    for i, (amount, seconds) in enumerate(spec):
        out.append((0, i, T0 + dt.timedelta(seconds=seconds), f"tx-{i}", user, Decimal(str(amount)), "m", "loc"))
    return out


def alerts_for(spark, spec, rules=DEFAULT_RULES):
    df = spark.createDataFrame(rows(spec), SCHEMA)
    got = score_transactions(df, rules).select("source_offset", "severity", "windowTotal").collect()
    return sorted((r["source_offset"] + 1, r["severity"], r["windowTotal"]) for r in got)


CASES = [
    ("at the single limit", [(5000, 0)], []),
    ("just over it", [(5000.01, 0)], [(1, "HIGH", Decimal("5000.01"))]),
    ("at the total limit", [(5000, 0), (5000, 10)], []),
    ("one row two rules", [(10000.01, 0)], [(1, "CRITICAL", Decimal("10000.01")), (1, "HIGH", Decimal("10000.01"))]),
    ("tied timestamps", [(4000, 0)] * 3, [(3, "CRITICAL", Decimal("12000.00"))]),
    ("exactly 60 s old has expired", [(5000, 0), (5000, 30), (0.01, 60)], []),
    ("one microsecond earlier", [(5000, 0), (5000, 30), (0.01, 59.999999)], [(3, "CRITICAL", Decimal("10000.01"))]),
    ("no cool-down", [(1, s) for s in range(7)], [(6, "MEDIUM", Decimal("6.00")), (7, "MEDIUM", Decimal("7.00"))]),
    ("across a minute boundary", [(4000, 50), (4000, 59), (4000, 61)], [(3, "CRITICAL", Decimal("12000.00"))]),
    ("refund", [(5000, 0), (5000, 1), (-1000, 2), (500, 3)], []),
    (
        "all three rules",
        [(1000, s) for s in range(5)] + [(6000, 5)],
        [(6, "CRITICAL", Decimal("11000.00")), (6, "HIGH", Decimal("6000.00")), (6, "MEDIUM", Decimal("11000.00"))],
    ),
]


@pytest.mark.parametrize("name,spec,expected", CASES, ids=[c[0] for c in CASES])
def test_rule_boundaries(spark, name, spec, expected):
    assert alerts_for(spark, spec) == expected


def test_only_the_large_payment_alerts(spark):
    # Made-up payments.
    data = [
        (2, 40, T0, "ord-a", "user-7", Decimal("5000.01"), "merch-00017", "Lyon"),
        (2, 41, T0 + dt.timedelta(seconds=9), "ord-b", "user-8", Decimal("4999.99"), "merch-00018", None),
        (2, 42, T0 + dt.timedelta(seconds=9), "ord-c", "user-7", Decimal("-12.30"), None, "Lyon"),
        (2, 43, T0 + dt.timedelta(minutes=5), "ord-d", "user-8", Decimal("5000.00"), "merch-00017", "Oslo"),
    ]
    got = score_transactions(spark.createDataFrame(data, SCHEMA), DEFAULT_RULES).collect()
    assert [(r["transactionId"], r["severity"], r["windowTotal"]) for r in got] == [("ord-a", "HIGH", Decimal("5000.01"))]
    assert got[0]["reason"] == "Single transaction exceeds $5000 threshold"


def test_reason_texts(spark):
    got = {r["severity"]: r["reason"] for r in score_transactions(
        spark.createDataFrame(rows([(1000, s) for s in range(5)] + [(6000, 5)]), SCHEMA), DEFAULT_RULES).collect()}
    assert got["CRITICAL"] == "Window total $11000.00 exceeds $10000 in 1 minute"
    assert got["MEDIUM"] == "High velocity: 6 transactions in 1-minute window"


def test_copies_count_once_and_ids_are_stable(spark):
    base = rows([(6000, 0), (100, 1)])
    df = spark.createDataFrame(base + [base[0]], SCHEMA)
    first = score_transactions(df, DEFAULT_RULES).collect()
    again = score_transactions(df, DEFAULT_RULES).collect()
    assert len(first) == 1 and first[0]["alertId"] == again[0]["alertId"]


def brute_force(data, window_s):
    """Per row: total and count of same-user rows not after it with clock > t - window."""
    out = {}
    for r in data:
        p, o, t, _, user, amount = r[:6]
        frame = [x for x in data if x[4] == user and (x[2], x[0], x[1]) <= (t, p, o)
                 and x[2] > t - dt.timedelta(seconds=window_s)]
        out[(p, o)] = (sum(x[5] for x in frame), len(frame))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trailing_window_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    data = []
    for i in range(300):
        user = rng.choice(["a", "b", "c"])
        # Coarse seconds force ties, exact-window gaps and bucket edges.
        t = T0 + dt.timedelta(seconds=rng.choice(range(0, 600, 5)) + rng.choice([0, 0, 0.000001]))
        amount = Decimal(rng.randint(-50000, 900000)) / 100
        data.append((rng.randint(0, 2), i, t, f"x{i}", user, amount, "m", "l"))
    rules = RuleSet(window_seconds=60.0, bucket_factor=2)
    df = spark.createDataFrame(data, SCHEMA)
    got = trailing_window(
        df, user="userId", clock="arrival_ts", tie_break=["source_partition", "source_offset"], amount="amount",
        window_micros=rules.window_micros, bucket_micros=rules.bucket_micros,
    ).select("source_partition", "source_offset", "window_total", "window_count").collect()
    expected = brute_force(data, 60)
    assert len(got) == len(data)
    for r in got:
        assert (r["window_total"], r["window_count"]) == expected[(r["source_partition"], r["source_offset"])]


@pytest.mark.parametrize("window,factor", [(10, 1), (60, 3), (600, 16)])
def test_trailing_window_across_windows_and_buckets(spark, window, factor):
    rng = random.Random(window * 31 + factor)
    data = []
    step = max(1, window // 6)
    for i in range(250):
        user = rng.choice(["a", "a", "a", "b", "c"])  # one account holds most rows
        offset = rng.choice(range(0, 3 * window * factor, step)) + rng.choice([0, 0, 0.000001, -0.000001])
        data.append((rng.randint(0, 2), i, T0 + dt.timedelta(seconds=offset), f"x{i}", user,
                     Decimal(rng.randint(-50000, 900000)) / 100, "m", "l"))
    copies = data + [data[5], data[17]]
    got = trailing_window(
        spark.createDataFrame(copies, SCHEMA), user="userId", clock="arrival_ts",
        tie_break=["source_partition", "source_offset"], amount="amount", window_micros=window * 1_000_000,
        bucket_micros=window * factor * 1_000_000, collapse_copies_of=["source_partition", "source_offset"],
    ).collect()
    expected = brute_force(data, window)
    assert len(got) == len(data)
    for r in got:
        assert (r["window_total"], r["window_count"]) == expected[(r["source_partition"], r["source_offset"])]


def test_latest_possible_payment_time(spark):
    """A payment in the last minutes that a timestamp can hold is scored like any other."""
    last = (1 << 63) - 1
    rows = [(0, i, f"t{i}", "u", Decimal(6000), "m", "l", last - i * 1_000_000) for i in range(2)]
    df = spark.createDataFrame(rows, "source_partition INT, source_offset BIGINT, id STRING, userId STRING, amount DECIMAL(18,2), merchantId STRING, location STRING, t BIGINT")
    alerts = score_transactions(df.selectExpr("*", "timestamp_micros(t) AS arrival_ts"))
    assert sorted(r["severity"] for r in alerts.select("severity").collect()) == ["CRITICAL", "HIGH", "HIGH"]
