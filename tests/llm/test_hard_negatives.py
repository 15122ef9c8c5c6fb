from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm.hard_negatives import mine_hard_negatives, strassen


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 64, 65), (40, 17, 90), (0, 4, 4)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-10**6, 10**6, shape[:2]), rng.integers(-10**6, 10**6, shape[1:])
    assert (strassen(a, b, leaf=2) == a @ b).all()


def test_product_survives_wrapping_sums():
    a = np.full((4, 4), 2**61) * np.eye(4, dtype=np.int64)
    assert (strassen(a, np.full((4, 4), 3), leaf=1) == 3 * 2**61).all()


def brute_force(rows, positives=5, negatives=5):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, v in usable:
        if anchor % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, other, w in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(i, -s) for s, i, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(near[:negatives])}
    return found


# Made-up vectors: small whole components give many ties; some rows are odd.
def made_up(n: int = 700):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-1, 4, 6) / 4], int(rng.choice(4, p=[0.4, 0.3, 0.2, 0.1]))) for i in range(n)]
    for i in range(200, 240):
        rows[i] = (i, rows[200][1], rows[i][2])  # copies
    rows[100] = (100, [0.0] * 6, 1)
    rows[300] = (300, [-x for x in rows[200][1]], 0)
    rows[7], rows[8], rows[9] = (7, None, 1), (8, [1.0, None, 0.0], 1), (9, [float("nan")] * 6, 2)
    rows[10], rows[11], rows[12], rows[13] = (10, [float("inf")] * 6, 1), (11, rows[11][1], None), (12, [], 1), (13, [1.0, 1.0], 0)
    return rows


SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("sizes", [{}, {"anchor_rows": 3, "candidate_rows": 50}])
def test_equals_brute_force(spark, sizes):
    rows = made_up()
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' AS rank")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, **sizes).collect()
    want = brute_force(rows)
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (2, [0.9], 2), (None, [1.0], 2)], SCHEMA)
    mine = lambda df: [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") == 0).collect()]
    assert mine(vectors) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert mine(vectors.where("vec_id <> 0")) == mine(vectors.where("vec_id <> 1")) == mine(vectors.where("false")) == []
    again = vectors.union(vectors.where("vec_id = 0"))  # an anchor given twice is mined once
    assert mine(again) == mine(vectors)
