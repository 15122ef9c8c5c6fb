"""Jobs over a folder of tables: made-up tables with odd rows, against plain Python; two jobs against reference SQL."""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import duckdb
import numpy as np
import pytest
import xxhash

from fraudlens.llm import queries
from fraudlens.llm.reference_sql import HARD_NEGATIVES_SQL, SOURCE_DIVERGENCE_SQL

PASSAGE = "the quick brown fox jumps over the lazy dog and runs away"
TEXTS = [
    None, "", "one two", "One TWO", PASSAGE, f"before {PASSAGE.upper()}, after", f"{PASSAGE} {PASSAGE}", "Ünï cödé 東京 end", "b c d e f " * 300,
    "b c d e f " * 300 + "g", "b c d e f " * 300 + "g", " \t\n",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, "en", "s", 7) for i, t in enumerate(TEXTS)]
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=4)], i % 3 or None) for i in range(60)]
    vectors += [(60 + i, [2 * x for x in v], label) for i, v, label in vectors[:20]] + [(80, None, 1), (81, [0.0] * 4, 1), (82, [float("nan")] * 4, 1)]
    for name, rows, schema in [
        ("documents", docs, "doc_id long, text string, lang string, source string, n_words int"),
        ("benchmark", [("a", PASSAGE), ("b", "one two"), (None, "cödé"), ("c", None)], "item_id string, text string"),
        ("embeddings", vectors, "vec_id long, embedding array<double>, label int"),
        ("pages", [(1, "u", "<article><p>Text &amp; more</p></article>"), (2, None, None)], "page_id long, url string, html string"),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def groups(n: int, linked) -> list[int]:
    """The smallest member that each of ``n`` rows can reach."""
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, folder):
    prints = [fingerprint(t) for t in TEXTS]
    roots = groups(len(TEXTS), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    got = sorted(tuple(r)[:3] for r in queries.near_duplicate_documents(spark, folder).collect())
    assert got == [(i, f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots, strict=True))]


def test_balanced_shards(spark, folder):
    rows = queries.balanced_shards(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        text = TEXTS[r["doc_id"]]
        assert r["size"] == len((text or "").encode()) + 1 and r["text_crc32"] == (None if text is None else crc32(text.encode()))
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_near_duplicate_embeddings(spark, folder):
    rows = sorted(map(tuple, spark.read.parquet(f"{folder}/embeddings.parquet").collect()))

    def linked(i, j):
        (_, a, one), (_, b, two) = rows[i], rows[j]
        if i == j or one is None or one != two or a is None or b is None or not np.isfinite(a + b).all() or not any(a) or not any(b):
            return False
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    roots = groups(len(rows), linked)
    want = [(i, sum(linked(i, j) for j in range(len(rows))), r, i == r) for i, r in enumerate(roots)]
    assert sorted(tuple(r)[:4] for r in queries.near_duplicate_embeddings(spark, folder).collect()) == want


def test_benchmark_contamination(spark, folder):
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))))
    items = [("a", split(PASSAGE)), ("b", split("one two")), (None, split("cödé"))]
    for r in queries.benchmark_contamination(spark, folder).collect():
        words, hit, found = split(TEXTS[r["doc_id"]]), set(), set()
        for name, item in items:
            size = min(10, len(item))
            for window in (item[k:k + size] for k in range(len(item) - size + 1)):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == window:
                        hit |= set(range(at, at + size))
                        found |= {name} - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(r)[1:6] == (len(words), len(hit), len(found), digest, bool(hit))


def test_page_main_texts(spark, folder):
    assert sorted(map(tuple, queries.page_main_texts(spark, folder).collect())) == [(1, "u", "Text & more", 11), (2, None, "", 0)]


@pytest.mark.parametrize(("job", "sql", "table"), [
    (queries.source_term_divergence, SOURCE_DIVERGENCE_SQL, "documents"), (queries.hard_negatives_of_embeddings, HARD_NEGATIVES_SQL, "embeddings")])
def test_job_equals_reference_sql(spark, small_dir, job, sql, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'")
    got = [tuple(r) for r in job(spark, small_dir).collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want) and set(got) == set(want)
