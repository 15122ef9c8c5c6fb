from __future__ import annotations

import hashlib
import random
import re

import pytest

from fraudlens.llm.decontamination import contamination, drop_contaminated, find_benchmark_words, remove_benchmark_spans


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_scan(text: str | None, items: list[tuple]) -> tuple[int, set[int], list[str]]:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        sought = words(passage)
        size = min(10, len(sought))
        windows = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)} if size else set()
        for i in range(len(own) - size + 1 if size else 0):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), hit, sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(["a", "B", "cé", "d1", "e,", "東 f"]) for _ in range(n))
    items = [(i, text(draw.choice([12, 15, 30]))) for i in range(12)] + [(50, "Only three words"), (51, "..."), (52, None), (None, "no id here"), (53, "only THREE words")]
    docs = [(i, text(300)) for i in range(30)]
    docs += [(100 + i, f"{text(20)} {p}! {text(5)}") for i, (_, p) in enumerate(items)] + [(200, None), (201, ""), (202, "no id here"), (203, "only three")]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("pass_bytes", [1 << 20, 200])
def test_hits_match_brute_force(tables, pass_bytes):
    docs, items, doc_table, item_table = tables
    got = {r["doc_id"]: r for r in find_benchmark_words(doc_table, item_table, pass_bytes=pass_bytes).collect()}
    for doc_id, text in docs:
        n_words, hit, found = plain_scan(text, items)
        row = got[doc_id]
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == (n_words, sorted(hit), found)


def test_digests_and_removal(tables):
    docs, items, doc_table, item_table = tables
    plain = {i: plain_scan(t, items) for i, t in docs}
    for r in contamination(doc_table, item_table).collect():
        _, hit, found = plain[r["doc_id"]]
        assert (r["n_hit"], r["n_items"], r["contaminated"]) == (len(hit), len(found), bool(hit))
        assert r["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()
    assert {r["doc_id"] for r in drop_contaminated(doc_table, item_table).collect()} == {i for i, p in plain.items() if not p[1]}
    for r in remove_benchmark_spans(doc_table, item_table).collect():
        left = [w for i, w in enumerate(words(dict(docs)[r["doc_id"]])) if i not in plain[r["doc_id"]][1]]
        assert words(r["text"]) == left


def test_odd_rows(spark, tables, odd_docs, no_docs):
    item_table = tables[3]
    assert contamination(odd_docs, item_table).count() == odd_docs.count()
    assert drop_contaminated(odd_docs, item_table).columns == odd_docs.columns
    assert contamination(no_docs, item_table).count() == 0
    assert not any(r["contaminated"] for r in contamination(odd_docs, item_table.where("false")).collect())


@pytest.mark.parametrize("clean", [drop_contaminated, remove_benchmark_spans])
def test_columns_of_the_caller_stay(spark, tables, clean):
    """Columns named like results keep their values."""
    rows = [(1, "nothing of note", "mine", [7], "x"), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_WORDS string, hit_words array<int>, item_ids string")
    kept = clean(docs, tables[3])
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
