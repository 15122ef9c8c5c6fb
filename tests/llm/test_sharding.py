from __future__ import annotations

import random

from fraudlens.llm.sharding import assign_shards


def test_shards_are_contiguous_and_balanced(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([1, 10, 500, 3000])) for i in range(2000)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, size long").repartition(7)
    got = sorted(assign_shards(df, "size", ["id"], 16).collect())
    shards = [r["shard"] for r in got]
    assert [r["id"] for r in got] == list(range(2000)) and shards == sorted(shards)
    for shard in range(16):
        own = [r for r in got if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(s for _, s in rows) / 16) <= 3000


def test_odd_rows(spark, odd_docs, no_docs):
    got = assign_shards(odd_docs, "n_words", ["doc_id", "text"], 3).collect()
    assert len(got) == odd_docs.count()
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s in range(3) for i in range(4)]
    assert assign_shards(no_docs, "n_words", ["doc_id"], 3).count() == 0
    none = spark.createDataFrame([(1, None), (1, None), (2, -5)], "id long, size long")
    assert sorted((r["shard"], r["slot"]) for r in assign_shards(none, "size", ["id"], 4).collect()) == [(0, 0), (0, 1), (0, 2)]
