from __future__ import annotations

import numpy as np
import pytest
import xxhash

from fraudlens.llm import simhash
from fraudlens.llm.simhash import drop_near_duplicates, fingerprint, link_shard, simhash_components


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(points: list[int], max_bits: int) -> list[int]:
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j, b in enumerate(points[:i]):
            if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def planted(seed: int, n: int) -> np.ndarray:
    """Random fingerprints, half of them a few flipped bits away from another."""
    draw = np.random.default_rng(seed)
    points = draw.integers(0, 1 << 64, n, dtype=np.uint64)
    for i in range(n // 2, n):
        points[i] = points[draw.integers(0, i)]
        for bit in draw.integers(0, 64, draw.integers(0, 4)):
            points[i] ^= np.uint64(1) << np.uint64(bit)
    return np.unique(points)


@pytest.mark.parametrize("text", [None, "", "A b", "A b c", "ÄB the\tTHE\nthe the the", "x\x1cy z w v"])
def test_fingerprint_matches_plain_version(text):
    assert fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_long_text_is_hashed_in_chunks(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(1000))
    monkeypatch.setattr(simhash, "_CHUNK", 64)
    assert fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("shard_rows", [10_000, 60])
def test_shard_components_match_brute_force(monkeypatch, shard_rows):
    monkeypatch.setattr(simhash, "SHARD_ROWS", shard_rows)
    points = planted(1, 400)
    root = link_shard(points)
    while (root[root] != root).any():
        root = root[root]
    assert root.tolist() == plain_groups(points.tolist(), 2)


def test_components_match_brute_force_over_many_shards(spark):
    texts = [f"t{i % 40} u{i % 7} v{i % 3} " * (1 + i % 5) + ("x" if i % 2 else "") for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = simhash_components(docs, shard_rows=30).toPandas().sort_values("doc_id")
    want = [plain_fingerprint(t) for t in texts]
    assert got["fingerprint"].tolist() == [f"{p:016x}" for p in want]
    assert got["component_id"].tolist() == plain_groups(want, 2)


def test_tree_shards_hold_every_close_pair():
    points = planted(3, 3000)
    tree = simhash.build_tree(points[:1500], len(points), 2, 200)
    assert tree is not None
    together = set()
    for _, rows in simhash._shards(tree, points, np.arange(len(points)), 0, 2):
        assert len(rows) < len(points) * 0.7
        for i in rows:
            together.update((int(i), int(j)) for j in rows[np.bitwise_count(points[rows] ^ points[i]) <= 2])
    near = {(i, int(j)) for i in range(len(points)) for j in np.flatnonzero(np.bitwise_count(points ^ points[i]) <= 2)}
    assert near == together


def test_odd_rows_and_dropping(odd_docs, no_docs):
    groups = simhash_components(odd_docs).toPandas()
    assert len(groups) == odd_docs.count()
    blank = groups[groups["fingerprint"] == "0" * 16]
    assert len(blank) == 3 and set(blank["component_id"]) == {0}
    assert simhash_components(no_docs).count() == 0
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert ids.count(4) == 1 and 5 not in ids and ids.count(9) == 1 and ids.count(None) == 1
    assert drop_near_duplicates(no_docs).count() == 0
