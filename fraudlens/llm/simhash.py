"""Near-duplicate documents by SimHash fingerprints.

A vantage-point tree splits the fingerprints by their distance to chosen ones.
Two fingerprints within ``r`` bits of each other differ by at most ``r`` in
their distance to any third one, so a pair that a split parts lies within ``r``
of its radius. Those fingerprints go to a third shard, the boundary, and every
pair meets in at least one shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.config import shared_dir
from fraudlens.llm.batches import add_columns
from fraudlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints in a shard, and the sample from which the tree is built. Both
# steer speed only: any tree finds all pairs.
SHARD_ROWS = 32_768
TREE_SAMPLE = 65_536
_CHUNK = 65_536


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of
    the hashes of its word shingles, repeats included. Only A-Z are lower-cased.
    A text of fewer words is one shingle; one without words gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths), ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    hash64 = xxhash.xxh64_intdigest
    for i in range(0, len(ends), _CHUNK):
        spans = zip(starts[i:i + _CHUNK].tolist(), ends[i:i + _CHUNK].tolist(), strict=False)
        hashes = np.array([hash64(line[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def _distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part the points about evenly with few of
    them at the boundary; None if no split leaves smaller shards."""
    best, found = len(points) * 0.95, None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        distance = _distance(points, vantage)
        radius = max(1, int(np.median(distance)))
        parts = _parts(distance, radius, max_bits)
        largest = max(int(p.sum()) for p in parts)
        if largest < best:
            best, found = largest, (vantage, radius)
    return found


def _parts(distance: np.ndarray, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = distance < radius
    boundary = (distance >= radius - max_bits) & (distance < radius + max_bits)
    return inside, ~inside, boundary


def build_tree(sample: np.ndarray, total: int, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> tuple | None:
    """Nested (vantage point, radius, inside, outside, boundary), None for a
    shard. ``sample`` stands for ``total`` fingerprints."""
    if total <= shard_rows or len(sample) < 64 or (cut := _split(sample, max_bits)) is None:
        return None
    parts = _parts(_distance(sample, cut[0]), cut[1], max_bits)
    return *cut, *(build_tree(sample[p], int(total * p.mean()), max_bits, shard_rows) for p in parts)


def _shards(tree: tuple | None, points: np.ndarray, rows: np.ndarray, name: int, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    if not len(rows):
        return
    if tree is None:
        yield name, rows
        return
    vantage, radius, *below = tree
    parts = _parts(_distance(points[rows], vantage), radius, max_bits)
    for i, (part, child) in enumerate(zip(parts, below, strict=True)):
        yield from _shards(child, points, rows[part], 3 * name + i + 1, max_bits)


def link_shard(points: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each point of a shard the first point of its component there.

    Large shards are split further in the same way. A point once reached is not
    looked at again, so a dense group of near copies costs no more than others.
    """
    root = np.arange(len(points))
    if len(points) > SHARD_ROWS and (cut := _split(points, max_bits)):
        for part in _parts(_distance(points, cut[0]), cut[1], max_bits):
            at = np.flatnonzero(part)
            _merge(root, at, at[link_shard(points[at], max_bits)])
        return root
    left, at = points.copy(), np.arange(len(points))
    while len(at):
        first, queue = at[0], [left[0]]
        left, at = left[1:], at[1:]
        while queue and len(at):
            near = _distance(left, queue.pop()) <= max_bits
            if near.any():
                queue.extend(left[near])
                root[at[near]] = first
                left, at = left[~near], at[~near]
    return root


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    for x, y in zip(a[a != b].tolist(), b[a != b].tolist(), strict=True):
        while root[x] != x:
            x = root[x]
        while root[y] != y:
            y = root[y]
        root[max(x, y)] = min(x, y)


def simhash_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Fingerprint and group of near duplicates of every row of ``docs``.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id that links of at most
    ``max_bits`` differing bits reach. A null or empty text has fingerprint
    zero and links like any other. Rows that repeat a doc_id are all returned.
    A row without a doc_id links nothing on its own; its component is null if
    no row with its fingerprint has an id.
    """
    shared_dir(docs.sparkSession)
    prints = add_columns(
        docs, [F.col("text").cast("binary")], lambda texts: [[_signed(fingerprint(t, shingle_words)) for t in texts]],
        [T.StructField("bits", T.LongType())], keep=["doc_id"],
    ).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    total = nodes.count()
    sample = nodes.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(TREE_SAMPLE).toPandas()["bits"]
    tree = build_tree(sample.to_numpy(np.int64).view(np.uint64), total, max_bits, shard_rows)

    def to_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = frame["bits"].to_numpy(np.int64).view(np.uint64)
            for name, rows in _shards(tree, points, np.arange(len(points)), 0, max_bits):
                yield frame.iloc[rows].assign(shard=name)

    def to_links(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node", ignore_index=True)
        root = link_shard(frame["bits"].to_numpy(np.int64).view(np.uint64), max_bits)
        node = frame["node"].to_numpy()
        while (root[root] != root).any():
            root = root[root]
        return pd.DataFrame({"a": node, "b": node[root]})[root != np.arange(len(root))]

    shards = nodes.where("node is not null").mapInPandas(to_shards, "bits long, node long, shard long")
    links = shards.groupBy("shard").applyInPandas(to_links, "a long, b long")
    component = connected_components(links)
    groups = nodes.join(component, "node", "left").select("bits", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group: that of its smallest doc_id. Of rows
    that repeat this doc_id one stays; rows without a doc_id all stay."""
    groups = simhash_components(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    one = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    named = docs.join(kept, "doc_id", "left_semi").withColumn("__copy", F.row_number().over(one)).where("__copy = 1")
    return named.select(docs.columns).union(docs.where("doc_id is null"))
