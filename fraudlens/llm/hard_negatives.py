"""Mine hard negatives for contrastive training: for an anchor and one of its
nearest vectors of the same label, the other-label vectors that score almost as high.

Anchors and candidates are cut into tiles. Each tile is one product of whole-number
matrices, and what it finds are short lists of best candidates, which merge across tiles.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES = NEGATIVES = 5
# Most rows of a tile. Within it, products are taken of strips.
ANCHOR_ROWS, CANDIDATE_ROWS = 16_384, 65_536
_ANCHOR_STRIP, _CANDIDATE_STRIP = 512, 4_096
_LEAF = 32
_LEAST = np.iinfo(np.int64).min + 1


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = _LEAF) -> np.ndarray:
    """The product of two int64 matrices from seven products of their quarters, and so on
    down to ``leaf`` rows or columns. Odd sides are padded with zeros. Sums that pass 64 bits
    wrap around and still give the right product, as long as that fits."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    out = np.zeros((2 * r, 2 * c), np.int64)
    c11, c12, c21, c22 = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    for x, y, plus, minus in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        product = strassen(x, y, leaf)
        for quarter in plus:
            quarter += product
        for quarter in minus:
            quarter -= product
    return out[:rows, :columns]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
    return out


def _best(scores: np.ndarray, allowed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``size`` highest allowed scores; of equal ones the first columns."""
    if scores.shape[1] > size:
        last = np.partition(np.where(allowed, scores, _LEAST), -size, axis=1)[:, -size]
        allowed = allowed & (scores >= last[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    kept = np.arange(len(row)) - first[row] < size
    return row[kept], column[kept]


def _strips(anchors: pa.Table, candidates: pa.Table):
    """Scores of the tile, strip by strip, with the places of its anchors and candidates. Candidates come in order of vec_id."""
    candidates = candidates.sort_by("vec_id")
    width = max(int(np.diff(t["embedding"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates))
    a, b = _matrix(anchors["embedding"], width), _matrix(candidates["embedding"], width).T
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    for i in range(0, a.shape[0], _ANCHOR_STRIP):
        for j in range(0, b.shape[1], _CANDIDATE_STRIP):
            places = slice(j, j + _CANDIDATE_STRIP)
            yield slice(i, i + _ANCHOR_STRIP), ids[places], labels[places], strassen(a[i:i + _ANCHOR_STRIP], b[:, places])


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})


def _tile_positives(anchors: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    """The best candidates of each anchor in a tile of one label."""
    names = ["anchor_id", "positive_id", "positive_score"]
    if not anchors.num_rows or not candidates.num_rows:
        return _table([], names)
    of, found = anchors["anchor_id"].to_numpy(), []
    for rows, ids, _, scores in _strips(anchors, candidates):
        row, column = _best(scores, of[rows, None] != ids, size)
        found.append((of[rows][row], ids[column], scores[row, column]))
    return _table(found, names)


def _tile_negatives(anchors: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    """For each anchor and positive, the best candidates of other labels that score at most
    as high as the positive and at least four fifths of that."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not anchors.num_rows or not candidates.num_rows:
        return _table([], names)
    of, label, found = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy(), []
    positives = anchors["positives"].to_pylist()
    for rows, ids, labels, scores in _strips(anchors, candidates):
        other = label[rows, None] != labels
        for place in range(max(map(len, positives[rows]))):
            at = np.array([i for i, p in enumerate(positives[rows]) if place < len(p)])
            positive = np.array([list(positives[rows][i][place].values()) for i in at], np.int64)
            most = positive[:, 1:]
            row, column = _best(scores[at], other[at] & (scores[at] <= most) & (scores[at] >= most - most // 5), size)
            found.append((of[rows][at][row], *positive[row].T, ids[column], scores[at][row, column]))
    return _table(found, names)


def _first(rows: DataFrame, group: list[str], score: str, vec_id: str, size: int) -> DataFrame:
    """Merge what the tiles found: the ``size`` best of each group, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    anchor_rows: int = ANCHOR_ROWS, candidate_rows: int = CANDIDATE_ROWS,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) where ``is_anchor`` holds.

    A row's score for an anchor is the inner product of both vectors, each component x taken as
    floor(256 x). Higher scores come first, of equal ones the smaller vec_id. An anchor's positives are
    its first ``positives`` other rows of the same label. Returns for each anchor and positive the first
    ``negatives`` rows of other labels that score at most as high as the positive and at least 80 % of
    it: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if vec_id, label, vector or any component is null, if a component is not finite, or if
    the vector is so long (2**23) that scores would not fit 64 bits. Shorter vectors count as filled up
    with zeros. vec_id should be unique: of anchors with the same vec_id the smallest counts, and other rows are
    never mined for an anchor with their own vec_id. Without anchors or rows the result is empty.
    """
    short = F.expr("aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x)) < 70368744177664D")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & short)
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = anchors.select(F.col("vec_id").alias("anchor_id"), "row.*")

    n_anchors, n_rows = rows.agg(F.count_if("is_anchor"), F.count("*")).first()
    spread = rows.sparkSession.sparkContext.defaultParallelism  # small tables keep all cores busy too
    blocks = {"anchor_block": max(1, ceil(n_anchors / anchor_rows)), "block": max(spread, ceil(n_rows / candidate_rows))}
    block = lambda name, vec_id: F.pmod(F.xxhash64(vec_id), F.lit(blocks[name])).cast("int").alias(name)
    every = lambda name: F.explode(F.sequence(F.lit(0), F.lit(blocks[name] - 1))).alias(name)
    candidates = rows.select("vec_id", "label", "embedding", block("block", "vec_id"), every("anchor_block"))
    tile = ["anchor_block", "block"]

    def in_tiles(anchors: DataFrame, keys: list[str], find, size: int, schema: str) -> DataFrame:
        placed = anchors.select("*", block("anchor_block", "anchor_id"), every("block"))
        return placed.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(lambda a, c: find(a, c, size), schema)

    near = in_tiles(anchors, ["label", *tile], _tile_positives, positives, "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = in_tiles(
        anchors.join(lists, "anchor_id"), tile, _tile_negatives, negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
