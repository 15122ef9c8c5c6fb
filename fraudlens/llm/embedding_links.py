"""Near-duplicate embeddings by int8 tile products with exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import shared_dir
from fraudlens.llm.components import connected_components

MIN_COSINE = 0.93
TILE_ROWS = 4096
_STRIP = 512
_PAIRS = 1 << 18


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as int8 steps, the step of each row, and the length of what each row loses."""
    step = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / step[:, None]).astype(np.int8)
    return steps, step, np.linalg.norm(unit - steps * step[:, None], axis=1)


def tile_links(a: np.ndarray, b: np.ndarray, min_cosine: float = MIN_COSINE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (row of a, row of b) whose cosine is at least ``min_cosine``.

    For unit rows x, y and their int8 forms p, q the true cosine is within
    |x - p| |q| + |y - q| of p.q. Only pairs that this bound leaves open are
    computed again in double precision.
    """
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    qa, step_a, lost_a = quantise(a / norm_a[:, None])
    qb, step_b, lost_b = quantise(b / norm_b[:, None])
    # Sums of int8 products are whole numbers; float32 holds them exactly below 2**24.
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    qa, qb = qa.astype(kind), qb.astype(kind).T
    length_b = np.linalg.norm(qb, axis=0) * step_b
    for i in range(0, len(a), _STRIP):
        rows = slice(i, i + _STRIP)
        most = (qa[rows] @ qb) * step_a[rows, None] * step_b + lost_a[rows, None] * length_b + lost_b
        x, y = np.nonzero(most >= min_cosine - 1e-6)
        for k in range(0, len(x), _PAIRS):
            left, right = x[k:k + _PAIRS] + i, y[k:k + _PAIRS]
            cosine = np.einsum("ij,ij->i", a[left], b[right]) / (norm_a[left] * norm_b[right])
            yield left[cosine >= min_cosine], right[cosine >= min_cosine]


def _tile(frame: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of one pair of blocks: each vector's number of them, and one link that
    ties it to the others of its component within the tile."""
    one_block = bool((frame["low"] == frame["high"]).all())
    first = frame if one_block else frame[frame["block"] == frame["low"]]
    second = frame if one_block else frame[frame["block"] == frame["high"]]
    if not len(first) or not len(second):
        return pd.DataFrame({"node": [], "n_links": [], "root": []})
    a, b = (np.array(f["embedding"].tolist(), np.float64) for f in (first, second))
    nodes = np.concatenate([first["node"], second["node"]]) if not one_block else first["node"].to_numpy()
    copies = np.concatenate([first["copies"], second["copies"]]) if not one_block else first["copies"].to_numpy()
    shift = 0 if one_block else len(first)
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for x, y in tile_links(a, b, min_cosine):
        x, y = (x[x != y], y[x != y]) if one_block else (x, y + shift)
        np.add.at(links, x, copies[y])
        if not one_block:
            np.add.at(links, y, copies[x])
        for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(x)) + 1) if len(x) else ():
            together = np.unique(root[np.append(y[part], x[part[0]])])
            if len(together) > 1:
                root[np.isin(root, together)] = together[0]
    found = links > 0
    return pd.DataFrame({"node": nodes[found], "n_links": links[found], "root": nodes[root[found]]})


def embedding_components(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links and component of every row of ``vectors`` (vec_id, embedding, label).

    Rows link if their labels are equal and not null and their cosine is at
    least ``min_cosine``. A vector that is null, empty, zero or holds a null or
    non-finite component links with nothing, nor do vectors of different
    length. Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id that links reach, itself included) and
    ``kept`` (vec_id = component_id). Equal vectors are compared as one.
    """
    shared_dir(vectors.sparkSession)
    usable = F.expr(
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)).alias("usable"))
    key = ["label", "embedding"]
    distinct = rows.where("usable").groupBy(*key).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    group = ["label", "width"]
    distinct_by = distinct.withColumn("width", F.size("embedding"))
    blocks = distinct_by.groupBy(*group).agg(F.ceil(F.count("*") / tile_rows).alias("blocks"))
    placed = distinct_by.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    tiles = placed.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = (
        tiles.groupBy(*group, "low", "high")
        .applyInPandas(lambda frame: _tile(frame, min_cosine), "node long, n_links long, root long").checkpoint()
    )
    component = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = distinct.join(links, "node", "left").join(component, "node", "left").select(
        *key, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    linked = rows.where("usable").join(groups, key).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
