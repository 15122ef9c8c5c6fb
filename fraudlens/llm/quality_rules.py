"""Judge documents by simple statistics of their text.

Two fixed rules reject texts that are too short or repeat themselves too much.
An isolation forest judges the rest: random splits part an unusual text from the others
after few steps. How few are too few is set from documents with known quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.batches import add_columns

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TREES = 200
TREE_ROWS = 256
TREE_POOR = 5  # of these, poor ones
LOSS_COST = 4.0
FEATURES = ["word_length", "symbols", "stutters"]


class Statistics(NamedTuple):
    """What is counted in a text. Words are parted by ASCII white space."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_lines: int  # lines with a word
    n_dup_lines: int  # of these, equal to an earlier one
    n_repeat_words: int
    n_stutters: int  # words equal to the one before

    @property
    def base_failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def _numbered(runs: np.ndarray, shift: int) -> np.ndarray:
    """One number for each pair of a run and the one ``shift`` places later; equal pairs get equal numbers."""
    return np.unique(runs[:len(runs) - shift] * (runs.max() + 1) + runs[shift:], return_inverse=True)[1]


def repeated_words(words: np.ndarray) -> int:
    """How many of the numbered words lie in a run of five that occurs twice or more, the first occurrence included."""
    if len(words) <= WINDOW_WORDS:
        return 0
    three = _numbered(_numbered(words, 1), 1)
    runs = _numbered(three, 2)
    found = np.flatnonzero(np.bincount(runs)[runs] > 1)
    if not len(found):
        return 0
    # Each run reaches five words on, or up to where the next one starts.
    return int(np.minimum(np.diff(found, append=found[-1] + WINDOW_WORDS), WINDOW_WORDS).sum())


def text_statistics(text: str | None) -> Statistics:
    text = text or ""
    words = text.encode().split()
    places = {w: i for i, w in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return Statistics(
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines),
        len(lines) - len(set(lines)), repeated_words(numbers), int(np.count_nonzero(np.diff(numbers) == 0)))


def features(rows: list[Statistics]) -> np.ndarray:
    """What the forest sees: length of words, and symbols and stutters for each word. Long texts are not
    unusual for being long, and repeated passages, which many good texts have, are left to the fixed rules."""
    n = np.array([(r.word_chars, r.n_symbols, r.n_stutters, r.n_words) for r in rows], float).reshape(-1, 4)
    return n[:, :3] / np.maximum(n[:, 3:], 1)  # in the order of FEATURES


def _left_over(rows: np.ndarray) -> np.ndarray:
    """Steps that random splits would still need, on average, to part ``rows`` rows."""
    many = np.maximum(rows, 2.0)
    return np.where(rows > 2, np.maximum(1.0, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many), np.clip(rows - 1, 0, 1))


class Forest:
    """Trees of random splits. What each tree splits is a small draw from ``x`` (``poor`` marks its poor rows), as
    unusual rows hide each other in a large one; how much lies on each side of the splits is then counted over all rows.

    Every draw holds the same share of poor rows, whatever share ``x`` has.
    """

    def __init__(self, x: np.ndarray, poor: np.ndarray):
        order = np.lexsort(x.T)  # the same rows give the same trees
        x, poor = x[order], poor[order]
        pick = np.random.default_rng(0)
        nodes: list[list[float]] = []  # feature, limit, place of the lower side, of the upper side, steps from the root

        def grow(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([0, np.inf, at, at, depth])
            low, high = part.min(axis=0), part.max(axis=0)
            if len(part) > 1 and depth < np.log2(TREE_ROWS) and (low < high).any():
                feature = pick.choice(np.flatnonzero(low < high))
                limit = pick.uniform(low[feature], high[feature])
                below = part[:, feature] <= limit
                nodes[at][:4] = feature, limit, grow(part[below], depth + 1), grow(part[~below], depth + 1)
            return at

        self.roots = np.array([
            grow(np.vstack([pick.choice(x[poor], TREE_POOR), pick.choice(x[~poor], TREE_ROWS - TREE_POOR)]), 0) for _ in range(TREES)])
        table = np.array(nodes)
        self.feature, self.limit, self.steps = table[:, 0].astype(int), table[:, 1], table[:, 4]
        self.sides = table[:, 2:4].astype(int)
        self.length = np.zeros(len(nodes), int)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Where each row ends in each tree."""
        at = np.broadcast_to(self.roots, (len(x), TREES))
        row = np.arange(len(x))[:, None]
        for _ in range(int(np.ceil(np.log2(TREE_ROWS)))):
            at = self.sides[at, (x[row, self.feature[at]] > self.limit[at]).astype(int)]
        return at

    def count(self, x: np.ndarray, poor: np.ndarray) -> np.ndarray:
        """How many good and how many poor rows end in each leaf."""
        return np.stack([np.bincount(self.leaves(x[side]).ravel(), minlength=len(self.steps)) for side in (~poor, poor)])

    def weigh(self, counts: np.ndarray) -> None:
        """Set the length of each path, in thousandths of a step, from the ``count`` of all rows."""
        good, poor = counts * TREES / counts.sum(axis=1, keepdims=True)
        rows = good * (TREE_ROWS - TREE_POOR) + poor * TREE_POOR
        self.length = np.rint(1000 * (self.steps + _left_over(rows))).astype(int)

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean length of each row's path, in thousandths of a step; unusual rows have short ones."""
        return self.length[self.leaves(x)].sum(axis=1) // TREES


@dataclass(frozen=True)
class RuleModel:
    """Without labelled rows of both kinds there is no forest, and the fixed rules alone decide."""

    forest: Forest | None = None
    shortest: float = 0.0

    def keeps(self, rows: list[Statistics]) -> np.ndarray:
        kept = np.array([not r.base_failed for r in rows], bool)
        if self.forest is not None and kept.any():
            kept[kept] = self.forest.path_lengths(features([r for r in rows if not r.base_failed])) >= self.shortest
        return kept


def _shortest_kept(lengths: np.ndarray, good: np.ndarray, poor: np.ndarray) -> float:
    """The limit that leaves the least cost, where a share of good texts lost weighs ``LOSS_COST`` times one of
    poor texts kept. ``good`` and ``poor`` texts are counted for each of the ascending ``lengths``."""
    limits = np.append(0.0, (lengths[:-1] + lengths[1:]) / 2)
    lost, caught = (np.append(0, np.cumsum(n)[:-1]) / n.sum() for n in (good, poor))
    return float(limits[np.argmin(LOSS_COST * lost - caught)])


def fit_rules(texts: list[str], labels: list[int]) -> RuleModel:
    """Forest and threshold from texts at hand, of which those count that pass the fixed rules."""
    rows = [(s, label) for s, label in zip(map(text_statistics, texts), labels, strict=True) if not s.base_failed]
    poor = np.array([label == 0 for _, label in rows], bool)
    if poor.all() or not poor.any():
        return RuleModel()
    x = features([s for s, _ in rows])
    forest = Forest(x, poor)
    forest.weigh(forest.count(x, poor))
    lengths, place = np.unique(forest.path_lengths(x), return_inverse=True)
    return RuleModel(forest, _shortest_kept(lengths, np.bincount(place[~poor], minlength=len(lengths)), np.bincount(place[poor], minlength=len(lengths))))


def _known_features(docs: DataFrame, labels: DataFrame, train: Column) -> DataFrame:
    """Features of every labelled document that passes the fixed rules, and whether it is poor."""
    def measure(texts: list[str | None]) -> list:
        rows = [text_statistics(t) for t in texts]
        return [*features(rows).T, [r.base_failed for r in rows]]

    fields = [*(T.StructField(name, T.DoubleType()) for name in FEATURES), T.StructField("base_failed", T.BooleanType())]
    measured = add_columns(docs, [F.col("text")], measure, fields, ["doc_id"]).where("NOT base_failed")
    known = labels.where(train).where(F.col("quality").cast("int").isin(0, 1)).select("doc_id", (F.col("quality").cast("int") == 0).alias("poor"))
    return measured.join(known.distinct(), "doc_id").select("doc_id", *FEATURES, "poor")


def fit_documents(docs: DataFrame, labels: DataFrame, train: Column) -> RuleModel:
    """What :func:`fit_rules` does, for all labelled documents of a table. Only what
    the trees draw, and counts for each leaf and each length of path, reach the driver."""
    known = _known_features(docs, labels, train).persist()
    try:
        sizes = {r["poor"]: r["count"] for r in known.groupBy("poor").count().collect()}
        if len(sizes) < 2:
            return RuleModel()
        # Every document has the same chance to be drawn as others of its kind. In a small table all are.
        drawn = F.when(F.col("poor"), TREES * TREE_POOR / sizes[True]).otherwise(TREES * (TREE_ROWS - TREE_POOR) / sizes[False])
        rows = np.array(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < drawn * (1 << 30)).select("poor", *FEATURES).collect(), float)
        forest = Forest(rows[:, 1:], rows[:, 0] == 1)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, len(forest.steps)), int)
            for batch in batches:
                *x, poor = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                total += forest.count(np.stack(x, axis=1), poor)
            leaf = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (leaf, *total[:, leaf])], ["leaf", "good", "poor"])

        counts = np.zeros((2, len(forest.steps)), int)
        of_leaves = known.select(*FEATURES, "poor").mapInArrow(count, "leaf LONG, good LONG, poor LONG")
        leaf, *found = np.array(of_leaves.groupBy("leaf").agg(F.sum("good"), F.sum("poor")).collect()).T
        counts[:, leaf] = found
        forest.weigh(counts)

        length = T.StructField("length", T.LongType())
        measured = add_columns(known, [F.col(c) for c in FEATURES], lambda *x: [forest.path_lengths(np.array(x).T)], [length], ["poor"])
        by_length = measured.groupBy("length").agg(F.count_if(~F.col("poor")), F.count_if("poor")).orderBy("length").collect()
        return RuleModel(forest, _shortest_kept(*np.array(by_length).T))
    finally:
        known.unpersist()


def judge_documents(docs: DataFrame, labels: DataFrame, train: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the statistics of ``text``, ``base_failed`` (a fixed rule rejects the text) and ``kept``.

    The forest and its threshold are fitted on all documents in ``labels`` (doc_id, quality)
    for which ``train`` holds. A null or empty text has no words and
    fails. Repeated rows are judged alike. Columns named like new ones are replaced.
    """
    model = fit_documents(docs, labels, F.lit(True) if train is None else train)

    def judge(texts: list[str | None]) -> list:
        rows = [text_statistics(t) for t in texts]
        return [*np.array(rows, np.int64).reshape(-1, len(Statistics._fields)).T, [r.base_failed for r in rows], model.keeps(rows)]

    fields = [T.StructField(name, T.LongType()) for name in Statistics._fields]
    return add_columns(docs, [F.col("text")], judge, [*fields, *(T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept"))], keep)
