"""Quality scores by a linear classifier on Naive Bayes features.

Which word n-grams a text holds is scaled by how much commoner each is in good
than in bad texts; a support vector machine then learns one weight for each.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.batches import add_columns
from fraudlens.llm.samples import labelled_texts

SAMPLE_PER_CLASS = 3000
FEATURES = 1 << 20
LONGEST_RUN = 8
# How fast the score moves away from 0.5 with the distance from the dividing plane.
STEEPNESS = 3.0
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


def ngrams(text: str | None) -> np.ndarray:
    """Hashed indicators of a text: its words and marks, pairs of neighbours, and
    n-grams of one word repeated (two to eight times, whatever the word)."""
    tokens = np.array(list(map(crc32, _TOKEN.findall((text or "").lower().encode()))), np.int64)
    changes = np.flatnonzero(np.diff(tokens, prepend=-1, append=-1))
    longest = int(np.diff(changes).max()) if len(tokens) else 0
    runs = np.arange(2, min(longest, LONGEST_RUN) + 1)
    return np.unique(np.concatenate([tokens, tokens[:-1] * 31 + tokens[1:] + 7, runs * 7919]) % FEATURES)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log of each feature's share in good texts over its share in bad ones, smoothed by one."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == side]), minlength=FEATURES) + 1.0
              for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias with least hinge loss, by dual coordinate descent: one
    row's multiplier at a time, in a seeded random order."""
    weights, bias = np.zeros(FEATURES), 0.0
    alpha, size = np.zeros(len(rows)), np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = y[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / size[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights, bias


@dataclass(frozen=True)
class QualityModel:
    """Without training rows of both classes every text scores 0.5."""

    weights: np.ndarray | None = None
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        if self.weights is None:
            return 0.5
        row = ngrams(text)
        margin = self.weights[row].sum() / max(1.0, len(row)) ** 0.5 + self.bias
        return float(1 / (1 + np.exp(-np.clip(STEEPNESS * margin, -30, 30))))


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    good = np.array(labels, bool)
    if good.all() or not good.any():
        return QualityModel()
    rows = [ngrams(t) for t in texts]
    ratios = log_count_ratios(rows, good)
    values = [ratios[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    weights, bias = fit_hinge(rows, values, np.where(good, 1.0, -1.0))
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score_quality(
    docs: DataFrame, labels: DataFrame, train: Column, per_class: int = SAMPLE_PER_CLASS, keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier good) and ``predicted`` (1 from 0.5 on).

    The model is fitted on ``labels`` (doc_id, quality), only on rows where
    ``train`` holds. Null and empty texts have no n-grams and get the model's
    bias. Columns named score or predicted are replaced.
    """
    model = fit_quality(*labelled_texts(docs, labels, "quality", train, per_class))

    def score(texts: list[str | None]) -> tuple[list[float], list[int]]:
        scores = [model.score(t) for t in texts]
        return scores, [int(s >= 0.5) for s in scores]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return add_columns(docs, [F.col("text")], score, fields, keep)
