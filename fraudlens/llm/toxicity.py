"""Toxicity scores by weak supervision.

Many weak voters, each a lexicon entry or a pattern, look at a document. A
generative model of their votes estimates how reliable and how much alike
they are, and so how likely each document is toxic. A linear classifier
learns from these likelihoods and generalises to words that no voter knows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.batches import add_columns
from fraudlens.llm.samples import labelled_texts

# Labelled documents of each class from which the voters and the classifier are made.
SAMPLE_PER_CLASS = 3000
STEM_LENGTHS = (4, 5, 6)
MAX_VOTERS = 64
MAX_TERMS = 1500
# Toxic texts that an entry of the lexicon must find for each clean text it is in.
CLEAN_COST = 5
# Correlations up to this are put down to chance.
CHANCE = 0.2
_WORD = re.compile(r"[^\W\d_]+")

# Common insults in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting "
    "dumm dummkopf trottel abschaum versager crétin imbécile débile ordure idiota imbécil estúpido estúpida basura".split())
PATTERNS = (
    re.compile(r"\b(?:you are|you're|du bist|tu es|eres) (?:an? |ein |un |une )?\w+[!.]"),
    re.compile(r"!{3,}"),
    re.compile(r"\b(?:[A-Z]{3,}\W+){4,}"),
)


def terms(text: str) -> set[str]:
    """Words of a text and their stems, the first letters of longer words. A stem of
    several words counts once more: where words are compounds, one alone may
    begin like an insult by chance."""
    words = set(_WORD.findall(text.lower()))
    stems = Counter(w[:n] for n in STEM_LENGTHS for w in words if len(w) > n)
    return words.union((s + "-" for s in stems), (s + "--" for s, n in stems.items() if n > 1))


def find_terms(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Terms far commoner in toxic texts, and which texts hold them (a row per text).
    They occur in more than one toxic text; how many it takes follows from the
    smoothed share alone, whatever the size of the sample."""
    toxic = Counter(t for text, y in zip(texts, labels, strict=True) if y for t in terms(text))
    toxic = {t: n for t, n in toxic.items() if n > 1}
    clean = Counter(t for text, y in zip(texts, labels, strict=True) if not y for t in terms(text) if t in toxic)
    odds = len(labels) / max(1, labels.sum()) - 1
    share = {t: n / (n + (clean[t] + 0.5) / odds) for t, n in toxic.items()}
    chosen = sorted((t for t in toxic if share[t] > 0.9), key=lambda t: (-toxic[t] * share[t], len(t), t))[:MAX_TERMS]
    place = {t: i for i, t in enumerate(chosen)}
    held = np.zeros((len(texts), len(chosen)), np.float32)
    for row, text in enumerate(texts):
        held[row, [place[t] for t in terms(text) if t in place]] = 1
    return chosen, held


def lexicon_votes(held: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Votes of a small lexicon: again and again the term that is in most toxic
    texts without one yet, less ``CLEAN_COST`` for each clean text it is in."""
    open_, voters = labels.astype(np.float32), []
    clean = CLEAN_COST * (held.T @ (1 - labels).astype(np.float32))
    while len(voters) < MAX_VOTERS and held.shape[1]:
        gain = held.T @ open_ - clean
        best = int(gain.argmax())
        if gain[best] < 2:
            break
        voters.append(best)
        open_ *= 1 - held[:, best]
    return held[:, voters]


def label_model(votes: np.ndarray, lexicons: int, rounds: int = 20) -> np.ndarray:
    """How likely each row is toxic, from the votes alone.

    Expectation maximisation over how often each voter fires on toxic and on
    clean rows, starting from rows on which any of the first ``lexicons`` voters
    fires. A voter that does not fire abstains; only when all lexicons are silent
    does that count, as one more voter. Voters that still agree once the label
    is known count for less.
    """
    spoken = votes[:, :lexicons].any(axis=1)
    votes = np.column_stack([votes, ~spoken])
    likely = np.where(spoken, 0.95, 0.05)
    for _ in range(rounds):
        prior = np.clip(likely.mean(), 1e-3, 1 - 1e-3)
        on_toxic = (likely @ votes + 0.1) / (likely.sum() + 0.2)
        on_clean = ((1 - likely) @ votes + 0.1) / ((1 - likely).sum() + 0.2)
        rest = votes - np.outer(likely, on_toxic) - np.outer(1 - likely, on_clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = (rest / spread).T @ (rest / spread)
        weight = 1 / np.maximum(1, np.where(alike > CHANCE, alike, 0).sum(axis=0))
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(on_toxic / on_clean))
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


def fit_linear(held: np.ndarray, target: np.ndarray, penalty: float = 5e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels with an L1 penalty, by accelerated proximal
    steps. Both classes weigh the same in total, however rare one is."""
    x = np.hstack([held, np.ones((len(held), 1), np.float32)])
    toxic = (target / (2 * target.sum())).astype(np.float32)
    weight = toxic + ((1 - target) / (2 * (1 - target).sum())).astype(np.float32)
    along = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # towards the direction in which the loss bends most
        along = x.T @ (weight * (x @ along))
        bend = np.linalg.norm(along)
        along /= bend
    step = 3.6 / bend
    now = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slope = x.T @ (weight / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - toxic)
        new = ahead - np.float32(step) * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - np.float32(step * penalty), 0)
        now, ahead = new, new + np.float32(k / (k + 3)) * (new - now)
    return now[:-1], float(now[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and stems. Without training rows of both classes there are
    none, and every text scores zero."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -30.0

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[t] for t in sorted(terms(text or "") & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    y = np.array(labels, np.float32)
    if not 0 < y.sum() < len(y):
        return ToxicityModel()
    found, held = find_terms(texts, y)
    lexicon = lexicon_votes(held, y)
    others = [[bool(INSULTS & set(_WORD.findall(t.lower()))), *(bool(p.search(t)) for p in PATTERNS)] for t in texts]
    likely = label_model(np.hstack([lexicon, np.array(others, np.float32)]), lexicon.shape[1] + 1)
    weights, bias = fit_linear(held, likely)
    return ToxicityModel({t: float(w) for t, w in zip(found, weights, strict=True) if w}, bias)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, train: Column, per_class: int = SAMPLE_PER_CLASS, keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on).

    The model is fitted on ``labels`` (doc_id, toxic), only on rows where ``train``
    holds. Null and empty texts are scored like any text without known words.
    Columns named score or predicted are replaced.
    """
    model = fit_toxicity(*labelled_texts(docs, labels, "toxic", train, per_class))

    def score(texts: list[str | None]) -> tuple[list[float], list[int]]:
        scores = [model.score(t) for t in texts]
        return scores, [int(s >= 0.5) for s in scores]

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return add_columns(docs, [F.col("text")], score, fields, keep)
