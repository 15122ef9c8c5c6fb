"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, train: Column, per_class: int,
) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each label.

    ``labels`` has ``doc_id`` and the column ``label``; ``train`` says which of its rows
    may be used. The rows are picked by a hash of their id, so the same table
    gives the same sample. Only these rows reach the driver.
    """
    known = labels.where(train).select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null").distinct()
    pick = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    chosen = F.broadcast(pick(0).union(pick(1)))  # 2 * per_class rows at most
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["label"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
