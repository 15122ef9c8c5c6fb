"""Turn raw documents into training tokens: drop toxic and poor texts, near
duplicates and documents with benchmark passages, then encode what is left.

Every stage takes null and empty texts, repeated rows and empty tables, and all but the last
return the columns of the documents unchanged. Null and empty texts are scored like any other; of these and of
repeated rows one stays, as of all near duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import run_dir
from fraudlens.llm import byte_pair, decontamination, quality, simhash, toxicity
from fraudlens.llm.queries import quality_held_out, toxicity_held_out


def _predicted(docs: DataFrame, classify: Callable[[DataFrame], DataFrame], value: int) -> DataFrame:
    """The documents for which a classifier predicts ``value``, with all their own columns as they are."""
    own = [f"__own_{i}" if c.lower() in ("score", "predicted") else c for i, c in enumerate(docs.columns)]
    found = classify(docs.toDF(*own)).where(F.col("predicted") == value)
    return found.select(*(F.col(f"`{c}`") for c in own)).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _predicted(docs, lambda rows: toxicity.score_toxicity(rows, labels, ~toxicity_held_out()), 0)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _predicted(docs, lambda rows: quality.score_quality(rows, labels, ~quality_held_out()), 1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_pair.encode_texts(docs, byte_pair.read_ranks(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared folder and read again by the next."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
