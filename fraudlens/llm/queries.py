"""Text preparation jobs over a folder of tables (documents, embeddings, pages,
benchmark, labels, each as ``<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (
    byte_pair, decontamination, embedding_links, hard_negatives, page_text, quality, quality_rules, sharding, simhash,
    source_divergence, toxicity)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(parts: int, fold: int) -> Column:
    """Whether a document is in one of ``parts`` fixed folds, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def toxicity_held_out() -> Column:
    return _fold(5, 0)


def quality_held_out() -> Column:
    return _fold(3, 1)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal byte size.
    A text weighs its UTF-8 bytes and one more for what parts it from the next."""
    text = F.col("text").cast("binary")
    sized = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, "size", ["doc_id", "text_crc32"], 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded by byte-level BPE and decoded again."""
    ranks = byte_pair.read_ranks()
    tokens = byte_pair.encode_texts(_table(spark, sf_dir, "documents"), ranks, keep=["doc_id"])
    return byte_pair.decode_texts(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings that are nearly alike."""
    return embedding_links.embedding_components(_table(spark, sf_dir, "embeddings"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of the training."""
    held_out = toxicity_held_out()
    scored = toxicity.score_toxicity(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), ~held_out, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of them is held out of the training."""
    held_out = quality_held_out()
    scored = quality.score_quality(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), ~held_out, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which."""
    return decontamination.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_main_text(_table(spark, sf_dir, "pages"), keep=["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics of every document and whether they let it stay."""
    judged = quality_rules.judge_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), keep=["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_term_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence.source_divergence(_table(spark, sf_dir, "documents"))


def hard_negatives_of_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for one vector in a hundred. One vector in seven has its label moved on by
    one, so that near vectors of other labels exist to be found."""
    vectors = _table(spark, sf_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
