"""The whole chain on tables with nulls and repeated rows, and on no documents."""

from __future__ import annotations

import corpus_pipeline
from fraudlens.llm import byte_pair
from fraudlens.llm.simhash import simhash_components


def test_stages_keep_rows_and_columns_whole(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.union(docs.limit(5)).selectExpr("*", "doc_id % 3 AS n_words", "'mine' AS score")
    ranks = byte_pair.read_ranks()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir).persist()
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).count() == 0 < kept.count(), name
        docs = kept
    assert simhash_components(docs).where("doc_id <> component_id").count() == 0
    tokens = corpus_pipeline.encode(spark, docs, odd_dir)
    decoded = byte_pair.decode_texts(tokens, ranks).selectExpr("doc_id", "cast(decoded AS string) AS text")
    assert decoded.exceptAll(docs.selectExpr("doc_id", "coalesce(text, '') AS text")).count() == 0 and tokens.count() == docs.count()


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0, name
