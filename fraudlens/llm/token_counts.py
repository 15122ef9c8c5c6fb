"""Count the tokens of every document in flat token files.

Such a file is one run of token ids with a separator after each document, and
no index. It is searched in blocks; a document that crosses blocks is stitched
together by a prefix scan over what the blocks found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKEN_TYPE = ">u2"
BLOCK_TOKENS = 1 << 20


def read_token_blocks(
    spark: SparkSession, path: str, token_type: str = TOKEN_TYPE, block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Blocks of the token files at ``path``: ``file``, ``start`` (the block's
    first token), ``ids`` (its bytes). ``token_type`` is numpy's name for how ids are
    stored. Spark refuses single files over 2 GB; empty files give no block. A
    file that ends within an id raises ValueError."""
    width = np.dtype(token_type).itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                data = memoryview(content.as_buffer())
                if len(data) % width:
                    raise ValueError(f"{file} ends within a token id")
                for at in range(0, len(data), block_tokens * width):
                    block = data[at:at + block_tokens * width]
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([file.as_py()]), "start": pa.array([at // width], pa.int64()),
                        "ids": pa.array([bytes(block)], pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(cut, "file string, start long, ids binary")


def count_document_tokens(blocks: DataFrame, separator: int, token_type: str = TOKEN_TYPE) -> DataFrame:
    """One row per document: ``file``, ``document`` (its number in the file from
    0), ``start`` (its first token) and ``n_tokens``, without the separator.

    Two separators in a row hold an empty document. Tokens after the last
    separator are a document too; a file that ends with a separator has none
    there. ``blocks`` may come in any order and have any size, but may not overlap.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, ids in zip(*(batch[c].to_pylist() for c in ("file", "start", "ids")), strict=True):
                tokens = np.frombuffer(ids or b"", token_type)
                found = np.flatnonzero(tokens == separator) + start
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([file], pa.string()), "start": pa.array([start], pa.int64()),
                    "end": pa.array([start + len(tokens)], pa.int64()), "found": pa.array([found], pa.list_(pa.int64()))})

    found = blocks.mapInArrow(search, "file string, start long, end long, found array<long>")
    # A file has few blocks, whatever the corpus: Spark reads none over 2 GB.
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("start").rowsBetween(1, Window.unboundedFollowing)
    stitched = found.select(
        "file", "found",
        F.coalesce(F.max(F.array_max("found")).over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("found")).over(earlier), F.lit(0)).alias("before"),
        F.when(F.max("end").over(later).isNull(), F.col("end")).alias("file_end"))
    last = F.coalesce(F.array_max("found") + 1, F.col("open"))
    ends = F.when(F.col("file_end") > last, F.concat("found", F.array("file_end"))).otherwise(F.col("found"))
    starts = F.concat(F.array("open"), F.transform("found", lambda x: x + 1))
    documents = stitched.select(
        "file", "before", starts.alias("starts"), F.posexplode(ends).alias("i", "end"))
    first = F.expr("starts[i]")
    return documents.select(
        "file", (F.col("before") + F.col("i")).alias("document"), first.alias("start"), (F.col("end") - first).alias("n_tokens"))
