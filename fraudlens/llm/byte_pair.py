"""Byte-level BPE encoding and decoding as a tree of halves.

Encoding a text is a reduction: the tokens of two neighbouring parts join into
those of the whole. Only a window around the seam is encoded again. It grows on
both sides until it ends where a word meets a blank. The split pattern always
cuts there, whatever stands around, so tokens outside the window stay.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.batches import add_columns

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 512
FIRST_WINDOW = 64
_SEAM = re.compile(r"(?<=\S)(?= )")


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file of a tokenizer folder, TOKENIZER_DIR by default (under 1 MB).
    The driver reads it and sends it along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _ranked(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranked(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of every id, in order; those that a file leaves out are empty."""
    table = _ranked(ranks)
    found = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        found[rank] = token
    return found


class Part(NamedTuple):
    text: str
    ids: np.ndarray


def _ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    return np.array(encoding.encode_ordinary(text), dtype="<u4")


def _last_cut(text: str) -> int:
    size = FIRST_WINDOW
    while size < 2 * len(text):
        start = max(0, len(text) - size)
        if cuts := [m.start() for m in _SEAM.finditer(text, start)]:
            return cuts[-1]
        size *= 4
    return 0


def _first_cut(text: str) -> int:
    size = FIRST_WINDOW
    while size < 2 * len(text):
        if cut := _SEAM.search(text, 1, size):
            return cut.start()
        size *= 4
    return len(text)


def join(left: Part, right: Part, encoding: tiktoken.Encoding) -> Part:
    """The tokens of both texts in one. Associative, with the empty text as unit."""
    if not left.text or not right.text:
        return left if left.text else right
    a, b = _last_cut(left.text), _first_cut(right.text)
    before = len(left.ids) - len(_ids(left.text[a:], encoding))
    after = len(_ids(right.text[:b], encoding))
    seam = _ids(left.text[a:] + right.text[:b], encoding)
    return Part(left.text + right.text, np.concatenate([left.ids[:before], seam, right.ids[after:]]))


def _encode(text: str, encoding: tiktoken.Encoding, leaf_chars: int) -> Part:
    if len(text) <= leaf_chars:
        return Part(text, _ids(text, encoding))
    middle = len(text) // 2
    return join(_encode(text[:middle], encoding, leaf_chars), _encode(text[middle:], encoding, leaf_chars), encoding)


def encode(text: str, ranks: bytes, leaf_chars: int = LEAF_CHARS) -> Part:
    """The text with its token ids, as one pass over the whole text gives them."""
    return _encode(text, _encoding(ranks), leaf_chars)


def _decode(ids: np.ndarray, table: list[bytes], leaf_ids: int) -> bytes:
    if len(ids) <= leaf_ids:
        return b"".join(map(table.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return _decode(ids[:middle], table, leaf_ids) + _decode(ids[middle:], table, leaf_ids)


def decode(ids: np.ndarray, ranks: bytes, leaf_ids: int = LEAF_CHARS) -> bytes:
    """The bytes that the ids stand for; ids outside the vocabulary raise IndexError."""
    return _decode(ids, _token_bytes(ranks), leaf_ids)


def encode_texts(docs: DataFrame, ranks: bytes, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text`` as little-endian unsigned
    32-bit integers, and ``n_tokens``. A null text is empty. Special tokens are
    ordinary text. Columns of these names are replaced; ``keep`` names the
    columns to carry along, all by default."""

    def run(texts: list[str | None]) -> tuple[list[bytes], list[int]]:
        encoding = _encoding(ranks)  # looked up once: finding it compares the whole rank file
        ids = [_encode(t or "", encoding, LEAF_CHARS).ids for t in texts]
        return [i.tobytes() for i in ids], [len(i) for i in ids]

    fields = [T.StructField("token_ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    return add_columns(docs, [F.col("text")], run, fields, keep)


def decode_texts(tokens: DataFrame, ranks: bytes, keep: list[str] | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of their ``token_ids``; null ids give no bytes."""

    def run(ids: list[bytes | None]) -> tuple[list[bytes]]:
        table = _token_bytes(ranks)
        return ([_decode(np.frombuffer(i or b"", "<u4"), table, LEAF_CHARS) for i in ids],)

    return add_columns(tokens, [F.col("token_ids")], run, [T.StructField("decoded", T.BinaryType())], keep)
