"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.config import shared_dir
from fraudlens.llm.batches import add_columns

WINDOW_WORDS = 10
# Benchmark bytes that one pass over the documents carries to every task. A
# larger benchmark takes more passes, each written to the checkpoint folder, so
# that a task never holds the windows of two.
PASS_BYTES = 32 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Every byte as it is compared: A-Z in lower case, and a space for what parts words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _factors(size: int) -> np.ndarray:
    """Factors of a window's words in its hash, the powers of an odd number."""
    return np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(size)], np.uint64).view(np.int64)


def _rows(windows: np.ndarray) -> np.ndarray:
    """Each row as one value that can be sorted."""
    return np.ascontiguousarray(windows).view(np.dtype((np.void, windows.shape[1] * windows.itemsize))).ravel()


def split_words(text: bytes | None) -> list[bytes]:
    """Words of the lower-cased text: runs of digits, letters and non-ASCII characters."""
    return (text or b"").translate(_PLAIN).split()


class WindowSet:
    """The windows of benchmark items: each run of ``window_words`` words, or a
    shorter item as a whole. Items without words have none.

    A window is kept as its hash, its place in the joined items and its item,
    sorted by hash: with the joined items 24 bytes for each word of the benchmark.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window_words: int = WINDOW_WORDS):
        self.words: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        texts, found, start = [np.empty(0, np.int32)], defaultdict(list), 0
        for number, (_, text) in enumerate(items):
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in split_words(text)], np.int32)
            if size := min(window_words, len(ids)):
                windows = np.lib.stride_tricks.sliding_window_view(ids, size)
                first = np.unique(_rows(windows), return_index=True)[1]  # one of each that the item repeats
                found[size].append((windows[first] @ _factors(size), (first + start).astype(np.int64), np.full(len(first), number, np.int32)))
            texts.append(ids)
            start += len(ids)
        self.text = np.concatenate(texts)
        self.windows = {}
        for size, parts in found.items():
            hashes, places, numbers = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes)
            self.windows[size] = hashes[order], places[order], numbers[order]

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Places of the words that lie in any window found, and its items."""
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words))
        hit, items = np.zeros(len(ids), bool), set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, (table, places, numbers) in self.windows.items():
            # A window can only match where every word occurs in the benchmark.
            at = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else ()
            if not len(at):
                continue
            hashes = np.lib.stride_tricks.sliding_window_view(ids, size)[at] @ _factors(size)
            same = table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes
            if not same.any():
                continue
            at = at[same]
            runs = np.lib.stride_tricks.sliding_window_view(ids, size)[at]
            first, back = np.unique(_rows(runs), return_index=True, return_inverse=True)[1:]
            known = np.lib.stride_tricks.sliding_window_view(self.text, size)
            real = np.zeros(len(first), bool)
            for i, (run, value) in enumerate(zip(runs[first], hashes[same][first], strict=True)):
                alike = slice(np.searchsorted(table, value), np.searchsorted(table, value, "right"))
                equal = (known[places[alike]] == run).all(axis=1)  # equal hashes may differ in words
                real[i] = equal.any()
                items.update(self.items[n] for n in numbers[alike][equal].tolist())
            for start in at[real[back]].tolist():
                hit[start:start + size] = True
        return np.flatnonzero(hit), items


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (places, from 0, of the words of ``text``
    inside a benchmark window) and ``item_ids`` (the items found, as text).

    ``benchmark`` has ``item_id`` and ``text``. Null texts have no words; an item
    without an id hits words but is not listed. Columns of these names are replaced.
    """
    fields = [
        T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.IntegerType())),
        T.StructField("item_ids", T.ArrayType(T.StringType()))]
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).distinct()
    passes = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes
    found = docs.drop("hit_words", "item_ids").withColumns(
        {"hit_words": F.lit(None).cast("array<int>"), "item_ids": F.lit(None).cast("array<string>")})
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i)
        windows = WindowSet([(r["item"], r["text"] and bytes(r["text"])) for r in part.toLocalIterator()], window_words)

        def search(texts: list, hits: list, of: list, windows: WindowSet = windows) -> tuple[list, list, list]:
            counts, places, ids = [], [], []
            for text, earlier, earlier_ids in zip(texts, hits, of, strict=True):
                found, its = windows.search(words := split_words(text))
                counts.append(len(words))
                places.append((np.union1d(found, earlier) if earlier else found).astype(np.int32))
                ids.append(sorted((its - {None}).union(earlier_ids or ())))
            return counts, places, ids

        inputs = [F.col("text").cast("binary"), F.col("hit_words"), F.col("item_ids")]
        found = add_columns(found, inputs, search, fields, keep if i == passes - 1 else None)
        if i < passes - 1:
            shared_dir(docs.sparkSession)
            found = found.checkpoint()
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the number of words, of words inside benchmark windows and of
    items found, a SHA-256 of the item ids, and whether any word is hit."""
    found = find_benchmark_words(docs, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def _own_names(docs: DataFrame) -> list[str]:
    """Names for the columns of ``docs`` that do not clash with those of :func:`find_benchmark_words`."""
    return [f"__own_{i}" if c.lower() in ("n_words", "hit_words", "item_ids") else c for i, c in enumerate(docs.columns)]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all its columns as they are, without the documents that hold any benchmark window."""
    own = _own_names(docs)
    clean = find_benchmark_words(docs.toDF(*own), benchmark).where(F.size("hit_words") == 0)
    return clean.select(*(F.col(f"`{c}`") for c in own)).toDF(*docs.columns)


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the hit words cut out of their texts, each run of them with what
    stands between; the rest of the text stays as it is."""

    def cut(texts: list, hits: list) -> tuple[list]:
        return ([_without(text, places) if places else text.decode() if text is not None else None
                 for text, places in zip(texts, hits, strict=True)],)

    own = _own_names(docs)
    found = find_benchmark_words(docs.toDF(*own), benchmark)
    clean = add_columns(found, [F.col("text").cast("binary"), F.col("hit_words")], cut, [T.StructField("text", T.StringType())])
    return clean.select(*(F.col(f"`{c}`") for c in own)).toDF(*docs.columns)


def _without(text: bytes, places: list[int]) -> str:
    words = [m.span() for m in _WORD.finditer(text.lower())]
    kept, end = [], 0
    runs = np.split(np.array(places), np.flatnonzero(np.diff(places) > 1) + 1)
    for run in runs:
        kept.append(text[end:words[run[0]][0]])
        end = words[run[-1]][1]
    return b"".join([*kept, text[end:]]).decode()
