"""Audit how far the sources of each language differ in the words they use.

Terms travel as digests of fixed width. Their text stays where it was counted; it is read again
to tell apart terms that share a digest, and to name the few terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import run_dir

MIN_DOCS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# A task passes its counts on when it holds this many, so that its memory is bounded.
HELD_TERMS = 500_000
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = pa.schema([
    ("lang", pa.string()), ("term", pa.string()), ("docs", pa.int64()), ("sources", pa.list_(pa.int32())), ("uses", pa.list_(pa.int64()))])
COUNTED = "lang string, term string, docs long, sources array<int>, uses array<long>"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language and term in a task: its documents, and its uses by numbered source."""
    docs: dict[str, Counter] = defaultdict(Counter)
    uses: dict[str, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, sources in uses.items():
            terms = list(docs[lang])
            places = dict(zip(terms, range(len(terms)), strict=True))
            place = np.fromiter(map(places.__getitem__, chain.from_iterable(sources.values())), np.int32)
            order = np.argsort(place, kind="stable")
            source = np.repeat(np.fromiter(sources, np.int32), [len(c) for c in sources.values()])
            n = np.fromiter(chain.from_iterable(c.values() for c in sources.values()), np.int64)
            ends = np.append(0, np.cumsum(np.bincount(place, minlength=len(terms)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms), pa.string()), pa.array([t.decode() for t in terms], pa.string()),
                pa.array(docs[lang].values(), pa.int64()), *(pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in (source, n))], schema=_COUNTS)
        docs.clear()
        uses.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words, terms = text.encode().translate(_PLAIN).split(), uses[lang][source]
            held -= len(terms)
            terms.update(words)
            docs[lang].update(set(words))
            held += len(terms)
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def _share(uses: str, total: str) -> str:
    """A term's share of all uses in billionths, smoothed by one; exact for counts of any size."""
    return f"(1 + (cast({uses} + 1 AS decimal(20,0)) * {UNIT}) div cast({total} AS decimal(20,0)))"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _kept_terms(counted: DataFrame, shared: DataFrame, min_docs: int) -> DataFrame:
    """One row for each kept term of a language, with its uses by source. A term is named by its digest;
    for those in ``shared``, ``spelling`` tells the terms apart."""

    def by_source(terms: DataFrame, *key: str) -> DataFrame:
        # One exchange serves both sums. A task sends each term once.
        sent = terms.select(*key, "docs", "sources", "uses").repartition(*key[:2])
        used = sent.select(*key, "docs", F.posexplode("sources").alias("at", "number"), "uses").groupBy(*key, "number").agg(
            F.sum(F.when(F.col("at") == 0, F.col("docs")).otherwise(0)).alias("docs"), F.sum(F.expr("uses[at]")).alias("uses"))
        return used.groupBy(*key).agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("number", "uses")).alias("used")).where(
            F.col("docs") >= min_docs).drop("docs")

    # A digest is in at least the documents of each of its terms, so none is lost here.
    alone = by_source(counted, "lang", "digest").join(shared, ["lang", "digest"], "left_anti").withColumn("spelling", F.lit(""))
    apart = by_source(counted.join(shared, ["lang", "digest"], "left_semi").withColumn("spelling", F.col("term")), "lang", "digest", "spelling")
    return alone.unionByName(apart)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, digest: Column | None = None) -> DataFrame:
    """How the use of terms differs between the sources of each language in ``docs`` (lang, source, text).

    A term is a run of letters or non-ASCII characters, A-Z taken as a-z. Each language keeps the V terms that at least
    ``min_docs`` of its documents hold. A kept term used n times has the share p = 1 + floor(10**9 (n + 1) / (N + V))
    of a source, or of the language, where N counts the uses of all kept terms. Two shares are (p - q)**2 / q apart, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest value first, ties by item):

    * part ``pair``: for every other source of the language, the distances from its shares q, summed over all kept terms;
    * part ``term``: the ``top_terms`` terms that the source uses most above their share q of the language.

    Null texts, languages and sources count as empty, repeated rows as documents of their own. A source without kept
    terms still has its pairs. An empty table gives no rows. ``digest`` turns the column ``term`` into a whole number.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "terms")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Written once and read again; Spark then knows the size of small tables when it joins them."""
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    read = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    sources = stored(read.select("lang", "source").distinct().withColumn("number", number), "sources")
    texts = read.join(sources, ["lang", "source"]).select("lang", "number", "text")
    counted = stored(texts.mapInArrow(count_terms, COUNTED), "counted").withColumn("digest", F.xxhash64("term") if digest is None else digest)
    spelled = counted.select("lang", "digest", "term").distinct().repartition("lang", "digest").groupBy("lang", "digest").agg(
        F.min("term").alias("first_term"), F.max("term").alias("last_term"))
    shared = stored(spelled.where("first_term <> last_term").select("lang", "digest"), "shared_digests")
    kept = stored(_kept_terms(counted, shared, min_docs), "kept")

    # How often each number of uses occurs: few rows, on which all that follows is reckoned.
    levels = kept.select("lang", F.inline("used")).groupBy("lang", "number", "uses").agg(F.count("*").alias("n"))
    totals = levels.groupBy("lang", "number").agg(F.sum(F.col("n") * F.col("uses")).alias("uses"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = stored(sources.join(totals, ["lang", "number"], "left").join(vocabulary, "lang", "left").select(
        "lang", "source", "number", F.coalesce("terms", F.lit(0)).alias("terms"),
        (F.coalesce("uses", F.lit(0)) + F.col("terms")).alias("total")), "totals")
    leading = stored(_leading_terms(sources, kept, top_terms), "leading")
    return _pairs(sources, kept, levels).union(_named(leading, counted, top_terms))


def _pairs(sources: DataFrame, kept: DataFrame, levels: DataFrame) -> DataFrame:
    """Distances between all sources of a language, which are as many as the result has rows.

    Every term first counts as unused by both sources. What it adds when one of them uses it comes from ``levels``;
    what it adds when both do, from how often each two numbers of uses meet."""
    others = sources.select("lang", *(F.col(c).alias(f"item_{c}") for c in ("source", "number", "total")))
    pairs = sources.join(others, "lang").where("number <> item_number")

    def added(rows: DataFrame, value: str) -> DataFrame:
        shares = {"p": _share("uses", "total"), "q": _share("item_uses", "item_total"), "p0": _share("0", "total"), "q0": _share("0", "item_total")}
        return rows.select("*", *(F.expr(e).alias(n) for n, e in shares.items())).select(
            "lang", "source", "item_source", F.expr(f"n * ({value})").alias("value"))

    unused = _distance("p0", "q0")
    base = added(pairs.where("terms > 0").selectExpr("*", "terms AS n", "0 AS uses", "0 AS item_uses"), unused)
    here = added(pairs.join(levels, ["lang", "number"]).withColumn("item_uses", F.lit(0)), f"{_distance('p', 'q0')} - {unused}")
    theirs = levels.select("lang", F.col("number").alias("item_number"), F.col("uses").alias("item_uses"), "n")
    there = added(pairs.join(theirs, ["lang", "item_number"]).withColumn("uses", F.lit(0)), f"{_distance('p0', 'q')} - {unused}")
    met = kept.select("lang", "used", F.posexplode("used").alias("at", "one")).select(
        "lang", "one.*", F.explode(F.expr("slice(used, at + 2, size(used))")).alias("two")).groupBy(
        "lang", "number", "uses", F.col("two.number").alias("item_number"), F.col("two.uses").alias("item_uses")).agg(F.count("*").alias("n"))
    met = met.union(met.select("lang", "item_number", "item_uses", "number", "uses", "n"))
    both = added(
        pairs.join(met, ["lang", "number", "item_number"]),
        f"{_distance('p', 'q')} - {_distance('p', 'q0')} - {_distance('p0', 'q')} + {unused}")
    summed = base.union(here).union(there).union(both).groupBy("lang", "source", "item_source").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item_source")
    return pairs.join(summed, ["lang", "source", "item_source"], "left").withColumn("value", F.coalesce("value", F.lit(0))).select(
        "lang", "source", F.lit("pair").alias("part"), F.col("item_source").alias("item"), "value", F.row_number().over(order).alias("rank"))


def _leading_terms(sources: DataFrame, kept: DataFrame, top_terms: int) -> DataFrame:
    """The terms that can be among the first of each source, still without their text."""
    lang_totals = sources.groupBy("lang").agg((F.sum(F.col("total") - F.col("terms")) + F.first("terms")).alias("lang_total"))
    shares = kept.withColumn("lang_uses", F.expr("aggregate(used, 0L, (sum, u) -> sum + u.uses)")).join(lang_totals, "lang").select(
        "lang", "digest", "spelling", F.expr(_share("lang_uses", "lang_total")).alias("q"), F.inline("used"))
    above = shares.join(sources, ["lang", "number"]).withColumn("p", F.expr(_share("uses", "total"))).where("p > q").select(
        "lang", "source", "digest", "spelling", F.expr(_distance("p", "q")).alias("value"))
    place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    return above.withColumn("place", place).where(F.col("place") <= top_terms)


def _named(leading: DataFrame, counted: DataFrame, top_terms: int) -> DataFrame:
    """Only leading terms get their text back; ties in value are put in its order."""
    texts = counted.join(leading.select("lang", "digest"), ["lang", "digest"], "left_semi").groupBy("lang", "digest").agg(
        F.min("term").alias("term"))
    named = leading.join(texts, ["lang", "digest"]).withColumn(
        "item", F.when(F.col("spelling") == "", F.col("term")).otherwise(F.col("spelling")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
