"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import shared_dir


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours, then its smaller ones,
    on its smallest neighbour. Components keep together and grow flatter."""
    both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("root")).withColumn("root", F.least("root", "node"))
    larger = (
        both.join(smallest, "node").where("low > node")
        .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct()
    )
    smallest = larger.groupBy("node").agg(F.min("low").alias("root"))
    smaller = larger.join(smallest, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return smaller.union(smallest.select("node", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two number columns, the ends of a link in any order; loops,
    repeats and links with a null end add nothing. Returns ``node`` and
    ``component_id`` for all nodes but the smallest of each component. Every
    round is written to the shared checkpoint folder, so a lost executor costs
    one round at most; the number of rounds grows with the logarithm of the
    longest chain.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    links = links.distinct().checkpoint()
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
    before = state(links)
    while before[0]:
        links = _stars(links).checkpoint()
        now = state(links)
        if now == before:
            break
        before = now
    return links.select("node", F.col("low").alias("component_id"))
