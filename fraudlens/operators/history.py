"""Compare payments with what their user's archive held when they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ATTRIBUTES = {"merchantId": "new_merchant", "location": "new_location", "currency": "new_currency"}
BUCKET_MICROS = 6 * 3600 * 1_000_000


def _totals(payments: DataFrame, archive: DataFrame, bucket_micros: int) -> DataFrame:
    """Each payment with the number of earlier archive rows of its user, and the mean and maximum of their amounts.

    Both sides are laid on one clock and cut into spans of time, so that a busy user is spread over many tasks.
    Running totals within a span are added to those of all spans before it, one row for each.
    """
    micros = F.unix_micros("at")
    past = archive.select(
        "userId", F.col("processing_time").alias("at"), F.col("amount").cast("double").alias("_past"), F.lit(1).alias("_row"))
    placed = payments.withColumn("at", F.col("arrival_ts")).unionByName(past, allowMissingColumns=True).withColumns(
        {"_t": micros, "_row": F.coalesce("_row", F.lit(0))}).withColumn("_span", F.expr(f"(_t - pmod(_t, {bucket_micros}L)) div {bucket_micros}L"))

    sums = {"rows": F.sum("_row"), "amounts": F.count("_past"), "total": F.sum("_past"), "most": F.max("_past")}
    spans = placed.groupBy("userId", "_span").agg(*(v.alias(f"_{k}") for k, v in sums.items()))
    before = Window.partitionBy("userId").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("userId", "_span", *(
        (F.max if k == "most" else F.sum)(f"_{k}").over(before).alias(f"_before_{k}") for k in sums))
    # Only what was archived strictly before the payment arrived.
    here = Window.partitionBy("userId", "_span").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    running = placed.select("*", *(v.over(here).alias(f"_{k}") for k, v in sums.items())).where("_row = 0")
    both = lambda k: F.coalesce(f"_{k}", F.lit(0)) + F.coalesce(f"_before_{k}", F.lit(0))
    return running.join(carried, ["userId", "_span"]).select(
        *payments.columns, both("rows").alias("past_payments"),
        F.when(both("amounts") > 0, both("total") / both("amounts")).alias("past_mean"), F.greatest("_most", "_before_most").alias("past_max"))


def history_features(payments: DataFrame, archive: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """``payments`` with what the ``archive`` knew of their user when they arrived.

    History is every archive row of the same user with ``processing_time`` before ``arrival_ts``, repeats
    included. Adds ``past_payments``, ``past_mean`` and ``past_max`` (of non-null amounts), and for
    merchant, location and currency whether the payment's value is new to the user (null for a null value).
    Payments without a user have no history.
    """
    known = archive.where(F.col("userId").isNotNull())
    found = _totals(payments, known, bucket_micros)
    for name, new in _ATTRIBUTES.items():
        first = known.where(F.col(name).isNotNull()).groupBy("userId", name).agg(F.min("processing_time").alias("_first"))
        seen = F.coalesce(F.col("_first") < F.col("arrival_ts"), F.lit(False))
        found = found.join(first, ["userId", name], "left").withColumn(new, F.when(F.col(name).isNotNull(), ~seen)).drop("_first")
    return found
