"""How many different users were at one place at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.runs import find_runs

WINDOW_SECONDS = 3600.0
_BUCKET_WINDOWS = 24
_SPAN_MICROS = 600 * 1_000_000


def largest_crowds(payments: DataFrame, work_dir: str, window_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """For each merchant, the most users that paid there within one window, when that was first reached, and the usual number.

    The crowd of a payment is the number of distinct users with a payment at the merchant in the ``window_seconds`` up to
    it, itself and others at the same instant included. ``usual_users`` is the mean over all payments. Payments without
    a merchant take no part.

    No window is counted anew: a user is present from a payment until a window after it, and payments less than a window
    apart make one stay. The crowd is then the number of stays begun less that of stays ended. A busy merchant is cut into
    spans of time, and one row for each span carries the crowd into the next.
    """
    spark = payments.sparkSession
    window = round(window_seconds * 1_000_000)
    payments.where(F.col("merchantId").isNotNull()).groupBy("merchantId", "userId", F.unix_micros("arrival_ts").alias("t")).agg(
        F.count("*").alias("payments")).write.mode("overwrite").parquet(f"{work_dir}/visits")
    visits = spark.read.parquet(f"{work_dir}/visits")

    stays = find_runs(visits, ["merchantId", "userId"], "t", window, window * _BUCKET_WINDOWS, [], [])
    steps = stays.select("merchantId", F.explode(F.array(
        F.struct(F.col("first").alias("t"), F.lit(1).alias("step")), F.struct((F.col("last") + window).alias("t"), F.lit(-1).alias("step")))).alias("s"))
    moments = steps.select("merchantId", "s.t", "s.step", F.lit(0).alias("payments")).unionByName(
        visits.select("merchantId", "t", F.lit(0).alias("step"), "payments"))
    moments.groupBy("merchantId", "t").agg(F.sum("step").alias("step"), F.sum("payments").alias("payments")).withColumn(
        "span", F.expr(f"(t - pmod(t, {_SPAN_MICROS}L)) div {_SPAN_MICROS}L")).write.mode("overwrite").parquet(f"{work_dir}/moments")
    moments = spark.read.parquet(f"{work_dir}/moments")

    before = Window.partitionBy("merchantId").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("merchantId", "span").agg(F.sum("step").alias("step")).select(
        "merchantId", "span", F.coalesce(F.sum("step").over(before), F.lit(0)).alias("carried"))
    here = Window.partitionBy("merchantId", "span").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    crowds = moments.withColumn("within", F.sum("step").over(here)).where("payments > 0").join(carried, ["merchantId", "span"]).select(
        "merchantId", "t", "payments", (F.col("within") + F.col("carried")).alias("crowd"))
    return crowds.groupBy("merchantId").agg(
        F.max(F.struct("crowd", (-F.col("t")).alias("back"))).alias("peak"), (F.sum(F.col("crowd") * F.col("payments")) / F.sum("payments")).alias("usual_users"),
    ).select("merchantId", F.col("peak.crowd").alias("peak_users"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at"), "usual_users")
