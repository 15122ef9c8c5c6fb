"""Merchants where card data was probably stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compromise_points(archive: DataFrame, alerts: DataFrame, work_dir: str) -> DataFrame:
    """For each merchant of the ``archive``, its customers and how many of them raised an alert after a payment there.

    ``lift`` compares their share with that of all customers of all merchants; it is null if nobody had a later alert.
    Alerts count wherever they were raised. Rows without a user or merchant take no part, and repeated rows change nothing.
    Whether any alert came after any visit follows from the last alert and the first visit, so no two tables of events are compared.
    """
    visits = archive.where(F.col("userId").isNotNull() & F.col("merchantId").isNotNull()).groupBy("merchantId", "userId").agg(
        F.min("processing_time").alias("first_visit"))
    alerted = alerts.groupBy("userId").agg(F.max("detectedAt").alias("last_alert"))
    visits.join(alerted, "userId", "left").select(
        "merchantId", "userId", F.coalesce(F.col("last_alert") > F.col("first_visit"), F.lit(False)).cast("int").alias("later"),
    ).write.mode("overwrite").parquet(work_dir)
    customers = archive.sparkSession.read.parquet(work_dir)
    usual = customers.groupBy("userId").agg(F.max("later").alias("later")).agg(F.avg("later")).scalar()
    return customers.groupBy("merchantId").agg(F.count("*").alias("customers"), F.sum("later").alias("later_alerted")).withColumn(
        "lift", F.try_divide(F.col("later_alerted") / F.col("customers"), usual))
