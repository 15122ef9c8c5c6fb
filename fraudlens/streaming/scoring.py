"""Continuous fraud scoring that stays right when payments arrive late.

Both ways of scoring write the same alert table: each micro-batch adds the alerts that are new
or corrected, and marks those that no longer hold. The newest entry of an alert counts.

By arrival time, no payment can arrive before the point that every topic partition has passed.
Only payments from one window before that point on can still matter; a batch reads and
replaces just these, however long the stream has been running.

By event time, a payment may come days late, so the whole history is kept, by day. A batch scores again
the stretches of each user's history that its payments touch and reads only the days of these. A stretch
covers a fixed span of the clock, so a busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import RuleSet
from fraudlens.operators.encode import alert_json
from fraudlens.operators.rules import ALERT_COLUMNS
from fraudlens.plans.transactions import POSITION, score_transactions
from fraudlens.sources.sinks import write_messages
from fraudlens.streaming.progress import slot

PAYMENT_COLUMNS = [*POSITION, "arrival_ts", "clock_ts", "userId", "id", "merchantId", "location", "amount"]
PAYMENT_SCHEMA = (
    "source_partition INT, source_offset BIGINT, arrival_ts TIMESTAMP, clock_ts TIMESTAMP, userId STRING, id STRING, "
    "merchantId STRING, location STRING, amount DECIMAL(18,2)"
)
OPEN_SCHEMA = f"{PAYMENT_SCHEMA}, said ARRAY<STRUCT<alertId: STRING, reason: STRING, clock_ts: TIMESTAMP>>"
ALERT_SCHEMA = (
    "source_partition INT, source_offset BIGINT, arrival_ts TIMESTAMP, clock_ts TIMESTAMP, alertId STRING, transactionId STRING, "
    "userId STRING, reason STRING, score DOUBLE, transactionAmount DECIMAL(18,2), windowTotal DECIMAL(28,2), merchantId STRING, "
    "location STRING, detectedAt TIMESTAMP, severity STRING, withdrawn BOOLEAN, day STRING, batch BIGINT"
)
ALERT_TABLE = [*POSITION, "arrival_ts", "clock_ts", *ALERT_COLUMNS]
UNIT = ["userId", "stretch"]


def _stretch(micros: Column, rules: RuleSet) -> Column:
    return F.floor(micros / F.lit(rules.bucket_micros)).cast("bigint")


def _day(clock: Column) -> Column:
    return F.date_format(clock, "yyyy-MM-dd")


def _stretch_day(stretch: Column, rules: RuleSet) -> Column:
    return _day(F.timestamp_micros(stretch * F.lit(rules.bucket_micros)))


def _read_days(spark: SparkSession, path: str, days: list[str], schema: str) -> DataFrame:
    """Those of ``days`` that a table partitioned by day has; no other folder is listed."""
    folders = f"{path}/day={{{','.join(days)}}}"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders)
    if not days or not pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(folders)


def _add(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's rows to a table by day; running the batch again replaces them."""
    placed = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path)


def _newest(alerts: DataFrame) -> DataFrame:
    """The alerts that hold, each as last written."""
    last = alerts.groupBy("alertId").agg(F.max_by(F.struct("*"), "batch").alias("last"))
    return last.select("last.*").where("not withdrawn")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alert table as it stands."""
    return _newest(spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts")).select(*ALERT_TABLE)


def _record_changes(scored: DataFrame, earlier: DataFrame, batch_id: int, out_dir: str, alert_target: str) -> None:
    """Write what differs between the alerts of a new scoring and the ``earlier`` ones (alertId, reason,
    clock_ts) of the same payments, and send new and corrected alerts to ``alert_target``."""
    news = scored.join(earlier, ["alertId", "reason"], "left_anti").select(*ALERT_TABLE, F.lit(False).alias("withdrawn"))
    gone = earlier.join(scored, "alertId", "left_anti").select("alertId", "clock_ts", F.lit(True).alias("withdrawn"))
    changes = news.unionByName(gone, allowMissingColumns=True).withColumn("day", _day(F.col("clock_ts"))).persist()
    _add(changes, f"{out_dir}/alerts", batch_id)
    messages = changes.where("not withdrawn").select(F.lit(None).cast("string").alias("msg_key"), alert_json().alias("msg_value"))
    write_messages(messages, alert_target)
    changes.unpersist()


def score_arrivals(
    payments: DataFrame, batch_id: int, out_dir: str, rules: RuleSet, alert_target: str, before: int | None, after: int | None,
) -> None:
    """Score one micro-batch of valid payments by arrival time (``clock_ts``).

    ``before`` and ``after`` are the points, in microseconds, that all topic partitions had passed before this
    batch and with it; None if one has not been heard of. Alerts of payments older than ``before`` are final.
    """
    spark, path = payments.sparkSession, f"{out_dir}/open_payments"
    open_ = spark.read.schema(OPEN_SCHEMA).parquet(slot(path, batch_id - 1)) if batch_id else spark.createDataFrame([], OPEN_SCHEMA)
    new = payments.select(*PAYMENT_COLUMNS).dropDuplicates(POSITION)
    users = new.select("userId").distinct()
    touched = open_.join(users, "userId", "left_semi").unionByName(new, allowMissingColumns=True).persist()

    clock = F.unix_micros("clock_ts")
    undecided = F.lit(True) if before is None else clock >= before
    scored = score_transactions(touched, rules, clock="clock_ts", keep=[*POSITION, "arrival_ts", "clock_ts"]).where(undecided).persist()
    _record_changes(scored, touched.where(undecided).select(F.inline("said")), batch_id, out_dir, alert_target)

    said = scored.groupBy(*POSITION).agg(F.collect_list(F.struct("alertId", "reason", "clock_ts")).alias("says"))
    rest = open_.join(users, "userId", "left_anti")
    kept = rest.unionByName(
        touched.join(said, POSITION, "left").withColumn("said", F.when(undecided, F.col("says")).otherwise(F.col("said"))).drop("says"))
    if after is not None:
        kept = kept.where(clock > after - rules.window_micros)
    kept.write.mode("overwrite").parquet(slot(path, batch_id))
    touched.unpersist()
    scored.unpersist()


def score_events(payments: DataFrame, batch_id: int, out_dir: str, rules: RuleSet, alert_target: str) -> None:
    """Score one micro-batch of valid payments, copies included, by the time in ``clock_ts``, however late they come."""
    spark, history, micros = payments.sparkSession, f"{out_dir}/payments", F.unix_micros("clock_ts")
    stretch = _stretch(micros, rules)
    _add(payments.select(*PAYMENT_COLUMNS, _stretch_day(stretch, rules).alias("day")), history, batch_id)

    # A payment counts for its own stretch and, near the end, for the next one.
    until = _stretch(micros + F.lit(rules.window_micros - 1), rules)
    touched = payments.select("userId", F.explode(F.array_distinct(F.array(stretch, until))).alias("stretch")).distinct().persist()
    # Each stretch also needs the payments just before it.
    needed = touched.select("userId", F.explode(F.array(F.col("stretch"), F.col("stretch") - 1)).alias("stretch")).distinct()
    days = [r[0] for r in needed.select(_stretch_day(F.col("stretch"), rules)).distinct().collect()]  # one row for each day touched

    def of_days(path: str, schema: str) -> DataFrame:
        known = _read_days(spark, path, days, schema).where(F.col("batch") <= batch_id)
        return known.withColumn("stretch", stretch)

    relevant = of_days(history, f"{PAYMENT_SCHEMA}, day STRING, batch BIGINT").join(needed, UNIT, "left_semi")
    scored = score_transactions(relevant, rules, clock="clock_ts", keep=[*POSITION, "arrival_ts", "clock_ts", "stretch"])
    scored = scored.join(touched, UNIT, "left_semi").drop("stretch").persist()
    earlier = _newest(of_days(f"{out_dir}/alerts", ALERT_SCHEMA).where(F.col("batch") < batch_id)).join(touched, UNIT, "left_semi")
    _record_changes(scored, earlier.select("alertId", "reason", "clock_ts"), batch_id, out_dir, alert_target)
    scored.unpersist()
    touched.unpersist()
