"""Transaction topic decoding, quarantine and the fraud detector in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_RULES, RuleSet, ensure_utc, run_dir
from fraudlens.operators.decode import BAD_FIELD, MALFORMED, TXN_FIELDS, decode_transactions
from fraudlens.operators.rules import ALERT_COLUMNS, apply_rules
from fraudlens.operators.trailing import trailing_window
from fraudlens.sources.tables import distinct_messages, read_topic, table_path

POSITION = ["source_partition", "source_offset"]
DECODED_COLUMNS = POSITION + ["arrival_ts"] + TXN_FIELDS


def topic_source(base: str, name: str = "txn_topic") -> str:
    return table_path(base, name)


def decoded_messages(messages: DataFrame) -> DataFrame:
    """All messages with typed fields and ``reject_reason`` (copies not yet collapsed)."""
    return decode_transactions(messages.select(*POSITION, "arrival_ts", "msg_value"))


def valid_transactions(messages: DataFrame) -> DataFrame:
    """Usable transactions, one row per captured row (verbatim copies still present)."""
    return decoded_messages(messages).where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)


def decode_topic(spark: SparkSession, topic: str) -> DataFrame:
    """One row per distinct usable message of the topic."""
    ensure_utc(spark)
    return distinct_messages(valid_transactions(read_topic(spark, topic)))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct unusable message: raw text and its first reason."""
    bad = decode_transactions(messages.select(*POSITION, "msg_value")).where(F.col("reject_reason").isNotNull())
    return distinct_messages(
        bad.select(*POSITION, F.col("msg_value").alias("raw_value"), F.col("reject_reason").alias("reason"))
    )


def score_transactions(
    transactions: DataFrame,
    rules: RuleSet = DEFAULT_RULES,
    *,
    clock: str = "arrival_ts",
    tie_break: list[str] = POSITION,
    keep: list[str] = POSITION,
    id_parts: list[str] = POSITION,
    collapse_copies_of: list[str] | None = POSITION,
    copy_ordinal_over: list[str] | None = None,
) -> DataFrame:
    """Alerts of the three rules over decoded transactions."""
    feats = trailing_window(
        transactions,
        user="userId",
        clock=clock,
        tie_break=tie_break,
        amount="amount",
        window_micros=rules.window_micros,
        bucket_micros=rules.bucket_micros,
        collapse_copies_of=collapse_copies_of,
        copy_ordinal_over=copy_ordinal_over,
    )
    if copy_ordinal_over:
        id_parts = list(id_parts) + ["copy_ordinal"]
    return apply_rules(feats, rules, keep=keep, id_parts=id_parts, detected_at=clock)


def detector_alerts(spark: SparkSession, topic: str, rules: RuleSet = DEFAULT_RULES, clock: str = "arrival") -> DataFrame:
    """The detector replayed in batch: alerts keyed by source position and severity.

    ``clock='arrival'`` scores by broker arrival time (the live detector);
    ``clock='event'`` uses the transaction's own timestamp, falling back to
    arrival time when it is missing.
    """
    ensure_utc(spark)
    txns = valid_transactions(read_topic(spark, topic))
    if clock == "event":
        txns = txns.withColumn("clock_ts", F.coalesce(F.col("timestamp"), F.col("arrival_ts")))
    else:
        txns = txns.withColumn("clock_ts", F.col("arrival_ts"))
    return score_transactions(txns, rules, clock="clock_ts").select(*POSITION, *ALERT_COLUMNS)


def run_detector(spark: SparkSession, topic: str, out_dir: str, rules: RuleSet = DEFAULT_RULES) -> dict[str, str]:
    """Decode once, quarantine bad messages and write the alert table.

    The decode is written first as a staging table partitioned by outcome, so
    the JSON is parsed once for both outputs and the scoring reads only the
    narrow typed rows. Returns the paths of the written tables.
    """
    ensure_utc(spark)
    staging = f"{out_dir}/decoded"
    quarantine = f"{out_dir}/quarantine"
    alerts_path = f"{out_dir}/alerts"
    decoded = decoded_messages(read_topic(spark, topic)).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    ).withColumn("raw_value", F.when(F.col("reject_reason").isNotNull(), F.col("msg_value")))
    decoded.drop("msg_value").write.mode("overwrite").partitionBy("outcome").parquet(staging)

    staged = spark.read.parquet(staging)
    rejected = staged.where(F.col("outcome") == "rejected").select(
        *POSITION, "raw_value", F.col("reject_reason").alias("reason")
    )
    distinct_messages(rejected).write.mode("overwrite").parquet(quarantine)

    txns = staged.where(F.col("outcome") == "valid").select(*DECODED_COLUMNS)
    alerts = score_transactions(txns, rules, clock="arrival_ts").select(*POSITION, *ALERT_COLUMNS)
    alerts.write.mode("overwrite").parquet(alerts_path)
    return {"decoded": staging, "quarantine": quarantine, "alerts": alerts_path}


def failfast_transactions(spark: SparkSession, topic: str, raise_on_malformed: bool = False) -> DataFrame:
    """Strict decode that stops each partition at its first unreadable message.

    A message that is not a JSON object or has a wrong-typed field stops the
    consumer: the result holds the usable messages of each partition before
    that offset. With ``raise_on_malformed`` the job fails instead.
    """
    ensure_utc(spark)
    decoded = distinct_messages(decoded_messages(read_topic(spark, topic)).select(*DECODED_COLUMNS, "reject_reason"))
    fatal = F.col("reject_reason").isin(MALFORMED, BAD_FIELD)
    if raise_on_malformed:
        # The check sits in the filter so it runs on every row (an unused
        # column holding it would be pruned away).
        failure = F.raise_error(
            F.concat(F.lit("malformed message at "), F.col("source_partition").cast("string"), F.lit(":"),
                     F.col("source_offset").cast("string"))
        )
        passes = F.when(fatal, failure).isNull() & F.col("reject_reason").isNull()
        return decoded.where(passes).select(*DECODED_COLUMNS)
    # One row per topic partition: the number of partitions bounds this side.
    stops = decoded.where(fatal).groupBy("source_partition").agg(F.min("source_offset").alias("_stop"))
    kept = decoded.join(F.broadcast(stops), "source_partition", "left")
    return kept.where(
        F.col("reject_reason").isNull() & (F.col("_stop").isNull() | (F.col("source_offset") < F.col("_stop")))
    ).select(*DECODED_COLUMNS)


# ---------------------------------------------------------------------------
# Queries over a folder of tables.


def transactions_decode(spark: SparkSession, base: str) -> DataFrame:
    """Usable transactions of the topic, one per distinct message."""
    return decode_topic(spark, topic_source(base))


def transactions_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine table of unusable messages with raw text and reason."""
    ensure_utc(spark)
    out = run_dir(spark, "quarantine")
    rejected_messages(read_topic(spark, topic_source(base))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def transactions_decode_failfast(spark: SparkSession, base: str) -> DataFrame:
    return failfast_transactions(spark, topic_source(base))


def fraud_scoring_batch(spark: SparkSession, base: str) -> DataFrame:
    """The detector in batch: quarantine, then the alert table, read back."""
    paths = run_detector(spark, topic_source(base), run_dir(spark, "fraud-scoring"))
    return spark.read.parquet(paths["alerts"])


def trailing_window_features(spark: SparkSession, base: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Each usable transaction's trailing total and count for its user."""
    ensure_utc(spark)
    txns = valid_transactions(read_topic(spark, topic_source(base)))
    feats = trailing_window(
        txns, user="userId", clock="arrival_ts", tie_break=POSITION, amount="amount",
        window_micros=rules.window_micros, bucket_micros=rules.bucket_micros, collapse_copies_of=POSITION,
    )
    return feats.select(*POSITION, "userId", "arrival_ts", "amount", "window_total", "window_count")


def _single_rule(spark: SparkSession, base: str, severity: str) -> DataFrame:
    return detector_alerts(spark, topic_source(base)).where(F.col("severity") == severity)


def rule_high_value(spark: SparkSession, base: str) -> DataFrame:
    """This rule looks at single payments: only those over the limit are kept, before copies are removed."""
    ensure_utc(spark)
    large = valid_transactions(read_topic(spark, topic_source(base))).where(F.col("amount") > F.lit(DEFAULT_RULES.single_limit))
    alone = distinct_messages(large).withColumns({"window_total": F.col("amount").cast("decimal(28,2)"), "window_count": F.lit(1).cast("bigint")})
    return apply_rules(
        alone, DEFAULT_RULES, keep=POSITION, id_parts=POSITION, detected_at="arrival_ts", severities=("HIGH",)
    ).select(*POSITION, *ALERT_COLUMNS)


def rule_window_total(spark: SparkSession, base: str) -> DataFrame:
    return _single_rule(spark, base, "CRITICAL")


def rule_velocity(spark: SparkSession, base: str) -> DataFrame:
    return _single_rule(spark, base, "MEDIUM")


def fraud_scoring_event_time(spark: SparkSession, base: str) -> DataFrame:
    return detector_alerts(spark, topic_source(base), clock="event")


CUSTOM_RULES = RuleSet(single_limit=2000, total_limit=5000, count_limit=3, window_seconds=600.0)


def fraud_scoring_custom_rules(spark: SparkSession, base: str, rules: RuleSet = CUSTOM_RULES) -> DataFrame:
    return detector_alerts(spark, topic_source(base), rules=rules)


def scoring_alert_stats(spark: SparkSession, base: str) -> DataFrame:
    from fraudlens.operators.alerts import alert_stats

    return alert_stats(detector_alerts(spark, topic_source(base)))


def scoring_alerts_for_user(spark: SparkSession, base: str, user: str = "user-5000000") -> DataFrame:
    return detector_alerts(spark, topic_source(base)).where(F.col("userId") == F.lit(user))


def live_history(txns: DataFrame, window_seconds: float = DEFAULT_RULES.window_seconds) -> DataFrame:
    """Per-user history still alive at the end of the input.

    ``end`` is the latest arrival; a user keeps the entries that arrived within
    the window before it, and users with none are evicted.
    """
    end = txns.select(F.max("arrival_ts")).scalar()
    recent = txns.where(
        F.unix_micros(F.col("arrival_ts")) > F.unix_micros(end) - F.lit(int(window_seconds * 1_000_000))
    )
    return recent.groupBy("userId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        F.max("arrival_ts").alias("newest"),
    )


def live_user_history(spark: SparkSession, base: str) -> DataFrame:
    return live_history(decode_topic(spark, topic_source(base)))


def tumbling_totals(txns: DataFrame, clock: str = "arrival_ts", size: str = "1 minute") -> DataFrame:
    """Per-user totals in fixed windows aligned to whole minutes (partial aggregation handles hot users)."""
    return txns.groupBy("userId", F.window(F.col(clock), size).alias("w")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("window_total"),
        F.count(F.lit(1)).alias("txn_count"),
    ).select(
        "userId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "window_total", "txn_count"
    )


def tumbling_window_totals(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_totals(decode_topic(spark, topic_source(base)))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined transaction messages per reason, topic partition and arrival hour.

    A monitoring view for producers sending bad messages; counts distinct
    messages, with a partial aggregation so a noisy hour costs nothing extra.
    """
    ensure_utc(spark)
    msgs = read_topic(spark, topic_source(base))
    bad = decode_transactions(msgs.select(*POSITION, "arrival_ts", "msg_value")).where(F.col("reject_reason").isNotNull())
    distinct = distinct_messages(bad.select(*POSITION, "arrival_ts", F.col("reject_reason").alias("reason")))
    return distinct.groupBy(
        "reason", "source_partition", F.date_trunc("hour", F.col("arrival_ts")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("messages"))


def merchant_alert_rates(spark: SparkSession, base: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Per merchant and arrival day (UTC): transactions, alerted transactions,
    alerts and the share of transactions that alerted.

    The number of rules a transaction fires follows from its own trailing
    total and count, so no join back to the alert rows is needed: one window
    pass, then a partial aggregation that absorbs heavily skewed merchants.
    """
    ensure_utc(spark)
    txns = valid_transactions(read_topic(spark, topic_source(base)))
    feats = trailing_window(
        txns, user="userId", clock="arrival_ts", tie_break=POSITION, amount="amount",
        window_micros=rules.window_micros, bucket_micros=rules.bucket_micros, collapse_copies_of=POSITION,
    )
    fired = (
        (F.col("amount") > F.lit(rules.single_limit)).cast("int")
        + (F.col("window_total") > F.lit(rules.total_limit)).cast("int")
        + (F.col("window_count") > F.lit(rules.count_limit)).cast("int")
    )
    per_day = feats.select("merchantId", F.to_date("arrival_ts").alias("day"), fired.alias("fired"))
    return per_day.groupBy("merchantId", "day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fired") > 0).alias("alerted_transactions"),
        F.sum("fired").cast("bigint").alias("alerts"),
    ).withColumn("alert_rate", F.col("alerted_transactions") / F.col("transactions"))
