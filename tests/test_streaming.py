"""Streaming jobs: stream equals batch across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.rules import ALERT_COLUMNS
from fraudlens.plans.transactions import POSITION, decode_topic, detector_alerts, rejected_messages, tumbling_totals
from fraudlens.sources.tables import TOPIC_SCHEMA, read_topic, read_topic_stream
from fraudlens.streaming import jobs as S
from fraudlens.streaming.scoring import read_alerts


def staged_topic(spark, small_dir, parts: int, table: str = "txn_topic") -> tuple[str, list[str]]:
    """Split a sample topic by arrival time into separate files, oldest first."""
    root = tempfile.mkdtemp(prefix="topic-")
    topic = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    ranked = topic.withColumn("_m", F.unix_micros("broker_ts"))
    cuts = ranked.approxQuantile("_m", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + cuts + [None]
    folders = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_m") > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            cond = cond & (F.col("_m") <= F.lit(int(edges[i + 1])))
        path = os.path.join(root, f"part-{i}")
        ranked.where(cond).drop("_m").coalesce(1).write.parquet(path)
        folders.append(path)
    return root, folders


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("clock", ["arrival", "event"])
def test_scoring_equals_batch_whatever_the_order(spark, small_dir, clock):
    """Parts of the topic arrive newest first, with a restart between."""
    root, folders = staged_topic(spark, small_dir, 3)
    live, out, ck = (os.path.join(root, n) for n in ("live", "out", "ck"))
    os.makedirs(live)
    for i in (2, 0, 1):
        for name in os.listdir(folders[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(folders[i], name), os.path.join(live, f"{i}-{name}"))
        S.run_to_end(S.start_scoring(spark, live, out, ck, trigger=S.BACKFILL_TRIGGER, clock=clock))
    topic = os.path.join(small_dir, "txn_topic.parquet")
    same(read_alerts(spark, out).select(*POSITION, *ALERT_COLUMNS), detector_alerts(spark, topic, clock=clock))
    same(S.read_batches(spark, os.path.join(out, "quarantine")), rejected_messages(read_topic(spark, topic)))


@pytest.mark.parametrize("behind", [40, 7200])
def test_lagging_partition_loses_nothing(spark, tmp_path, behind):
    """Made-up payments: a second partition arrives later, its clock behind the first's."""
    start = dt.datetime(2026, 3, 1, 12)

    def part(partition, seconds, amount):
        return [(partition, i, None, json.dumps({"id": f"p{partition}-{i}", "userId": "u1", "amount": amount}),
                 start + dt.timedelta(seconds=seconds + 7 * i)) for i in range(10)]

    rows = [part(0, behind, 4000), part(1, 0, -3000 if behind > 60 else 900), part(1, 0, 900)[:3]]
    rows[2] = [(1, 10 + r[1], *r[2:]) for r in rows[2]]
    live, out, ck = (str(tmp_path / n) for n in ("live", "out", "ck"))
    for batch in rows:
        spark.createDataFrame(batch, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(live)
        S.run_to_end([
            *S.start_scoring(spark, live, out, ck, trigger=S.BACKFILL_TRIGGER),
            S.start_archive(spark, live, f"{out}/archive", ck, trigger=S.BACKFILL_TRIGGER),
            S.start_tumbling_totals(spark, live, f"{out}/totals", ck, trigger=S.BACKFILL_TRIGGER)])
    want = detector_alerts(spark, live)
    assert want.count() > 3
    same(read_alerts(spark, out).select(*POSITION, *ALERT_COLUMNS), want)
    assert spark.read.parquet(f"{out}/archive").count() == 23
    totals = S.read_tumbling_totals(spark, f"{out}/totals")
    same(totals, tumbling_totals(decode_topic(spark, live)))
    assert totals.agg(F.sum("txn_count")).first()[0] == 23


def stored(path: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_history_stays_bounded_over_many_batches(spark, tmp_path):
    """Made-up payments, an hour between batches; one partition is always two hours behind, and old messages come again."""
    start, live, out, ck = dt.datetime(2026, 3, 1), *(str(tmp_path / n) for n in ("live", "out", "ck"))
    rows, kept, files = [], [], []
    for hour in range(9):
        batch = []
        for partition, lag in ((0, 0), (1, 0), (2, 2)):
            if hour < lag:
                continue
            for i in range(8):
                offset, at = (hour - lag) * 8 + i, start + dt.timedelta(hours=hour - lag, seconds=5 * i + partition)
                payment = {"id": f"p{partition}-{offset}", "userId": f"u{i % 2}", "amount": 1900 + 1000 * (i == 7)}
                batch.append((partition, offset, None, json.dumps(payment), at))
        spark.createDataFrame(batch + rows[:5], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(live)
        rows += batch
        S.run_to_end(S.start_scoring(spark, live, out, ck, trigger=S.BACKFILL_TRIGGER))
        newest = f"{out}/open_payments/slot={hour % 2}"
        kept.append(spark.read.parquet(newest).count())
        files.append(stored(f"{out}/open_payments") + stored(f"{out}/offsets"))
    assert kept[-1] == kept[-2] == kept[4] < 60 and max(files[4:]) <= max(files[1:4]) + 4
    assert spark.read.parquet(f"{out}/offsets/slot=0").count() == 3
    want = detector_alerts(spark, live)
    assert want.count() > 20
    same(read_alerts(spark, out).select(*POSITION, *ALERT_COLUMNS), want)


def test_intake_and_archive_streams_resume_without_duplicates(spark, small_dir):
    from fraudlens.plans import archive as AR
    from fraudlens.plans import intake as IN

    def split_by(table, column, parts):
        root = tempfile.mkdtemp(prefix=f"{table}-")
        df = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).withColumn("_m", F.unix_micros(column))
        cuts = [None] + df.approxQuantile("_m", [i / parts for i in range(1, parts)], 0.0) + [None]
        folders = []
        for i in range(parts):
            cond = F.lit(True)
            if cuts[i] is not None:
                cond = cond & (F.col("_m") > F.lit(int(cuts[i])))
            if cuts[i + 1] is not None:
                cond = cond & (F.col("_m") <= F.lit(int(cuts[i + 1])))
            path = os.path.join(root, f"part-{i}")
            df.where(cond).drop("_m").coalesce(1).write.parquet(path)
            folders.append(path)
        live = os.path.join(root, "live")
        os.makedirs(live)
        return live, folders

    def feed(live, folder, i):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(live, f"{i}-{name}"))

    work = tempfile.mkdtemp(prefix="resume-")
    req_live, req_parts = split_by("payment_requests", "received_at", 2)
    topic_live, topic_parts = split_by("txn_topic", "broker_ts", 2)
    archive_out = os.path.join(work, "archive")
    for i in range(2):
        feed(req_live, req_parts[i], i)
        feed(topic_live, topic_parts[i], i)
        S.run_to_end([
            S.start_intake(spark, req_live, os.path.join(work, "intake"), os.path.join(work, "ck"), trigger=S.BACKFILL_TRIGGER),
            S.start_archive(spark, topic_live, archive_out, os.path.join(work, "ck"), trigger=S.BACKFILL_TRIGGER),
        ])
    published = S.read_batches(spark, os.path.join(work, "intake", "published"))
    expected = IN.transaction_intake(spark, small_dir)
    assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0
    fields = ["id", "userId", "amount", "merchantId", "location", "currency", "category", "timestamp"]
    archived = spark.read.parquet(archive_out).select(*fields)
    decoded = AR.archive_decode(spark, small_dir).select(*fields)
    assert archived.exceptAll(decoded).count() == 0 and decoded.exceptAll(archived).count() == 0


def test_one_block_of_messages_is_spread(spark, tmp_path):
    text = F.concat(*(F.sha2(F.concat("id", F.lit(str(i))).cast("binary"), 256) for i in range(4)))
    messages = spark.range(40_000).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"), F.lit(None).cast("string").alias("msg_key"),
        text.alias("msg_value"), F.timestamp_seconds("id").alias("broker_ts"))
    messages.coalesce(1).write.parquet(f"{tmp_path}/topic")
    sizes = []

    def measure(batch, batch_id):
        new = S.one_per_message(batch, batch_id, f"{tmp_path}/topic", f"{tmp_path}/offsets")
        sizes.extend(r["count"] for r in new.groupBy(F.spark_partition_id()).agg(F.count("msg_value").alias("count")).collect())

    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "256k")  # many splits, of which one holds the block
    try:
        stream = read_topic_stream(spark, f"{tmp_path}/topic").writeStream.foreachBatch(measure)
        S.run_to_end([stream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()])
    finally:
        spark.conf.set(split, before)
    assert sum(sizes) == 40_000 and max(sizes) < 20_000


@pytest.mark.parametrize("planned", [None, 2])
def test_scoring_spreads_one_block_of_payments(spark, tmp_path, monkeypatch, planned):
    """Made-up payments; the file has many splits, of which one holds them all. The session may plan too few tasks for them."""
    topic, out, ck = (str(tmp_path / n) for n in ("topic", "out", "ck"))
    merchant = F.sha2(F.col("id").cast("string").cast("binary"), 512)
    text = F.format_string('{"userId": "u%d", "amount": 1, "merchantId": "%s"}', "id", merchant)
    payments = spark.range(40_000).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"), F.lit(None).cast("string").alias("msg_key"),
        text.alias("msg_value"), F.timestamp_seconds("id").alias("broker_ts"))
    payments.coalesce(1).write.parquet(topic)
    sizes = []

    def measure(valid, *_):
        sizes.extend(r["count"] for r in valid.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(S, "score_arrivals", measure)
    split, shuffled = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    before = {name: spark.conf.get(name) for name in (split, shuffled)}
    spark.conf.set(split, "128k")
    spark.conf.set(shuffled, planned or before[shuffled])
    try:
        S.run_to_end(S.start_scoring(spark, topic, out, ck, trigger=S.BACKFILL_TRIGGER))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 40_000 and max(sizes) < 20_000
