"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations
from fraudlens.plans import archive as AR
from fraudlens.plans import transactions as T


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_has_one_hash_exchange_and_one_sort(spark, small_dir):
    plan = plan_text(T.detector_alerts(spark, T.topic_source(small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
    assert "userId" in plan.split("Exchange hashpartitioning", 1)[1].split("\n", 1)[0]


def test_day_read_pushes_the_filter_to_parquet(spark, small_dir):
    df = AR.archive_day_read(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "EqualTo(date_partition,2026-02-14)" in plan


def test_decode_reads_only_the_columns_it_needs(spark, small_dir):
    plan = plan_text(T.transactions_decode(spark, small_dir))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0] if "ReadSchema: " in plan else plan
    assert "msg_key" not in schema
