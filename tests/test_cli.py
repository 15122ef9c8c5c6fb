"""Job dispatch: paths come from arguments, then environment, then defaults."""

from __future__ import annotations

import os

import pytest

from fraudlens import cli


def test_argument_then_environment_then_default(monkeypatch):
    args = cli.parser().parse_args(["archive-stream"])
    monkeypatch.delenv("FRAUDLENS_OUTPUT_PATH", raising=False)
    assert cli.resolve(args, "output") == cli.DEFAULTS["output"]
    monkeypatch.setenv("FRAUDLENS_OUTPUT_PATH", "/env/out")
    assert cli.resolve(args, "output") == "/env/out"
    args = cli.parser().parse_args(["archive-stream", "--output", "/arg/out"])
    assert cli.resolve(args, "output") == "/arg/out"


def test_bootstrap_selects_a_kafka_source(monkeypatch):
    monkeypatch.delenv("FRAUDLENS_BOOTSTRAP", raising=False)
    monkeypatch.delenv("FRAUDLENS_TOPIC", raising=False)
    args = cli.parser().parse_args(["score-stream", "--bootstrap", "broker:9092"])
    assert cli.source_of(args, "raw-transactions") == "kafka://broker:9092/raw-transactions"
    args = cli.parser().parse_args(["score-stream", "--source", "/data/topic"])
    assert cli.source_of(args, "raw-transactions") == "/data/topic"


@pytest.mark.parametrize(("job", "option", "extra"), [
    ("intake", "--publish-target", []), ("intake-stream", "--publish-target", ["--backfill"]), ("score-stream", "--alert-target", ["--backfill"])])
def test_messages_go_where_the_option_says(spark, small_dir, tmp_path, job, option, extra):
    target = str(tmp_path / "messages")
    assert cli.main([
        job, "--source", os.path.join(small_dir, "txn_topic.parquet"), "--requests", os.path.join(small_dir, "payment_requests.parquet"),
        "--output", str(tmp_path / "out"), "--checkpoint", str(tmp_path / "ck"), option, target, *extra]) == 0
    sent = spark.read.parquet(target)
    assert sent.count() > 0 and {"msg_key", "msg_value"} <= set(sent.columns)
