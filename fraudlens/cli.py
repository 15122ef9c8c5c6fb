"""Command-line entry point: run a job by name.

    python -m fraudlens.cli <job> [--option value ...]

Each path or address is taken from its argument, else from its environment
variable, else from the default shown in ``--help``. Streaming jobs run until
stopped unless ``--backfill`` is given, which processes what is available and
exits.
"""

from __future__ import annotations

import argparse
import logging
import os
import sys

from pyspark.sql import SparkSession

ENV = {
    "bootstrap": "FRAUDLENS_BOOTSTRAP",
    "topic": "FRAUDLENS_TOPIC",
    "source": "FRAUDLENS_SOURCE",
    "output": "FRAUDLENS_OUTPUT_PATH",
    "checkpoint": "FRAUDLENS_CHECKPOINT_PATH",
    "input": "FRAUDLENS_INPUT_PATH",
    "model": "FRAUDLENS_MODEL_PATH",
    "requests": "FRAUDLENS_REQUESTS_PATH",
}
DEFAULTS = {
    "bootstrap": None,
    "topic": "raw-transactions",
    "source": "data/txn_topic",
    "output": "data/archive",
    "checkpoint": "data/checkpoints",
    "input": "data/archive",
    "model": "data/model",
    "requests": "data/payment_requests",
}
JOBS = ["archive-stream", "archive-snapshot", "train", "retrain", "score-stream", "alert-ingest", "intake", "intake-stream"]


def resolve(args: argparse.Namespace, name: str) -> str | None:
    """Argument, then environment, then default."""
    value = getattr(args, name, None)
    if value:
        return value
    return os.environ.get(ENV[name]) or DEFAULTS[name]


def source_of(args: argparse.Namespace, default_topic: str) -> str:
    bootstrap = resolve(args, "bootstrap")
    if bootstrap:
        topic = getattr(args, "topic", None) or os.environ.get(ENV["topic"]) or default_topic
        return f"kafka://{bootstrap}/{topic}"
    return resolve(args, "source")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fraudlens", description="Run a fraud analytics job by name.")
    p.add_argument("job", choices=JOBS)
    for name in ENV:
        p.add_argument(f"--{name}", help=f"env {ENV[name]}, default {DEFAULTS[name]}")
    p.add_argument("--backfill", action="store_true", help="process what is available, then exit")
    p.add_argument("--alert-target", help="where score-stream also sends alerts: kafka://<bootstrap>/<topic> or a folder")
    p.add_argument("--publish-target", help="where intake sends accepted payments: kafka://<bootstrap>/<topic> or a folder")
    p.add_argument("--max-offsets-per-trigger", type=int, default=None,
                   help="bound each micro-batch of a Kafka source (score-stream)")
    return p


def main(argv: list[str] | None = None) -> int:
    from fraudlens.config import ensure_utc
    from fraudlens.plans.archive import write_snapshot
    from fraudlens.plans.intake import run_intake
    from fraudlens.plans.model import run_retraining_job, run_training_job
    from fraudlens.sources.tables import read_payment_requests
    from fraudlens.streaming import jobs as S

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"fraudlens-{args.job}").getOrCreate()
    ensure_utc(spark)
    trigger = S.BACKFILL_TRIGGER if args.backfill else S.DEFAULT_TRIGGER
    out, ck = resolve(args, "output"), resolve(args, "checkpoint")
    if args.job == "archive-stream":
        queries = [S.start_archive(spark, source_of(args, "raw-transactions"), out, ck, trigger)]
    elif args.job == "score-stream":
        queries = S.start_scoring(
            spark, source_of(args, "raw-transactions"), out, ck, trigger=trigger,
            max_offsets_per_trigger=args.max_offsets_per_trigger, alert_topic=args.alert_target,
        )
    elif args.job == "alert-ingest":
        queries = [S.start_alert_ingest(spark, source_of(args, "fraud-alerts"), out, ck, trigger)]
    elif args.job == "intake-stream":
        queries = [S.start_intake(spark, resolve(args, "requests"), out, ck, trigger, publish_to=args.publish_target)]
    elif args.job == "archive-snapshot":
        write_snapshot(spark, source_of(args, "raw-transactions"), out)
        return 0
    elif args.job == "train":
        result = run_training_job(spark, resolve(args, "input"), resolve(args, "model"), ck)
        logging.info("rows=%d train=%d test=%d auc=%.6f", result["total_rows"], result["train_rows"], result["test_rows"], result["auc"])
        return 0
    elif args.job == "retrain":
        run_retraining_job(spark, resolve(args, "input"), source_of(args, "raw-transactions"), resolve(args, "model"), ck)
        return 0
    else:
        run_intake(spark, read_payment_requests(spark, resolve(args, "requests")), out, args.publish_target)
        return 0
    for q in queries:
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
