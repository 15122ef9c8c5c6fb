"""Rule parameters and session helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import SparkSession

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class RuleSet:
    """Thresholds and trailing window of the three fraud rules.

    All comparisons are strict: a payment of exactly ``single_limit`` or a
    trailing total of exactly ``total_limit`` does not alert.
    """

    single_limit: Decimal = Decimal("5000")
    total_limit: Decimal = Decimal("10000")
    count_limit: int = 5
    window_seconds: float = 60.0
    # Time buckets that split each user's history across tasks; every bucket
    # also receives the last window of the previous one as read-only context.
    bucket_factor: int = 16

    @property
    def window_micros(self) -> int:
        return int(round(self.window_seconds * MICROS_PER_SECOND))

    @property
    def bucket_micros(self) -> int:
        return max(self.window_micros * self.bucket_factor, self.window_micros, 1)


DEFAULT_RULES = RuleSet()

# Severity, score and fixed wording of the detector's three alerts.
HIGH, CRITICAL, MEDIUM = "HIGH", "CRITICAL", "MEDIUM"
HIGH_SCORE, CRITICAL_SCORE, MEDIUM_SCORE = 0.85, 0.95, 0.60
RECEIPT_STATUS = "ACCEPTED"
RECEIPT_MESSAGE = "Transaction submitted for fraud detection processing"
DEFAULT_CURRENCY = "USD"
UNKNOWN_CATEGORY = "UNKNOWN"


def ensure_utc(spark: SparkSession) -> None:
    """Set what every job relies on, for the whole session: dates and JSON instants
    are rendered in UTC, and JSON objects may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a shared file system. Only a local
    session without the setting gets a private temporary folder.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="fraudlens-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder; what writes to it creates it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
