"""Wire encoders: transactions and alerts as JSON message values.

Null fields are omitted, decimals are JSON numbers with two decimals and
instants are ISO-8601 UTC text with microseconds and a trailing ``Z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.operators.decode import ALERT_FIELDS, TXN_FIELDS

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}


def transaction_json(prefix: str = "") -> Column:
    """JSON text of the eight transaction fields (the session zone must be UTC)."""
    return F.to_json(F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in TXN_FIELDS]), JSON_OPTIONS)


def alert_json() -> Column:
    return F.to_json(F.struct(*[F.col(n) for n in ALERT_FIELDS]), JSON_OPTIONS)
