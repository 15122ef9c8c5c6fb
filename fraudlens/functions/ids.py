"""Deterministic identifiers, so reruns and stream replays give the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*parts: Column) -> Column:
    """UUID-shaped text from an md5 of the parts (nulls kept distinct from '')."""
    tagged = [F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]
    h = F.md5(F.concat_ws("\u001f", *tagged))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
