"""Per-user trailing window: the total and count of a user's recent payments.

A transaction's frame holds the rows of the same user that are not after it
in the per-user order ``(clock, tie-break...)`` and whose clock is greater than
``clock - window``; the row itself is included.

The plan is one hash exchange and one sort:

* rows are split into time buckets of ``bucket_micros`` per user, so a hot
  account is spread over many tasks instead of one; every row in the last
  ``window`` of a bucket is also sent to the next bucket as read-only context,
  which is all the history a row there can see;
* ``seen`` is a running aggregate in ``(clock, tie-break)`` order and
  ``expired`` a growing range aggregate up to ``clock - window``; their
  difference is the trailing value, exact on decimals and linear after the sort
  (no self-join, no per-row frame rescans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_T, _B, _CTX, _W = "_tw_t", "_tw_bucket", "_tw_context", "_tw_weight"


def trailing_window(
    df: DataFrame,
    *,
    user: str,
    clock: str,
    tie_break: list[str],
    amount: str,
    window_micros: int,
    bucket_micros: int,
    collapse_copies_of: list[str] | None = None,
    copy_ordinal_over: list[str] | None = None,
) -> DataFrame:
    """Adds ``window_total`` DECIMAL(28,2) and ``window_count`` BIGINT.

    ``collapse_copies_of``: columns identifying a message; consecutive rows
    equal on them (verbatim copies) count once and only one is returned.
    ``copy_ordinal_over``: when given, adds ``copy_ordinal``, the 0-based rank
    of a row among rows equal on these columns, so identical rows that each
    count as a transaction can still be told apart.
    """
    if bucket_micros < window_micros:
        raise ValueError("bucket_micros must be at least window_micros")
    t = F.unix_micros(F.col(clock))
    bucket = F.expr(f"({_T} - pmod({_T}, {bucket_micros}L)) div {bucket_micros}L")
    in_tail = F.expr(f"pmod({_T}, {bucket_micros}L)") >= bucket_micros - window_micros
    staged = (
        df.withColumn(_T, t)
        .withColumn(_B, bucket)
        .withColumn(_CTX, F.explode(F.when(in_tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
        .withColumn(_B, F.col(_B) + F.col(_CTX).cast("long"))
    )
    parts = [user, _B]
    ordered = Window.partitionBy(*parts).orderBy(F.col(_T), *[F.col(c) for c in tie_break])
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expired = Window.partitionBy(*parts).orderBy(F.col(_T)).rangeBetween(Window.unboundedPreceding, -window_micros)

    # The first row of a partition has no predecessor, whatever its values.
    has_prev = F.lag(F.lit(1)).over(ordered).isNotNull()
    if collapse_copies_of:
        same = [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in collapse_copies_of]
        is_copy = has_prev
        for s in same:
            is_copy = is_copy & s
        staged = staged.withColumn(_W, F.when(is_copy, F.lit(0)).otherwise(F.lit(1)))
    else:
        staged = staged.withColumn(_W, F.lit(1))

    if copy_ordinal_over:
        rn = F.row_number().over(ordered)
        same_prev = [F.lag(c).over(ordered).eqNullSafe(F.col(c)) for c in copy_ordinal_over]
        cond = has_prev
        for s in same_prev:
            cond = cond & s
        staged = staged.withColumn("_tw_rn", rn).withColumn("_tw_start", F.when(F.coalesce(cond, F.lit(False)), None).otherwise(F.col("_tw_rn")))
        staged = staged.withColumn(
            "copy_ordinal", (F.col("_tw_rn") - F.max("_tw_start").over(running)).cast("int")
        ).drop("_tw_rn", "_tw_start")

    weighted = F.when(F.col(_W) == 1, F.col(amount)).otherwise(F.lit(0).cast("decimal(18,2)"))
    staged = staged.withColumn("_tw_amt", weighted)
    seen_total = F.sum("_tw_amt").over(running)
    seen_count = F.sum(_W).over(running)
    gone_total = F.coalesce(F.sum("_tw_amt").over(expired), F.lit(0).cast("decimal(28,2)"))
    gone_count = F.coalesce(F.sum(_W).over(expired), F.lit(0))
    out = staged.withColumn("window_total", (seen_total - gone_total).cast("decimal(28,2)")).withColumn(
        "window_count", (seen_count - gone_count).cast("bigint")
    )
    return out.where(~F.col(_CTX) & (F.col(_W) == 1)).drop(_T, _B, _CTX, _W, "_tw_amt")

