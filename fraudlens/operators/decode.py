"""Decoders for transaction and alert messages.

Three policies, as the services apply them:

* transactions for scoring are strict: a message is usable only when it is a
  JSON object with well-typed known fields and a user and an amount; every
  other message gets exactly one quarantine reason;
* the archive decode is permissive: a wrong-typed field nulls itself, an
  unreadable message nulls all fields, and no row is dropped;
* the alert service skips unreadable alerts and defaults a missing score to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fraudlens.functions import json_fields as J

TXN_FIELDS = ["id", "userId", "amount", "merchantId", "location", "currency", "category", "timestamp"]
ALERT_FIELDS = [
    "alertId", "transactionId", "userId", "reason", "score", "transactionAmount",
    "windowTotal", "merchantId", "location", "detectedAt", "severity",
]

MALFORMED, BAD_FIELD, MISSING_USER, MISSING_AMOUNT = "malformed", "bad_field", "missing_user", "missing_amount"

TXN_SPEC = {
    "id": J.TEXT, "userId": J.TEXT, "amount": J.DECIMAL_18_2, "merchantId": J.TEXT,
    "location": J.TEXT, "currency": J.TEXT, "category": J.TEXT, "timestamp": J.INSTANT,
}
ARCHIVE_SPEC = {**{n: J.TEXT for n in TXN_FIELDS}, "amount": J.DOUBLE}
ALERT_SPEC = {
    "alertId": J.TEXT, "transactionId": J.TEXT, "userId": J.TEXT, "reason": J.TEXT,
    "score": J.DOUBLE_NUMERIC, "transactionAmount": J.DECIMAL_18_2_NUMERIC,
    "windowTotal": J.DECIMAL_28_2_NUMERIC, "merchantId": J.TEXT, "location": J.TEXT,
    "detectedAt": J.INSTANT, "severity": J.TEXT,
}


def _ok_all(names: list[str]) -> str:
    return " AND ".join(f"_j_ok_{n}" for n in names)


def decode_transactions(messages: DataFrame, text_col: str = "msg_value", require_user_and_amount: bool = True) -> DataFrame:
    """Adds the eight typed transaction fields and ``reject_reason``.

    ``reject_reason`` is null for a usable message, otherwise the first of
    malformed, bad_field, missing_user, missing_amount that applies. Field
    columns are null on rejected rows.
    """
    staged = J.with_json_fields(messages, text_col, TXN_SPEC)
    reason = f"CASE WHEN _j_obj IS NULL THEN '{MALFORMED}' WHEN NOT ({_ok_all(TXN_FIELDS)}) THEN '{BAD_FIELD}' "
    if require_user_and_amount:
        reason += f"WHEN _j_val_userId IS NULL THEN '{MISSING_USER}' WHEN _j_val_amount IS NULL THEN '{MISSING_AMOUNT}' "
    staged = staged.selectExpr("*", reason + "END AS reject_reason")
    out = staged.selectExpr("*", *[f"CASE WHEN reject_reason IS NULL THEN _j_val_{n} END AS `{n}`" for n in TXN_FIELDS])
    return J.object_barrier(J.drop_staging(out, TXN_FIELDS))


def decode_archive_records(messages: DataFrame, text_col: str = "msg_value") -> DataFrame:
    """Adds the archive's eight fields (amount DOUBLE, timestamp text) and ``is_corrupt``.

    A wrong-typed field nulls only itself; an unreadable message nulls all
    eight. ``is_corrupt`` marks both cases.
    """
    staged = J.with_json_fields(messages, text_col, ARCHIVE_SPEC)
    out = staged.selectExpr(
        "*",
        *[f"CASE WHEN _j_ok_{n} THEN _j_val_{n} END AS `{n}`" for n in TXN_FIELDS],
        f"(_j_obj IS NULL OR NOT ({_ok_all(TXN_FIELDS)})) AS is_corrupt",
    )
    return J.object_barrier(J.drop_staging(out, TXN_FIELDS))


def decode_alerts(messages: DataFrame, text_col: str = "msg_value") -> DataFrame:
    """Adds the eleven alert fields and ``is_readable``.

    Strings take JSON strings or numbers as text; score a number or numeric
    string, 0.0 when absent or null; amounts are rounded half-up to cents;
    detectedAt is ISO-8601 with a zone or epoch seconds.
    """
    staged = J.with_json_fields(messages, text_col, ALERT_SPEC)
    staged = staged.selectExpr("*", f"coalesce(_j_obj IS NOT NULL AND {_ok_all(ALERT_FIELDS)}, false) AS is_readable")
    values = {n: f"_j_val_{n}" for n in ALERT_FIELDS}
    values["score"] = "coalesce(_j_val_score, 0.0D)"
    out = staged.selectExpr("*", *[f"CASE WHEN is_readable THEN {values[n]} END AS `{n}`" for n in ALERT_FIELDS])
    return J.object_barrier(J.drop_staging(out, ALERT_FIELDS))
