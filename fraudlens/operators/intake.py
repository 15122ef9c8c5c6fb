"""Submission API intake: decode request bodies, fill defaults, receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_CURRENCY, RECEIPT_MESSAGE, RECEIPT_STATUS
from fraudlens.functions.ids import stable_uuid
from fraudlens.functions.text import is_blank
from fraudlens.operators.decode import TXN_FIELDS, decode_transactions

DEFAULTED_COLUMNS = ["request_id", "id", "id_generated"] + [n for n in TXN_FIELDS if n != "id"]


def decode_requests(requests: DataFrame) -> DataFrame:
    """Request rows with typed fields and ``reject_reason`` (malformed or bad_field).

    Null user or amount is accepted here, as the API accepts it.
    """
    return decode_transactions(
        requests.select("request_id", "received_at", "body"), text_col="body", require_user_and_amount=False
    )


def fill_defaults(decoded: DataFrame) -> DataFrame:
    """Accepted requests with the API's defaults.

    A blank id becomes a generated id derived from the request number, so it
    is unique, stable across reruns and never equal to a submitted UUID or
    ``tx-``/``ord-`` id; a missing timestamp becomes the receipt time; a blank
    currency becomes USD. Other fields are kept verbatim.
    """
    ok = decoded.where(F.col("reject_reason").isNull())
    blank_id = is_blank(F.col("id"))
    return ok.select(
        "request_id",
        F.when(blank_id, F.concat(F.lit("gen-"), stable_uuid(F.lit("request"), F.col("request_id")))).otherwise(F.col("id")).alias("id"),
        blank_id.alias("id_generated"),
        "userId",
        "amount",
        "merchantId",
        "location",
        F.when(is_blank(F.col("currency")), F.lit(DEFAULT_CURRENCY)).otherwise(F.col("currency")).alias("currency"),
        "category",
        F.coalesce(F.col("timestamp"), F.col("received_at")).alias("timestamp"),
        "received_at",
    )


def rejected_requests(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "request_id", F.col("body").alias("raw_body"), F.col("reject_reason").alias("reason")
    )


def receipts(defaulted: DataFrame) -> DataFrame:
    return defaulted.select(
        "request_id",
        F.col("id").alias("transactionId"),
        F.lit(RECEIPT_STATUS).alias("status"),
        F.lit(RECEIPT_MESSAGE).alias("message"),
    )
