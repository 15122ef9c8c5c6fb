"""Format conversations as training text, with Spark expressions only.

Every message reads ``<|im_start|>role\\ntext<|im_end|>\\n``. Neighbouring turns of
one role share a message, with ``<|im_sep|>`` between their texts. A ``<|`` that a
text itself holds becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), so no
text can forge a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEW_LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|nl|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``formatted`` text and its ``segments``, whose texts
    joined give ``formatted`` and whose ``loss`` says what to train on.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, nulls first;
    equal turn numbers go by role and text, and repeated rows stay. A null
    role or text is empty. Only texts of the assistant count for the loss.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEW_LINE)
    turn = F.struct("turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        opens = (i == 0) | (F.get("turns", i - 1)["role"] != turn["role"])
        closes = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != turn["role"])
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.when(opens, F.concat(F.lit(START), turn["role"], F.lit("\n"))).otherwise(SEPARATOR), F.lit(False)),
            piece(turn["text"], turn["role"] == TRAINED_ROLE),
            piece(F.when(closes, END + "\n").otherwise(""), F.lit(False)))

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    quoted = lambda mark: mark.replace("|", r"\|")

    def turns(message: Column) -> Column:
        head = F.regexp_extract(message, rf"^{quoted(START)}([^\n]*)\n", 1)
        body = F.substring(message, F.length(head) + len(START) + 2, F.length(message))
        role = unescape(F.regexp_replace(head, quoted(NEW_LINE), "\n"))
        return F.transform(F.split(body, quoted(SEPARATOR)), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, quoted(END) + "\n")
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the formatted conversations, read back from the formatted text:
    number and SHA-256 of the turns, length and SHA-256 of what is trained on,
    and length of the whole."""
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
