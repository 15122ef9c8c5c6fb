"""Strict, single-pass JSON field decoding on Spark's VARIANT type.

Each message is parsed once with ``try_parse_json``. Every known field is then
classified by its JSON type (absent, null, string, number or other) and
converted with ``try_variant_get``, so a wrong type or an unconvertible value
can be told apart from an absent field without a second parse or a Python UDF.

The work is laid out as staged columns (object, field variants, field types,
typed values) so each step is evaluated once per row, and a barrier keeps the
optimizer from pushing later filters into the staged projection (which would
repeat the parse once per reference).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSENT, NULL, STRING, NUMBER, OTHER = "absent", "null", "string", "number", "other"

# A JSON string holding a plain decimal number: no separators, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A JSON string holding a number, exponent allowed (alert scores and amounts).
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO-8601 instant with a zone designator: Z or an offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})\z"

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Field decoders: how a field's JSON value becomes a typed column.
# A number in a text field keeps its spelling.
TEXT = "text"                  # JSON string, or a number as its text
DECIMAL_18_2 = "decimal18"     # number, or plain decimal text; half-up to cents
DECIMAL_18_2_NUMERIC = "decimal18n"  # number or numeric text (exponent allowed)
DECIMAL_28_2_NUMERIC = "decimal28n"
INSTANT = "instant"            # ISO-8601 text with zone, or epoch seconds
DOUBLE = "double"              # JSON number only
DOUBLE_NUMERIC = "doublen"     # number or numeric text


def object_barrier(df: DataFrame) -> DataFrame:
    """Emits the decoded rows through a generator.

    Filters on generated columns are never pushed below a generator, so a later
    ``where(reject_reason IS NULL)`` stays above the decode instead of being
    rewritten into a copy of the whole decode expression per reference.
    """
    return df.selectExpr("inline(array(struct(*)))")


def _lit(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _kind_sql(schema: str) -> str:
    numbers = ", ".join(_lit(t) for t in _NUMBER_TYPES)
    return (
        f"CASE WHEN {schema} IS NULL THEN '{ABSENT}' WHEN {schema} = 'VOID' THEN '{NULL}' "
        f"WHEN {schema} = 'STRING' THEN '{STRING}' "
        f"WHEN {schema} IN ({numbers}) OR startswith({schema}, 'DECIMAL(') THEN '{NUMBER}' ELSE '{OTHER}' END"
    )


def number_literal_sql(text: str, name: str, v: str) -> str:
    """The number of field ``name`` exactly as written in the raw ``text``.

    A parsed number loses its spelling (``1.380`` becomes ``1.38``), so the
    literal is taken from the text: of the numbers written after ``"name":``, the
    last whose value equals the parsed one. Null when none matches.
    """
    pattern = _lit('"' + name + r'"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)')
    value = lambda x: [f"try_cast({x} AS decimal(38,9))", f"try_cast({x} AS double)"]
    parsed = [f"try_variant_get({v}, '$', '{t}')" for t in ("decimal(38,9)", "double")]
    same = ", ".join(f"{a} = {b}" for a, b in zip(value("x"), parsed, strict=True))
    return f"try_element_at(filter(regexp_extract_all({text}, {pattern}, 1), x -> coalesce({same})), -1)"


def _typed_sql(v: str, k: str, decoder: str, text: str = "", name: str = "") -> tuple[str, str]:
    """(value, ok) SQL of one field from its VARIANT column ``v`` and kind column ``k``."""
    as_text = f"try_variant_get({v}, '$', 'string')"
    if decoder == TEXT:
        literal = number_literal_sql(text, name, v) if text else as_text
        value = (
            f"CASE WHEN {k} = '{STRING}' THEN {as_text} "
            f"WHEN {k} = '{NUMBER}' THEN coalesce({literal}, {as_text}) END"
        )
    elif decoder in (DECIMAL_18_2, DECIMAL_18_2_NUMERIC, DECIMAL_28_2_NUMERIC):
        type_ = "decimal(28,2)" if decoder == DECIMAL_28_2_NUMERIC else "decimal(18,2)"
        pattern = PLAIN_DECIMAL if decoder == DECIMAL_18_2 else NUMERIC_TEXT
        raw = f"try_variant_get({v}, '$', '{type_}')"
        value = (
            f"CASE WHEN {k} = '{NUMBER}' THEN {raw} "
            f"WHEN {k} = '{STRING}' AND {as_text} RLIKE {_lit(pattern)} THEN {raw} END"
        )
    elif decoder in (DOUBLE, DOUBLE_NUMERIC):
        raw = f"try_variant_get({v}, '$', 'double')"
        value = f"CASE WHEN {k} = '{NUMBER}' THEN {raw} "
        if decoder == DOUBLE_NUMERIC:
            value += f"WHEN {k} = '{STRING}' AND {as_text} RLIKE {_lit(NUMERIC_TEXT)} THEN {raw} "
        value += "END"
    elif decoder == INSTANT:
        iso = f"CASE WHEN {as_text} RLIKE {_lit(ISO_INSTANT)} THEN try_cast({as_text} AS timestamp) END"
        seconds = f"try_variant_get({v}, '$', 'decimal(38,9)')"
        epoch = f"timestamp_micros(try_cast(try_multiply({seconds}, 1000000) AS bigint))"
        value = f"CASE WHEN {k} = '{STRING}' THEN {iso} WHEN {k} = '{NUMBER}' THEN {epoch} END"
    else:
        raise ValueError(f"unknown decoder {decoder}")
    if decoder == TEXT:
        ok = f"{k} IN ('{ABSENT}', '{NULL}', '{STRING}', '{NUMBER}')"
    else:
        ok = f"({k} IN ('{ABSENT}', '{NULL}') OR ({value}) IS NOT NULL)"
    return value, ok


def with_json_fields(df: DataFrame, text_col: str, spec: dict[str, str], prefix: str = "_j") -> DataFrame:
    """Adds, for each field of ``spec``: ``{prefix}_val_{name}``, ``{prefix}_ok_{name}``
    and ``{prefix}_kind_{name}``, plus ``{prefix}_obj`` (null unless the text is one
    standard JSON object).

    The object test rejects null, empty text, invalid JSON (single quotes, NaN,
    leading zeros), non-objects and text after the object. The parser stops at
    the end of a value, so the text is put into an array before its own hash:
    the hash only comes second if nothing follows the object. Of repeated keys
    the last counts.
    Stages are written as SQL expressions so a wide decode costs a handful of
    calls into the JVM to build.
    """
    text = f"`{text_col}`"
    v, obj = f"{prefix}_v", f"{prefix}_obj"
    names = list(spec)
    mark = f"xxhash64({text})"
    staged = df.selectExpr("*", f"try_parse_json(concat('[', {text}, ',', {mark}, ']')) AS {v}")
    staged = staged.selectExpr(
        "*",
        f"CASE WHEN try_variant_get({v}, '$[1]', 'bigint') = {mark} "
        f"AND startswith(schema_of_variant(variant_get({v}, '$[0]', 'variant')), 'OBJECT<') "
        f"THEN variant_get({v}, '$[0]', 'variant') END AS {obj}",
    ).drop(v)
    paths = {n: _lit("$['" + n + "']") for n in names}
    staged = staged.selectExpr("*", *[f"variant_get({obj}, {paths[n]}, 'variant') AS {prefix}_f_{n}" for n in names])
    staged = staged.selectExpr("*", *[f"{_kind_sql(f'schema_of_variant({prefix}_f_{n})')} AS {prefix}_kind_{n}" for n in names])
    exprs = []
    for n in names:
        value, ok = _typed_sql(f"{prefix}_f_{n}", f"{prefix}_kind_{n}", spec[n], text, n)
        exprs += [f"{value} AS {prefix}_val_{n}", f"{ok} AS {prefix}_ok_{n}"]
    staged = staged.selectExpr("*", *exprs)
    return staged.drop(*[f"{prefix}_f_{n}" for n in names])


def all_ok(names: list[str], prefix: str = "_j") -> Column:
    return F.expr(" AND ".join(f"{prefix}_ok_{n}" for n in names))


def drop_staging(df: DataFrame, names: list[str], prefix: str = "_j") -> DataFrame:
    cols = [f"{prefix}_obj"]
    for n in names:
        cols += [f"{prefix}_val_{n}", f"{prefix}_ok_{n}", f"{prefix}_kind_{n}"]
    return df.drop(*cols)
