"""Shared pieces of the DuckDB reference SQL used to test the jobs.

The reference SQL restates each job's result with DuckDB's own JSON
functions and a range self-join for trailing windows, so it shares no code
path with the Spark plans it checks. Views are named after the tables.
"""

# JSON number kinds as DuckDB reports them.
NUMBER_KINDS = "('BIGINT','UBIGINT','DOUBLE')"
TEXT_OK_KINDS = "('NULL','VARCHAR','BIGINT','UBIGINT','DOUBLE')"
PLAIN_DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMERIC_TEXT_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_INSTANT_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})"
# Java whitespace: ASCII controls 9-13 and 28-31, and Unicode spaces except no-break ones.
BLANK_RE = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"


def kind(text: str, field: str) -> str:
    return f"json_type({text}, '$.\"{field}\"')"


def extract(text: str, field: str) -> str:
    return f"json_extract_string({text}, '$.\"{field}\"')"


def number_literal(text: str, field: str) -> str:
    """A number exactly as written: the first literal after the key whose value matches."""
    pattern = '"' + field + r'"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
    parsed = f"TRY_CAST({extract(text, field)} AS DECIMAL(38,9))"
    return f"list_filter(regexp_extract_all({text}, '{pattern}', 1), lambda x: TRY_CAST(x AS DECIMAL(38,9)) = {parsed})[1]"


def text_value(text: str, field: str) -> str:
    return (
        f"CASE WHEN k_{field} = 'VARCHAR' THEN {extract(text, field)} "
        f"WHEN k_{field} IN {NUMBER_KINDS} THEN coalesce({number_literal(text, field)}, {extract(text, field)}) END"
    )


def decimal_value(text: str, field: str, type_: str, pattern: str) -> str:
    e = extract(text, field)
    return (
        f"CASE WHEN k_{field} IN {NUMBER_KINDS} THEN TRY_CAST({e} AS {type_}) "
        f"WHEN k_{field} = 'VARCHAR' AND regexp_full_match({e}, '{pattern}') THEN TRY_CAST({e} AS {type_}) END"
    )


def double_value(text: str, field: str, pattern: str | None) -> str:
    e = extract(text, field)
    s = f"CASE WHEN k_{field} IN {NUMBER_KINDS} THEN TRY_CAST({e} AS DOUBLE) "
    if pattern:
        s += f"WHEN k_{field} = 'VARCHAR' AND regexp_full_match({e}, '{pattern}') THEN TRY_CAST({e} AS DOUBLE) "
    return s + "END"


def instant_value(text: str, field: str) -> str:
    e = extract(text, field)
    return (
        f"CASE WHEN k_{field} = 'VARCHAR' AND regexp_full_match({e}, '{ISO_INSTANT_RE}') THEN TRY_CAST({e} AS TIMESTAMPTZ) "
        f"WHEN k_{field} IN {NUMBER_KINDS} THEN make_timestamp(CAST(trunc(TRY_CAST({e} AS DECIMAL(38,9)) * 1000000) AS BIGINT))::TIMESTAMPTZ END"
    )


def ok(field: str, value_col: str, is_text: bool) -> str:
    if is_text:
        return f"(k_{field} IS NULL OR k_{field} IN {TEXT_OK_KINDS})"
    return f"(k_{field} IS NULL OR k_{field} = 'NULL' OR {value_col} IS NOT NULL)"


def is_object(text: str) -> str:
    valid = f"coalesce(json_valid({text}), false)"
    return f"({text} IS NOT NULL AND {valid} AND json_type(CASE WHEN {valid} THEN {text} ELSE '0' END) = 'OBJECT')"


def kinds_select(text: str, fields: list[str]) -> str:
    return ", ".join(f"CASE WHEN is_obj THEN {kind(text, f)} END AS k_{f}" for f in fields)


def stable_uuid(*parts: str) -> str:
    """DuckDB twin of the md5-based UUID-shaped ids."""
    joined = "concat_ws(chr(31), " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts) + ")"
    h = f"md5({joined})"
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
        f"substr({h},17,4) || '-' || substr({h},21,12))"
    )
