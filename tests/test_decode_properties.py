"""Property test: the Spark decoder against a plain-Python decoder written
from the decoding rules, on generated messages (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from fraudlens.operators.decode import TXN_FIELDS, decode_transactions

TEXT = ["id", "userId", "merchantId", "location", "currency", "category"]
PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})")
BAD = object()


class Num(str):
    """A JSON number, kept as written."""


def strict_loads(text):
    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=no_dups, parse_constant=no_constants, parse_float=Num, parse_int=Num)


def to_cents(value):
    try:
        q = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return BAD
    return q if abs(q) < Decimal("1e16") else BAD


def expected(text):
    """(reason, fields) by the decoding rules."""
    if text is None:
        return "malformed", None
    try:
        obj = strict_loads(text)
    except Exception:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    out = {}
    for name in TXN_FIELDS:
        if name not in obj or obj[name] is None:
            out[name] = None
            continue
        v = obj[name]
        if name in TEXT:
            if isinstance(v, str):
                out[name] = str(v)
            else:
                return "bad_field", None
        elif name == "amount":
            if isinstance(v, Num):
                out[name] = to_cents(Decimal(v))
            elif isinstance(v, str) and PLAIN.fullmatch(v):
                out[name] = to_cents(v)
            else:
                out[name] = BAD
            if out[name] is BAD:
                return "bad_field", None
        else:
            if isinstance(v, Num):
                micros = int((Decimal(v) * 1_000_000).to_integral_value(rounding="ROUND_DOWN"))
                out[name] = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
            elif isinstance(v, str) and ISO.fullmatch(v):
                out[name] = dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
            else:
                return "bad_field", None
    if out["userId"] is None:
        return "missing_user", None
    if out["amount"] is None:
        return "missing_amount", None
    return None, out


words = st.text(alphabet="abcXYZ09 -_é東\t", max_size=6)
ints = st.integers(min_value=-(10**12), max_value=10**12).map(str)
decimals = st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False, allow_infinity=False).map(str)
instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
    lambda d: d.strftime("%Y-%m-%dT%H:%M:%S") + st_choice_fraction(d) + "Z"
)


def st_choice_fraction(d):
    return ["", ".%03d" % (d.microsecond // 1000), ".%06d" % d.microsecond][d.microsecond % 3]


# Text fields keep a number's spelling; numbers beyond DECIMAL(38,9) (such as
# 1e30) are left out of them, as those are rendered in canonical form.
text_values = st.one_of(
    st.just("1e2"), st.just("-0.50"),
    words.map(json.dumps), ints, decimals, decimals.map(lambda s: json.dumps(s)), st.just("null"),
    st.just("true"), st.just('{"a":1}'), st.just("[1]"), st.just('"1,000.50"'),
    instants.map(json.dumps), st.just('"yesterday"'),
)
field_values = st.one_of(text_values, st.just("1e30"))


@st.composite
def messages(draw):
    parts = []
    for name in TXN_FIELDS + ["note"]:
        if draw(st.booleans()) or name in ("userId", "amount"):
            if name == "timestamp":
                epochs = st.integers(min_value=0, max_value=4_000_000_000).map(str)
                fractional = st.decimals(min_value=0, max_value=4_000_000_000, places=3).map(str)
                value = draw(st.one_of(
                    instants.map(json.dumps), epochs, fractional, st.just("null"), st.just("true"),
                    st.just('"yesterday"'), st.just("[1]"), words.map(json.dumps),
                ))
            elif name == "amount" and draw(st.booleans()):
                value = draw(st.one_of(decimals, decimals.map(json.dumps)))
            elif name in TEXT or name == "note":
                value = draw(text_values)
            else:
                value = draw(field_values)
            parts.append(f'"{name}":{value}')
    text = "{" + ",".join(parts) + "}"
    mangle = draw(st.sampled_from(["none"] * 6 + ["truncate", "quotes", "tail", "empty", "null", "array"]))
    if mangle == "truncate":
        text = text[: max(1, len(text) // 2)]
    elif mangle == "quotes":
        text = text.replace('"', "'")
    elif mangle == "tail":
        text = text + " x"
    elif mangle == "empty":
        text = ""
    elif mangle == "null":
        text = "null"
    elif mangle == "array":
        text = "[" + text + "]"
    return text


@settings(
    max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(st.lists(messages(), min_size=150, max_size=150))
def test_decoder_matches_plain_python_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n INT, msg_value STRING")
    got = {r["n"]: r for r in decode_transactions(df).collect()}
    for i, text in enumerate(values):
        reason, fields = expected(text)
        row = got[i]
        assert row["reject_reason"] == reason, (text, row["reject_reason"], reason)
        if fields:
            for name in TXN_FIELDS:
                assert row[name] == fields[name], (text, name, row[name], fields[name])
