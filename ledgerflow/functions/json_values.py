"""Typed reads of JSON message values.

A message is decoded once with ``from_json(raw, 'map<string,variant>')``. The
variant keeps the JSON kind of every value (string, integer, decimal, double,
boolean, null, object, array), so a quoted ``"12"`` and a bare ``12`` stay
distinguishable, a missing key (SQL NULL) differs from an explicit ``null``
(variant null), and a bare ``NaN`` is kept. Everything runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Event-time layout: date, space or T, time, 0 to 6 fractional digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def decode(raw: Column) -> Column:
    """JSON object text to ``map<string, variant>``; null when the whole text is not one JSON object.

    The parser stops at the first complete value, so the text is parsed as the first of two list items. The
    second holds the text's own digest: no text can close the list early, or add items, and still end with it.
    """
    digest = F.sha2(raw, 256)
    items = F.from_json(F.concat(F.lit("["), raw, F.lit(',{"'), digest, F.lit('":0}]')),
                        "array<map<string,variant>>", JSON_OPTIONS)
    whole = F.filter(F.array(F.struct(items.alias("items"))),
                     lambda x: (F.size(x["items"]) == 2) & F.map_contains_key(x["items"][1], digest))
    return F.get(whole, F.lit(0))["items"][0]


def kind(v: Column) -> Column:
    """The JSON kind of a variant value as Spark names it (BIGINT, STRING, VOID, ...)."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return kind(v) == F.lit("STRING")


def is_integer(v: Column) -> Column:
    """An integral JSON literal (no fraction or exponent) that fits 64 bits; ``12.0`` is none."""
    return kind(v) == F.lit("BIGINT")


def is_number(v: Column) -> Column:
    """Any JSON number, bare NaN and Infinity included."""
    k = kind(v)
    return (k == F.lit("BIGINT")) | (k == F.lit("DOUBLE")) | (k == F.lit("FLOAT")) | k.startswith("DECIMAL")


def _get(v: Column, type_name: str) -> Column:
    return F.try_variant_get(v, "$", type_name)


def as_text(v: Column) -> Column:
    """A JSON string unchanged; null for null and every other kind."""
    return F.when(is_string(v), _get(v, "string"))


def as_id(v: Column) -> Column:
    """A JSON integer, or a string of digits, as BIGINT; anything else null."""
    s = _get(v, "string")
    return (F.when(is_integer(v), _get(v, "bigint"))
             .when(is_string(v) & s.rlike(DIGITS_PATTERN), s.try_cast("bigint")))


def as_code(v: Column) -> Column:
    """PIN or CVC: a JSON integer or a string of digits as INT; '', '\\N', null, other text null."""
    s = _get(v, "string")
    return (F.when(is_integer(v), _get(v, "int"))
             .when(is_string(v) & s.rlike(DIGITS_PATTERN), s.try_cast("int")))


def as_money(v: Column) -> Column:
    """A JSON number or numeric string rounded to cents, halves away from zero."""
    s = _get(v, "string")
    exact = (F.when(is_number(v) & ~s.isin("NaN", "Infinity", "-Infinity"), _get(v, "decimal(38,18)"))
              .when(is_string(v), F.trim(s).try_cast("decimal(38,18)")))
    return F.round(exact, 2).try_cast("decimal(18,2)")


def as_status(v: Column) -> Column:
    """A JSON number with an integral value as INT; text, null and fractions null."""
    d = _get(v, "double")
    return F.when(is_number(v) & ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0)),
                  d.cast("int"))


def as_measure(v: Column) -> Column:
    """A JSON number as DOUBLE (bare NaN stays NaN); null and any text null."""
    return F.when(is_number(v), _get(v, "double"))


def as_event_time(v: Column) -> Column:
    """ISO event time text read as UTC; any other layout, empty text or null gives null."""
    s = as_text(v)
    return F.when(s.rlike(EVENT_TIME_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def type_value(m: Column) -> Column:
    """The message's ``type`` when it is a JSON string."""
    return as_text(m["type"])
