"""JSON payload rules, written as Spark SQL expressions (JVM-side, no UDFs).

A device payload is JSON text.  Ingest accepts any single JSON value; the
analytics read a number from it.  The rules here are shared by every job so
that batch, stream and all queries agree on what counts as a reading.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number token (RFC 8259 grammar).
JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# Text accepted inside a JSON string as a number: ASCII digits only, optional
# sign, fraction and exponent.
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Bare tokens that Python's json module accepts besides standard JSON.
NON_FINITE_TOKENS = ["NaN", "Infinity", "-Infinity"]

# An object that holds nothing but a number as its member ``value``.
_ONLY_MEMBER = r'^\{[ \t\n\r]*"value"[ \t\n\r]*:[ \t\n\r]*(' + JSON_NUMBER + r")[ \t\n\r]*\}\z"

_JSON_WS_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"
_TEXT_WS_EDGES = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_trim(text) -> Column:
    """Strip JSON white space (space, tab, line feed, carriage return)."""
    return F.regexp_replace(_col(text), _JSON_WS_EDGES, "")


def _trimmed(text: Column) -> Column:
    """Like :func:`json_trim`, without a regex."""
    return F.trim(text, F.lit(" \t\n\r"))


def is_single_json_value(text) -> Column:
    """True when ``text`` holds exactly one JSON value, white space around it allowed.

    The text is read as the only element of an array, and again with a second
    element behind it.  Only a single value gives one and two elements: garbage
    (``412 x``), lists (``1, 2``) and stray brackets (``412]``, ``1],[2``) do
    not.  ``NaN`` and ``Infinity`` count as values.  NULL and empty text are
    not values.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def elements(end: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit("["), _col(text), F.lit(end)), "array<string>", strict))

    return F.coalesce(json_trim(text).isin(*NON_FINITE_TOKENS) | ((elements("]") == 1) & (elements(",0]") == 2)),
                      F.lit(False))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Written out in full, the parser becomes one method too long for the JVM to compile.
    """
    return F.transform(F.array(value), use)[0]


def _with_only_element(raw: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the value, as a variant, if ``raw`` is one JSON value; else NULL."""
    def elements(end: str) -> Column:
        return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit(end))), "$", "array<variant>")

    return _let(elements("]"), lambda found: F.when((F.size(found) == 1) & (F.size(elements(",0]")) == 2),
                                                    use(F.get(found, F.lit(0)))))


_MAX_DOUBLE = 1.7976931348623157e308


def _finite_double(text: Column) -> Column:
    # NaN and infinities fail the comparison.
    return _let(text.try_cast("double"), lambda x: F.when(F.abs(x) <= F.lit(_MAX_DOUBLE), x))


def _decimal_text_to_double(s: Column) -> Column:
    return _let(F.regexp_replace(s, _TEXT_WS_EDGES, ""),
                lambda t: F.when(t.rlike("^" + DECIMAL_TEXT + r"\z"), _finite_double(t)))


def _variant_scalar_to_double(variant: Column) -> Column:
    """Finite number, boolean (1/0) or numeric string held in a variant; else NULL."""
    def by_kind(v: Column, kind: Column) -> Column:
        return (F.when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"),
                       _finite_double(F.try_variant_get(v, "$", "double")))
                .when(kind == "BOOLEAN",
                      F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
                .when(kind == "STRING", _decimal_text_to_double(F.try_variant_get(v, "$", "string"))))

    return _let(variant, lambda v: _let(F.schema_of_variant(v), lambda kind: by_kind(v, kind)))


def _direct_value(raw: Column, t: Column) -> Column:
    return (F.when(t.rlike("^" + JSON_NUMBER + r"\z"), _finite_double(t))
            .when(t == "true", F.lit(1.0))
            .when(t == "false", F.lit(0.0))
            .when(t.startswith('"'), _with_only_element(raw, _variant_scalar_to_double)))


def _member_value(raw: Column, t: Column) -> Column:
    # One JSON value whose text starts with "{" is an object.
    return (F.when(t.rlike(_ONLY_MEMBER), _finite_double(F.regexp_extract(t, _ONLY_MEMBER, 1)))
            .when(t.startswith("{"), _with_only_element(raw, lambda v: _variant_scalar_to_double(
                F.try_variant_get(v, "$.value", "variant")))))


def numeric_value(text, member: Column | bool = False) -> Column:
    """The finite double a JSON payload stands for, else NULL.

    Numbers count as themselves, ``true``/``false`` as 1/0, and strings whose
    trimmed text is an ASCII decimal number as that number.  When ``member``
    is true (or a boolean Column, evaluated per row) an object's member
    ``value`` is read by the same rule if the payload itself is not numeric;
    this is how camera counts arrive as either ``3`` or ``{"value": 3}``.

    Those two forms, by far the most common payloads, take a regex fast path and
    never reach the JSON parser.
    """
    raw = _col(text)
    if member is False:
        return _let(_trimmed(raw), lambda t: _direct_value(raw, t))
    allow = F.lit(True) if member is True else member
    return _let(_trimmed(raw), lambda t: F.coalesce(_direct_value(raw, t), F.when(allow, _member_value(raw, t))))


def member_value(text) -> Column:
    """Finite number of an object's member ``value`` only; bare numbers do not count."""
    raw = _col(text)
    return _let(_trimmed(raw), lambda t: _member_value(raw, t))


def measurement_value(type_col="type", text="value_json") -> Column:
    """Numeric value of a stored measurement: camera rows also accept ``{"value": n}``."""
    return numeric_value(text, member=(_col(type_col) == "camera"))


def with_parsed(df, **values: Column):
    """Add parsed-value columns computed once per row.

    The values are produced by a one-row ``inline`` generator: filters on
    them (``value IS NOT NULL``) then stay above it instead of being pushed
    down with a second copy of the parser, which keeps generated code small.
    """
    row = F.struct(*[c.alias(n) for n, c in values.items()])
    return df.select("*", F.inline(F.array(row)))
