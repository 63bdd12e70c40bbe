"""JSON values read through Spark's VARIANT type.

Bodies and messages are parsed once with ``try_parse_json``; fields are then
read by path. VARIANT keeps each JSON value's own type, so a number, a quoted
number, ``true`` and ``null`` stay distinguishable, which the feeds' rules
need, and the work stays in the JVM.

Strict JSON has no ``NaN``, but producers that serialise floats the Python way
send the bare token. Text that fails to parse and contains ``NaN`` is parsed
again with each bare token replaced by a marker string; :func:`is_nan_token`
recognises the marker afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for a bare NaN token. JSON text cannot hold a raw NUL character,
# so no string sent by a producer decodes to this value unless it spelled the
# escapes out on purpose.
NAN_MARKER = "\u0000NaN\u0000"

# A whole string (group 1) or a bare NaN. Both get the marker behind group 1,
# and the markers right after a string's closing quote are taken out again.
_STRING_OR_NAN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|NaN'
_NAN_REPLACEMENT = '$1"\\\\u0000NaN\\\\u0000"'
_MARKER_AFTER_STRING = '""\\u0000NaN\\u0000"'

# Scalar type names reported by schema_of_variant for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Text that reads as a decimal number (optional sign, fraction, exponent).
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_json_text(text: Column) -> Column:
    """VARIANT of ``text``; NULL when it is not one JSON value (bare NaN tokens allowed).

    The parser stops after the first value, so the text is parsed as a field
    with another one behind it: anything after the value then breaks the
    object or adds to its fields.
    """
    retry = F.replace(F.regexp_replace(text, _STRING_OR_NAN, _NAN_REPLACEMENT), F.lit(_MARKER_AFTER_STRING), F.lit('"'))

    def framed(body: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit(',"end":1}')))

    frame = F.coalesce(framed(text), F.when(text.contains("NaN"), framed(retry)))
    return F.transform(F.array(frame), lambda f: F.when(
        F.size(F.try_variant_get(f, "$", "map<string,variant>")) == 2, F.try_variant_get(f, "$.value", "variant")))[0]


def variant_type(v: Column) -> Column:
    """JSON type name of a scalar VARIANT (``BIGINT``, ``STRING``, ``BOOLEAN``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null (an absent field is SQL NULL instead)."""
    return F.is_variant_null(v)


def is_number(v: Column) -> Column:
    return variant_type(v).rlike(_NUMBER_TYPES)


def is_nan_token(v: Column) -> Column:
    return (variant_type(v) == "STRING") & (F.try_variant_get(v, "$", "string") == F.lit(NAN_MARKER))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    """Double value of a number, a numeric string, a boolean or a NaN token."""
    return F.when(is_nan_token(v), F.lit(float("nan"))).otherwise(F.try_variant_get(v, "$", "double"))


def is_loose_number(v: Column) -> Column:
    """API-cell rule: a number, ``true``/``false``, or a string reading as a decimal or ``NaN``."""
    t = variant_type(v)
    text = as_string(v)
    return (
        is_number(v)
        | (t == "BOOLEAN")
        | ((t == "STRING") & (text.rlike(DECIMAL_TEXT) | (text == "NaN")))
        | is_nan_token(v)
    )


def evaluate_once(df, keep, exprs):
    """Select ``keep`` and ``exprs``, computing ``exprs`` exactly once per row.

    The expressions are wrapped in a one-element ``inline`` generator. A
    later filter on their results then stays above the generator instead of
    being pushed below it with each reference replaced by the (expensive)
    expression it names, which would re-parse the JSON for every use.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))
