"""Validating and decoding scoring messages with built-in JSON functions.

A message body should be one flat JSON object.  A required text field must be
a JSON string; a required number must be a finite JSON number (``2025`` and
``2025.0`` are fine; a bare ``NaN``, the string ``"x"`` or ``"12"`` are not).

Three parses of the same text answer the three questions cheaply, all inside
the JVM:

* every field as text: is it present and non-null, and what text was sent;
* the numeric fields as doubles: the JSON parser yields a double only for a
  number token (a string, boolean or object fails that field alone), and
  non-finite values are rejected afterwards;
* the two text fields as VARIANT: was the token a JSON string.

The parser accepts non-numeric tokens such as ``NaN`` so that they are
reported as bad values rather than as unreadable messages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FIELDS = ["timestamp", "town"]
NUMBER_FIELDS = ["lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age", "storey_median", "psm",
                 "month_num", "year", "town_index"]
# Required fields in the order in which problems are reported.
REQUIRED_FIELDS = TEXT_FIELDS + NUMBER_FIELDS
OPTIONAL_NUMBER = "resale_price"

_CORRUPT = "_corrupt_record"
_AS_TEXT = T.StructType([T.StructField(f, T.StringType(), True) for f in REQUIRED_FIELDS + [OPTIONAL_NUMBER]]
                        + [T.StructField(_CORRUPT, T.StringType(), True)])
_AS_NUMBER = T.StructType([T.StructField(f, T.DoubleType(), True) for f in NUMBER_FIELDS + [OPTIONAL_NUMBER]])
_AS_VARIANT = T.StructType([T.StructField(f, T.VariantType(), True) for f in TEXT_FIELDS])
_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# First and last non-blank characters must be the braces of one object.
_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"


class ParsedMessage:
    """The three parses of a message, as columns of a DataFrame."""

    def __init__(self, text: Column, number: Column, kind: Column):
        self.text, self.number, self.kind = text, number, kind

    def readable(self) -> Column:
        return self.text.isNotNull() & self.text.getField(_CORRUPT).isNull()


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    The parser stops at the end of the first value and ignores what follows.
    As the only element of an array and the last field of an object, a value
    can't be followed by anything without breaking one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), _OPTIONS)
    field = T.StructType([T.StructField("m", T.StringType()), T.StructField(_CORRUPT, T.StringType())])
    held = F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), field, {**_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
    return (F.size(listed) == 1) & held[_CORRUPT].isNull() & held["m"].isNotNull()


def parse_columns(value: Column) -> dict[str, Column]:
    """The three parses of a message body, to be added as columns in one projection.

    Each is NULL when the body is unreadable: no value, bytes that are not
    UTF-8, or text that is not exactly one JSON object.
    """
    text = value.cast("string")
    shaped = F.when(F.is_valid_utf8(text) & text.rlike(_OBJECT_SHAPE), text)
    source = F.when(_is_one_value(shaped), shaped)
    return {
        "text": F.from_json(source, _AS_TEXT, {**_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}),
        "number": F.from_json(source, _AS_NUMBER, _OPTIONS),
        "kind": F.from_json(source, _AS_VARIANT, _OPTIONS),
    }


def _present(m: ParsedMessage, field: str) -> Column:
    return m.text.getField(field).isNotNull()


def _finite(m: ParsedMessage, field: str) -> Column:
    """The JSON number as a double when it is a finite number token, else NULL."""
    d = m.number.getField(field)
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _string(m: ParsedMessage, field: str) -> Column:
    """The JSON string as sent, or NULL when the token is not a string."""
    is_string = F.schema_of_variant(m.kind.getField(field)) == "STRING"
    return F.when(is_string, m.text.getField(field))


def classify(m: ParsedMessage) -> tuple[Column, Column, Column]:
    """(accepted, reason, field) for a parsed message.

    reason is ``not_json``, else ``missing`` for the first absent or null
    required field, else ``bad_value`` for the first field of the wrong type,
    else NULL (accepted).
    """
    missing = F.coalesce(*[F.when(~_present(m, f), F.lit(f)) for f in REQUIRED_FIELDS])
    bad = F.coalesce(*([F.when(_string(m, f).isNull(), F.lit(f)) for f in TEXT_FIELDS]
                       + [F.when(_finite(m, f).isNull(), F.lit(f)) for f in NUMBER_FIELDS]))
    readable = m.readable()
    reason = (F.when(~readable, F.lit("not_json"))
               .when(missing.isNotNull(), F.lit("missing"))
               .when(bad.isNotNull(), F.lit("bad_value")))
    field = (F.when(~readable, F.lit(None).cast("string"))
              .when(missing.isNotNull(), missing)
              .otherwise(bad))
    return reason.isNull(), reason, field


def decoded_fields(m: ParsedMessage) -> list[Column]:
    """Typed fields of an accepted message: texts as sent, numbers as doubles."""
    return ([_string(m, f).alias(f) for f in TEXT_FIELDS]
            + [_finite(m, f).alias(f) for f in NUMBER_FIELDS]
            + [_finite(m, OPTIONAL_NUMBER).alias(OPTIONAL_NUMBER)])
