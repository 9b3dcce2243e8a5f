"""Parsing raw CSV text into typed values.

Raw sale batches arrive as untyped text with spreadsheet-style missing
markers, stray white space and mistyped numbers.  These helpers turn such
text into dates and numbers with built-in expressions only, so they run in
whole-stage code generation and never throw under ANSI mode: anything that
does not have the expected form becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet and CSV exports use for a missing value.  A field that
# is NULL, empty, or exactly one of these is treated as missing.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# A decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.  ASCII digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# White space removed around numbers and months: blank, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """The text unchanged, or NULL when it is empty or a missing-value marker."""
    c = _col(c)
    return F.when(c.isNull() | (c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def _matching(c: Column | str, pattern: str) -> Column:
    """The text without surrounding white space if all of it has this form, else an empty text; cleaned only once."""
    return F.regexp_extract(strip_space(missing_to_null(c)), pattern, 0)


def parse_month(c: Column | str) -> Column:
    """Text ``yyyy-MM`` (day 1) or ``yyyy-MM-dd`` to a date; otherwise NULL.

    Surrounding white space is ignored.  The calendar date must exist, so
    ``2011-00``, ``1999-13`` and ``2011-02-30`` are NULL, as are other layouts
    such as ``Mar 2005`` or ``1997/04``.
    """
    return _matching(c, MONTH_PATTERN).try_cast("date")


def parse_decimal(c: Column | str) -> Column:
    """Text to a double when it is a plain decimal number, otherwise NULL.

    ``' 85 '`` gives 85.0 and ``'1e2'`` gives 100.0; ``'85sqm'``, ``'1,000'``,
    ``'19 86'``, ``'NaN'`` and other markers give NULL.  The pattern guard
    matters: a bare cast would also accept ``'12d'`` or ``'Infinity'``.
    """
    return _matching(c, DECIMAL_PATTERN).try_cast("double")


def parse_whole(c: Column | str) -> Column:
    """Decimal text truncated toward zero to an integer (``'1986.0'`` -> 1986)."""
    return parse_decimal(c).try_cast("int")
