"""Pricing features derived from one cleaned sale, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flat age is measured against this calendar year, not the sale year.
AGE_AS_OF_YEAR = 2025
# Floor-area category edges in square metres: below 70 small, below 100 medium.
AREA_EDGES = (70.0, 100.0)
# Two digit runs separated by at least one non-digit, e.g. "04 TO 06".
STOREY_PATTERN = r"([0-9]+)[^0-9]+([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_year(month: Column | str) -> Column:
    return F.year(_col(month))


def calendar_month(month: Column | str) -> Column:
    return F.month(_col(month))


def flat_age(lease_year: Column | str, as_of_year: int = AGE_AS_OF_YEAR) -> Column:
    """Whole years from the lease start to ``as_of_year``; may be negative.  NULL when out of range."""
    return F.try_subtract(F.lit(as_of_year), _col(lease_year)).try_cast("int")


def storey_low(storey_range: Column | str) -> Column:
    """First number of the leftmost ``digits, non-digits, digits`` match."""
    return F.regexp_extract(_col(storey_range), STOREY_PATTERN, 1).try_cast("int")


def storey_high(storey_range: Column | str) -> Column:
    """Second number of the leftmost ``digits, non-digits, digits`` match."""
    return F.regexp_extract(_col(storey_range), STOREY_PATTERN, 2).try_cast("int")


def storey_midpoint(low: Column | str, high: Column | str) -> Column:
    """Mean of the bounds when the upper bound is known and non-zero, else the lower."""
    low, high = _col(low), _col(high)
    return (F.when(high.isNotNull() & (high != 0), (low.cast("double") + high.cast("double")) / 2.0)
             .otherwise(low.cast("double")))


def area_category(area: Column | str, edges: tuple[float, float] = AREA_EDGES) -> Column:
    """``small`` / ``medium`` / ``large``; an unknown area falls through to ``large``."""
    area = _col(area)
    return (F.when(area < edges[0], F.lit("small"))
             .when(area < edges[1], F.lit("medium"))
             .otherwise(F.lit("large")))


def unit_price(price: Column | str, area: Column | str) -> Column:
    """Price per square metre; NULL when the area is unknown or zero."""
    return F.try_divide(_col(price).cast("double"), _col(area).cast("double"))


def log_area(area: Column | str) -> Column:
    """ln(1 + area); NULL when 1 + area is not positive."""
    area = _col(area).cast("double")
    return F.when(area > -1.0, F.log1p(area))


def month_start(date: Column | str) -> Column:
    """Day 1 of the date's month."""
    return F.trunc(_col(date), "MM")


def add_calendar_months(date: Column | str, k: Column | int) -> Column:
    """Day 1 of the month ``k`` calendar months after the date's month."""
    return F.add_months(month_start(date), k if isinstance(k, Column) else F.lit(k))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def clamp(x: Column | str, low: float, high: float) -> Column:
    """Limit to ``[low, high]``; NULL stays NULL."""
    x = _col(x)
    return F.when(x.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), x)))
