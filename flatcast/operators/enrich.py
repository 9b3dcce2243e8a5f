"""Derived pricing features of each cleaned sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatcast.functions import features as fx
from flatcast.operators.cleaning import CLEAN_COLUMNS, keep_complete, normalize_types

FEATURE_COLUMNS = CLEAN_COLUMNS + [
    "year", "month_num", "flat_age", "storey_low", "storey_high", "storey_median",
    "area_category", "price_per_sqm",
]

# Model inputs of the per-sale price model (categorical columns first).
PRICE_INPUT_COLUMNS = [
    "town", "flat_type", "flat_model", "floor_area_sqm", "floor_area_log", "flat_age",
    "storey_median", "month_num", "year", "resale_price",
]
# Those that a row must have; categories may be missing.
PRICE_REQUIRED = ["floor_area_sqm", "floor_area_log", "flat_age", "storey_median"]


def derive_features(cleaned: DataFrame, as_of_year: int = fx.AGE_AS_OF_YEAR) -> DataFrame:
    """Cleaned sales plus calendar parts, age, storey bounds, area category and unit price."""
    df = normalize_types(cleaned)
    low = fx.storey_low("storey_range")
    high = fx.storey_high("storey_range")
    staged = df.select(
        *[F.col(c) for c in CLEAN_COLUMNS],
        fx.calendar_year("month").alias("year"),
        fx.calendar_month("month").alias("month_num"),
        fx.flat_age("lease_commence_date", as_of_year).alias("flat_age"),
        low.alias("storey_low"),
        high.alias("storey_high"),
    )
    return staged.select(
        "*",
        fx.storey_midpoint("storey_low", "storey_high").alias("storey_median"),
        fx.area_category("floor_area_sqm").alias("area_category"),
        fx.unit_price("resale_price", "floor_area_sqm").alias("price_per_sqm"),
    )


def storey_parse_table(cleaned: DataFrame) -> DataFrame:
    """Each distinct storey band among cleaned sales with its bounds, midpoint and count."""
    counts = cleaned.groupBy("storey_range").agg(F.count(F.lit(1)).alias("rows"))
    staged = counts.select("storey_range", fx.storey_low("storey_range").alias("storey_low"),
                           fx.storey_high("storey_range").alias("storey_high"), "rows")
    return staged.select("storey_range", "storey_low", "storey_high",
                         fx.storey_midpoint("storey_low", "storey_high").alias("storey_median"), "rows")


def with_log_area(df: DataFrame) -> DataFrame:
    return df.withColumn("floor_area_log", fx.log_area("floor_area_sqm"))


def price_model_rows(features: DataFrame) -> DataFrame:
    """Rows the price model trains and scores on: every numeric feature known."""
    return keep_complete(with_log_area(features).select(*PRICE_INPUT_COLUMNS), PRICE_REQUIRED)
