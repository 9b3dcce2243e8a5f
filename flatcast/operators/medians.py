"""Exact median prices by quarter, and how they moved in a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quarterly_medians(sales: DataFrame) -> DataFrame:
    """Sales, median price and yearly change per quarter: by town and flat type, by either, and overall.

    Town and flat type are NULL where a row covers all of them.  Sales are first counted per distinct price,
    so a median is found among distinct prices, however many sales share them.
    """
    priced = sales.groupBy(F.trunc("month", "quarter").alias("quarter"), "town", "flat_type", "resale_price").agg(F.count("*").alias("n"))
    whole = ["quarter", "town", "flat_type"]
    by_level = priced.groupingSets([whole, ["quarter", "town"], ["quarter", "flat_type"], ["quarter"]], *whole).agg(
        F.sum("n").alias("sales"), F.percentile("resale_price", 0.5, F.col("n")).alias("median_price"))
    number = F.year("quarter") * 4 + F.quarter("quarter")
    year_before = Window.partitionBy("town", "flat_type").orderBy(number).rangeBetween(-4, -4)
    return by_level.select(*whole, "sales", "median_price", (F.try_divide("median_price", F.first("median_price").over(year_before)) - 1).alias("yearly_change"))
