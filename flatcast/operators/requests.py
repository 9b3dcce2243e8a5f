"""Scoring requests for the lag model, built from the latest month's sales.

A request pairs one recent sale (its own area, age, storey and price per
square metre) with its town's three newest monthly mean prices and the
calendar fields of an as-of date.  Requests are joined on town against
series-sized tables, and towns without enough history are skipped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.functions import draws
from flatcast.operators.sampling import weighted_pick

REQUEST_COLUMNS = ["timestamp", "town", "lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age",
                   "storey_median", "psm", "month_num", "year", "town_index"]


def _as_date(as_of: Column | str | datetime.date) -> Column:
    return as_of.cast("date") if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")


def scoring_requests(latest_sales: DataFrame, town_lags: DataFrame, codes: DataFrame,
                     as_of: Column | str | datetime.date, carry: tuple[str, ...] = ()) -> DataFrame:
    """One request per latest-month sale whose town has lags; repeats kept.

    ``carry`` names input columns passed through after the request columns.
    """
    day = _as_date(as_of)
    return (latest_sales
            .join(town_lags.select("town", "lag_1", "lag_2", "lag_3"), "town", "inner")
            .join(codes, "town", "left")
            .select(F.date_format(day, "yyyy-MM-dd").alias("timestamp"), "town", "lag_1", "lag_2", "lag_3",
                    "floor_area_sqm", F.col("flat_age").cast("int").alias("flat_age"), "storey_median",
                    F.col("price_per_sqm").alias("psm"), F.month(day).alias("month_num"),
                    F.year(day).alias("year"), F.col("town_index").cast("int").alias("town_index"), *carry))


def encode_messages(requests: DataFrame, columns=REQUEST_COLUMNS) -> DataFrame:
    """Each row as the UTF-8 text of one flat JSON object; NULLs stay as ``null``."""
    return requests.select(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"))


def sample_with_replacement(rows: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` independent uniform draws (``draw`` 0..n-1) from ``rows``.

    Identical rows are counted once with their number of copies as weight, so
    every input row - repeats counted separately - is equally likely, and a
    row repeated many times is still a single weighted choice.
    """
    spark = rows.sparkSession
    cols = rows.columns
    copies = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    picks = spark.range(n).select(F.col("id").alias("draw"))
    chosen = weighted_pick(picks, draws.uniform(seed, "sample", "draw"), copies, "_copies", cols)
    return chosen.select("draw", *cols)


def perturb_values(df: DataFrame, col: str, out: str, sd: float = 0.05, seed: int = 42,
                   key: str = "draw") -> DataFrame:
    """``round(col * (1 + N(0, sd)), 2)`` with a seeded normal per ``key``."""
    noise = draws.standard_normal(seed, "perturb", key) * F.lit(sd)
    return df.withColumn(out, F.bround(F.col(col) * (F.lit(1.0) + noise), 2))
