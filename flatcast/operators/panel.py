"""The town-by-month panel and the series operators built on it.

The panel has one row per observed (month, town): it is an aggregate of the
sales table whose size is bounded by towns x months, whatever the number of
sales.  The grouping aggregates partially on the map side, so a town that
holds a large share of all sales costs one partial row per task and month,
not a hot shuffle partition.  Series windows partition by town and so only
ever see a town's months.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatcast.functions import features as fx

PANEL_MEASURES = ["resale_price", "floor_area_sqm", "flat_age", "storey_median", "psm"]
LAG_FEATURES = [
    "lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age", "storey_median", "psm",
    "month_num", "year", "town_index",
]
MIN_HISTORY = 3


def monthly_panel(features: DataFrame, key: str = "town", month: str = "month") -> DataFrame:
    """Per (year_month, town): means of price, area, age, storey midpoint and price per m2.

    ``psm`` is the mean of per-sale ratios, not a ratio of means.  Means skip
    NULLs.  Months without sales get no row.
    """
    return (features
            .groupBy(fx.month_start(month).alias("year_month"), F.col(key).alias("town"))
            .agg(F.avg("resale_price").alias("resale_price"),
                 F.avg("floor_area_sqm").alias("floor_area_sqm"),
                 F.avg("flat_age").alias("flat_age"),
                 F.avg("storey_median").alias("storey_median"),
                 F.avg(fx.unit_price("resale_price", "floor_area_sqm")).alias("psm")))


def _series_window(key: str, order: str) -> Window:
    return Window.partitionBy(key).orderBy(order)


def add_lags(panel: DataFrame, key: str = "town", order: str = "year_month",
             value: str = "resale_price", lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """``lag_k``: the value k observed rows earlier in the same series (gaps not filled)."""
    w = _series_window(key, order)
    return panel.select("*", *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags])


def alphabetical_codes(panel: DataFrame, key: str = "town") -> DataFrame:
    """Codes ``0..k-1`` for the distinct keys in binary (code point) order.

    The window runs over the distinct keys only (a small dimension), never
    over transaction rows.
    """
    keys = panel.select(key).distinct()
    return keys.select(key, (F.row_number().over(Window.orderBy(key)) - 1).cast("int").alias(f"{key}_index"))


def lag_training_set(panel: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Panel means, three price lags, calendar parts and town code; complete rows only."""
    codes = codes if codes is not None else alphabetical_codes(panel)
    lagged = add_lags(panel)
    out = (lagged.join(codes, "town", "left")
           .select("year_month", "town", *PANEL_MEASURES, "lag_1", "lag_2", "lag_3",
                   fx.calendar_month("year_month").alias("month_num"),
                   fx.calendar_year("year_month").alias("year"),
                   "town_index"))
    return out.dropna(how="any")


def ordered_split(rows: DataFrame, fraction: float = 0.8, key: str = "town",
                  order: str = "year_month") -> DataFrame:
    """Mark the first ``floor(fraction * n)`` rows in (key, order) order as train.

    Positions come from per-key counts: a running total over the small table
    of keys gives each key's offset, and a window partitioned by key numbers
    rows inside it.  No window ever spans all rows.
    """
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_key.select(
        key,
        (F.sum("_n").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    ).fillna(0, subset=["_before"])
    numbered = rows.select("*", F.row_number().over(_series_window(key, order)).alias("_rn"))
    cut = F.floor(F.col("_total") * F.lit(fraction))
    return (numbered.join(offsets, key, "inner")
            .select("*", F.when(F.col("_before") + F.col("_rn") <= cut, F.lit("train"))
                    .otherwise(F.lit("test")).alias("split"))
            .drop("_n", "_before", "_total", "_rn"))


def split_sizes(split_rows: DataFrame, sides: Sequence[str] = ("train", "test")) -> DataFrame:
    """Row count per side; every side present, zero when empty."""
    spark = split_rows.sparkSession
    wanted = spark.createDataFrame([(s,) for s in sides], "split string")
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return (wanted.join(counts, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def latest_per_series(panel: DataFrame, n: int = MIN_HISTORY, key: str = "town",
                      order: str = "year_month") -> DataFrame:
    """Each series' newest ``n`` rows; ``rn`` is 1 for the newest."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return panel.select("*", F.row_number().over(w).alias("rn")).where(F.col("rn") <= n)


def require_history(panel: DataFrame, key: str = "town", n: int = MIN_HISTORY) -> DataFrame:
    """Keep only the series with at least ``n`` rows (a count per series window)."""
    counted = panel.select("*", F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_rows"))
    return counted.where(F.col("_rows") >= n).drop("_rows")


def history_lengths(panel: DataFrame, key: str = "town", order: str = "year_month",
                    min_history: int = MIN_HISTORY) -> DataFrame:
    return (panel.groupBy(key)
            .agg(F.count(F.lit(1)).alias("months"), F.min(order).alias("first_month"),
                 F.max(order).alias("last_month"))
            .select(key, "months", "first_month", "last_month",
                    (F.col("months") >= min_history).alias("eligible")))


def latest_lags(panel: DataFrame, value: str = "resale_price", key: str = "town",
                order: str = "year_month", n: int = MIN_HISTORY) -> DataFrame:
    """One row per series with at least ``n`` rows: its newest month and newest values.

    ``lag_1`` is the newest value itself.  Built from the per-series top-n,
    so a series with fewer rows is omitted.
    """
    top = latest_per_series(panel, n, key, order)
    return (top.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_k"), F.max(order).alias("last_month"),
                 *[F.max(F.when(F.col("rn") == k, F.col(value))).alias(f"lag_{k}") for k in range(1, n + 1)])
            .where(F.col("_k") >= n).drop("_k"))


def calendar_gaps(panel: DataFrame, key: str = "town", order: str = "year_month") -> DataFrame:
    """Rows whose previous observed month of the series is not the month before."""
    w = _series_window(key, order)
    prev = panel.select(key, order, F.lag(order, 1).over(w).alias("previous_month"))
    gaps = prev.select(key, order, "previous_month",
                       fx.months_between_starts(order, "previous_month").alias("gap_months"))
    return gaps.where(F.col("gap_months") >= 2)


def _newest(c: str):
    return F.max(F.when(F.col("rn") == 1, F.col(c)))


def forecast_start_state(panel: DataFrame, codes: DataFrame | None = None,
                         n: int = MIN_HISTORY) -> DataFrame:
    """Starting state of the recursive forecast, one row per eligible town.

    Newest three prices as lags, the newest row's other means, and the code.
    """
    codes = codes if codes is not None else alphabetical_codes(panel)
    top = latest_per_series(panel, n)
    state = (top.groupBy("town")
             .agg(F.count(F.lit(1)).alias("_k"),
                  F.max("year_month").alias("last_month"),
                  *[F.max(F.when(F.col("rn") == k, F.col("resale_price"))).alias(f"lag_{k}") for k in range(1, n + 1)],
                  _newest("floor_area_sqm").alias("floor_area_sqm"),
                  _newest("flat_age").alias("flat_age"),
                  _newest("storey_median").alias("storey_median"),
                  _newest("psm").alias("psm"))
             .where(F.col("_k") >= n).drop("_k"))
    return state.join(codes, "town", "left").select(
        "town", "last_month", "lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age",
        "storey_median", "psm", "town_index")
