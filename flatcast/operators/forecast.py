"""Recursive multi-step forecasting of many series at once.

Each step predicts every series' next month from its three newest prices
(actual or predicted) and feeds the prediction back as the newest lag.  The
state is one row per series, so a step is a narrow projection plus one call
of the scorer over all series together: the driver loops over steps, never
over series or rows.  The steps taken so far travel in an array column, and
the lineage is cut with reliable checkpoints every few steps so that the plan
stays small and a lost executor never forces a recomputation from scratch.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatcast.session import ensure_checkpoint_dir

Scorer = Callable[[DataFrame], DataFrame]

STEP_FIELDS = [
    "year_month", "town", "resale_price", "lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age",
    "storey_median", "psm", "month_num", "year", "town_index",
]


def weighted_lag_rule(df: DataFrame) -> DataFrame:
    """Fixed scorer: 0.5 x lag_1 + 0.25 x lag_2 + 0.25 x lag_3."""
    return df.withColumn("prediction", F.col("lag_1") * 0.5 + F.col("lag_2") * 0.25 + F.col("lag_3") * 0.25)


def _step_struct() -> Column:
    return F.struct(
        F.col("year_month"), F.col("town"), F.col("prediction").cast("double").alias("resale_price"),
        F.col("lag_1"), F.col("lag_2"), F.col("lag_3"), F.col("floor_area_sqm"), F.col("flat_age"),
        F.col("storey_median"), F.col("psm"), F.col("month_num"), F.col("year"), F.col("town_index"))


def recursive_forecast(start: DataFrame, scorer: Scorer, horizon: int = 24,
                       checkpoint_every: int = 6) -> DataFrame:
    """Forecast ``horizon`` months for every row of ``start``.

    ``start`` has one row per series with ``town, last_month, lag_1..lag_3,
    floor_area_sqm, flat_age, storey_median, psm, town_index``.  Step ``k``
    is ``k`` calendar months after ``last_month``; ``flat_age`` grows by
    ``k / 12`` from its start value; area, storey, ``psm`` and the code stay
    fixed.  ``scorer`` adds a ``prediction`` column from the ten lag-model
    features.  Returns one row per (series, step) with :data:`STEP_FIELDS`.
    """
    spark = start.sparkSession
    ensure_checkpoint_dir(spark)
    state = start.select(
        "town", "last_month", "lag_1", "lag_2", "lag_3", "floor_area_sqm",
        F.col("flat_age").cast("double").alias("start_age"), "storey_median", "psm", "town_index")
    for k in range(1, horizon + 1):
        month = F.add_months(F.trunc("last_month", "MM"), k)
        features = state.select(
            "*",
            month.alias("year_month"),
            F.month(month).alias("month_num"),
            F.year(month).alias("year"),
            (F.col("start_age") + F.lit(k) / F.lit(12.0)).alias("flat_age"),
        )
        scored = scorer(features)
        this_step = F.array(_step_struct())
        state = scored.select(
            "town", "last_month",
            F.col("prediction").cast("double").alias("lag_1"),
            F.col("lag_1").alias("lag_2"),
            F.col("lag_2").alias("lag_3"),
            "floor_area_sqm", "start_age", "storey_median", "psm", "town_index",
            (this_step if k == 1 else F.concat(F.col("steps"), this_step)).alias("steps"),
        )
        if k % checkpoint_every == 0 and k < horizon:
            state = state.checkpoint(eager=True)
    return state.select(F.explode_outer("steps").alias("s")).select(*[F.col(f"s.{f}").alias(f) for f in STEP_FIELDS])
