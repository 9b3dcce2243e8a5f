"""Scoring requests built from the latest month's sales, and their messages."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.operators import models, profiles
from flatcast.operators import panel as pn
from flatcast.operators.requests import (REQUEST_COLUMNS, encode_messages, perturb_values,
                                        sample_with_replacement, scoring_requests)
from flatcast.operators.scenarios import latest_month_start
from flatcast.plans import forecasting, tables
from flatcast.plans.sales import LATEST_MONTH_COLUMNS
from flatcast.plans.series import NEWEST_SQL
from flatcast.plans.tables import BASE_CTES, CODES_SQL, PANEL_SQL, with_ctes
from flatcast.session import materialize

SEED = 42


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.latest_month_rows(tables.sale_features(spark, data_dir)).select(*LATEST_MONTH_COLUMNS)


def sample_latest_sales(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """``n`` seeded draws with replacement from the latest month's sales.

    By default ``n`` is the number of latest-month sales (a bootstrap
    resample of the same size).  The month's rows are materialized once,
    since they are counted and then sampled.
    """
    latest = materialize(latest_sales(spark, data_dir))
    size = n if n is not None else latest.count()
    return sample_with_replacement(latest, size, seed)


def requests_of(features: DataFrame, as_of: Column | str | datetime.date | None = None, codes: DataFrame | None = None) -> DataFrame:
    """One request per latest-month sale of a feature table, by default as of day 1 of the next month.

    ``codes`` are the town codes of the model that will score them, by default those of the feature table.
    """
    panel = materialize(pn.monthly_panel(features))
    newest = panel.select(F.max("year_month")).scalar()
    day = as_of if as_of is not None else F.add_months(newest, 1)
    latest = profiles.latest_month_rows(features, latest=newest)
    return scoring_requests(latest.select(*LATEST_MONTH_COLUMNS), pn.latest_lags(panel),
                            pn.alphabetical_codes(panel) if codes is None else codes, day)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_of(tables.sale_features(spark, data_dir))


def latest_sale_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-model requests for each latest-month sale of a town with lags, as of the next month."""
    return requests(spark, data_dir)


LATEST_SALE_SCORING_REQUESTS_SQL = with_ctes(*BASE_CTES, PANEL_SQL, CODES_SQL, NEWEST_SQL, """lags AS (
  SELECT town, max(resale_price) FILTER (WHERE rn = 1) AS lag_1, max(resale_price) FILTER (WHERE rn = 2) AS lag_2,
         max(resale_price) FILTER (WHERE rn = 3) AS lag_3
  FROM newest WHERE months >= 3 GROUP BY town
)""", """latest AS (
  SELECT * FROM features
  WHERE date_trunc('month', month) = (SELECT max(date_trunc('month', month)) FROM features)
)""", """as_of AS (SELECT CAST(max(date_trunc('month', month)) + INTERVAL 1 MONTH AS DATE) AS day FROM features)""",
    select="""
SELECT strftime(a.day, '%Y-%m-%d') AS timestamp, l.town, g.lag_1, g.lag_2, g.lag_3, l.floor_area_sqm, l.flat_age,
       l.storey_median, l.price_per_sqm AS psm, CAST(month(a.day) AS INTEGER) AS month_num,
       CAST(year(a.day) AS INTEGER) AS year, c.town_index
FROM latest l JOIN lags g USING (town) LEFT JOIN codes c USING (town), as_of a""")


def publish_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring requests encoded as JSON message bodies (one per request)."""
    return encode_messages(requests(spark, data_dir))


def priced_requests_of(features: DataFrame, model, codes: DataFrame, n: int | None = None, seed: int = SEED,
                       as_of: Column | str | datetime.date | None = None) -> DataFrame:
    """Requests for ``n`` seeded draws of latest-month sales, priced for publishing.

    Each request's ``resale_price`` is the lag model's prediction times
    ``1 + N(0, 0.05)``, rounded to cents: a simulated observed price.  The
    noise is keyed by the draw number, so it survives retries.  ``codes`` are
    the model's town codes.
    """
    panel = materialize(pn.monthly_panel(features))
    newest = panel.select(F.max("year_month")).scalar()
    latest = materialize(profiles.latest_month_rows(features, latest=newest).select(*LATEST_MONTH_COLUMNS))
    size = n if n is not None else latest.count()
    drawn = sample_with_replacement(latest, size, seed)
    day = as_of if as_of is not None else latest_month_start(features)
    reqs = scoring_requests(drawn, pn.latest_lags(panel), codes, day, carry=("draw",))
    priced = perturb_values(forecasting.scorer(model)(reqs), "prediction", "resale_price", seed=seed, key="draw")
    return priced.select("draw", *REQUEST_COLUMNS, "resale_price")


def priced_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap draws of latest-month sales as requests with a simulated observed price."""
    folder = forecasting.saved_folder(spark, data_dir)
    return priced_requests_of(tables.sale_features(spark, data_dir), models.load_model(folder), forecasting.town_codes(spark, folder))


def score_latest_sales_with_lag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lag model's prediction for each scoring request (NULL for incomplete features)."""
    model = forecasting.saved_model(spark, data_dir)
    scored = forecasting.scorer(model)(requests(spark, data_dir))
    return scored.select("timestamp", "town", F.col("prediction").cast("double").alias("prediction"))
