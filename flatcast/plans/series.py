"""Analyses of the town-by-month panel: lags, codes, history and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.operators import panel as pn
from flatcast.plans import tables
from flatcast.session import fresh_run_folder
from flatcast.sources import sinks
from flatcast.sources.batches import stream_table_batches
from flatcast.streaming.lags import follow_town_lags
from flatcast.plans.tables import CODES_SQL, LAG_TRAINING_SQL, LAGGED_SQL, PANEL_CTES, with_ctes


def monthly_town_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed (month, town): mean price, area, age, storey midpoint and price per m2."""
    return tables.town_panel(spark, data_dir)


MONTHLY_TOWN_PANEL_SQL = with_ctes(*PANEL_CTES, select="SELECT * FROM panel")


def town_price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with the town's mean prices one, two and three observed months earlier."""
    lagged = pn.add_lags(tables.town_panel(spark, data_dir))
    return lagged.select("year_month", "town", "resale_price", "lag_1", "lag_2", "lag_3")


TOWN_PRICE_LAGS_SQL = with_ctes(*PANEL_CTES, LAGGED_SQL, select="""
SELECT year_month, town, resale_price, lag_1, lag_2, lag_3 FROM lagged""")


def town_alphabetical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel town's code: its position in binary text order."""
    return tables.town_codes(spark, data_dir)


TOWN_ALPHABETICAL_CODES_SQL = with_ctes(*PANEL_CTES, CODES_SQL, select="SELECT * FROM codes")


def lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = tables.town_panel(spark, data_dir)
    return pn.lag_training_set(panel, pn.alphabetical_codes(panel))


def lag_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lag-model training rows: panel means, three lags, calendar parts, town code."""
    return lag_rows(spark, data_dir)


LAG_TRAINING_SET_SQL = with_ctes(*PANEL_CTES, CODES_SQL, LAGGED_SQL, LAG_TRAINING_SQL,
                                 select="SELECT * FROM training")

ORDERED_SPLIT_SQL = """ordered AS (
  SELECT town, year_month,
         CASE WHEN row_number() OVER (ORDER BY town, year_month) <= floor(0.8 * count(*) OVER ())
              THEN 'train' ELSE 'test' END AS split
  FROM training
)"""


def lag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag training rows with ``split``: first 80% in (town, month) order are train."""
    return pn.ordered_split(lag_rows(spark, data_dir))


def ordered_lag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of each lag training row, by position in (town, month) order."""
    return lag_split(spark, data_dir).select("town", "year_month", "split")


ORDERED_LAG_SPLIT_SQL = with_ctes(*PANEL_CTES, CODES_SQL, LAGGED_SQL, LAG_TRAINING_SQL, ORDERED_SPLIT_SQL,
                                  select="SELECT * FROM ordered")


def lag_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag training rows on each side of the ordered split."""
    return pn.split_sizes(lag_split(spark, data_dir))


LAG_SPLIT_SIZES_SQL = with_ctes(*PANEL_CTES, CODES_SQL, LAGGED_SQL, LAG_TRAINING_SQL, ORDERED_SPLIT_SQL, select="""
SELECT s.split, CAST(count(o.split) AS BIGINT) AS rows
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN ordered o ON o.split = s.split
GROUP BY s.split""")


def latest_three_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town's three newest panel months (``rn`` 1 is the newest)."""
    top = pn.latest_per_series(tables.town_panel(spark, data_dir), 3)
    return top.select("year_month", "town", "resale_price", F.col("rn").cast("int").alias("rn"))


LATEST_THREE_PER_TOWN_SQL = with_ctes(*PANEL_CTES, select="""
SELECT year_month, town, resale_price, rn FROM (
  SELECT year_month, town, resale_price,
         CAST(row_number() OVER (PARTITION BY town ORDER BY year_month DESC) AS INTEGER) AS rn
  FROM panel) WHERE rn <= 3""")

NEWEST_SQL = """newest AS (
  SELECT *, row_number() OVER (PARTITION BY town ORDER BY year_month DESC) AS rn,
         count(*) OVER (PARTITION BY town) AS months
  FROM panel
)"""


def latest_town_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns with at least three panel months and their three newest mean prices."""
    return pn.latest_lags(tables.town_panel(spark, data_dir)).select(
        "town", "last_month", "lag_1", "lag_2", "lag_3")


def followed_town_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lags, kept by a stream that reads all sales as they would arrive."""
    run = fresh_run_folder(spark, data_dir, "lags")
    follow_town_lags(stream_table_batches(spark, data_dir), run + "/out", run + "/checkpoint", available_now=True).awaitTermination()
    return sinks.read_parquet(spark, run + "/out")


LATEST_TOWN_LAGS_SQL = with_ctes(*PANEL_CTES, NEWEST_SQL, select="""
SELECT town, max(year_month) AS last_month,
       max(resale_price) FILTER (WHERE rn = 1) AS lag_1,
       max(resale_price) FILTER (WHERE rn = 2) AS lag_2,
       max(resale_price) FILTER (WHERE rn = 3) AS lag_3
FROM newest WHERE months >= 3 GROUP BY town""")


def town_history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town's observed months, first and last month, and forecast eligibility."""
    return pn.history_lengths(tables.town_panel(spark, data_dir))


TOWN_HISTORY_LENGTHS_SQL = with_ctes(*PANEL_CTES, select="""
SELECT town, count(*) AS months, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*) >= 3 AS eligible
FROM panel GROUP BY town""")


def panel_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose previous observed month is not the calendar month before."""
    return pn.calendar_gaps(tables.town_panel(spark, data_dir))


PANEL_CALENDAR_GAPS_SQL = with_ctes(*PANEL_CTES, select="""
SELECT town, year_month, previous_month,
       CAST((year(year_month) - year(previous_month)) * 12 + month(year_month) - month(previous_month)
            AS INTEGER) AS gap_months
FROM (SELECT town, year_month, lag(year_month) OVER (PARTITION BY town ORDER BY year_month) AS previous_month
      FROM panel)
WHERE previous_month IS NOT NULL
  AND (year(year_month) - year(previous_month)) * 12 + month(year_month) - month(previous_month) >= 2""")


def start_state(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = tables.town_panel(spark, data_dir)
    return pn.forecast_start_state(panel, pn.alphabetical_codes(panel))


def forecast_start_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible town's starting state for the recursive forecast."""
    return start_state(spark, data_dir)


START_STATE_SQL = """start AS (
  SELECT n.town, max(n.year_month) AS last_month,
         max(n.resale_price) FILTER (WHERE n.rn = 1) AS lag_1,
         max(n.resale_price) FILTER (WHERE n.rn = 2) AS lag_2,
         max(n.resale_price) FILTER (WHERE n.rn = 3) AS lag_3,
         max(n.floor_area_sqm) FILTER (WHERE n.rn = 1) AS floor_area_sqm,
         max(n.flat_age) FILTER (WHERE n.rn = 1) AS flat_age,
         max(n.storey_median) FILTER (WHERE n.rn = 1) AS storey_median,
         max(n.psm) FILTER (WHERE n.rn = 1) AS psm,
         any_value(c.town_index) AS town_index
  FROM newest n JOIN codes c USING (town)
  WHERE n.months >= 3 AND n.rn <= 3
  GROUP BY n.town
)"""

FORECAST_START_STATE_SQL = with_ctes(*PANEL_CTES, CODES_SQL, NEWEST_SQL, START_STATE_SQL,
                                     select="SELECT * FROM start")
