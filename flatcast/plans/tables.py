"""The shared tables every analysis starts from, and their SQL statements.

``raw_sales`` -> ``cleaned_sales`` -> ``sale_features`` -> ``town_panel`` is
one lazy plan; each step is a projection or an aggregate of the previous, so
Catalyst prunes unused columns back to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatcast.functions.parsing import MISSING_TOKENS
from flatcast.operators import cleaning, enrich, panel
from flatcast.session import materialize, spread_narrow
from flatcast.sources.batches import read_table_batches, union_batches


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw batch families stacked by column name, all text."""
    return union_batches(read_table_batches(spark, data_dir))


def parse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw batches parsed and filtered; the per-row parsing uses every core."""
    return cleaning.clean_sales(spread_narrow(raw_sales(spark, data_dir)))


def sale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of a data location, as a plan: reading one column parses only what that needs."""
    return enrich.derive_features(parse_sales(spark, data_dir))


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sales table (the cleaned columns of the feature table)."""
    return sale_features(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)


def town_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The town-by-month panel, materialized once: it is small (towns x months)
    and most analyses read it in several branches."""
    return materialize(panel.monthly_panel(sale_features(spark, data_dir)))


def town_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.alphabetical_codes(town_panel(spark, data_dir))


# ---------------------------------------------------------------------------
# The same tables in DuckDB SQL, as common table expressions.  Views named
# resale_early and resale_recent hold the raw batches.


def sql_missing(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ({tokens}) THEN NULL ELSE {col} END"


def sql_stripped(col: str) -> str:
    return f"trim({sql_missing(col)}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def sql_decimal(col: str) -> str:
    t = sql_stripped(col)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def sql_month(col: str) -> str:
    t = sql_stripped(col)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t} || '-01', '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


RAW_SQL = """raw AS (
  SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, CAST(NULL AS VARCHAR) AS remaining_lease, resale_price FROM resale_early
  UNION ALL
  SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, remaining_lease, resale_price FROM resale_recent
)"""

TYPED_SQL = f"""typed AS (
  SELECT {sql_month('month')} AS month,
         {sql_missing('town')} AS town,
         {sql_missing('flat_type')} AS flat_type,
         {sql_missing('block')} AS block,
         {sql_missing('street_name')} AS street_name,
         {sql_missing('storey_range')} AS storey_range,
         {sql_decimal('floor_area_sqm')} AS floor_area_sqm,
         {sql_missing('flat_model')} AS flat_model,
         TRY_CAST(trunc({sql_decimal('lease_commence_date')}) AS INTEGER) AS lease_commence_date,
         {sql_decimal('resale_price')} AS resale_price
  FROM raw
)"""

CLEANED_SQL = """cleaned AS (
  SELECT * FROM typed
  WHERE month IS NOT NULL AND resale_price IS NOT NULL AND town IS NOT NULL AND flat_type IS NOT NULL
)"""

STOREY_SQL_LOW = "TRY_CAST(regexp_extract(storey_range, '([0-9]+)[^0-9]+([0-9]+)', 1) AS INTEGER)"
STOREY_SQL_HIGH = "TRY_CAST(regexp_extract(storey_range, '([0-9]+)[^0-9]+([0-9]+)', 2) AS INTEGER)"
STOREY_MEDIAN_SQL = ("CASE WHEN storey_high IS NOT NULL AND storey_high <> 0 "
                     "THEN (CAST(storey_low AS DOUBLE) + storey_high) / 2.0 ELSE CAST(storey_low AS DOUBLE) END")

FEATURES_SQL = f"""staged AS (
  SELECT *, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num,
         CAST(2025 - lease_commence_date AS INTEGER) AS flat_age,
         {STOREY_SQL_LOW} AS storey_low, {STOREY_SQL_HIGH} AS storey_high
  FROM cleaned
),
features AS (
  SELECT *, {STOREY_MEDIAN_SQL} AS storey_median,
         CASE WHEN floor_area_sqm < 70 THEN 'small' WHEN floor_area_sqm < 100 THEN 'medium' ELSE 'large' END
           AS area_category,
         resale_price / NULLIF(floor_area_sqm, 0) AS price_per_sqm
  FROM staged
)"""

PANEL_SQL = """panel AS (
  SELECT CAST(date_trunc('month', month) AS DATE) AS year_month, town,
         avg(resale_price) AS resale_price, avg(floor_area_sqm) AS floor_area_sqm,
         avg(flat_age) AS flat_age, avg(storey_median) AS storey_median,
         avg(price_per_sqm) AS psm
  FROM features GROUP BY 1, 2
)"""

CODES_SQL = """codes AS (
  SELECT town, CAST(row_number() OVER (ORDER BY town) - 1 AS INTEGER) AS town_index
  FROM (SELECT DISTINCT town FROM panel)
)"""

LAGGED_SQL = """lagged AS (
  SELECT *, lag(resale_price, 1) OVER w AS lag_1, lag(resale_price, 2) OVER w AS lag_2,
         lag(resale_price, 3) OVER w AS lag_3
  FROM panel WINDOW w AS (PARTITION BY town ORDER BY year_month)
)"""

LAG_TRAINING_SQL = """training AS (
  SELECT l.year_month, l.town, l.resale_price, l.floor_area_sqm, l.flat_age, l.storey_median, l.psm,
         l.lag_1, l.lag_2, l.lag_3, CAST(month(l.year_month) AS INTEGER) AS month_num,
         CAST(year(l.year_month) AS INTEGER) AS year, c.town_index
  FROM lagged l JOIN codes c USING (town)
  WHERE l.resale_price IS NOT NULL AND l.floor_area_sqm IS NOT NULL AND l.flat_age IS NOT NULL
    AND l.storey_median IS NOT NULL AND l.psm IS NOT NULL AND l.lag_1 IS NOT NULL
    AND l.lag_2 IS NOT NULL AND l.lag_3 IS NOT NULL
)"""


def with_ctes(*ctes: str, select: str, recursive: bool = False) -> str:
    """A full statement from common table expressions and a final SELECT."""
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(ctes) + "\n" + select


BASE_CTES = (RAW_SQL, TYPED_SQL, CLEANED_SQL, FEATURES_SQL)
PANEL_CTES = BASE_CTES + (PANEL_SQL,)
