"""Analyses of the raw and cleaned sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatcast.operators import cleaning, enrich, profiles
from flatcast.operators.price_index import quality_adjusted_index
from flatcast.operators.spelling import usual_spellings
from flatcast.plans import tables
from flatcast.plans.tables import BASE_CTES, CLEANED_SQL, RAW_SQL, TYPED_SQL, sql_decimal, sql_month, with_ctes
from flatcast.sources.batches import RAW_COLUMNS


def union_resale_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw batch families stacked by column name, every value unchanged."""
    return tables.raw_sales(spark, data_dir).select(*RAW_COLUMNS)


UNION_RESALE_BATCHES_SQL = with_ctes(RAW_SQL, select="SELECT * FROM raw")


def parse_sale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw month text, the date it names (or NULL) and its row count."""
    return cleaning.month_parse_table(tables.raw_sales(spark, data_dir))


PARSE_SALE_MONTHS_SQL = with_ctes(RAW_SQL, select=f"""
SELECT month AS month_text, {sql_month('month')} AS month, count(*) AS rows
FROM raw GROUP BY month""")


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw area, lease-year and price text with the number it denotes."""
    return cleaning.numeric_parse_table(tables.raw_sales(spark, data_dir))


PARSE_NUMERIC_FIELDS_SQL = with_ctes(RAW_SQL, select=f"""
SELECT field, text, {sql_decimal('text')} AS value, count(*) AS rows FROM (
  SELECT 'floor_area_sqm' AS field, floor_area_sqm AS text FROM raw
  UNION ALL SELECT 'lease_commence_date', lease_commence_date FROM raw
  UNION ALL SELECT 'resale_price', resale_price FROM raw
) GROUP BY field, text""")


def incomplete_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales dropped by cleaning, per unusable required field and in total."""
    return cleaning.incomplete_counts(tables.raw_sales(spark, data_dir))


INCOMPLETE_SALE_ROWS_SQL = with_ctes(RAW_SQL, TYPED_SQL, select="""
SELECT 'month' AS field, count(*) FILTER (WHERE month IS NULL) AS rows FROM typed
UNION ALL SELECT 'resale_price', count(*) FILTER (WHERE resale_price IS NULL) FROM typed
UNION ALL SELECT 'town', count(*) FILTER (WHERE town IS NULL) FROM typed
UNION ALL SELECT 'flat_type', count(*) FILTER (WHERE flat_type IS NULL) FROM typed
UNION ALL SELECT 'any', count(*) FILTER (WHERE month IS NULL OR resale_price IS NULL OR town IS NULL
                                         OR flat_type IS NULL) FROM typed""")


def ingest_resale_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sales table: both batches cleaned, unusable rows dropped."""
    return tables.cleaned_sales(spark, data_dir)


INGEST_RESALE_BATCHES_SQL = with_ctes(RAW_SQL, TYPED_SQL, CLEANED_SQL, select="SELECT * FROM cleaned")


def derive_resale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned sale with its derived pricing features."""
    return tables.sale_features(spark, data_dir)


DERIVE_RESALE_FEATURES_SQL = with_ctes(*BASE_CTES, select="""
SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, resale_price, year, month_num, flat_age, storey_low, storey_high,
       storey_median, area_category, price_per_sqm
FROM features""")


def storey_range_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct storey band among cleaned sales with its bounds and midpoint."""
    return enrich.storey_parse_table(tables.cleaned_sales(spark, data_dir))


STOREY_RANGE_PARSING_SQL = with_ctes(*BASE_CTES, select="""
SELECT storey_range, any_value(storey_low) AS storey_low, any_value(storey_high) AS storey_high,
       any_value(storey_median) AS storey_median, count(*) AS rows
FROM features GROUP BY storey_range""")


def area_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per floor-area category, with how many have an unknown area."""
    return profiles.area_category_counts(tables.sale_features(spark, data_dir))


AREA_CATEGORY_COUNTS_SQL = with_ctes(*BASE_CTES, select="""
SELECT area_category, count(*) AS rows, count(*) FILTER (WHERE floor_area_sqm IS NULL) AS null_area
FROM features GROUP BY area_category""")

LATEST_MONTH_COLUMNS = ["month", "town", "flat_type", "flat_model", "floor_area_sqm", "flat_age",
                        "storey_median", "price_per_sqm", "resale_price"]


def latest_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the table-wide latest sale month."""
    return profiles.latest_month_rows(tables.sale_features(spark, data_dir)).select(*LATEST_MONTH_COLUMNS)


LATEST_MONTH_SALES_SQL = with_ctes(*BASE_CTES, select="""
SELECT month, town, flat_type, flat_model, floor_area_sqm, flat_age, storey_median, price_per_sqm,
       resale_price
FROM features
WHERE date_trunc('month', month) = (SELECT max(date_trunc('month', month)) FROM features)""")


def flat_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per flat type: the weights of scenario flat types."""
    return profiles.category_frequencies(tables.sale_features(spark, data_dir), "flat_type")


FLAT_TYPE_FREQUENCIES_SQL = with_ctes(*BASE_CTES, select="""
SELECT flat_type, count(*) AS rows FROM features GROUP BY flat_type""")


def flat_model_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per flat model (NULL its own group): the weights of scenario flat models."""
    return profiles.category_frequencies(tables.sale_features(spark, data_dir), "flat_model")


FLAT_MODEL_FREQUENCIES_SQL = with_ctes(*BASE_CTES, select="""
SELECT flat_model, count(*) AS rows FROM features GROUP BY flat_model""")


def mean_area_by_flat_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known floor area per flat type: the centre of scenario areas."""
    return profiles.group_mean(tables.sale_features(spark, data_dir), "flat_type", "floor_area_sqm", "mean_area")


MEAN_AREA_BY_FLAT_TYPE_SQL = with_ctes(*BASE_CTES, select="""
SELECT flat_type, avg(floor_area_sqm) AS mean_area FROM features GROUP BY flat_type""")


def mean_age_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean known flat age per town, truncated to whole years: the centre of scenario ages."""
    return profiles.group_mean(tables.sale_features(spark, data_dir), "town", "flat_age", "avg_flat_age",
                               truncate=True)


MEAN_AGE_BY_TOWN_SQL = with_ctes(*BASE_CTES, select="""
SELECT town, CAST(trunc(avg(flat_age)) AS INTEGER) AS avg_flat_age FROM features GROUP BY town""")


def storey_median_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest storey midpoint as whole numbers: the range of scenario storeys."""
    return profiles.value_bounds(tables.sale_features(spark, data_dir), "storey_median", "min_storey", "max_storey")


STOREY_MEDIAN_BOUNDS_SQL = with_ctes(*BASE_CTES, select="""
SELECT CAST(trunc(min(storey_median)) AS INTEGER) AS min_storey,
       CAST(trunc(max(storey_median)) AS INTEGER) AS max_storey
FROM features""")


def unify_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of a town, flat type and flat model with the usual spelling of its category."""
    return usual_spellings(tables.sale_features(spark, data_dir), ["town", "flat_type", "flat_model"])


UNIFY_CATEGORY_SPELLINGS_SQL = with_ctes(*BASE_CTES, """counts AS (
  SELECT "column", value, count(*) AS rows FROM (
    SELECT 'town' AS "column", town AS value FROM features
    UNION ALL SELECT 'flat_type', flat_type FROM features
    UNION ALL SELECT 'flat_model', flat_model FROM features) WHERE value IS NOT NULL GROUP BY 1, 2
)""", select="""
SELECT "column", value, rows, first_value(value) OVER (
  PARTITION BY "column", translate(trim(regexp_replace(value, ' +', ' ', 'g'), ' '),
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  ORDER BY rows DESC, value) AS usual
FROM counts""")


def quality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices of like flats moved per quarter, whatever the mix of flats sold."""
    return quality_adjusted_index(tables.sale_features(spark, data_dir))
