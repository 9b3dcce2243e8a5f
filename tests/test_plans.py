"""Physical plans: no Python in the row path, pruned scans, partitioned series windows."""

import re

import pytest

from flatcast.plans import sales, series, tables
from flatcast.sources.topic import read_topic
from flatcast.streaming import scoring

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_checks_stay_in_the_jvm(spark, sf_small):
    plan = _plan(scoring.decode_events(read_topic(spark, sf_small)))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_scans_read_only_needed_columns(spark, sf_small):
    tested = {"month", "resale_price", "town", "flat_type"}  # rows without these are left out
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        for query, needed in [(sales.storey_range_parsing, {"storey_range"}),
                              (sales.mean_age_by_town, {"lease_commence_date"}),
                              (sales.area_category_counts, {"floor_area_sqm"})]:
            schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(query(spark, sf_small)))
            assert schemas, _plan(query(spark, sf_small))[:3000]
            for schema in schemas:
                columns = {field.split(":")[0] for field in schema.split(",")}
                assert columns <= needed | tested, (query.__name__, columns)
        raw = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(tables.parse_sales(spark, sf_small)))
        assert all("remaining_lease" not in schema for schema in raw)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_parsing_runs_once_per_row(spark, sf_small):
    plan = _plan(tables.parse_sales(spark, sf_small))
    assert plan.count("gettimestamp") <= 4
    assert "atleastnnonnulls" not in plan


def test_series_windows_partition_by_town(spark, sf_small):
    plan = _plan(series.town_price_lags(spark, sf_small))
    assert "windowspecdefinition(town" in plan
