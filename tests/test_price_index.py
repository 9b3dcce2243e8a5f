"""The quarterly price index against a plain least-squares fit over single sales."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatcast.operators.price_index import quality_adjusted_index
from flatcast.plans import tables

SCHEMA = ("month date, year int, town string, flat_type string, floor_area_sqm double, lease_commence_date int, "
          "storey_median double, resale_price double")


def index_of(df):
    return {r.quarter: (r.sales, r.price_index) for r in quality_adjusted_index(df).collect()}


def test_equals_a_fit_over_all_rows(spark, sf_small):
    features = tables.sale_features(spark, sf_small)
    rows = features.select("month", "year", "town", "flat_type", "floor_area_sqm", "lease_commence_date", "storey_median", "resale_price").toPandas()
    rows = rows[(rows.resale_price > 0) & (rows.floor_area_sqm > 0)].dropna(subset=["lease_commence_date", "storey_median"])
    quarter = pd.PeriodIndex(pd.to_datetime(rows.month), freq="Q")
    groups = [pd.get_dummies(x, dtype=float).to_numpy() for x in (quarter, rows.town, rows.flat_type)]
    columns = np.column_stack([*groups, np.log(rows.floor_area_sqm), rows.year - rows.lease_commence_date, rows.storey_median])
    effects = np.linalg.lstsq(columns, np.log(rows.resale_price), rcond=None)[0][:groups[0].shape[1]]
    expected = {q.start_time.date(): 100 * math.exp(e - effects[0]) for q, e in zip(sorted(set(quarter)), effects)}
    found = index_of(features)
    assert found.keys() == expected.keys() and sum(n for n, _ in found.values()) == len(rows)
    for key, value in expected.items():
        assert found[key][1] == pytest.approx(value, rel=1e-6)
    dearer = index_of(features.union(features).withColumn("resale_price", F.col("resale_price") * 3))
    assert all(dearer[k][1] == pytest.approx(v, rel=1e-6) for k, (_, v) in found.items())


def test_quarters_without_a_link_have_no_index(spark):
    # Made-up sales: the third quarter's only town and type are sold in no other quarter.
    sales = [(datetime.date(2020, m, 1), 2020, town, town, area, 1990, 5.0, price)
             for m, town, area, price in [(1, "A", 50.0, 100.0), (2, "A", 80.0, 160.0), (4, "A", 50.0, 110.0), (5, "A", 80.0, 176.0),
                                          (7, "B", 50.0, 300.0), (8, "B", 80.0, 480.0), (8, "B", 80.0, 0.0)]]
    found = index_of(spark.createDataFrame(sales, SCHEMA))
    assert [n for n, _ in found.values()] == [2, 2, 2]
    values = [found[datetime.date(2020, m, 1)][1] for m in (1, 4, 7)]
    assert values[0] == pytest.approx(100) and values[1] == pytest.approx(110) and values[2] is None
    assert index_of(spark.createDataFrame([], SCHEMA)) == {}
