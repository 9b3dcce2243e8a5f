"""Model invariants: split, training report, reload, importances, unseen categories, forecasts.

Boosting runs here use few rounds to keep the suite fast; the full settings
are exercised by the registered analyses.
"""

import math

import pytest
from pyspark.sql import functions as F

from flatcast.operators import models
from flatcast.plans import forecasting, tables
from flatcast.sources import sinks

SMALL = {"maxIter": 8, "maxDepth": 5}


@pytest.fixture(scope="module")
def features(spark, sf_small):
    cached = tables.sale_features(spark, sf_small).persist()
    yield cached
    cached.unpersist()


def test_missing_model_is_an_error(tmp_path):
    with pytest.raises(FileNotFoundError):
        models.load_model(str(tmp_path / "nothing-here"))


def test_lag_model_holdout_and_forecast(spark, features, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lag") / "model")
    split, codes = forecasting.training_of(features)
    model = forecasting.train_on(split, codes, path, **SMALL)
    n_test = split.where(F.col("split") == "test").count()
    pairs = forecasting.holdout_of(model, split)
    report = forecasting.training_report(split, model).first()
    assert (report.n_train, report.n_test) == (split.count() - n_test, n_test) and report.r2 > 0.5
    assert pairs.count() == n_test
    assert pairs.where(F.col("Predicted").isNull()).count() == 0
    fc = forecasting.forecast_of(model, features, codes, horizon=24)
    start = forecasting.start_state_of(features)
    per_town = fc.groupBy("town").agg(F.count(F.lit(1)).alias("n"), F.min("year_month").alias("first"))
    checked = per_town.join(start, "town")
    assert checked.count() == start.count()
    assert checked.where((F.col("n") != 24) | (F.col("first") != F.add_months("last_month", 1))).count() == 0
    # A town made up to come first in the alphabet shifts no other town's code.
    town = start.first().town
    more = features.union(features.where(F.col("town") == town).withColumn("town", F.lit("AAA")))
    again = forecasting.forecast_of(model, more, forecasting.town_codes(spark, path), horizon=2).collect()
    assert [r.resale_price for r in again if r.town == "AAA"] == [None, None]
    before = {(r.town, r.year_month): r.resale_price for r in fc.collect()}
    assert all(math.isclose(r.resale_price, before[r.town, r.year_month], rel_tol=1e-9) for r in again if r.town != "AAA")
    # Made-up requests: one complete, one with an unknown price per square metre.
    reqs = spark.createDataFrame(
        [(1.0e5, 1.1e5, 1.2e5, 90.0, 30.0, 5.0, 5000.0, 7, 2025, 1), (1.0e5, 1.1e5, 1.2e5, 90.0, 30.0, 5.0, None, 7, 2025, 1)],
        "lag_1 double, lag_2 double, lag_3 double, floor_area_sqm double, flat_age double, storey_median double, "
        "psm double, month_num int, year int, town_index int")
    scored = [r.prediction for r in forecasting.scorer(model)(reqs).collect()]
    assert scored[0] is not None and scored[1] is None


def test_backtest_sees_no_later_price(spark, features, tmp_path):
    from flatcast import jobs
    found = forecasting.backtest_of(features, **SMALL)
    cut = features.select(F.add_months(F.trunc(F.max("month"), "MM"), -23)).first()[0]
    # Made-up prices in the months that are forecast.
    changed = features.withColumn("resale_price", F.when(F.col("month") >= F.lit(cut), 1.0).otherwise(F.col("resale_price")))
    changed.write.parquet(str(tmp_path / "changed"))
    errors = {r.step: r for r in jobs.backtest_job(spark, str(tmp_path / "changed"), str(tmp_path / "out"), **SMALL).collect()}
    before = {(r.town, r.year_month): r for r in found.collect()}
    after = {(r.town, r.year_month): r for r in sinks.read_parquet(spark, str(tmp_path / "out/forecasts")).collect()}
    assert before and before.keys() == after.keys()
    panel = {(r.town, r.year_month): r.resale_price for r in forecasting.panel_of(features).collect()}
    for key, row in before.items():
        other = after[key]
        assert 1 <= row.step <= 24 and math.isclose(row.actual, panel[key]) and other.actual == 1.0
        assert row.step == other.step and math.isclose(row.last_known, other.last_known)
        assert math.isclose(row.predicted, other.predicted, rel_tol=1e-6)
    step = min(errors)
    missed = [r.predicted - 1 for r in after.values() if r.step == step]
    assert math.isclose(errors[step].predicted_rmse, math.sqrt(sum(x * x for x in missed) / len(missed)))
    assert math.isclose(errors[step].predicted_mape, 100 * sum(map(abs, missed)) / len(missed))


def test_stream_job_needs_a_model(spark, sf_small, tmp_path):
    from flatcast import jobs
    with pytest.raises(FileNotFoundError):
        jobs.stream_scoring_job(spark, str(tmp_path / "missing"), str(tmp_path / "log"), str(tmp_path / "rej"),
                                str(tmp_path / "chk"), source_dir=sf_small)


@pytest.mark.parametrize("query", [forecasting.lag_model_holdout, forecasting.forecast_town_prices])
def test_sales_are_parsed_once_even_if_the_model_is_missing(spark, sf_small, tmp_path, monkeypatch, query):
    parsed, parse = [], tables.parse_sales
    monkeypatch.setattr(tables, "parse_sales", lambda *a: parsed.append(a) or parse(*a))
    monkeypatch.setattr(forecasting, "model_path", lambda *a: str(tmp_path / "lag"))
    monkeypatch.setattr(models, "LAG_PARAMS", {**models.LAG_PARAMS, "maxIter": 2, "maxDepth": 2})
    assert query(spark, sf_small).count() > 0 and len(parsed) == 1
