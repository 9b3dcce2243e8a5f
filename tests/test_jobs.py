"""Every job twice with the same locations: the second result is in force, and models match their reports."""

import os

import pytest
from pyspark.sql import functions as F

from flatcast import jobs
from flatcast.functions import draws
from flatcast.operators import cleaning, enrich
from flatcast.operators.requests import perturb_values
from flatcast.plans import forecasting
from flatcast.sources import sinks, versions
from flatcast.sources.topic import read_topic
from flatcast.streaming import scoring

SMALL = {"maxIter": 3, "maxDepth": 3}


@pytest.fixture(scope="module")
def results(spark, sf_small, tmp_path_factory):
    """All jobs in order, twice; the second run gets half of the sales."""
    base = str(tmp_path_factory.mktemp("jobs"))
    at = lambda name: f"{base}/{name}"
    for run, share in enumerate((1.0, 0.5)):
        jobs.ingest_job(spark, [f"{sf_small}/resale_{t}.parquet" for t in ("early", "recent")], at("cleaned"))
        sinks.write_parquet(sinks.read_parquet(spark, at("cleaned/parquet")).where(draws.uniform(1, "half", "block", "street_name") < share), at("some"))
        jobs.feature_job(spark, at("some"), at("features"))
        jobs.price_training_job(spark, at("features"), at("price"), at("price_report"), **SMALL)
        jobs.model_check_job(spark, at("features"), at("price"), at("check"))
        jobs.scenario_job(spark, at("features"), at("price"), at("scenarios"), months=2 - run)
        jobs.lag_training_job(spark, at("features"), at("lag"), at("lag_report"), **SMALL)
        jobs.forecast_job(spark, at("features"), at("lag"), at("forecast"), horizon=3 - run)
    return at


def test_second_results_are_in_force(spark, results):
    cleaned, features = (sinks.read_parquet(spark, results(x)) for x in ("cleaned/parquet", "features"))
    assert 0 < features.count() < 0.7 * cleaned.count()
    assert sinks.read_csv(spark, results("cleaned/csv")).count() == cleaned.count()
    assert sinks.read_parquet(spark, results("scenarios/predictions_parquet")).select("month").distinct().count() == 1
    per_town = sinks.read_csv(spark, results("forecast")).groupBy("town").count()
    assert {r["count"] for r in per_town.collect()} == {2}


def test_models_match_their_reports(spark, results):
    for kind in ("price", "lag"):
        version = os.path.basename(versions.newest(spark, results(kind)))
        assert version == os.path.basename(versions.newest(spark, results(f"{kind}_report/metrics")))
    report, check = (sinks.read_csv(spark, results(x)).first() for x in ("price_report/metrics", "check/metrics"))
    assert report.rmse == pytest.approx(check.rmse) and report.r2 == pytest.approx(check.r2)
    assert sinks.read_csv(spark, results("check/holdout")).count() == report.n_test


def test_stream_job_scores_with_the_saved_model(spark, results, sf_small, scratch_dir):
    read_topic(spark, sf_small).write.parquet(scratch_dir + "/topic")
    jobs.stream_scoring_job(spark, results("lag"), scratch_dir + "/log", scratch_dir + "/rejects", scratch_dir + "/chk",
                            source_dir=scratch_dir + "/topic", available_now=True).awaitTermination()
    log = scoring.read_log(spark, scratch_dir + "/log")
    scorer = forecasting.scorer(forecasting.models.load_model(results("lag")))
    expected = scoring.score_events(read_topic(spark, sf_small), scorer)
    assert log.count() == expected.count() > 0 and log.exceptAll(expected).count() == 0


def test_published_requests_carry_the_models_codes(spark, results, scratch_dir):
    for priced in (True, False):
        jobs.request_job(spark, results("features"), results("lag"), f"{scratch_dir}/{priced}", priced=priced)
        sent = scoring.decode_events(spark.read.text(f"{scratch_dir}/{priced}").select(
            F.lit(0).alias("partition"), F.lit(0).alias("offset"), F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value")))
        codes = {r.town: r.town_index for r in forecasting.town_codes(spark, results("lag")).collect()}
        rows = sent.select("town", "town_index").distinct().collect()
        assert rows and all(codes[r.town] == r.town_index for r in rows)


def parsing_calls(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("regexp_extract("), plan.count("RLIKE")


def test_perturbed_values_spread_around_the_given_ones(spark):
    rows = perturb_values(spark.range(20000).select(F.col("id").alias("draw"), F.lit(1000.0).alias("p")), "p", "noisy", sd=0.05)
    mean, spread, coarse = rows.agg(F.avg("noisy"), F.stddev("noisy"), F.count_if(F.col("noisy") != F.bround("noisy", 2))).first()
    assert abs(mean - 1000) < 2 and abs(spread - 50) < 1.5 and coarse == 0


def test_complete_rows_only(spark):
    rows = spark.createDataFrame([(1, None), (2, "x"), (None, "y")], "a int, b string")
    assert [tuple(r) for r in cleaning.keep_complete(rows, ["a", "b"]).collect()] == [(2, "x")]
    assert [tuple(r) for r in cleaning.keep_where(rows, F.col("a") == 1).collect()] == [(1, None)]
    assert enrich.PRICE_REQUIRED
