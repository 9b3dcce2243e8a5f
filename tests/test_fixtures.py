"""Hand-computed cases: dirty CSV batches, and a small panel with gaps and short series."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from flatcast import jobs
from flatcast.operators import enrich, forecast
from flatcast.operators import panel as pn
from flatcast.sources import sinks

FIRST_BATCH = """month,town,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,lease_commence_date,resale_price
2017-01,ALPHA,3 ROOM,1,A ST,10 TO 12,69.5,M,1980,278000
2017-02,ALPHA,3 ROOM,1,A ST,01 TO 04,70,M,1986.0,350000
2017-03,ALPHA,3 ROOM,1,A ST,05 TO 00,100,M,2030,600000
2017-04,BETA,3 ROOM,1,A ST,07,,M,n/a,300000
2017-05,BETA,3 ROOM,1,A ST,GROUND,0,M,1990,300000
"""
# Reordered columns, an extra remaining_lease and spaced headers.
SECOND_BATCH = """Town,Month,Flat Type,Block,Street Name,Storey Range,Floor Area SQM,Flat Model,Lease Commence Date,Remaining Lease,Resale Price
BETA,2017-13,3 ROOM,1,A ST,01 TO 03,80,M,1990,61 years,300000
BETA,2017-06,3 ROOM,1,A ST,01 TO 03,80,M,1990,61 years,"1,000"
,2017-06,3 ROOM,1,A ST,01 TO 03,80,M,1990,61 years,300000
BETA,2017-06,3 ROOM,1,A ST,01 TO 03,80,M,1990,61 years,NaN
ALPHA,2017-02,3 ROOM,1,A ST,01 TO 04,70,M,1986.0,61 years,350000
"""


def test_dirty_batches_clean_and_derive(spark, scratch_dir):
    paths = []
    for i, text in enumerate([FIRST_BATCH, SECOND_BATCH]):
        p = os.path.join(scratch_dir, f"batch{i}.csv")
        with open(p, "w") as fh:
            fh.write(text)
        paths.append(p)
    out = os.path.join(scratch_dir, "cleaned")
    cleaned = jobs.ingest_job(spark, paths, out)
    assert cleaned.count() == 6
    assert sinks.read_csv(spark, out + "/csv").count() == 6
    months = [r.month for r in sinks.read_parquet(spark, out + "/parquet").collect()]
    assert months == sorted(months)
    got = sorted((r.month, r.storey_median, r.area_category, r.flat_age, r.price_per_sqm)
                 for r in enrich.derive_features(cleaned).collect())
    d = datetime.date
    assert got == [
        (d(2017, 1, 1), 11.0, "small", 45, 4000.0),
        (d(2017, 2, 1), 2.5, "medium", 39, 5000.0),
        (d(2017, 2, 1), 2.5, "medium", 39, 5000.0),
        (d(2017, 3, 1), 5.0, "large", -5, 6000.0),
        (d(2017, 4, 1), None, "large", None, None),
        (d(2017, 5, 1), None, "small", 35, None),
    ]


def _panel_features(spark):
    prices = {"ALPHA": {1: 100, 2: 110, 4: 120, 5: 130, 6: 140},
              "BETA": {1: 200, 2: 210, 3: 220, 4: 230},
              "GAMMA": {5: 300, 6: 310}}
    rows = [(datetime.date(2020, m, 1), town, float(p), 10.0, 30, 5.0, p / 10.0)
            for town, months in prices.items() for m, p in months.items()]
    return spark.createDataFrame(rows, "month date, town string, resale_price double, floor_area_sqm double, "
                                       "flat_age int, storey_median double, price_per_sqm double")


def test_panel_lags_split_and_forecast(spark):
    panel = pn.monthly_panel(_panel_features(spark))
    training = pn.lag_training_set(panel)
    got = sorted((r.town, r.year_month.month, r.lag_1, r.lag_2, r.lag_3) for r in training.collect())
    assert got == [("ALPHA", 5, 120.0, 110.0, 100.0), ("ALPHA", 6, 130.0, 120.0, 110.0),
                   ("BETA", 4, 220.0, 210.0, 200.0)]
    sides = {(r.town, r.year_month.month): r.split for r in pn.ordered_split(training).collect()}
    assert sides == {("ALPHA", 5): "train", ("ALPHA", 6): "train", ("BETA", 4): "test"}
    lags = sorted((r.town, r.lag_1, r.lag_2, r.lag_3) for r in pn.latest_lags(panel).collect())
    assert lags == [("ALPHA", 140.0, 130.0, 120.0), ("BETA", 230.0, 220.0, 210.0)]
    gaps = [(r.town, r.year_month.month, r.gap_months) for r in pn.calendar_gaps(panel).collect()]
    assert gaps == [("ALPHA", 4, 2)]
    steps = forecast.recursive_forecast(pn.forecast_start_state(panel), forecast.weighted_lag_rule, horizon=2)
    got = sorted((r.town, r.year_month.month, r.resale_price) for r in steps.collect())
    assert got == [("ALPHA", 7, 132.5), ("ALPHA", 8, 133.75), ("BETA", 5, 222.5), ("BETA", 6, 223.75)]


def test_mean_of_ratios(spark):
    rows = [(datetime.date(2020, 1, 1), "T", 100.0, 10.0), (datetime.date(2020, 1, 15), "T", 600.0, 30.0)]
    df = spark.createDataFrame(rows, "month date, town string, resale_price double, floor_area_sqm double")
    df = df.select("*", F.lit(1).alias("flat_age"), F.lit(1.0).alias("storey_median"))
    assert pn.monthly_panel(df).first().psm == pytest.approx(15.0)


def test_jobs_chain(spark, sf_small, scratch_dir):
    base = scratch_dir
    cleaned = jobs.ingest_job(spark, [f"{sf_small}/resale_early.parquet", f"{sf_small}/resale_recent.parquet"],
                              base + "/cleaned")
    features = jobs.feature_job(spark, base + "/cleaned/parquet", base + "/features")
    assert features.count() == cleaned.count()
    jobs.lag_training_job(spark, base + "/features", base + "/lag_model", base + "/lag_report", maxIter=3, maxDepth=3)
    fc = jobs.forecast_job(spark, base + "/features", base + "/lag_model", base + "/forecast")
    written = sinks.read_csv(spark, base + "/forecast")
    assert written.count() == fc.count() > 0
    msgs = jobs.request_job(spark, base + "/features", base + "/lag_model", base + "/messages")
    assert spark.read.text(base + "/messages").count() == msgs.count() > 0
    with pytest.raises(FileNotFoundError):
        jobs.forecast_job(spark, base + "/features", base + "/no_model", base + "/forecast2")
