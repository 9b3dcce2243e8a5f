"""Scoring requests: message round trip, lag-model scoring with incomplete rows, priced draws."""

from pyspark.sql import functions as F

from flatcast.operators.requests import REQUEST_COLUMNS, encode_messages
from flatcast.plans import requests

REQUEST_SCHEMA = ("timestamp string, town string, lag_1 double, lag_2 double, lag_3 double, "
                  "floor_area_sqm double, flat_age int, storey_median double, psm double, "
                  "month_num int, year int, town_index int")


def test_messages_read_back_exactly(spark, odd_dir):
    reqs = requests.latest_sale_scoring_requests(spark, odd_dir)
    messages = requests.publish_scoring_requests(spark, odd_dir)
    assert messages.count() == reqs.count() > 0
    back = messages.select(F.from_json("value", REQUEST_SCHEMA).alias("r")).select("r.*")
    assert back.exceptAll(reqs).count() == 0 and reqs.exceptAll(back).count() == 0
    keys = messages.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert {tuple(r.k) for r in keys} == {tuple(REQUEST_COLUMNS)}


def test_nulls_are_written_not_dropped(spark):
    # A made-up request with unknown area and price per square metre.
    row = spark.createDataFrame([("2025-07-01", "T", 1.0, 2.0, 3.0, None, 30, 5.0, None, 7, 2025, 0)],
                                REQUEST_SCHEMA)
    value = encode_messages(row).first().value
    assert '"floor_area_sqm":null' in value and '"psm":null' in value
