"""Streams that keep tables or leave out copies, cut into batches and restarted."""

import datetime
import json

from pyspark.sql import functions as F

from flatcast import jobs
from flatcast.plans import events, series
from flatcast.sources import sinks
from flatcast.sources.topic import TOPIC_SCHEMA, read_topic
from flatcast.streaming import scoring


def test_town_lags_follow_arriving_sales(spark, sf_small, scratch_dir):
    expected = {r.town: r for r in series.latest_town_lags(spark, sf_small).collect()}
    for run in range(3):  # sales arrive in three parts, in no order of time; each run starts from the checkpoint
        for table in ("resale_early", "resale_recent"):
            raw = spark.read.parquet(f"{sf_small}/{table}.parquet")
            raw.where(F.pmod(F.xxhash64("block"), F.lit(3)) == run).repartition(2).write.mode("append").parquet(f"{scratch_dir}/{table}.parquet")
        for _ in range(2):
            jobs.town_lag_job(spark, scratch_dir, scratch_dir + "/lags", scratch_dir + "/checkpoint", available_now=True).awaitTermination()
    found = {r.town: r for r in sinks.read_parquet(spark, scratch_dir + "/lags").collect()}
    assert found.keys() == expected.keys()
    for town, row in expected.items():
        assert found[town].last_month == row.last_month
        assert all(abs(found[town][lag] - row[lag]) < 1e-6 for lag in ("lag_1", "lag_2", "lag_3"))


def test_copies_of_messages_are_merged(spark, odd_dir):
    found = {r.message: (r.deliveries, r.first_sent, r.last_sent) for r in events.merge_resent_messages(spark, odd_dir).collect()}
    expected = {}
    for r in scoring.with_checks(read_topic(spark, odd_dir)).where("accepted").select("value", "timestamp").collect():
        n, first, last = expected.get(r.value.decode(), (0, r.timestamp, r.timestamp))
        expected[r.value.decode()] = n + 1, min(first, r.timestamp), max(last, r.timestamp)
    assert found == expected and max(n for n, *_ in found.values()) > 1


def test_resends_within_a_time_are_left_out(spark, scratch_dir):
    # Messages made up for the test: each text is sent on several days.
    sent = [("a", 1), ("b", 1), ("a", 2), ("a", 3), ("c", 20), ("a", 21), ("d", 22)]
    for n, (text, day) in enumerate(sent):
        row = [(n, 0, datetime.datetime(2025, 7, day), json.dumps(text).encode())]
        spark.createDataFrame(row, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/topic/{n}")
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(scratch_dir + "/topic/*")
        once = scoring.without_resends(stream, "5 days")
        out = scoring.drain_to_parquet(once, scratch_dir + "/out", scratch_dir + "/checkpoint")
    assert sorted(r.offset for r in out.collect()) == [0, 1, 4, 5, 6]
