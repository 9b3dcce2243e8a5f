"""Batch readers, table sinks and values at the edge of their range."""

import glob

import pandas as pd
import pytest

from flatcast import jobs
from flatcast.functions import features
from flatcast.operators import models
from flatcast.sources import sinks, topic, versions
from flatcast.sources.batches import read_csv_batch
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

# Street names made up to hold all that CSV treats in a special way.
STREETS = ['A "B", EAST', "x\\", "C, D", "plain"]


def test_csv_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame([(str(i), s, "9") for i, s in enumerate(STREETS)], "id string, street string, price string")
    sinks.write_csv(rows, scratch_dir + "/csv", single_file=True)
    assert {(r.id, r.street, r.price) for r in read_csv_batch(spark, versions.newest(spark, scratch_dir + "/csv")).collect()} == {(str(i), s, "9") for i, s in enumerate(STREETS)}
    assert list(pd.read_csv(glob.glob(scratch_dir + "/csv/*/*.csv")[0])["street"]) == STREETS


def test_json_sink_keeps_nulls(spark, scratch_dir):
    sinks.write_json(spark.createDataFrame([(1, None)], "a int, b string"), scratch_dir + "/json")
    assert "".join(open(f).read() for f in glob.glob(scratch_dir + "/json/*/*.json")) == '{"a":1,"b":null}\n'


def test_extreme_lease_year_has_no_age(spark):
    years = spark.createDataFrame([(-2147483000,), (1990,), (None,)], "y int")
    assert [r[0] for r in years.select(features.flat_age("y")).collect()] == [None, 35, None]


def test_newest_complete_version_counts(spark, scratch_dir):
    one, two = (spark.createDataFrame([(x,)], "value string") for x in ("one", "two"))
    old = sinks.write_parquet(one, scratch_dir + "/out")
    reader = sinks.read_parquet(spark, scratch_dir + "/out")
    sinks.write_parquet(two, scratch_dir + "/out")
    two.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/out/{versions.new_version()}")  # as if it had stopped early
    assert sinks.read_parquet(spark, scratch_dir + "/out").first().value == "two"
    assert reader.first().value == spark.read.parquet(old).first().value == "one"
    assert sinks.read_parquet(spark, old).first().value == "one"  # a plain table is its own version


def test_messages_are_appended(spark, scratch_dir):
    for text in ("one", "two"):
        topic.publish_to_files(spark.createDataFrame([(text,)], "value string"), scratch_dir + "/topic")
    assert {r.value for r in spark.read.text(scratch_dir + "/topic").collect()} == {"one", "two"}


def test_newest_model_is_loaded_and_older_ones_stay(spark, scratch_dir):
    folders = [models.save_model(PipelineModel([SQLTransformer(statement=f"SELECT {n} AS n FROM __THIS__")]), scratch_dir + "/model") for n in (1, 2)]
    newest, oldest = (models.load_model(path).transform(spark.range(1)).first().n for path in (scratch_dir + "/model", folders[0]))
    assert (newest, oldest) == (2, 1)


def test_damaged_model_is_an_error_of_its_own(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        models.load_model(scratch_dir + "/none")
    spark.createDataFrame([("not a model",)], "value string").write.text(scratch_dir + "/damaged/metadata")
    with pytest.raises(Exception) as caught:
        models.load_model(scratch_dir + "/damaged")
    assert not isinstance(caught.value, FileNotFoundError)


def test_ingest_reads_replaced_files(spark, scratch_dir):
    header = "month,town,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,lease_commence_date,resale_price\n"
    for n in (1, 3):  # the same output each time
        with open(scratch_dir + "/batch.csv", "w") as f:
            f.write(header + '2001-0%d,ALPHA,3 ROOM,1,"A ""B"", EAST",01 TO 03,60,Old,1980,100000\n' % n * n)
        assert {(r.street_name, r.resale_price) for r in jobs.ingest_job(spark, [scratch_dir + "/batch.csv"], scratch_dir + "/out").collect()} == {('A "B", EAST', 100000.0)}
