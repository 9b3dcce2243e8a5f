"""Message validation, decoding and stream scoring against a plain-Python reading of the same bytes."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatcast.operators.forecast import weighted_lag_rule
from flatcast.plans import events
from flatcast.sources.topic import TOPIC_SCHEMA, read_topic, read_topic_folder_stream
from flatcast.streaming import scoring

TEXT = ["timestamp", "town"]
NUMBERS = ["lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age", "storey_median", "psm",
           "month_num", "year", "town_index"]
REQUIRED = TEXT + NUMBERS


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)


def plain_python_check(value):
    """(accepted, reason, field, decoded) for one message body, by plain Python."""
    if value is None:
        return False, "not_json", None, None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=float)
    except (UnicodeDecodeError, ValueError):
        return False, "not_json", None, None
    if not isinstance(obj, dict):
        return False, "not_json", None, None
    for f in REQUIRED:
        if obj.get(f) is None:
            return False, "missing", f, None
    for f in REQUIRED:
        ok = isinstance(obj[f], str) if f in TEXT else _is_number(obj[f])
        if not ok:
            return False, "bad_value", f, None
    decoded = {f: obj[f] if f in TEXT else float(obj[f]) for f in REQUIRED}
    price = obj.get("resale_price")
    decoded["resale_price"] = float(price) if _is_number(price) else None
    return True, None, None, decoded


def _topic_rows(data_dir):
    return pq.read_table(os.path.join(data_dir, "resale_topic.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_checks_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.partition, r.offset): (r.accepted, r.reason, r.field)
           for r in scoring.validate_events(read_topic(spark, data_dir)).collect()}
    rows = _topic_rows(data_dir)
    assert len(got) == len(rows)
    for r in rows:
        expected = plain_python_check(r["value"])[:3]
        assert got[(r["partition"], r["offset"])] == expected, (r["value"], expected)


def test_decoded_fields_match_plain_python(spark, odd_dir):
    got = {(r.partition, r.offset): r.asDict() for r in scoring.decode_events(read_topic(spark, odd_dir)).collect()}
    expected = {}
    for r in _topic_rows(odd_dir):
        ok, _, _, decoded = plain_python_check(r["value"])
        if ok:
            expected[(r["partition"], r["offset"])] = decoded
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for f, v in want.items():
            assert row[f] == v, (key, f, row[f], v)


def test_hand_made_messages(spark):
    # Message bodies made up for the test.
    good = {"timestamp": "2025-05-01", "town": "ALPHA", "lag_1": 140, "lag_2": 130, "lag_3": 120,
            "floor_area_sqm": 90, "flat_age": 30, "storey_median": 8, "psm": 1.5, "month_num": 5,
            "year": 2025, "town_index": 0, "resale_price": 135}
    no_price = {k: v for k, v in good.items() if k != "resale_price"}
    no_lag2 = {k: v for k, v in good.items() if k != "lag_2"}
    bodies = [
        json.dumps(good), json.dumps(no_price), json.dumps({**good, "note": "x"}),
        json.dumps(good).replace('"year": 2025', '"year": 2025.0'), json.dumps(no_lag2),
        json.dumps({**good, "psm": None}), json.dumps(good).replace('"psm": 1.5', '"psm": NaN'),
        json.dumps({**good, "psm": "x"}), json.dumps({**good, "town": 7}), '{"timestamp": "2025-05-01", "town"',
        "[1, 2]", json.dumps(good) + " extra", None,
        json.dumps(good) + "}", json.dumps(good) * 2, json.dumps(good) + " junk}", json.dumps(good) + "]}", json.dumps(good) + "," + json.dumps(good),
    ]
    rows = [(i, 0, None, None if b is None else b.encode("utf-8")) for i, b in enumerate(bodies)]
    rows.append((len(bodies), 0, None, b"\xff\xfe{}"))
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = [(r.accepted, r.reason, r.field) for r in scoring.validate_events(topic).orderBy("offset").collect()]
    assert got == [
        (True, None, None), (True, None, None), (True, None, None), (True, None, None),
        (False, "missing", "lag_2"), (False, "missing", "psm"), (False, "bad_value", "psm"),
        (False, "bad_value", "psm"), (False, "bad_value", "town"), (False, "not_json", None),
        *[(False, "not_json", None)] * 9,
    ]
    log = scoring.score_events(topic, weighted_lag_rule).collect()
    assert len(log) == 4
    assert {r.predicted_resale_price for r in log} == {132.5}
    assert sorted((r.resale_price is None) for r in log) == [False, False, False, True]


def test_stream_log_equals_batch_and_survives_restart(spark, sf_small, scratch_dir):
    table = pq.read_table(os.path.join(sf_small, "resale_topic.parquet"))
    rows = table.to_pylist()
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    half = len(rows) // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "part-0.parquet"))
    run = os.path.join(scratch_dir, "run")

    def run_once():
        scoring.start_scoring(read_topic_folder_stream(spark, source), weighted_lag_rule, run + "/log",
                              run + "/rejects", run + "/checkpoint", available_now=True).awaitTermination()

    run_once()
    first = scoring.read_log(spark, run + "/log").count()
    pq.write_table(table.slice(half), os.path.join(source, "part-1.parquet"))
    run_once()
    run_once()
    log = scoring.read_log(spark, run + "/log")
    batch = scoring.score_events(read_topic(spark, sf_small), weighted_lag_rule)
    assert 0 < first < log.count()
    assert log.exceptAll(batch).count() == 0 and batch.exceptAll(log).count() == 0
    rejects = scoring.read_rejects(spark, run + "/rejects")
    n_rejected = sum(1 for r in rows if not plain_python_check(r["value"])[0])
    assert rejects.count() == n_rejected


def test_weighted_log_values(spark, sf_small):
    log = events.score_event_stream_weighted_lags(spark, sf_small)
    expected = []
    for r in _topic_rows(sf_small):
        ok, _, _, d = plain_python_check(r["value"])
        if ok:
            expected.append(0.5 * d["lag_1"] + 0.25 * d["lag_2"] + 0.25 * d["lag_3"])
    got = sorted(r.predicted_resale_price for r in log.select("predicted_resale_price").collect())
    want = sorted(round(v, 2) for v in expected)
    assert len(got) == len(want)
    assert all(abs(a - b) <= 0.01 + 1e-9 for a, b in zip(got, want))
    assert log.columns == scoring.LOG_COLUMNS
    assert log.where(F.col("predicted_resale_price").isNull()).count() == 0


def test_topic_in_part_files_is_read_whole(spark, sf_small, scratch_dir):
    read_topic(spark, sf_small).repartition(3).write.parquet(os.path.join(scratch_dir, "resale_topic.parquet"))
    for analysis in (events.decode_event_messages, events.score_event_stream_weighted_lags):
        one, parts = analysis(spark, sf_small), analysis(spark, scratch_dir)
        assert 0 < parts.count() == one.count()
        assert one.exceptAll(parts).count() == 0


def test_log_keeps_texts(spark, scratch_dir):
    # Town names made up to hold all that CSV treats in a special way.
    towns = ["", None, 'A "B", EAST', "x\\", " pad ", "two\nlines"]
    rows = spark.createDataFrame([(str(i), t) + (1.0,) * 12 for i, t in enumerate(towns)], scoring.LOG_SCHEMA)
    scoring.write_once(rows, scratch_dir + "/log/query/0")
    scoring.write_once(rows, scratch_dir + "/log/query/0")
    assert [r.town for r in scoring.read_log(spark, scratch_dir + "/log").orderBy("timestamp").collect()] == towns


def test_stop_between_log_and_rejects_loses_and_repeats_nothing(spark, odd_dir, scratch_dir, monkeypatch):
    run, write = os.path.join(scratch_dir, "run"), scoring.write_once
    for n in range(3):
        read_topic(spark, odd_dir).where(F.col("offset") % 3 == n).write.parquet(f"{scratch_dir}/topic/{n}")

    def run_once():
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(scratch_dir + "/topic/*")
        scoring.start_scoring(stream, weighted_lag_rule, run + "/log", run + "/rejects", run + "/checkpoint", available_now=True).awaitTermination()

    def stops(rows, folder):
        if "/rejects/" in folder:
            raise InterruptedError("stopped before the rejects")
        write(rows, folder)

    monkeypatch.setattr(scoring, "write_once", stops)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped before the rejects"):
            run_once()
    monkeypatch.setattr(scoring, "write_once", write)
    run_once()
    log, batch = scoring.read_log(spark, run + "/log"), scoring.score_events(read_topic(spark, odd_dir), weighted_lag_rule)
    assert log.count() == batch.count() and log.exceptAll(batch).count() == 0
    checks = scoring.validate_events(read_topic(spark, odd_dir)).where("not accepted").select(*scoring.REJECT_COLUMNS)
    rejects = scoring.read_rejects(spark, run + "/rejects")
    assert rejects.count() == checks.count() > 0 and rejects.exceptAll(checks).count() == 0
    # The log is kept when a new series of batches starts from a new checkpoint.
    scoring.start_scoring(spark.readStream.schema(TOPIC_SCHEMA).parquet(scratch_dir + "/topic/*"), weighted_lag_rule, run + "/log", run + "/rejects",
                          run + "/new-checkpoint", available_now=True).awaitTermination()
    assert scoring.read_log(spark, run + "/log").count() == 2 * batch.count()


def test_accuracy_per_town_and_date(spark):
    row = ("2025-07-01", "ALPHA") + (1.0,) * 10
    log = spark.createDataFrame([row + (100.0, 110.0), row + (0.0, 5.0), row + (None, 7.0)], scoring.LOG_SCHEMA)
    assert [tuple(r)[2:] for r in events.prediction_accuracy(log).collect()] == [(3, 2, 50.0, 7.5, 7.5, 10.0)]


def test_town_codes_cover_all_accepted_messages(spark, sf_small):
    found = events.check_message_town_codes(spark, sf_small).collect()
    assert sum(r.messages for r in found) == events.decode_event_messages(spark, sf_small).count()
    assert all(r.matches == (r.town_index == r.model_index) for r in found)
