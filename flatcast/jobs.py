"""End-to-end jobs, each with its input and output locations as parameters.

The jobs chain through files, in this order:

1. ``ingest``      raw CSV/Parquet batches  -> cleaned sales (Parquet + CSV)
2. ``features``    cleaned sales            -> feature table (Parquet)
3. ``train-price`` feature table            -> price model + report
4. ``check-price`` feature table, model     -> holdout pairs + metrics (CSV)
5. ``scenarios``   feature table, model     -> scenarios + priced scenarios
6. ``train-lag``   feature table            -> lag model + holdout report
7. ``forecast``    feature table, lag model -> 24-month forecast (CSV)
8. ``requests``    feature table, lag model -> scoring messages (files or Kafka)
9. ``score-stream`` topic, lag model        -> prediction log + reject report

Outputs are written in parallel; only one-row reports and small previews are
funnelled into a single file.  A job that runs again with the same locations
replaces its results: each run writes a new version, and readers take the
newest complete one (see ``flatcast.sources.versions``).  All outputs of a run
share the version's name, a model and its reports included.
"""

from __future__ import annotations

import datetime
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.functions import messages as msg
from flatcast.operators import cleaning, enrich, models
from flatcast.operators.metrics import regression_metrics
from flatcast.operators.requests import encode_messages
from flatcast.operators.scenarios import generate_scenarios, latest_month_start
from flatcast.plans import forecasting, price, requests
from flatcast.plans.scenarios import price_scenarios
from flatcast.session import spread_narrow
from flatcast.sources import sinks, topic
from flatcast.sources.batches import read_batches, stream_table_batches, union_batches
from flatcast.sources.versions import new_version
from flatcast.streaming import scoring
from flatcast.streaming.lags import follow_town_lags


def ingest_job(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Clean raw batches; write ``<output>/parquet`` and ``<output>/csv`` sorted by month.

    Order within a month is unspecified; a hash of the row breaks ties so the
    range partitioning behind the sort can split a large month over many
    tasks instead of sending each month to one.
    """
    cleaned = cleaning.clean_sales(spread_narrow(union_batches(read_batches(spark, inputs))))
    ordered = cleaned.orderBy("month", F.xxhash64(*cleaned.columns))
    version = new_version()
    written = spark.read.parquet(sinks.write_parquet(ordered, output.rstrip("/") + "/parquet", version))
    sinks.write_csv(written.orderBy("month", F.xxhash64(*written.columns)), output.rstrip("/") + "/csv", version)
    return written


def feature_job(spark: SparkSession, cleaned_path: str, output: str) -> DataFrame:
    """Derive the feature table from a cleaned sales table and write it as Parquet."""
    return spark.read.parquet(sinks.write_parquet(enrich.derive_features(sinks.read_parquet(spark, cleaned_path)), output))


def price_training_job(spark: SparkSession, features_path: str, model_path: str, report: str, **params) -> DataFrame:
    """Train the price model; write the report, importances and a preview, then save the model.

    The model comes last, so no model is ever in force without its report.
    """
    features = sinks.read_parquet(spark, features_path)
    model, summary = price.fit_on(features, **params)
    base, version = report.rstrip("/"), new_version()
    sinks.write_csv(summary, base + "/metrics", version, single_file=True)
    sinks.write_csv(price.importance_table(spark, model), base + "/importance", version, single_file=True)
    sinks.write_csv(price.preview(price.holdout_pairs(model, features)), base + "/preview", version, single_file=True)
    models.save_model(model, model_path, version)
    return summary


def model_check_job(spark: SparkSession, features_path: str, model_path: str, report: str) -> DataFrame:
    """Reload the price model (an error when missing) and write holdout pairs and metrics."""
    model = models.load_model(model_path)
    pairs, version = price.holdout_pairs(model, sinks.read_parquet(spark, features_path)).persist(), new_version()
    try:
        sinks.write_csv(pairs, report.rstrip("/") + "/holdout", version)
        sinks.write_csv(regression_metrics(pairs).select("rmse", "r2"), report.rstrip("/") + "/metrics", version, single_file=True)
        return sinks.read_csv(spark, report.rstrip("/") + "/metrics")
    finally:
        pairs.unpersist()


def scenario_job(spark: SparkSession, features_path: str, model_path: str, output: str,
                 start: str | None = None, months: int = 24, samples_per_month: int = 100, seed: int = 42,
                 step: str = "calendar") -> DataFrame:
    """Save scenarios, score them once and export the priced rows in three formats."""
    model = models.load_model(model_path)
    features = sinks.read_parquet(spark, features_path)
    begin = start if start is not None else latest_month_start(features)
    base, version = output.rstrip("/"), new_version()
    written = sinks.write_parquet(generate_scenarios(features, begin, months, samples_per_month, seed, step), base + "/scenarios", version)
    priced = price_scenarios(spark.read.parquet(written), model).persist()
    try:
        sinks.write_csv(priced, base + "/predictions_csv", version)
        sinks.write_json(priced, base + "/predictions_json", version)
        return spark.read.parquet(sinks.write_parquet(priced, base + "/predictions_parquet", version))
    finally:
        priced.unpersist()


def lag_training_job(spark: SparkSession, features_path: str, model_path: str, report: str, **params) -> DataFrame:
    """Train the lag model; write holdout pairs and four error metrics, then save the model."""
    rows, codes = forecasting.training_of(sinks.read_parquet(spark, features_path))
    model, version = forecasting.fit_on(rows, **params), new_version()
    pairs = forecasting.holdout_of(model, rows).persist()
    try:
        sinks.write_csv(forecasting.holdout_metrics(pairs), report.rstrip("/") + "/metrics", version, single_file=True)
        sinks.write_csv(pairs, report.rstrip("/") + "/holdout", version)
        forecasting.save(model, codes, model_path, version)
        return sinks.read_csv(spark, report.rstrip("/") + "/metrics")
    finally:
        pairs.unpersist()


def forecast_job(spark: SparkSession, features_path: str, model_path: str, output: str, horizon: int = 24) -> DataFrame:
    """Write each eligible town's forecast as headered CSV sorted by town and month."""
    folder = models.newest_model(model_path)
    result = forecasting.forecast_of(models.load_model(folder), sinks.read_parquet(spark, features_path), forecasting.town_codes(spark, folder), horizon)
    sinks.write_csv(result.orderBy("town", "year_month"), output)
    return result


def backtest_job(spark: SparkSession, features_path: str, output: str, horizon: int = 24, **params) -> DataFrame:
    """Forecast the last known months from earlier sales; write the forecasts and their errors per step.

    Trains a model of its own and saves none.
    """
    base, version = output.rstrip("/"), new_version()
    written = sinks.write_parquet(forecasting.backtest_of(sinks.read_parquet(spark, features_path), horizon, **params), base + "/forecasts", version)
    errors = forecasting.backtest_errors(spark.read.parquet(written)).orderBy("step")
    sinks.write_csv(errors, base + "/errors", version, single_file=True)
    return errors


def range_job(spark: SparkSession, features_path: str, model_path: str, output: str, horizon: int = 24, **params) -> DataFrame:
    """Write each eligible town's forecast with its 80% range as headered CSV.

    The ranges come from a backtest, which trains a model of its own; the saved one stays as it is.
    """
    folder, features = models.newest_model(model_path), sinks.read_parquet(spark, features_path)
    forecasts = forecasting.forecast_of(models.load_model(folder), features, forecasting.town_codes(spark, folder), horizon)
    ranges = forecasting.with_ranges(forecasts, forecasting.backtest_of(features, horizon, **params))
    sinks.write_csv(ranges.orderBy("town", "year_month"), output)
    return ranges


def price_backtest_job(spark: SparkSession, features_path: str, output: str, horizon: int = 24, **params) -> DataFrame:
    """Write the price model's errors in each of the last known months, when trained on the months before them."""
    errors = price.backtest_of(sinks.read_parquet(spark, features_path), horizon, **params)
    sinks.write_csv(errors.orderBy("step"), output, single_file=True)
    return errors


def town_lag_job(spark: SparkSession, source_dir: str, output: str, checkpoint: str, interval: str = "10 minutes", available_now: bool = False):
    """Keep a table of each town's newest monthly prices up to date while files of sales arrive."""
    return follow_town_lags(stream_table_batches(spark, source_dir), output, checkpoint, interval, available_now)


def request_job(spark: SparkSession, features_path: str, model_path: str, output: str | None = None,
                as_of: str | datetime.date | None = None, n: int | None = None, seed: int = 42,
                kafka_servers: str | None = None, kafka_topic: str | None = None, priced: bool = True) -> DataFrame:
    """Publish scoring requests made from the latest month's sales.

    Without ``priced``, each sale becomes one request, without a price.  With it:

    Each of ``n`` seeded draws (default: one per latest-month sale) becomes a
    request; its ``resale_price`` is the lag model's prediction with 5%
    seeded noise.  Messages go to a Kafka topic or to text files.
    """
    features, folder = sinks.read_parquet(spark, features_path), models.newest_model(model_path)
    codes = forecasting.town_codes(spark, folder)
    if priced:
        sales = requests.priced_requests_of(features, models.load_model(folder), codes, n, seed, as_of)
        messages = encode_messages(sales, msg.REQUIRED_FIELDS + [msg.OPTIONAL_NUMBER])
    else:
        messages = encode_messages(requests.requests_of(features, as_of, codes), msg.REQUIRED_FIELDS)
    if kafka_servers and kafka_topic:
        topic.publish_to_kafka(messages, kafka_servers, kafka_topic)
    elif output:
        topic.publish_to_files(messages, output)
    return messages


def stream_scoring_job(spark: SparkSession, model_path: str, log_path: str, rejects_path: str, checkpoint: str,
                       source_dir: str | None = None, kafka_servers: str | None = None,
                       kafka_topic: str | None = None, interval: str = "10 seconds", available_now: bool = False,
                       once_within: str | None = None):
    """Score the topic into a prediction log; fails at start when the model is missing.

    The source is a Kafka topic or a folder of topic files (new files are
    picked up as they arrive).  With ``once_within``, such as ``7 days``,
    copies that follow a message within that time are left out.
    """
    model = models.load_model(model_path)
    if kafka_servers and kafka_topic:
        stream = topic.read_kafka_stream(spark, kafka_servers, kafka_topic)
    elif source_dir:
        stream = topic.read_topic_folder_stream(spark, source_dir)
    else:
        raise ValueError("give a topic folder or Kafka servers and topic")
    if once_within:
        stream = scoring.without_resends(stream, once_within)
    return scoring.start_scoring(stream, forecasting.scorer(model), log_path, rejects_path, checkpoint,
                                 interval=interval, available_now=available_now)
