"""The scoring-message topic read as a stream.

Each analysis runs its streaming query over everything currently in the
topic (an available-now trigger) into a fresh folder under the data
location's work folder, then reads the committed output back as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.operators import forecast
from flatcast.operators.drift import input_drift
from flatcast.operators.models import LAG_MODEL_FEATURES
from flatcast.plans import forecasting, tables
from flatcast.session import fresh_run_folder
from flatcast.sources.topic import read_topic, read_topic_stream
from flatcast.streaming import scoring


def validate_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every message with a reason and the offending field."""
    run = fresh_run_folder(spark, data_dir, "checks")
    stream = scoring.validate_events(read_topic_stream(spark, data_dir))
    return scoring.drain_to_parquet(stream, run + "/out", run + "/checkpoint")


def decode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message decoded to typed fields."""
    run = fresh_run_folder(spark, data_dir, "decoded")
    stream = scoring.decode_events(read_topic_stream(spark, data_dir))
    return scoring.drain_to_parquet(stream, run + "/out", run + "/checkpoint")


def check_message_town_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each town and code that accepted messages carry, against the code the lag model knows the town by.

    Messages whose code differs get the prediction of another town.
    """
    sent = decode_event_messages(spark, data_dir).groupBy("town", (F.col("town_index") + 0.0).alias("town_index")).agg(F.count("*").alias("messages"))
    known = tables.town_codes(spark, data_dir).select("town", F.col("town_index").cast("int").alias("model_index"))
    return sent.join(known, "town", "left").select(
        "town", "town_index", "messages", "model_index", F.coalesce(F.col("town_index") == F.col("model_index"), F.lit(False)).alias("matches"))


def prediction_accuracy(log: DataFrame) -> DataFrame:
    """Errors of logged predictions against the prices sent with the messages, per date and town as sent."""
    price, error = F.col("resale_price"), F.col("predicted_resale_price") - F.col("resale_price")
    return log.groupBy("timestamp", "town").agg(
        F.count("*").alias("messages"), F.count("resale_price").alias("priced"), F.avg(price).alias("mean_price"), F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"), (F.avg(F.abs(F.try_divide(error, price))) * 100).alias("mape"))


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the lag model's streamed predictions match the prices sent, per date and town."""
    return prediction_accuracy(score_event_stream(spark, data_dir))


def merge_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted message once, with how often and when it was sent.

    Copies can lie any time apart, so the stream keeps no state: it appends accepted messages to files, each
    exactly once, and copies are merged when these are read.
    """
    run = fresh_run_folder(spark, data_dir, "messages")
    stream = scoring.accepted_messages(read_topic_stream(spark, data_dir))
    return scoring.merge_copies(scoring.drain_to_parquet(stream, run + "/out", run + "/checkpoint"))


def scoring_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the messages of each month have moved away from the rows the lag model was trained on."""
    rows = forecasting.lag_split_of(tables.sale_features(spark, data_dir)).where("split = 'train'")
    sent = scoring.decode_events(read_topic(spark, data_dir)).withColumn("period", F.trunc(F.to_utc_timestamp("append_time", F.current_timezone()), "MM"))
    return input_drift(sent, rows, LAG_MODEL_FEATURES).select(F.col("period").alias("month"), "feature", F.col("inputs").alias("messages"), "outside", "drift")


def run_scoring(spark: SparkSession, data_dir: str, scorer, kind: str) -> DataFrame:
    run = fresh_run_folder(spark, data_dir, kind)
    scoring.start_scoring(read_topic_stream(spark, data_dir), scorer, run + "/log", run + "/rejects",
                          run + "/checkpoint", available_now=True).awaitTermination()
    return scoring.read_log(spark, run + "/log")


def score_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log of the lag model over the whole topic."""
    model = forecasting.saved_model(spark, data_dir)
    return run_scoring(spark, data_dir, forecasting.scorer(model), "scored")


def score_event_stream_weighted_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log of the fixed weighted-lag rule over the whole topic."""
    return run_scoring(spark, data_dir, forecast.weighted_lag_rule, "scored-weighted")
