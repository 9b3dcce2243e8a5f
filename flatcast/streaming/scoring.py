"""Validating, decoding and scoring the message stream.

Checks, decoding and scoring are stateless projections, so the same functions
serve batch and streaming DataFrames.  The scoring job parses each message
once and writes two outputs from it: the prediction log (accepted messages
with their prediction) and a report of rejected messages with their reason.
A bad message never stops the stream.

Each micro-batch has a folder of its own in either output.  A batch that was
interrupted is repeated with the same messages; what it had completed stays,
and what it had not is written anew and read instead.  So a stop at any point,
also between the two writes, neither loses nor repeats a row.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flatcast.functions import messages as msg
from flatcast.sources import sinks
from flatcast.sources.versions import MARKER, matching

Scorer = Callable[[DataFrame], DataFrame]

LOG_COLUMNS = msg.REQUIRED_FIELDS + [msg.OPTIONAL_NUMBER, "predicted_resale_price"]
LOG_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in msg.TEXT_FIELDS]
    + [T.StructField(f, T.DoubleType(), True) for f in msg.NUMBER_FIELDS]
    + [T.StructField(msg.OPTIONAL_NUMBER, T.DoubleType(), True),
       T.StructField("predicted_resale_price", T.DoubleType(), True)])
REJECT_COLUMNS = ["partition", "offset", "reason", "field"]


def _parsed() -> msg.ParsedMessage:
    return msg.ParsedMessage(F.col("_text"), F.col("_number"), F.col("_kind"))


def with_checks(topic: DataFrame) -> DataFrame:
    """Topic rows plus the three message parses and accepted / reason / field.

    The parses are separate columns of one projection, so each runs once per
    message however many checks read them.
    """
    parses = msg.parse_columns(F.col("value"))
    parsed = topic.select("*", *[c.alias("_" + name) for name, c in parses.items()])
    accepted, reason, field = msg.classify(_parsed())
    return parsed.select("*", accepted.alias("accepted"), reason.alias("reason"), field.alias("field"))


def _emit_when(checked: DataFrame, condition, columns: list) -> DataFrame:
    """Rows meeting ``condition``, built from ``columns``; a generator rather than
    a filter, so the optimizer cannot push the test below the parsing."""
    return checked.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def validate_events(topic: DataFrame) -> DataFrame:
    """One check result per message: partition, offset, accepted, reason, field."""
    return with_checks(topic).select("partition", "offset", "accepted", "reason", "field")


def decode_events(topic: DataFrame) -> DataFrame:
    """Accepted messages as typed fields, with their position and append time."""
    return _emit_when(with_checks(topic), F.col("accepted"),
                      [F.col("partition"), F.col("offset"), F.col("timestamp").alias("append_time"),
                       *msg.decoded_fields(_parsed())])


def accepted_messages(topic: DataFrame) -> DataFrame:
    """Accepted messages as text, with their append time."""
    return _emit_when(with_checks(topic), F.col("accepted"), [F.col("value").cast("string").alias("message"), F.col("timestamp").alias("sent")])


def merge_copies(messages: DataFrame) -> DataFrame:
    """Each distinct message with its number of deliveries and the first and last time it was sent."""
    return messages.groupBy("message").agg(F.count("*").alias("deliveries"), F.min("sent").alias("first_sent"), F.max("sent").alias("last_sent"))


def without_resends(stream: DataFrame, within: str) -> DataFrame:
    """A topic stream without copies of a message that came up to ``within`` (such as ``7 days``) before.

    The state holds a digest of each message for that long, so it stays bounded while the stream runs on.
    Copies further apart stay.
    """
    keyed = stream.withColumn("_digest", F.unhex(F.sha2("value", 256))).withWatermark("timestamp", within)
    return keyed.dropDuplicatesWithinWatermark(["_digest"]).drop("_digest")


def _log_rows(decoded: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer(decoded).select(*msg.REQUIRED_FIELDS, msg.OPTIONAL_NUMBER,
                                  F.bround(F.col("prediction"), 2).alias("predicted_resale_price"))


def score_events(topic: DataFrame, scorer: Scorer) -> DataFrame:
    """Log rows for accepted messages: echoed fields and the rounded prediction."""
    return _log_rows(decode_events(topic).drop("partition", "offset", "append_time"), scorer)


def write_once(rows: DataFrame, folder: str) -> None:
    """Write rows as headered CSV, unless an earlier attempt has done so completely."""
    if not matching(rows.sparkSession, f"{folder}/*/{MARKER}"):
        sinks.write_csv(rows, folder)


def start_scoring(stream: DataFrame, scorer: Scorer, log_path: str, rejects_path: str, checkpoint: str,
                  interval: str = "10 seconds", available_now: bool = False) -> StreamingQuery:
    """Start one query that appends to the prediction log and to the reject report.

    ``available_now`` processes everything available, then stops (catch-up
    runs and tests); otherwise a micro-batch runs every ``interval``.
    """
    def write(batch: DataFrame, number: int) -> None:
        # The query keeps its id over restarts from one checkpoint; a new checkpoint starts a new series of batches.
        name = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{number:020d}"
        parsed = with_checks(batch).select(*REJECT_COLUMNS, "accepted", F.struct(*msg.decoded_fields(_parsed())).alias("message")).persist()
        try:
            write_once(_log_rows(parsed.where("accepted").select("message.*"), scorer), f"{log_path.rstrip('/')}/{name}")
            write_once(parsed.where(~F.col("accepted")).select(*REJECT_COLUMNS), f"{rejects_path.rstrip('/')}/{name}")
        finally:
            parsed.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _complete_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the complete batches of a log or report, each batch once.

    The files write NULL as nothing and empty text as ``""``.  The reader takes
    what stands for NULL as a value too, so it gets one that no text has.
    """
    attempts = [marker.rsplit("/", 1)[0] for marker in matching(spark, f"{path.rstrip('/')}/*/*/*/{MARKER}")]
    batches = {attempt.rsplit("/", 1)[0]: attempt for attempt in attempts}
    if not batches:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("multiLine", True).option("nullValue", "\u0000").option("emptyValue", "")
    return sinks.csv_format(reader).csv(list(batches.values()))


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The rows of a prediction log."""
    return _complete_batches(spark, log_path, LOG_SCHEMA)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return _complete_batches(spark, rejects_path, "partition int, offset long, reason string, field string")


def drain_to_parquet(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run a stream over everything available into a Parquet sink and read it back."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.parquet(path)
