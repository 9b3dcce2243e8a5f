"""How far the inputs of a model have moved away from the rows it was trained on."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatcast.session import materialize

#: Training values up to this number are sent to the tasks; with more, all distinct inputs are shuffled.
MOST_SENT = 1 << 20


def coarsened(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Values between two neighbours in ``known`` become one, just above the lower; order to ``known`` stays."""
    at = np.searchsorted(known, values, "right") - 1
    below = np.where(at < 0, -np.inf, known[at])
    return np.where(below == values, values, np.where(at < 0, -np.inf, np.nextafter(below, np.inf)))


def _count_places(batches: Iterator[pa.RecordBatch], known: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        period = batch.column("period").cast(pa.int32()).to_numpy()
        for name, values in known.items():
            both = np.column_stack([period, coarsened(batch.column(name).to_numpy(), values)])
            found, counts = np.unique(both, axis=0, return_counts=True)
            yield pa.record_batch({"period": pa.array(found[:, 0].astype(np.int32)).cast(pa.date32()), "feature": pa.array([name] * len(found), pa.string()),
                                   "value": pa.array(found[:, 1]), "n": pa.array(counts)})


def input_drift(inputs: DataFrame, training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per period and feature: inputs, those outside the training rows' range, and the distance of the distributions.

    inputs: period (a date) and the features, never NULL; training: the features.  ``drift`` is the largest
    difference between the share of inputs and of training rows up to any value (the Kolmogorov-Smirnov
    distance), exactly.  It can only change at a training value or between two, so tasks count inputs per
    training value and gap before anything is shuffled.  ``outside`` and ``drift`` are NULL without training
    rows.
    """
    spark = inputs.sparkSession
    as_numbers = [F.col(f).cast("double").alias(f) for f in features]
    trained = materialize(training.select(*as_numbers).unpivot([], list(features), "feature", "value").groupBy("feature", "value").agg(F.count("*").alias("n")))
    numbers = inputs.select("period", *as_numbers)
    if trained.count() <= MOST_SENT:
        known = {f: np.zeros(0) for f in features}
        for name, values in trained.groupBy("feature").agg(F.sort_array(F.collect_list("value"))).collect():
            known[name] = np.array(values)
        if not all(map(len, known.values())):
            return numbers.groupBy("period").agg(F.count("*").alias("inputs")).select(
                "period", F.explode(F.array(*map(F.lit, features))).alias("feature"), "inputs", F.lit(None).cast("long").alias("outside"), F.lit(None).cast("double").alias("drift"))
        counted = numbers.mapInArrow(partial(_count_places, known=known), "period date, feature string, value double, n long")
    else:
        counted = numbers.unpivot(["period"], list(features), "feature", "value").withColumn("n", F.lit(1).cast("long"))
    counted = materialize(counted.groupBy("period", "feature", "value").agg(F.sum("n").alias("n")))
    periods = [r[0] for r in counted.select("period").distinct().collect()]
    if not periods:
        return spark.createDataFrame([], "period date, feature string, inputs long, outside long, drift double")
    both = counted.select("period", "feature", "value", "n", F.lit(0).cast("long").alias("t")).union(
        trained.select(F.explode(F.array(*map(F.lit, periods))), "feature", "value", F.lit(0).cast("long"), "n"))
    merged = both.groupBy("period", "feature", "value").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    whole = Window.partitionBy("period", "feature")
    so_far = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first, last = F.min(F.when(F.col("t") > 0, F.col("value"))).over(whole), F.max(F.when(F.col("t") > 0, F.col("value"))).over(whole)
    apart = F.abs(F.sum("n").over(so_far) / F.sum("n").over(whole) - F.sum("t").over(so_far) / F.sum("t").over(whole))
    steps = merged.select("period", "feature", "n", F.when((F.col("value") < first) | (F.col("value") > last), F.col("n")).otherwise(0).alias("out"), apart.alias("apart"))
    return steps.groupBy("period", "feature").agg(F.sum("n").alias("inputs"), F.sum("out").alias("outside"), F.max("apart").alias("drift"))
