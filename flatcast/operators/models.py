"""Gradient-boosted price models: pipelines, scoring, persistence, importance.

Two models share this module:

* the per-sale **price model** codes town, flat type and flat model by
  descending training frequency and learns the sale price from nine
  features;
* the **lag model** learns a town-month mean price from the three previous
  monthly means plus the month's other means, calendar parts and the town's
  alphabetical code.

Both are MLlib ``PipelineModel``s: fitting and scoring run on executors, and
scoring is an ordinary projection that also works on streaming DataFrames.
Category codes are used as ordered numbers rather than categorical splits, so
a column may have more distinct values than the tree has bins.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatcast.operators.boosting import BoostedTrees
from flatcast.session import materialize, spread_narrow
from flatcast.sources.versions import mark_complete, names_in, new_version, newest

PRICE_CATEGORIES = ["town", "flat_type", "flat_model"]
PRICE_FEATURES = [
    "town_index", "flat_type_index", "flat_model_index", "floor_area_sqm", "floor_area_log",
    "flat_age", "storey_median", "month_num", "year",
]
LAG_MODEL_FEATURES = [
    "lag_1", "lag_2", "lag_3", "floor_area_sqm", "flat_age", "storey_median", "psm",
    "month_num", "year", "town_index",
]
LABEL = "resale_price"

# Boosting settings of the per-sale price model.
PRICE_PARAMS = {"maxDepth": 10, "maxIter": 100, "stepSize": 0.1, "maxBins": 64}
# Boosting settings of the lag model.
LAG_PARAMS = {"maxDepth": 6, "maxIter": 100, "stepSize": 0.1, "maxBins": 256}


def price_pipeline(seed: int = 42, **params) -> Pipeline:
    """Frequency coding of the categories, assembly of nine features, boosted trees.

    Unseen or NULL categories get the reserved code (the label count).
    """
    settings = {**PRICE_PARAMS, **params}
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_code", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in PRICE_CATEGORIES]
    # A cast drops the nominal metadata, so trees split on codes as numbers.
    as_numbers = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST({c}_code AS DOUBLE) AS {c}_index" for c in PRICE_CATEGORIES) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features")
    trees = BoostedTrees(featuresCol="features", labelCol=LABEL, predictionCol="prediction", seed=seed, lossType="squared", **settings)
    return Pipeline(stages=[*indexers, as_numbers, assembler, trees])


def lag_pipeline(seed: int = 42, **params) -> Pipeline:
    settings = {**LAG_PARAMS, **params}
    assembler = VectorAssembler(inputCols=LAG_MODEL_FEATURES, outputCol="features", handleInvalid="keep")
    trees = BoostedTrees(featuresCol="features", labelCol=LABEL, predictionCol="prediction", seed=seed, lossType="squared", **settings)
    return Pipeline(stages=[assembler, trees])


def fit(pipeline: Pipeline, train: DataFrame, spread: bool = True) -> PipelineModel:
    """Fit on training rows written once to the shared checkpoint folder.

    Boosting reads its input several times (bin boundaries, instance
    extraction, one pass per tree level over cached bins).  Materializing the
    rows first means the upstream plan (scans, windows, shuffles) runs once,
    and a lost executor re-reads the checkpoint instead of recomputing it.
    With ``spread``, rows arriving in fewer partitions than there are cores
    are spread over all of them first; small, aggregate-sized training sets
    are better left as they are, as per-task overhead outweighs parallelism.
    """
    rows = materialize(spread_narrow(train) if spread else train)
    return pipeline.fit(rows)


# Models loaded or saved by this application, by folder: reloading a
# 100-tree ensemble costs several Spark jobs, and analyses reuse models often.
_LOADED: dict[tuple[str, str], PipelineModel] = {}


def _key(path: str) -> tuple[str, str]:
    return SparkSession.active().sparkContext.applicationId, path.rstrip("/")


def save_model(model: PipelineModel, path: str, version: str | None = None, **tables: DataFrame) -> str:
    """Save a model, with small tables that belong to it, as the newest version of ``path``; return its folder.

    The version counts once all of it is saved.
    """
    folder = f"{path.rstrip('/')}/{version or new_version()}"
    model.save(folder)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    mark_complete(SparkSession.active(), folder)
    _LOADED[_key(folder)] = model
    return folder


def newest_model(path: str) -> str:
    """The folder of the newest model saved under ``path``, or of the one that ``path`` itself holds.

    A missing one is a FileNotFoundError.
    """
    spark = SparkSession.active()
    folder = newest(spark, path)
    if "metadata" not in names_in(spark, folder):
        raise FileNotFoundError(f"no saved model at {path}")
    return folder


def load_model(path: str) -> PipelineModel:
    """Load the newest model saved under ``path``, or reuse it if this application has loaded or saved it."""
    folder = newest_model(path)
    if _key(folder) not in _LOADED:
        _LOADED[_key(folder)] = PipelineModel.load(folder)
    return _LOADED[_key(folder)]


def score(model: PipelineModel, df: DataFrame, features: Sequence[str] | None = None,
          keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``prediction``; NULL when any of ``features`` is NULL.

    ``keep`` selects the columns to return alongside the prediction (all input
    columns when None); intermediate pipeline columns are dropped.
    """
    columns = list(keep) if keep is not None else list(df.columns)
    scored = model.transform(df)
    prediction = F.col("prediction")
    if features:
        complete = F.lit(True)
        for c in features:
            complete = complete & F.col(c).isNotNull()
        prediction = F.when(complete, prediction)
    return scored.select(*columns, prediction.alias("prediction"))


def feature_importance(model: PipelineModel, names: Sequence[str] = PRICE_FEATURES) -> list[tuple[str, float, int]]:
    """(feature, importance, rank): rank 1 is the highest, ties by feature order."""
    trees = model.stages[-1]
    values = trees.featureImportances.toArray().tolist()
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return [(names[i], float(values[i]), ranks[i]) for i in range(len(names))]
