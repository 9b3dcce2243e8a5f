"""Session helpers: building a session and locating the shared work folder.

Jobs that save models, stream logs or checkpoints need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local temporary folder.  ``flatcast.workspace`` may
name a different shared folder for models and logs.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "flatcast.workspace"

# Serializes building shared artifacts (feature tables, models) so that
# analyses called from several threads of one application build each once.
BUILD_LOCK = threading.RLock()


def build_session(app_name: str = "flatcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (a dimension side is
    broadcast only when it is measured to be small), coalesces small shuffle
    partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: reliable checkpoints and saved state must
    live on storage all executors share, so there is no local fallback.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def workspace(spark: SparkSession) -> str:
    """Root folder for saved models, stream logs and reports."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/flatcast"


def dataset_key(path: str) -> str:
    """A readable, collision-safe folder name for a data location."""
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", path.rstrip("/").rsplit("/", 1)[-1])[:40]
    digest = hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{tail}-{digest}"


def dataset_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder under the workspace that belongs to one input data location."""
    return "/".join([workspace(spark), "datasets", dataset_key(data_dir), *parts])


def model_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the model of a data location's sales as they are now is kept.

    The folder is named for the names, sizes and times of the sale files, so
    replaced data never meets a model of the old.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{data_dir.rstrip('/')}/{table}.parquet" for table in ("resale_early", "resale_recent")]))
    version = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]
    return dataset_folder(spark, data_dir, "models", f"{kind}-{version}")


def fresh_run_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A new, unique folder for one run (stream logs, reports)."""
    return dataset_folder(spark, data_dir, "runs", f"{kind}-{uuid.uuid4().hex[:12]}")


def broadcast_if_small(df, limit: int = 16 << 20):
    """Mark a materialized table for broadcast if it is small; a larger one is joined by a shuffle."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def materialize(df):
    """Write a small intermediate result to the shared checkpoint folder.

    Used for aggregates that several branches of one plan read (such as the
    town-by-month panel): the large scan behind them runs once, the lineage
    is cut, and a lost executor recomputes nothing upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_narrow(df):
    """Spread rows round-robin over all cores when they sit in fewer partitions.

    A scan of a few large row groups yields few partitions; costly per-row
    work after it would leave most cores idle.  When the input is already
    split at least as finely as the cluster is wide (any large table), this
    returns it unchanged.  Round-robin placement cannot create a hot
    partition, whatever the keys.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
