"""Session construction and shared storage locations.

Jobs that cut lineage (``materialize``) or keep durable state (published
snapshots, stream checkpoints, keyed tables) write under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is set by
the deployment and read from the session here; only when it is unset, as in a
local test session, a fresh private folder is created and registered.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "starforge", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured for the jobs in this library.

    AQE is on so that joins against small dimensions become broadcast joins
    only when their measured size is below the broadcast threshold, and so that
    skewed shuffle partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. Only a local session without one
    (local runs and tests) gets a private folder; a cluster session without
    one is an error, since executors on other machines must reach it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # setCheckpointDir adds one folder of its own below the root.
            root = current.rstrip("/").rsplit("/", 1)[0]
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="starforge-ckpt-")
        else:
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder on shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "starforge", *parts])


def input_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, so that outputs of different
    inputs never overwrite each other under the shared folder."""
    key = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(key.encode()).hexdigest()[:12]


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it
    back.

    Plans that branch from the result read the written rows instead of
    recomputing them, lineage is cut (a lost executor costs no recomputation
    of earlier shuffles), and the scan carries file sizes for AQE's broadcast
    decisions plus column pruning and filter pushdown. One write job, unlike
    an unpersisted eager ``checkpoint()``, which computes the plan twice.
    """
    spark = df.sparkSession
    path = shared_path(spark, "tables", f"{label}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
