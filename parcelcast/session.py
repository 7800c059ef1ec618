"""Session helpers: a local session for development and shared work folders.

On a cluster the caller owns the ``SparkSession``; the library only reads its
settings.  Intermediate tables, saved models and streaming checkpoints live
under the folder the cluster names in ``spark.checkpoint.dir`` so that they
survive the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "parcelcast", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session with the settings this library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or ``None`` if unset."""
    path = spark.sparkContext.getCheckpointDir()
    if path:
        # getCheckpointDir returns a per-application sub folder; its parent
        # is the folder the cluster configured.
        return path.rsplit("/", 1)[0]
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Use the session's checkpoint folder; set one only when none is set.

    With no configured folder, ``default`` is used; failing that a local-mode
    session (a single machine, as in tests) gets a fresh folder of its own.
    A cluster session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if spark.sparkContext.getCheckpointDir() is None:
        target = configured or default
        if target is None and spark.sparkContext.master.startswith("local"):
            target = tempfile.mkdtemp(prefix="parcelcast-")
        if target is None:
            raise ValueError("spark.checkpoint.dir is not set and no default folder was given")
        spark.sparkContext.setCheckpointDir(target)
    return checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder, optionally unique to this call."""
    root = ensure_checkpoint_dir(spark)
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex)
    return os.path.join(root, "parcelcast", *leaf)
