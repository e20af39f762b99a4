"""Where jobs write: folders under the cluster's shared checkpoint directory."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Fallback folders of local-mode sessions without a checkpoint setting, by application.
_local_roots: dict[str, str] = {}


def _fallback_root(spark: SparkSession) -> str:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="rosterkit-")
    return _local_roots[app]


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which on a cluster names a shared file system.

    Without the setting, the context's checkpoint folder is used; only a local-mode session
    with neither gets a fresh local folder.  Either way ``DataFrame.checkpoint()`` then works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _fallback_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never share or remove each other's files."""
    return os.path.join(shared_root(spark), "rosterkit", job, uuid.uuid4().hex)


def write_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a new folder of the shared workspace.

    The rows are computed once, later readers see the same ones, and a lost executor costs a
    reread instead of the steps before.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Layout version of kept state (staged copies, roster tables, stream checkpoints).  A new
# layout gets new folders instead of reading state another layout wrote.
STATE_LAYOUT = "3"


def keyed_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder that stays the same for the same ``key``, so reruns find earlier output."""
    digest = hashlib.sha1(f"{STATE_LAYOUT}:{key}".encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_root(spark), "rosterkit", job, digest)
