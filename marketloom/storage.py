"""Where jobs keep what they write: snapshots, sinks, state and checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor or a restarted driver finds the
same tables and checkpoints again. Only when that setting is absent (a local
session, as in tests) is a fresh private folder chosen for the application.

Completeness of a written table is judged by the ``_SUCCESS`` marker that
Spark's committer writes last, so a stop mid-write leaves a folder that is
ignored, never a half table that is read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}

SUCCESS = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """Base folder for everything this library writes."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/marketloom"
    chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS and chosen.isDefined():
        _LOCAL_ROOTS[app] = str(chosen.get()).rstrip("/")
    if app not in _LOCAL_ROOTS:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        local = tempfile.mkdtemp(prefix="marketloom-")
        spark.sparkContext.setCheckpointDir(local + "/rdd")
        _LOCAL_ROOTS[app] = local
    return _LOCAL_ROOTS[app] + "/marketloom"


def location(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_root(spark), *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully committed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath) if s.isDirectory())


def complete_version(spark: SparkSession, folder: str) -> str | None:
    """Newest fully committed version under ``folder``, if any.

    Versions are sub-folders named ``v-<sortable stamp>``; a version that
    lacks the commit marker (stopped mid-write) is skipped.
    """
    for name in reversed(list_dirs(spark, folder)):
        if name.startswith("v-") and is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def new_version(folder: str) -> str:
    """A fresh version folder; earlier partial versions are left untouched."""
    import time

    return f"{folder}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save_version(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``folder`` and return its path; it
    becomes visible to :func:`complete_version` only once committed."""
    path = new_version(folder)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its
    lineage. Use where one result feeds several branches of a plan, so the
    branches read it once instead of each re-deriving it."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
