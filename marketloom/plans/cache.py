"""Dated snapshots of computed tables, reused when complete.

A snapshot is identified by its name, a run date and a digest of every
parameter and input location, so a run with other tickers, ranges or
settings never reuses another's result. A build writes a new version folder
and is visible only once Spark's committer has marked it complete, so a stop
mid-write leaves nothing that a later run would read: that run rebuilds.
A hit reads only the snapshot, never the inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketloom.storage import complete_version, location, save_version


def snapshot_folder(spark: SparkSession, name: str, run_date: str, digest: str) -> str:
    return location(spark, "snapshots", name, f"{run_date}-{digest}")


def cached_snapshot(
    spark: SparkSession, name: str, run_date: str, digest: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """The snapshot's rows: read back when complete, else built, saved and
    read back, so a hit and a miss return identical rows and types."""
    folder = snapshot_folder(spark, name, run_date, digest)
    path = complete_version(spark, folder)
    if path is None:
        path = save_version(build(), folder)
    return spark.read.parquet(path)
