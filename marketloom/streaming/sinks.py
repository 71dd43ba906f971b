"""Running streams to durable sinks, restartable from their checkpoints.

Two sink shapes are used:

* ``append_to_table``: Spark's file sink. Its metadata log makes every
  micro-batch visible exactly once, so a stop at any point followed by a
  restart from the same checkpoint neither loses nor repeats rows; readers
  of the folder see committed batches only.
* ``append_partials``: each micro-batch writes a partial aggregate of its own
  rows into ``parts/batch=<id>/attempt=<stamp>``. Readers take one complete
  attempt of each batch that the checkpoint has committed, so a batch retried
  after a failure is counted once and an unfinished one not at all. From time
  to time the partials are folded into one base table, which replaces them
  once it is complete.

Streams run with ``availableNow``: they take everything present, in bounded
micro-batches, and stop; scheduling the next run is the caller's choice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.storage import complete_version, is_complete, list_dirs, new_version, save_version

SINK = "table"
CHECKPOINT = "checkpoint"
PARTS = "parts"
BASE = "base"

# Micro-batches whose partials are read one by one before they are folded.
COMPACT_AFTER = 32


def append_to_table(stream: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Drain ``stream`` into the Parquet table ``folder/table``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/{SINK}")
        .option("checkpointLocation", f"{folder}/{CHECKPOINT}")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()
    return f"{folder}/{SINK}"


def read_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Committed rows of a file-sink table (empty before the first batch)."""
    from marketloom.storage import exists

    path = f"{folder}/{SINK}"
    if not exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def drain(stream: DataFrame, folder: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Call ``apply(batch, id)`` for everything that arrived since the last
    run; after a stop the unfinished batch comes again under its old id."""
    (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{folder}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def write_part(rows: DataFrame, folder: str, batch_id: int, parts: str = PARTS) -> None:
    """Keep ``rows`` as what micro-batch ``batch_id`` adds to ``folder``. They
    count once the checkpoint has committed the batch."""
    rows.write.mode("errorifexists").parquet(new_version(f"{folder}/{parts}/batch={batch_id:012d}"))


def append_partials(
    stream: DataFrame,
    folder: str,
    partial: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    schema: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> None:
    """Drain ``stream``, writing ``partial(batch)`` of each micro-batch, and
    fold the partials when ``combine`` is given."""
    drain(stream, folder, lambda batch, batch_id: write_part(partial(batch), folder, batch_id))
    if combine is not None:
        fold_partials(stream.sparkSession, folder, combine, schema, compact_after)


def fold_partials(
    spark: SparkSession,
    folder: str,
    combine: Callable[[DataFrame], DataFrame],
    schema: str,
    compact_after: int = COMPACT_AFTER,
    last: int | None = None,
) -> None:
    """Fold the partials into one base table if ``compact_after`` batches have
    gathered since the last time. ``combine`` merges partials of the same key
    into one of the same ``schema``; ``last`` is as in :func:`read_partials`."""
    last = committed_batches(spark, folder) if last is None else last
    if last - newest_base(spark, folder)[0] >= compact_after:
        save_version(combine(read_partials(spark, folder, schema, last=last)), f"{folder}/{BASE}/upto={last:012d}")


def newest_base(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The last micro-batch folded into the newest complete base, and the
    base's path; ``(-1, None)`` without one."""
    for name in reversed(list_dirs(spark, f"{folder}/{BASE}")):
        path = complete_version(spark, f"{folder}/{BASE}/{name}")
        if path is not None:
            return int(name.split("=", 1)[1]), path
    return -1, None


def committed_batches(spark: SparkSession, folder: str) -> int:
    """Highest micro-batch id the checkpoint recorded as committed, or -1."""
    from marketloom.storage import _fs

    fs, path = _fs(spark, f"{folder}/{CHECKPOINT}/commits")
    if not fs.exists(path):
        return -1
    ids = [int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit()]
    return max(ids, default=-1)


def read_partials(
    spark: SparkSession, folder: str, schema: str, parts: str = PARTS, last: int | None = None
) -> DataFrame:
    """The newest base and one complete attempt of every batch committed since.
    ``parts`` may name another table written beside the partials. A caller that
    commits batches by itself gives the ``last`` one to read."""
    last = committed_batches(spark, folder) if last is None else last
    folded, base = newest_base(spark, folder) if parts == PARTS else (-1, None)
    paths = [base] if base else []
    for name in list_dirs(spark, f"{folder}/{parts}"):
        if not name.startswith("batch=") or not folded < int(name.split("=", 1)[1]) <= last:
            continue
        version = complete_version(spark, f"{folder}/{parts}/{name}")
        if version is not None and is_complete(spark, version):
            paths.append(version)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


ROWS = "rows"


def committed_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of every committed version under ``folder/rows``, as one scan
    however many versions there are."""
    root = f"{folder}/{ROWS}"
    paths = [f"{root}/{n}" for n in list_dirs(spark, root) if n.startswith("version=") and is_complete(spark, f"{root}/{n}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("version")


def in_touched(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Whether a row's partition columns hold values that occur in ``rows``:
    one list a column, which prunes partitions in the scan."""
    seen = rows.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    return reduce(and_, [F.col(c).isin(seen[c]) | F.col(c).isNull() for c in columns])


def append_new_rows(
    stream: DataFrame, folder: str, keys: Sequence[str], schema: str, partition_by: Sequence[str]
) -> None:
    """Drain ``stream``, appending only rows whose ``keys`` are not yet in
    the table.

    Each micro-batch is first de-duplicated on its own, so partial
    aggregation collapses a hot group of copies before any shuffle. The rest
    is anti-joined, NULL-safe, against the committed rows of the partitions
    the batch touches only: ``partition_by`` must be functions of the keys
    (so a copy always lands in its original's partition), and the table is
    written partitioned by them. No streaming state is kept, and a batch
    replayed after a failure finds its rows committed and adds nothing.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(list(keys))
        existing = committed_rows(spark, folder, schema).where(in_touched(fresh, partition_by))
        existing = existing.select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
        seen = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys])
        new = fresh.join(existing, seen, "left_anti")
        target = new_version(f"{folder}/{ROWS}").replace("/v-", "/version=v-")
        # Rows of a partition meet before the write, so that few files arise; large partitions are split.
        dealt = new.hint("rebalance", *partition_by)
        dealt.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)

    drain(stream, folder, write_batch)
