"""Declared schemas (DDL) of the input tables and readers that apply them.

Reading with a declared schema (instead of inferring one) keeps every job's
output schema a pure function of its parameters, lets Parquet prune columns
and push filters into the scan, and fails fast when a file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.storage import is_folder

DAILY_BARS = (
    "date string, ticker string, open double, high double, low double, close double, volume bigint"
)
OPEN_SNAPSHOTS = (
    "date string, ticker string, open double, high double, low double, close double, "
    "volume bigint, captured_at timestamp"
)
TRADE_TICKS = ("session_date date, timestamp int, sym string, price double")
TICK_ROW = "struct<timestamp:int, sym:binary, price:double>"
TICK_MESSAGES = (
    "msg_id bigint, session_date date, received_at timestamp, fn string, tbl string, "
    f"rows array<{TICK_ROW}>"
)
SUBSCRIPTIONS = ("subscriber string, tbl string, sym string")
INSTRUMENTS = (
    "ticker string, kind string, in_universe boolean, tradable boolean, first_session date"
)
ACCOUNT_POSITIONS = (
    "account string, ticker string, sec_type string, shares double, avg_cost double"
)

SCHEMAS: dict[str, str] = {
    "daily_bars": DAILY_BARS,
    "open_snapshots": OPEN_SNAPSHOTS,
    "trade_ticks": TRADE_TICKS,
    "tick_messages": TICK_MESSAGES,
    "subscriptions": SUBSCRIPTIONS,
    "instruments": INSTRUMENTS,
    "account_positions": ACCOUNT_POSITIONS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# Files taken per micro-batch: bounds a batch's size however many files
# have queued up; an ``availableNow`` run still drains them all.
MAX_FILES_PER_TRIGGER = 256


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Streaming read of one input table with its declared schema.

    The table is one file or a folder of part files; files that land in the
    folder later are picked up by the next run.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream watches folders: take just this file of the one above.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
