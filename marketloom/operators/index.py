"""Volatility-index features copied onto every universe ETF of a session.

The index has one row per kept session, so its feature table is bounded by
the calendar and is broadcast to the ETF rows; the join keeps the ETF rows'
ticker partitioning, so later per-ticker windows need no new shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import parse_date_text
from marketloom.operators.panel import per_session
from marketloom.operators.returns import OPEN_BLOCK, price_to_average_column
from marketloom.spec import DEFAULT_SPEC, FeatureSpec


def index_close_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    p = spec.index_prefix
    return [f"{p}PX_LAST_TO_MOV_AVG_{n}D" for n in spec.ma_windows] + [f"{p}PX_LAST", f"{p}CHG_PCT_1D"]


def index_open_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return [f"{spec.index_prefix}{c}" for c in OPEN_BLOCK]


def index_close_block(tech: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per kept session: the index's distance from each of its two-decimal
    averages, its level and its change, prefixed with the index ticker."""
    p = spec.index_prefix
    rows = tech.where(F.col("ticker") == spec.index_ticker)
    return rows.select(
        "date",
        *[price_to_average_column(n).alias(f"{p}PX_LAST_TO_MOV_AVG_{n}D") for n in spec.ma_windows],
        F.col("PX_LAST").alias(f"{p}PX_LAST"),
        F.col("CHG_PCT_1D").alias(f"{p}CHG_PCT_1D"),
    )


def index_open_block(open_rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per kept session: the index's open-time returns, their scaled forms,
    its volatility and its open divided by 100, prefixed with the ticker.
    ``open_rows`` carries the open-return columns for every ticker."""
    p = spec.index_prefix
    rows = open_rows.where(F.col("ticker") == spec.index_ticker)
    return rows.select(
        "date",
        *[F.col(c).alias(f"{p}{c}") for c in OPEN_BLOCK if c != "OPEN"],
        (F.col("open") / F.lit(100.0)).alias(f"{p}OPEN"),
    )


def attach_per_session(rows: DataFrame, block: DataFrame) -> DataFrame:
    """Left-join a one-row-per-session block onto ``rows`` by date."""
    return rows.join(per_session(block), "date", "left")


def index_opening_level(snapshots: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, as_of=None) -> DataFrame:
    """The index's opening level for one session (default: the latest
    snapshot date), unscaled: the earliest capture, ties to the smaller
    open with NULL opens last. No capture gives an empty result."""
    day = parse_date_text("date")
    target = (
        snapshots.select(F.max(day)).scalar() if as_of is None else F.to_date(F.lit(as_of))
    )
    rows = snapshots.where((F.col("ticker") == spec.index_ticker) & (day == target)).select(
        day.alias("date"), F.nanvl("open", F.lit(None).cast("double")).alias("open"), "captured_at"
    )
    first = Window.partitionBy("date").orderBy(F.col("captured_at"), F.col("open").asc_nulls_last())
    return (
        rows.withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select("date", "open")
    )
