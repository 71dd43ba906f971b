"""Jobs over opening snapshots and account positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import nan_to_null
from marketloom.operators import positions as pos
from marketloom.operators.index import index_opening_level as opening_level_of
from marketloom.operators.panel import merge_duplicate_bars
from marketloom.plans.technicals import bar_technicals
from marketloom.sources.bars import bar_rows, open_snapshot, snapshot_rows
from marketloom.sources.tables import read_table
from marketloom.spec import DEFAULT_SPEC
from marketloom.storage import checkpointed
from marketloom.streaming import ticks as tk

SPEC = DEFAULT_SPEC


def load_open_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Opening rows of one session (default: the latest) in bar layout."""
    return open_snapshot(read_table(spark, root, "open_snapshots"), as_of)


def index_opening_level(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return opening_level_of(read_table(spark, root, "open_snapshots"), SPEC, as_of)


def open_snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Universe ETFs and index tickers: captures on the latest snapshot
    session and whether any carries a usable open."""
    inst = read_table(spark, root, "instruments")
    wanted = inst.where(((F.col("kind") == "etf") & F.col("in_universe")) | (F.col("kind") == "index"))
    captures = (
        snapshot_rows(read_table(spark, root, "open_snapshots"))
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.bool_or(nan_to_null("open").isNotNull()).alias("has_open"),
        )
    )
    return wanted.select("ticker").join(captures, "ticker", "left").select(
        "ticker",
        F.coalesce("captures", F.lit(0)).cast("bigint").alias("captures"),
        F.coalesce("has_open", F.lit(False)).alias("has_open"),
    )


def tradable_stock_positions(spark: SparkSession, root: str) -> DataFrame:
    return pos.tradable_stock_positions(
        read_table(spark, root, "account_positions"), read_table(spark, root, "instruments")
    )


def position_exposure_at_open(spark: SparkSession, root: str) -> DataFrame:
    return pos.position_exposure_at_open(
        read_table(spark, root, "account_positions"),
        read_table(spark, root, "instruments"),
        read_table(spark, root, "open_snapshots"),
    )


# Sessions that the risk report looks back: a trading year.
RISK_SESSIONS = 250


def account_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Deviation and worst day of every account's open positions over the last
    trading year."""
    changes = bar_technicals(read_table(spark, root, "daily_bars"), SPEC).select("ticker", "date", "CHG_PCT_1D")
    return pos.account_risk(position_exposure_at_open(spark, root), checkpointed(changes), RISK_SESSIONS)


def exposure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exposure of the open ETF positions by account, ticker, kind and overall."""
    return pos.exposure_totals(position_exposure_at_open(spark, root), read_table(spark, root, "instruments"))


def account_intraday_gain(spark: SparkSession, root: str) -> DataFrame:
    """Gain of every account's open ETF positions since the previous close, for
    each minute of the latest regular session, valued at the trade ticks."""
    ticks = read_table(spark, root, "trade_ticks")
    session = ticks.select(F.max("session_date")).scalar()
    last = F.max_by("close", "date").alias("prev_close")
    bars = merge_duplicate_bars(bar_rows(read_table(spark, root, "daily_bars")))
    closes = bars.where((F.col("date") < session) & F.col("close").isNotNull()).groupBy("ticker").agg(last)
    traded = tk.regular_session(ticks.where(F.col("session_date") == session))
    minutes = tk.combine_minute_partials(tk.minute_partials(traded))
    prices = minutes.select(F.col("sym").alias("ticker"), "minute_ms", F.col("last.p").alias("price"))
    span = (tk.SESSION_OPEN_MS, tk.SESSION_CLOSE_MS)
    gains = pos.intraday_gain(tradable_stock_positions(spark, root), closes, prices, span, tk.MINUTE_MS)
    start = tk.midnight_plus_millis(session, "minute_ms").alias("minute_start")
    return gains.select("account", start, "gain", "unpriced")
