"""Price moves measured against the session before, and the largest of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import midnight_plus_millis, nan_to_null, ratio, simple_return
from marketloom.functions.joins import meet
from marketloom.operators.panel import per_session, sessions_before
from marketloom.spec import DEFAULT_SPEC, FeatureSpec


def scaled_moves(ticks: DataFrame, daily: DataFrame) -> DataFrame:
    """Each tick of a ticker in ``daily`` against that ticker's latest row
    before the tick's own session: the close, the move since, and the move in
    units of ``STDEV_1D``. NULL without such a row.

    ``daily`` is a kept panel, where all tickers have the same sessions. So one
    look at the calendar finds the row before each session of the ticks, only
    those rows are read, and the search for the latest row is a plain join.
    """
    sessions = sessions_before(ticks, "session_date", daily)
    # Sessions without an earlier row still tell which tickers are known.
    wanted = sessions.select("session_date", "before", F.coalesce("before", "first").alias("date"))
    base = daily.join(per_session(wanted), "date").select(
        F.col("ticker").alias("sym"),
        "session_date",
        F.when(F.col("before").isNotNull(), F.col("PX_LAST")).alias("prev_close"),
        F.when(F.col("before").isNotNull(), F.col("STDEV_1D")).alias("_volatility"),
    )
    priced = ticks.select(
        "sym", "session_date", midnight_plus_millis("session_date", "timestamp").alias("ts"), nan_to_null("price").alias("price")
    )
    move = simple_return("price", "prev_close")
    return meet(priced, base, ["sym", "session_date"]).select(
        "ts",
        F.col("sym").alias("ticker"),
        "price",
        "prev_close",
        move.alias("move"),
        ratio(move, "_volatility").alias("move_scaled"),
    )


def largest_moves(daily: DataFrame, k: int = 10, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per session the ``k`` tickers that moved most, up or down, the index and
    unchanged tickers left out; ties in order of ticker. Each task drops what
    can't be among them before rows are shuffled."""
    moved = daily.where((F.col("ticker") != spec.index_ticker) & (F.col("CHG_PCT_1D") != 0))
    order = Window.partitionBy("date").orderBy(F.abs("CHG_PCT_1D").desc(), "ticker")
    return moved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("date", "rank", "ticker", "CHG_PCT_1D")
