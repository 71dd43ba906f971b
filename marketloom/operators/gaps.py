"""Sessions without a vendor bar, and what the trade ticks know about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES
from marketloom.functions.joins import meet
from marketloom.operators.panel import by_ticker


def bar_gaps(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Longest runs of ``sessions`` (``date``) without a bar, for each ticker of
    ``bars`` (``ticker``, ``date``, one row each): ``gap_start``, ``gap_end``
    and ``gap_sessions``, before the first bar and after the last one too.

    The calendar is one sorted array, so each bar tells the gap that follows
    it from its own place and the next bar's.
    """
    calendar = sessions.select(F.sort_array(F.collect_set("date"))).scalar()
    placed = bars.withColumn("_at", F.array_position(calendar, F.col("date")).cast("int"))
    before, after = F.lag("_at").over(by_ticker()), F.lead("_at").over(by_ticker())
    first = F.when(before.isNull(), F.struct(F.lit(1).alias("a"), (F.col("_at") - 1).alias("b")))
    following = F.struct((F.col("_at") + 1).alias("a"), (F.coalesce(after, F.size(calendar) + 1) - 1).alias("b"))
    spans = placed.withColumn("_spans", F.array(first, following)).select("ticker", F.inline("_spans"))
    return spans.where("a <= b").select(
        "ticker",
        F.get(calendar, F.col("a") - 1).alias("gap_start"),
        F.get(calendar, F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") + 1).cast("bigint").alias("gap_sessions"),
    )


def ticks_in_gaps(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Each tick whose session lies in a gap of its ticker, with that gap.

    A gap is spelled out for the sessions that have ticks, so ticks meet gaps
    by equal keys and not by comparing each tick with each gap.
    """
    traded = ticks.select(F.col("session_date").alias("date")).distinct()
    days = traded.select(F.collect_set("date")).scalar()
    found = bar_gaps(bars, bars.select("date").union(traded)).withColumn("days", days)
    inside = F.filter("days", lambda day: day.between(F.col("gap_start"), F.col("gap_end")))
    spelled = found.select(F.col("ticker").alias("sym"), F.explode(inside).alias("session_date"), "gap_start", "gap_end", "gap_sessions")
    return meet(ticks, spelled, ["sym", "session_date"]).select(
        "session_date", "timestamp", "sym", "price", "gap_start", "gap_end", "gap_sessions"
    )


def completed_bars(vendor: DataFrame, tick_bars: DataFrame) -> DataFrame:
    """Vendor bars, each missing price taken from the bar made of ticks, and
    such bars where the vendor has none, for tickers that it knows."""
    known = tick_bars.join(vendor.select("ticker").distinct(), "ticker", "left_semi")
    ticked = known.select("ticker", "date", *[F.col(c).alias(f"_{c}") for c in PRICES])
    used = F.lit(False)
    for c in PRICES:
        used = used | (F.col(c).isNull() & F.col(f"_{c}").isNotNull())
    return vendor.join(ticked, ["ticker", "date"], "full").select(
        "ticker", "date", *[F.coalesce(c, f"_{c}").alias(c) for c in PRICES], used.alias("from_ticks")
    )
