"""Spells of trading and silence, kept up to date from the trade stream.

Two ticks in the same aligned interval are less than its length apart. So with
intervals as long as the pause in question, first and last tick of each interval
say everything about pauses. They merge across micro-batches in any order, a
busy symbol collapses before any shuffle, and a late tick counts by its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import midnight_plus_millis
from marketloom.functions.joins import meet
from marketloom.storage import checkpointed
from marketloom.streaming.ticks import DAY_MS, MINUTE_MS, SESSION_CLOSE_MS, priced, regular_session

BURST_PAUSE_MS = 2 * MINUTE_MS
QUIET_MS = 30 * MINUTE_MS

BURST_PARTIALS = "sym string, slot bigint, first_ms bigint, last_ms bigint, tick_count bigint, low double, high double"
SILENCE_PARTIALS = "sym string, session_date date, slot bigint, first_ms int, last_ms int"
_MEASURES = {"first_ms": F.min, "last_ms": F.max, "tick_count": F.sum, "low": F.min, "high": F.max}


def absolute_ms() -> Column:
    """Milliseconds of a tick since 1970, without time zone."""
    return F.unix_date("session_date").cast("bigint") * DAY_MS + F.col("timestamp")


def as_time(ms: str | Column) -> Column:
    return F.timestamp_add("MILLISECOND", F.col(ms) if isinstance(ms, str) else ms, F.lit("1970-01-01").cast("timestamp_ntz"))


def _slot(ms: Column, length: int) -> Column:
    return F.floor(ms / F.lit(length)).cast("bigint").alias("slot")


def _merged(partials: DataFrame, keys: list[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(*[_MEASURES[c](c).alias(c) for c in partials.columns if c in _MEASURES])


# ---- bursts -------------------------------------------------------------


def burst_partials(ticks: DataFrame, pause_ms: int = BURST_PAUSE_MS) -> DataFrame:
    ms = absolute_ms()
    return priced(ticks).groupBy("sym", _slot(ms, pause_ms)).agg(
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
        F.count(F.lit(1)).alias("tick_count"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )


def combine_bursts(partials: DataFrame) -> DataFrame:
    return _merged(partials, ["sym", "slot"])


def burst_spans(partials: DataFrame, pause_ms: int = BURST_PAUSE_MS) -> DataFrame:
    """One row for each burst: ticks of a symbol without a pause between them."""
    order = Window.partitionBy("sym").orderBy("slot")
    starts = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(order) >= pause_ms, F.lit(True))
    numbered = combine_bursts(partials).withColumn("starts", starts.cast("int"))
    return _merged(numbered.withColumn("burst", F.sum("starts").over(order)), ["sym", "burst"]).drop("burst")


def bursts(partials: DataFrame, pause_ms: int = BURST_PAUSE_MS) -> DataFrame:
    return burst_spans(partials, pause_ms).select(
        "sym",
        as_time("first_ms").alias("first_ts"),
        as_time("last_ms").alias("last_ts"),
        "tick_count",
        "low",
        "high",
    )


def late_for_burst(ticks: DataFrame, earlier: DataFrame, clock: int, pause_ms: int = BURST_PAUSE_MS) -> DataFrame:
    """Ticks that arrive after their burst was reported.

    ``clock`` is the latest tick time before they came and ``earlier`` holds the
    partials up to then. A burst is reported once the clock is a pause past its
    end, so a tick that old is late unless it touches a burst still open.
    """
    old = priced(ticks).withColumn("_ms", absolute_ms()).where(F.col("_ms") + pause_ms <= clock)
    # One burst a symbol at most; those of symbols that fell silent are closed.
    spans = burst_spans(earlier, pause_ms).where(F.col("last_ms") + pause_ms > clock)
    still_open = checkpointed(spans.select("sym", F.col("first_ms").alias("_open_from")))
    # Ticks of a busy symbol stay in many tasks.
    untouched = F.col("_open_from").isNull() | (F.col("_ms") + pause_ms <= F.col("_open_from"))
    return meet(old, still_open, ["sym"], "left").where(untouched).select(*ticks.columns)


# ---- silences -----------------------------------------------------------


def silence_partials(ticks: DataFrame, quiet_ms: int = QUIET_MS) -> DataFrame:
    return regular_session(ticks).groupBy("sym", "session_date", _slot(F.col("timestamp"), quiet_ms)).agg(
        F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms")
    )


def combine_silences(partials: DataFrame) -> DataFrame:
    return _merged(partials, ["sym", "session_date", "slot"])


def silences(partials: DataFrame, quiet_ms: int = QUIET_MS, now: Column | None = None) -> DataFrame:
    """One row for each time a symbol stopped ticking for ``quiet_ms`` or more,
    the close of the session included; ``silent_until`` is NULL without a
    return. ``now`` (milliseconds of the day) ends the day earlier: what it
    finds without a return is silent at that moment."""
    order = Window.partitionBy("sym", "session_date").orderBy("slot")
    back = F.lead("first_ms").over(order)
    end = F.lit(SESSION_CLOSE_MS) if now is None else now
    found = combine_silences(partials).withColumn("back", back)
    return found.where(F.coalesce("back", end) - F.col("last_ms") >= quiet_ms).select(
        "sym",
        "session_date",
        midnight_plus_millis("session_date", "last_ms").alias("silent_from"),
        midnight_plus_millis("session_date", "back").alias("silent_until"),
    )
