"""Trade ticks and update messages: unpacking, stamping, routing to
subscribers, and bar/last-price roll-ups.

Every transform here is a plain DataFrame function, valid on a batch or a
streaming DataFrame alike, so the same code serves replay and live feeds.
Roll-ups are expressed as mergeable partial aggregates (first/last as
``min``/``max`` of ``(time, price)`` structs, counts as sums): each micro-batch
pre-aggregates its own ticks, and partials of any number of batches merge
into the exact result however late a tick arrives. A hot symbol therefore
never lands as raw rows in one task: map-side partial aggregation collapses
it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICE_SCALE_DIGITS, midnight_plus_millis, price_key
from marketloom.functions.joins import meet

# Regular trading session in milliseconds since midnight: [09:30, 16:00).
SESSION_OPEN_MS = (9 * 60 + 30) * 60 * 1000
SESSION_CLOSE_MS = 16 * 60 * 60 * 1000
MINUTE_MS = 60 * 1000


def unpack_updates(messages: DataFrame) -> DataFrame:
    """One row per tick carried by a trade update message: ``fn`` exactly
    'upd', ``tbl`` exactly 'trade', non-NULL rows; every element is emitted.
    Columns: msg_id, session_date, timestamp, sym (bytes), price."""
    updates = messages.where(
        (F.col("fn") == "upd") & (F.col("tbl") == "trade") & F.col("rows").isNotNull()
    )
    return updates.select("msg_id", "session_date", F.inline("rows"))


def decoded(sym: str) -> Column:
    """Text of a symbol's UTF-8 bytes. Malformed bytes become replacement
    characters, so one bad symbol never stops a stream."""
    return F.make_valid_utf8(F.col(sym).cast("string"))


def stamp_ticks(ticks: DataFrame, sym: str = "sym") -> DataFrame:
    """``(ts, ticker, price)``: session midnight plus the time of day, the
    symbol decoded from UTF-8 bytes when it arrives as bytes."""
    symbol = F.col(sym)
    if dict(ticks.dtypes).get(sym) == "binary":
        symbol = decoded(sym)
    return ticks.select(
        midnight_plus_millis("session_date", "timestamp").alias("ts"),
        symbol.alias("ticker"),
        F.col("price"),
    )


def message_ticks(messages: DataFrame) -> DataFrame:
    """Stamped ticks of every trade update message, session date kept."""
    unpacked = unpack_updates(messages)
    return unpacked.select(
        "session_date",
        midnight_plus_millis("session_date", "timestamp").alias("ts"),
        decoded("sym").alias("ticker"),
        "price",
        "msg_id",
        "timestamp",
    )


def subscribe(ticks: DataFrame, symbols: Sequence[str], column: str = "sym") -> DataFrame:
    """Ticks whose symbol equals a requested one exactly (case counts)."""
    return ticks.where(F.col(column).isin(list(symbols)))


def trade_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Distinct ``(subscriber, ticker)`` pairs of trade subscriptions."""
    return (
        subscriptions.where(F.col("tbl") == "trade")
        .select("subscriber", F.col("sym").alias("ticker"))
        .distinct()
    )


def fan_out(messages: DataFrame, subscriptions: DataFrame, **join_options) -> DataFrame:
    """``(subscriber, ts, ticker, price, session_date)`` for every delivered tick."""
    routed = meet(message_ticks(messages), trade_subscriptions(subscriptions), ["ticker"], **join_options)
    return routed.select("subscriber", "ts", "ticker", "price", "session_date")


def priced(ticks: DataFrame) -> DataFrame:
    """Ticks with a usable price (NaN and NULL dropped)."""
    return ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))


def dedup_key(ticks: DataFrame) -> DataFrame:
    """Adds ``_price_key`` so that copies with NaN prices compare equal."""
    return ticks.withColumn("_price_key", price_key("price"))


DEDUP_COLUMNS = ("session_date", "timestamp", "sym", "_price_key")

HOUR_MS = 60 * MINUTE_MS


def hour_of_day(millis: str) -> Column:
    """Hour bucket of a time of day in milliseconds (NULL stays NULL)."""
    return F.floor(F.col(millis) / F.lit(HOUR_MS)).cast("int")


# ---- mergeable roll-ups -------------------------------------------------


def _first(time: Column, price: str = "price") -> Column:
    """Earliest tick, ties to the lower price."""
    return F.min(F.struct(time.alias("t"), F.col(price).alias("p")))


def _last(time: Column, price: str = "price") -> Column:
    """Latest tick, ties to the higher price."""
    return F.max(F.struct(time.alias("t"), F.col(price).alias("p")))


def bar_partials(ticks: DataFrame, keys: list[Column]) -> DataFrame:
    """Partial OHLC bars of the ticks per key: first, last, high, low, count."""
    return ticks.groupBy(*keys).agg(
        _first(F.col("timestamp")).alias("first"),
        _last(F.col("timestamp")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("tick_count"),
    )


def combine_bar_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """One partial bar per key out of several."""
    return partials.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("tick_count").alias("tick_count"),
    )


def merge_bar_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial bars of the same key into final OHLC bars."""
    return combine_bar_partials(partials, keys).select(
        *keys,
        F.col("first.p").alias("open"),
        "high",
        "low",
        F.col("last.p").alias("close"),
        F.col("tick_count").cast("bigint").alias("tick_count"),
    )


def minute_partials(ticks: DataFrame) -> DataFrame:
    """Partial one-minute bars per ``(sym, session_date, minute)`` by event
    time; minutes are aligned intervals ``[m, m + 1 minute)``."""
    minute = (F.col("timestamp") - F.pmod("timestamp", F.lit(MINUTE_MS))).alias("minute_ms")
    return bar_partials(priced(ticks), [F.col("sym"), F.col("session_date"), minute])


MINUTE_KEYS = ["sym", "session_date", "minute_ms"]


def combine_minute_partials(partials: DataFrame) -> DataFrame:
    return combine_bar_partials(partials, MINUTE_KEYS)


def minute_bars(partials: DataFrame) -> DataFrame:
    bars = merge_bar_partials(partials, MINUTE_KEYS)
    return bars.select(
        "sym",
        midnight_plus_millis("session_date", "minute_ms").alias("minute_start"),
        "open",
        "high",
        "low",
        "close",
        "tick_count",
    )


def regular_session(ticks: DataFrame) -> DataFrame:
    return ticks.where(
        (F.col("timestamp") >= SESSION_OPEN_MS) & (F.col("timestamp") < SESSION_CLOSE_MS)
    )


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Regular-session OHLC bars per symbol and session in bar layout;
    NaN prices and empty symbols ignored, copies counted each time."""
    usable = regular_session(priced(ticks)).where(F.col("sym") != "")
    partials = bar_partials(usable, [F.col("sym"), F.col("session_date")])
    bars = merge_bar_partials(partials, ["sym", "session_date"])
    return bars.select(
        F.col("session_date").alias("date"),
        F.col("sym").alias("ticker"),
        "open",
        "high",
        "low",
        "close",
        "tick_count",
    )


def last_price_partials(ticks: DataFrame) -> DataFrame:
    """Per symbol (exact text): the latest priced tick, ties to the higher price."""
    return priced(ticks).groupBy("sym").agg(
        F.max(F.struct("session_date", "timestamp", "price")).alias("last")
    )


def combine_last_prices(partials: DataFrame) -> DataFrame:
    return partials.groupBy("sym").agg(F.max("last").alias("last"))


def latest_ticks(partials: DataFrame) -> DataFrame:
    return combine_last_prices(partials).select(
        "sym",
        midnight_plus_millis("last.session_date", "last.timestamp").alias("ts"),
        F.col("last.price").alias("price"),
    )


def delivery_partials(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("subscriber", "session_date").agg(F.count(F.lit(1)).alias("ticks"))


def delivery_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("subscriber", "session_date").agg(F.sum("ticks").cast("bigint").alias("ticks"))


def message_audit(messages: DataFrame) -> DataFrame:
    """Per exact ``(fn, tbl)``: messages, those with NULL rows, and ticks."""
    return messages.groupBy("fn", "tbl").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("rows").isNull()).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("rows").isNotNull(), F.size("rows")).cast("bigint")), F.lit(0))
        .cast("bigint")
        .alias("ticks"),
    )


def reconcile_with_vendor_bars(tick_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Per symbol and session with regular-session ticks: the tick-derived
    open and close beside the vendor's merged bar, and the relative gaps.
    ``has_vendor_bar`` is false where the vendor has no bar for the session.
    Both sides are one row per key already, so the join moves no hot key."""
    vendor = vendor_bars.select(
        "ticker", "date", F.col("open").alias("vendor_open"), F.col("close").alias("vendor_close"), F.lit(True).alias("known")
    )
    joined = tick_bars.join(vendor, ["ticker", "date"], "left")
    return joined.select(
        "ticker",
        "date",
        "tick_count",
        F.col("open").alias("tick_open"),
        "vendor_open",
        F.col("close").alias("tick_close"),
        "vendor_close",
        (F.try_divide(F.col("close"), F.col("vendor_close")) - F.lit(1.0)).alias("close_gap"),
        (F.try_divide(F.col("open"), F.col("vendor_open")) - F.lit(1.0)).alias("open_gap"),
        F.coalesce("known", F.lit(False)).alias("has_vendor_bar"),
    )


# ---- prices within a time range -----------------------------------------

DEVIATION_WINDOW_MS = 5 * MINUTE_MS
# Ticks of a symbol that one task handles span this much time.
SLICE_MS = 30 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def rolling_deviation(ticks: DataFrame, window_ms: int = DEVIATION_WINDOW_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """At every priced tick: how many ticks of its symbol fall into the
    ``window_ms`` up to it, both ends included, and their sample deviation.

    A symbol's time is cut into slices, each a group of its own that also gets
    the ticks shortly before it, so a busy symbol spreads over many tasks. A
    range is the difference of two running sums, whatever its number of ticks.
    The sums are over whole units of price, so equal prices give exactly 0. A
    price too large for that (over 9e12) gives a NULL deviation.
    """
    units = F.expr(f"try_cast(rint(price * 1e{PRICE_SCALE_DIGITS}) as decimal(19,0))")
    time = F.unix_date("session_date").cast("bigint") * DAY_MS + F.col("timestamp")
    timed = priced(ticks).select("sym", "price", "session_date", "timestamp", time.alias("_ms"), units.alias("_units"))
    own = F.floor(F.col("_ms") / slice_ms).cast("bigint")
    last = F.floor((F.col("_ms") + window_ms) / slice_ms).cast("bigint")
    sliced = timed.withColumn("_slice", F.explode(F.sequence(own, last)))

    so_far = Window.partitionBy("sym", "_slice").orderBy("_ms")
    measures = {
        "ticks": F.lit(1),
        "_sum": F.col("_units"),
        "_squares": F.try_multiply("_units", "_units").cast("decimal(38,0)"),
        "_known": F.col("_units").isNotNull().cast("int"),
    }
    upto = so_far.rangeBetween(Window.unboundedPreceding, 0)
    before = so_far.rangeBetween(Window.unboundedPreceding, -window_ms - 1)
    framed = sliced.withColumns(
        {name: F.sum(c).over(upto) - F.coalesce(F.sum(c).over(before), F.lit(0)) for name, c in measures.items()}
    )
    n = F.col("ticks")
    total = F.col("_sum").cast("decimal(25,0)")
    spread = F.try_subtract(F.try_multiply(n, F.col("_squares")), F.try_multiply(total, total)).cast("double")
    deviation = F.sqrt(F.greatest(spread, F.lit(0.0)) / (n * (n - 1))) / 10.0**PRICE_SCALE_DIGITS
    return framed.where(F.col("_slice") == own).select(
        "sym",
        midnight_plus_millis("session_date", "timestamp").alias("ts"),
        "price",
        n.cast("bigint").alias("ticks"),
        F.when((n > 1) & (F.col("_known") == n), deviation).alias("deviation"),
    )


# ---- quantiles ----------------------------------------------------------

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Values a sketch keeps: a rank error well below 0.5 percent.
SKETCH_SIZE = 2048


def quantile_partials(ticks: DataFrame) -> DataFrame:
    """Per session and symbol: priced ticks and a mergeable quantile sketch."""
    return priced(ticks).groupBy("session_date", "sym").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.kll_sketch_agg_double(F.col("price") + F.lit(0.0), SKETCH_SIZE).alias("sketch"),
    )


def combine_quantiles(partials: DataFrame) -> DataFrame:
    return partials.groupBy("session_date", "sym").agg(
        F.sum("tick_count").alias("tick_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )


def price_quantiles(partials: DataFrame) -> DataFrame:
    found = combine_quantiles(partials)
    return found.select(
        "session_date",
        "sym",
        "tick_count",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
