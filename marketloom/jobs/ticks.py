"""Jobs over the trade stream and the subscriber's update messages.

Stream jobs read their input table as a stream with its declared schema,
drain everything available into a durable sink under the shared checkpoint
folder and return the sink's committed rows. A sink is keyed by the job, the
data folder and its parameters, so a rerun resumes from its checkpoint and
adds nothing already written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators import gaps
from marketloom.operators.moves import scaled_moves
from marketloom.operators.panel import merge_duplicate_bars
from marketloom.plans.technicals import bar_technicals
from marketloom.sources.bars import bar_rows
from marketloom.sources.tables import TRADE_TICKS, read_table, stream_table
from marketloom.spec import FeatureSpec
from marketloom.storage import checkpointed, location
from marketloom.streaming import sinks, spells
from marketloom.streaming import ticks as tk

DEFAULT_SYMBOLS = ("QMKT", "BNDL")

FEED_SCHEMA = "ts timestamp_ntz, ticker string, price double"
FAN_OUT_SCHEMA = "ts timestamp_ntz, ticker string, price double, subscriber string"
MINUTE_PARTIAL_SCHEMA = (
    "sym string, session_date date, minute_ms int, first struct<t:int, p:double>, "
    "last struct<t:int, p:double>, high double, low double, tick_count bigint"
)
LAST_PARTIAL_SCHEMA = "sym string, last struct<session_date:date, timestamp:int, price:double>"
DELIVERY_PARTIAL_SCHEMA = "subscriber string, session_date date, ticks bigint"
QUANTILE_PARTIAL_SCHEMA = "session_date date, sym string, tick_count bigint, sketch binary"
MOVES_SCHEMA = "ts timestamp_ntz, ticker string, price double, prev_close double, move double, move_scaled double"
ALERTS_SCHEMA = "sym string, session_date date, silent_from timestamp_ntz, raised_at timestamp_ntz"

# Tasks that write one subscriber's ticks of a micro-batch.
WRITERS_PER_SUBSCRIBER = 4


def _folder(spark: SparkSession, job: str, root: str, *params: str) -> str:
    return location(spark, "streams", job, FeatureSpec().state_key(root, *params))


def stamp_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every trade tick with its full timestamp; duplicates kept."""
    return tk.stamp_ticks(read_table(spark, root, "trade_ticks"))


def unpack_updates(spark: SparkSession, root: str) -> DataFrame:
    return tk.unpack_updates(read_table(spark, root, "tick_messages"))


def update_message_audit(spark: SparkSession, root: str) -> DataFrame:
    return tk.message_audit(read_table(spark, root, "tick_messages"))


def tick_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return tk.daily_bars_from_ticks(read_table(spark, root, "trade_ticks"))


def tick_bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Tick-derived daily bars against the vendor's merged daily bars."""
    vendor = merge_duplicate_bars(bar_rows(read_table(spark, root, "daily_bars")))
    return tk.reconcile_with_vendor_bars(tk.daily_bars_from_ticks(read_table(spark, root, "trade_ticks")), vendor)


def trade_tick_capture(spark: SparkSession, root: str) -> DataFrame:
    """Append every tick of the trade stream to a table; restartable."""
    folder = _folder(spark, "trade_tick_capture", root)
    sinks.append_to_table(stream_table(spark, root, "trade_ticks"), folder)
    return sinks.read_table(spark, folder, TRADE_TICKS)


def symbol_subscription(spark: SparkSession, root: str, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Ticks of the requested symbols only, all duplicates kept."""
    folder = _folder(spark, "symbol_subscription", root, *symbols)
    sinks.append_to_table(tk.subscribe(stream_table(spark, root, "trade_ticks"), symbols), folder)
    return sinks.read_table(spark, folder, TRADE_TICKS)


def subscriber_tick_feed(spark: SparkSession, root: str, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Unpacked, stamped ticks of one subscriber's symbol list."""
    folder = _folder(spark, "subscriber_tick_feed", root, *symbols)
    ticks = tk.message_ticks(stream_table(spark, root, "tick_messages"))
    feed = tk.subscribe(ticks, symbols, column="ticker").select("ts", "ticker", "price")
    sinks.append_to_table(feed, folder)
    return sinks.read_table(spark, folder, FEED_SCHEMA)


def subscriber_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Every unpacked tick routed to each subscriber listing its symbol,
    written as one output folder per subscriber."""
    folder = _folder(spark, "subscriber_fan_out", root)
    routed = tk.fan_out(stream_table(spark, root, "tick_messages"), read_table(spark, root, "subscriptions"))
    delivered = routed.select("subscriber", "ts", "ticker", "price")
    # A few tasks write all rows of a subscriber, so files don't multiply with tasks.
    writer = F.pmod(F.xxhash64("ts", "ticker", "price"), F.lit(WRITERS_PER_SUBSCRIBER))
    sinks.append_to_table(delivered.repartition("subscriber", writer), folder, partition_by=["subscriber"])
    return sinks.read_table(spark, folder, FAN_OUT_SCHEMA).select("subscriber", "ts", "ticker", "price")


def subscriber_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ticks delivered per subscriber and session, kept as per-batch counts."""
    folder = _folder(spark, "subscriber_delivery_counts", root)
    routed = tk.fan_out(stream_table(spark, root, "tick_messages"), read_table(spark, root, "subscriptions"))
    sinks.append_partials(routed, folder, tk.delivery_partials, tk.delivery_counts, DELIVERY_PARTIAL_SCHEMA)
    return tk.delivery_counts(sinks.read_partials(spark, folder, DELIVERY_PARTIAL_SCHEMA))


DEDUP_SCHEMA = TRADE_TICKS + ", _price_key double, _hour int"


def tick_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """One copy of every distinct tick, however late its copies arrive:
    each micro-batch keeps the ticks whose key is not yet in the table,
    looking only at committed ticks of the same session and hour."""
    folder = _folder(spark, "tick_dedup_stream", root)
    keyed = tk.dedup_key(stream_table(spark, root, "trade_ticks")).withColumn("_hour", tk.hour_of_day("timestamp"))
    sinks.append_new_rows(keyed, folder, tk.DEDUP_COLUMNS, DEDUP_SCHEMA, partition_by=("session_date", "_hour"))
    return sinks.committed_rows(spark, folder, DEDUP_SCHEMA).select("session_date", "timestamp", "sym", "price")


def latest_tick_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Last traded price of every symbol by event time."""
    folder = _folder(spark, "latest_tick_per_symbol", root)
    ticks = stream_table(spark, root, "trade_ticks")
    sinks.append_partials(ticks, folder, tk.last_price_partials, tk.combine_last_prices, LAST_PARTIAL_SCHEMA)
    return tk.latest_ticks(sinks.read_partials(spark, folder, LAST_PARTIAL_SCHEMA))


def tick_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLC bars per symbol by event time, late ticks included."""
    folder = _folder(spark, "tick_minute_bars", root)
    ticks = stream_table(spark, root, "trade_ticks")
    sinks.append_partials(ticks, folder, tk.minute_partials, tk.combine_minute_partials, MINUTE_PARTIAL_SCHEMA)
    partials = sinks.read_partials(spark, folder, MINUTE_PARTIAL_SCHEMA)
    return tk.minute_bars(partials.withColumn("minute_ms", F.col("minute_ms").cast("int")))


def stream_scaled_moves(spark: SparkSession, root: str) -> DataFrame:
    """Every tick of a known ticker as a move since the previous close, also in
    units of the ticker's daily volatility. A tick is measured against the
    session before its own, however late it arrives."""
    folder = _folder(spark, "stream_scaled_moves", root)
    daily = checkpointed(bar_technicals(read_table(spark, root, "daily_bars")).select("ticker", "date", "PX_LAST", "STDEV_1D"))
    sinks.append_partials(stream_table(spark, root, "trade_ticks"), folder, lambda batch: scaled_moves(batch, daily))
    return sinks.read_partials(spark, folder, MOVES_SCHEMA)


def tick_rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """At every priced tick, the deviation of its symbol's prices over the last
    five minutes."""
    return tk.rolling_deviation(read_table(spark, root, "trade_ticks"))


def tick_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the traded prices per session and symbol."""
    folder = _folder(spark, "tick_price_quantiles", root)
    ticks = stream_table(spark, root, "trade_ticks")
    sinks.append_partials(ticks, folder, tk.quantile_partials, tk.combine_quantiles, QUANTILE_PARTIAL_SCHEMA)
    return tk.price_quantiles(sinks.read_partials(spark, folder, QUANTILE_PARTIAL_SCHEMA))


LATE = "late"


def _drain_bursts(spark: SparkSession, root: str) -> str:
    folder = _folder(spark, "tick_bursts", root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = sinks.read_partials(batch.sparkSession, folder, spells.BURST_PARTIALS)
        clock = earlier.agg(F.max("last_ms")).first()[0]
        if clock is not None:
            sinks.write_part(spells.late_for_burst(batch, earlier, clock), folder, batch_id, LATE)
        sinks.write_part(spells.burst_partials(batch), folder, batch_id)

    sinks.drain(stream_table(spark, root, "trade_ticks"), folder, apply)
    sinks.fold_partials(spark, folder, spells.combine_bursts, spells.BURST_PARTIALS)
    return folder


def tick_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's spells of trading without a pause of two minutes. Late
    ticks extend or join bursts; :func:`late_burst_ticks` lists them."""
    return spells.bursts(sinks.read_partials(spark, _drain_bursts(spark, root), spells.BURST_PARTIALS))


def late_burst_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that came after their burst had been reported."""
    return sinks.read_partials(spark, _drain_bursts(spark, root), TRADE_TICKS, LATE)


ALERTS = "alerts"


def _drain_silences(spark: SparkSession, root: str, quiet_minutes: int) -> str:
    folder = _folder(spark, "silent_symbols", root, str(quiet_minutes))
    quiet = quiet_minutes * tk.MINUTE_MS

    def apply(batch: DataFrame, batch_id: int) -> None:
        own = checkpointed(spells.silence_partials(batch, quiet))
        known = own.unionByName(sinks.read_partials(batch.sparkSession, folder, spells.SILENCE_PARTIALS))
        now = known.select(F.max(F.struct("session_date", "last_ms")).alias("now")).first()["now"]
        if now is not None:
            today = known.where(F.col("session_date") == now["session_date"])
            open_now = spells.silences(today, quiet, F.lit(now["last_ms"])).where("silent_until is null")
            raised = tk.midnight_plus_millis("session_date", F.lit(now["last_ms"])).alias("raised_at")
            sinks.write_part(open_now.select("sym", "session_date", "silent_from", raised), folder, batch_id, ALERTS)
        sinks.write_part(own, folder, batch_id)

    sinks.drain(stream_table(spark, root, "trade_ticks"), folder, apply)
    sinks.fold_partials(spark, folder, spells.combine_silences, spells.SILENCE_PARTIALS)
    return folder


def silent_symbols(spark: SparkSession, root: str, quiet_minutes: int = 30) -> DataFrame:
    """Every time a symbol stopped ticking in the regular session, and when it
    came back. :func:`silence_alerts` lists what was raised while it lasted."""
    folder = _drain_silences(spark, root, quiet_minutes)
    return spells.silences(sinks.read_partials(spark, folder, spells.SILENCE_PARTIALS), quiet_minutes * tk.MINUTE_MS)


def silence_alerts(spark: SparkSession, root: str, quiet_minutes: int = 30) -> DataFrame:
    """Silences as they were raised: each once, with the stream's time when a
    micro-batch first found it."""
    alerts = sinks.read_partials(spark, _drain_silences(spark, root, quiet_minutes), ALERTS_SCHEMA, ALERTS)
    return alerts.groupBy("sym", "session_date", "silent_from").agg(F.min("raised_at").alias("raised_at"))


def ticks_in_bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every tick that falls into a run of sessions without a vendor bar."""
    bars = checkpointed(merge_duplicate_bars(bar_rows(read_table(spark, root, "daily_bars"))).select("ticker", "date"))
    return gaps.ticks_in_gaps(read_table(spark, root, "trade_ticks"), bars)


def bars_completed_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The vendor's bars, with prices from ticks where it has none yet."""
    vendor = merge_duplicate_bars(bar_rows(read_table(spark, root, "daily_bars")))
    return gaps.completed_bars(vendor, tk.daily_bars_from_ticks(read_table(spark, root, "trade_ticks")))
