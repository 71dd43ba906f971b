"""The calendar-aligned panel: merged bars, shared calendar, dense grid,
daily changes and the stale-session drop.

Data stays long, keyed by ``(ticker, date)``. Row offsets count rows of the
shared calendar (every session on which any ticker has a bar), never days,
so every ticker first gets a row on every calendar session.

Partitioning: the merge aggregates on ``(ticker, date)`` with map-side
partial aggregation, so repeated rows of a hot key collapse before the
shuffle and no ticker ever holds more rows than there are sessions. All
later per-ticker windows run on that bounded size and share one exchange on
``ticker``. Per-session tables (stale dates, index rows) have one row per
session, so their size is bounded by the calendar and they are broadcast
back to the panel, which keeps the panel's ticker partitioning; the calendar
itself travels as one sorted array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES, ratio, round_half_even
from marketloom.spec import DEFAULT_SPEC, FeatureSpec
from marketloom.storage import checkpointed


def by_ticker() -> Window:
    """Rows of one ticker in session order."""
    return Window.partitionBy("ticker").orderBy("date")


def per_session(df: DataFrame) -> DataFrame:
    """Broadcast a table that has at most one row per calendar session.

    The calendar spans at most 366 sessions a year, so such a table stays a
    few hundred kilobytes however many tickers or rows the job reads.
    """
    return F.broadcast(df)


def any_price(prefix: str = "") -> Column:
    return F.coalesce(*[F.col(f"{prefix}{c}") for c in PRICES]).isNotNull()


def merge_duplicate_bars(bars: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)`` holding at least one non-NULL price;
    each price is the mean of that field's non-NULL values in the group."""
    return (
        bars.groupBy("ticker", "date")
        .agg(*[F.avg(c).alias(c) for c in PRICES])
        .where(any_price())
    )


def calendar_dates(merged: DataFrame) -> Column:
    """The shared calendar as one sorted array of dates, a scalar subquery.

    ``collect_set`` de-duplicates map-side, so the single final task sees at
    most one entry per session per partition and keeps one per session: the
    array is bounded by the calendar (at most 366 dates a year), not by rows.
    """
    return merged.select(F.sort_array(F.collect_set("date"))).scalar()


def shared_calendar(merged: DataFrame) -> DataFrame:
    """Every session on which any ticker has a bar, numbered from 1 in date
    order by its position in the sorted calendar array."""
    days = merged.agg(F.sort_array(F.collect_set("date")).alias("dates"))
    return days.select(F.posexplode("dates").alias("position", "date")).select(
        "date", (F.col("position") + 1).cast("int").alias("session_index")
    )


def sessions_before(rows: DataFrame, column: str, history: DataFrame) -> DataFrame:
    """For each distinct date in ``column`` of ``rows``: the latest ``date`` of
    ``history`` before it (``before``, NULL without one), and the first of all
    (``first``).

    The dates are gathered into one array first, so that the calendar is
    searched once for each of them and not once for each row.
    """
    calendar = history.select(F.collect_set("date")).scalar()
    gathered = rows.select(F.collect_set(column).alias("_days"))
    dated = gathered.select(F.explode("_days").alias(column), calendar.alias("_calendar"))
    earlier = F.filter("_calendar", lambda day: day < F.col(column))
    return dated.select(column, F.array_max(earlier).alias("before"), F.array_min("_calendar").alias("first"))


def dense_panel(merged: DataFrame) -> DataFrame:
    """Every ticker of ``merged`` on every calendar session; prices NULL
    where the ticker has no bar. Row count is tickers times sessions.

    Each bar expands in place into its own session and those up to the
    ticker's next bar; the first one also covers the sessions before it. The
    grid needs no join, and only the bars themselves are shuffled.
    """
    calendar = calendar_dates(merged)
    placed = merged.withColumn("_at", F.array_position(calendar, F.col("date")).cast("int"))
    before, after = F.lag("_at").over(by_ticker()), F.lead("_at").over(by_ticker())
    spans = placed.withColumns(
        {
            "_from": F.when(before.isNull(), 1).otherwise(F.col("_at")),
            "_until": F.coalesce(after, F.size(calendar) + 1),
        }
    )
    days = F.explode(F.slice(calendar, F.col("_from"), F.col("_until") - F.col("_from"))).alias("_day")
    own = F.col("_day") == F.col("date")
    return spans.select("ticker", "date", *PRICES, days).select(
        "ticker", F.col("_day").alias("date"), *[F.when(own, F.col(c)).alias(c) for c in PRICES]
    )


def change_digits(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Decimals of the moving averages: the index keeps fewer."""
    return F.when(F.col("ticker") == spec.index_ticker, F.lit(spec.index_digits)).otherwise(
        F.lit(spec.digits)
    )


def pct_change_column(spec: FeatureSpec = DEFAULT_SPEC, price: str = "close") -> Column:
    """``CHG_PCT_1D`` of the forward-filled price, per the vendor convention.

    ``F`` is the last non-NULL price up to the row. Other tickers round the
    percentage to four decimals; the index rounds the ratio to four decimals
    and then scales, giving two. Both round half to even. Must be evaluated
    over the dense panel so that offsets count calendar sessions.
    """
    w = by_ticker()
    filled = F.last(price, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    filled_before = F.last(price, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return rounded_change(filled, filled_before, spec)


def rounded_change(filled: Column, filled_before: Column, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """The percentage change between two filled prices, rounded by the
    convention of the row's ticker."""
    growth = ratio(filled, filled_before) - F.lit(1.0)
    return F.when(
        F.col("ticker") == spec.index_ticker,
        round_half_even(growth, 4) * F.lit(100.0),
    ).otherwise(round_half_even(growth * F.lit(100.0), spec.digits))


def with_pct_change(panel: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return panel.withColumn("CHG_PCT_1D", pct_change_column(spec))


def with_filled(df: DataFrame) -> DataFrame:
    """Adds ``_filled``, the last known close up to each row."""
    filled = F.last("close", ignorenulls=True).over(by_ticker().rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn("_filled", filled)


def unchanged_count_by_date(changes: DataFrame) -> DataFrame:
    """Per session: tickers with a change of exactly 0 against all tickers.

    ``changes`` is the dense panel, so each session has a row per ticker.
    """
    return (
        changes.groupBy("date")
        .agg(
            F.count_if(F.col("CHG_PCT_1D") == 0).alias("unchanged"),
            F.count(F.lit(1)).alias("tickers"),
        )
        .withColumn("all_unchanged", F.col("unchanged") == F.col("tickers"))
    )


def stale_dates(changes: DataFrame) -> DataFrame:
    """Sessions the vendor repeated for every ticker: every change is 0.

    ``weekday`` is the ISO day number, 1 for Monday to 7 for Sunday.
    """
    return (
        unchanged_count_by_date(changes)
        .where("all_unchanged")
        .select("date", (F.weekday("date") + 1).cast("int").alias("weekday"))
    )


def drop_stale_dates(changes: DataFrame) -> DataFrame:
    """Panel rows whose session is not stale; changes are not recomputed."""
    return changes.join(per_session(stale_dates(changes).select("date")), "date", "left_anti")


def kept_panel(bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Normalized bars to the kept panel: merge, densify, change, drop stale
    sessions. Columns: ticker, date, open, high, low, close, CHG_PCT_1D."""
    merged = merge_duplicate_bars(bars)
    # Saved, as both the search for stale sessions and the rest read it.
    changes = checkpointed(with_pct_change(dense_panel(merged), spec))
    return drop_stale_dates(changes).select("ticker", "date", *PRICES, "CHG_PCT_1D")
