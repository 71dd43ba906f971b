"""Account positions: the open tradable stock positions and their value at
the latest open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import nan_to_null
from marketloom.sources.bars import snapshot_rows

POSITION_COLUMNS = ("account", "ticker", "sec_type", "shares", "avg_cost")


def tradable_stock_positions(positions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows with ``sec_type`` exactly 'STK', a ticker flagged tradable and
    non-zero shares. Shorts and NULL shares stay; repeated rows all stay."""
    tradable = instruments.where(F.col("tradable")).select("ticker").distinct()
    open_stock = positions.where(
        (F.col("sec_type") == "STK") & ~F.col("shares").eqNullSafe(F.lit(0.0))
    )
    return open_stock.join(tradable, "ticker", "left_semi").select(*POSITION_COLUMNS)


def opening_prices(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Per ticker: the open of its earliest capture on the session (default
    the latest snapshot date), ties to the smaller open, NULL opens last."""
    rows = snapshot_rows(snapshots, as_of).select(
        "ticker", "captured_at", nan_to_null("open").alias("open")
    )
    first = F.min(F.struct("captured_at", F.col("open").isNull().alias("no_open"), "open"))
    return rows.groupBy("ticker").agg(first.alias("first")).select("ticker", F.col("first.open").alias("open"))


def position_exposure_at_open(positions: DataFrame, instruments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each open tradable stock position valued at its ticker's opening
    price: ``exposure = shares * open``, NULL when either is NULL."""
    held = tradable_stock_positions(positions, instruments)
    priced = held.join(opening_prices(snapshots), "ticker", "left")
    return priced.select(
        "account", "ticker", "shares", "open", (F.col("shares") * F.col("open")).alias("exposure")
    )


def account_risk(exposures: DataFrame, changes: DataFrame, sessions: int) -> DataFrame:
    """Per account: what its positions, valued as in ``exposures``, would have
    gained or lost on each of the last ``sessions`` dates of ``changes``
    (``ticker, date, CHG_PCT_1D``), as sample deviation and worst day.

    A position without exposure is counted as unpriced and adds nothing, nor
    does a missing change. Exposures are summed by account and ticker before
    they meet the changes. Every account gets a 0 on every date, so that dates
    without any change of its tickers count.
    """
    priced = F.when(~F.isnan("exposure"), F.col("exposure"))
    holdings = exposures.groupBy("account", "ticker").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(priced.isNull()).alias("unpriced"),
        F.sum(priced).alias("exposure"),
    )
    accounts = holdings.groupBy("account").agg(
        F.sum("positions").alias("positions"),
        F.sum("unpriced").alias("unpriced"),
        F.coalesce(F.sum("exposure"), F.lit(0.0)).alias("exposure"),
    )
    days = changes.select("date").distinct().orderBy(F.desc("date")).limit(sessions)
    moves = changes.join(F.broadcast(days), "date", "left_semi").where(F.col("CHG_PCT_1D").isNotNull())
    gains = holdings.where(F.col("exposure").isNotNull()).join(moves, "ticker")
    gains = gains.select("account", "date", (F.col("exposure") * F.col("CHG_PCT_1D") / 100).alias("change"))
    every_day = days.select(F.collect_list("date")).scalar()
    zeros = accounts.select("account", F.explode(every_day).alias("date"), F.lit(0.0).alias("change"))
    daily = gains.unionByName(zeros).groupBy("account", "date").agg(F.sum("change").alias("change"))
    worst = F.min(F.struct("change", "date"))
    risk = daily.groupBy("account").agg(F.stddev_samp("change").alias("deviation"), worst.alias("worst"))
    return accounts.join(risk, "account", "left").select(
        "account",
        "positions",
        "unpriced",
        "exposure",
        "deviation",
        F.col("worst.change").alias("worst_change"),
        F.col("worst.date").alias("worst_date"),
    )


# Columns of each level of the exposure report.
EXPOSURE_LEVELS = (("account", "ticker"), ("account", "kind"), ("account",), ("ticker",), ("kind",), ())


def exposure_totals(exposures: DataFrame, instruments: DataFrame) -> DataFrame:
    """Net and gross exposure at every level of ``EXPOSURE_LEVELS``, in one
    pass over positions already summed by account and ticker.

    ``level`` tells a total from a position whose own account, ticker or kind
    is NULL. Positions without exposure are counted as unpriced and add 0.
    """
    kinds = instruments.groupBy("ticker").agg(F.min("kind").alias("kind"))
    value = nan_to_null("exposure")
    held = exposures.groupBy("account", "ticker").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(value.isNull()).alias("unpriced"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("net"),
        F.coalesce(F.sum(F.abs(value)), F.lit(0.0)).alias("gross"),
    )
    columns = ("account", "ticker", "kind")
    sets = [[F.col(c) for c in level] for level in EXPOSURE_LEVELS]
    grouped = held.join(kinds, "ticker", "left").groupingSets(sets, *columns)
    totals = grouped.agg(F.grouping_id(*columns).alias("_left_out"), *[F.sum(c).alias(c) for c in ("positions", "unpriced", "net", "gross")])
    # A bit for each column that the level doesn't name, the first column's highest.
    codes = {sum((c not in level) << (2 - i) for i, c in enumerate(columns)): ",".join(level) or "all" for level in EXPOSURE_LEVELS}
    name = F.coalesce(*[F.when(F.col("_left_out") == code, level) for code, level in codes.items()])
    return totals.select(name.alias("level"), *columns, "positions", "unpriced", "net", "gross")


def intraday_gain(positions: DataFrame, closes: DataFrame, minutes: DataFrame, span: tuple[int, int], length: int) -> DataFrame:
    """Per account and minute: what its positions have gained since the
    previous close, and how many of them can't be valued.

    ``closes`` holds ``ticker, prev_close``; ``minutes`` the last price of each
    ``ticker`` in each ``minute_ms`` that has one, from ``span[0]`` up to
    ``span[1]`` in steps of ``length``. Positions are summed by account and
    ticker before they meet the minutes, and prices are carried forward once
    for each ticker.
    """
    shares = nan_to_null("shares")
    held = positions.groupBy("account", "ticker").agg(
        F.count(F.lit(1)).alias("positions"), F.count(shares).alias("known"), F.coalesce(F.sum(shares), F.lit(0.0)).alias("shares")
    )
    starts = F.explode(F.sequence(F.lit(span[0]), F.lit(span[1] - length), F.lit(length))).alias("minute_ms")
    so_far = Window.partitionBy("ticker").orderBy("minute_ms").rowsBetween(Window.unboundedPreceding, 0)
    grid = held.select("ticker").distinct().select("ticker", starts).join(minutes, ["ticker", "minute_ms"], "left")
    filled = grid.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).join(closes, "ticker", "left")
    moves = filled.select("ticker", "minute_ms", (F.col("price") - F.col("prev_close")).alias("move"))
    valued = held.join(moves, "ticker")
    return valued.groupBy("account", "minute_ms").agg(
        F.sum(F.coalesce(F.col("shares") * F.col("move"), F.lit(0.0))).alias("gain"),
        F.sum(F.col("positions") - F.when(F.col("move").isNotNull(), F.col("known")).otherwise(0)).alias("unpriced"),
    )
