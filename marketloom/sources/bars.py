"""Daily bars and opening snapshots: validation, normalisation, stacking.

A bar row is usable when its date text is exactly eight digits forming a
real ``yyyyMMdd`` date. Prices keep their oddities (zero, high below low,
NULL); only NaN becomes NULL so that later means skip it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES, is_date_text, nan_to_null, parse_date_text

BAR_COLUMNS = ("date", "ticker", *PRICES)


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Keep rows with a valid date and the six bar columns, parse the date,
    turn NaN prices into NULL and add ``PX_LAST`` and
    ``TOT_RETURN_INDEX_GROSS_DVD``, both the close (price return: there is
    no dividend adjustment). Repeated rows all stay."""
    close = nan_to_null("close")
    return raw.where(is_date_text("date")).select(
        parse_date_text("date").alias("date"),
        "ticker",
        *[nan_to_null(c).alias(c) for c in PRICES],
        close.alias("PX_LAST"),
        close.alias("TOT_RETURN_INDEX_GROSS_DVD"),
    )


def bar_rows(raw: DataFrame) -> DataFrame:
    """Valid-date bar rows in bar layout (date parsed, NaN as NULL)."""
    return raw.where(is_date_text("date")).select(
        parse_date_text("date").alias("date"), "ticker", *[nan_to_null(c).alias(c) for c in PRICES]
    )


def bars_history(
    daily_bars: DataFrame,
    tickers: Sequence[str] | DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Daily bars of ``tickers`` with a valid date in ``[start, end]``, both
    inclusive: date parsed, NaN prices as NULL, repeated bars kept.

    ``tickers`` is a list or a one-column table and matches exactly; repeats in
    it change nothing. Of ``start`` and ``end`` only the digits count
    (``yyyyMMdd``). Eight-digit date text sorts like the date, so the range is
    also a plain text comparison that Parquet evaluates in the scan. Callers
    computing windows must start the range early enough to warm them up.
    """
    bars = daily_bars.where(is_date_text("date"))
    if start is not None:
        bars = bars.where(F.col("date") >= F.lit(re.sub("[^0-9]", "", start)))
    if end is not None:
        bars = bars.where(F.col("date") <= F.lit(re.sub("[^0-9]", "", end)))
    if isinstance(tickers, DataFrame):
        bars = bars.join(tickers.select("ticker"), "ticker", "left_semi")
    elif tickers is not None:
        bars = bars.where(F.col("ticker").isin(list(tickers)))
    prices = [nan_to_null(c).alias(c) for c in PRICES]
    return bars.select(parse_date_text("date").alias("date"), "ticker", *prices, "volume")


def rejection_reason(raw: DataFrame):
    """Why a raw bar row is rejected, NULL when it is valid."""
    return (
        F.when(F.col("date").isNull(), F.lit("missing date"))
        .when(~is_date_text("date"), F.lit("date is not an eight-digit yyyyMMdd date"))
        .when(F.col("ticker").isNull() | (F.col("ticker") == ""), F.lit("empty ticker"))
    )


def split_valid_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw bars into (normalized valid rows, rejected rows with reason).

    Each input row lands on exactly one side, so their counts add up to the
    input's. The rejected side keeps the row unchanged plus ``reason``.
    """
    tagged = raw.withColumn("reason", rejection_reason(raw))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return normalize_bars(valid), rejected


def latest_snapshot_date(snapshots: DataFrame):
    """The latest valid snapshot date, as a scalar subquery column."""
    return snapshots.select(F.max(parse_date_text("date"))).scalar()


def snapshot_rows(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Raw snapshot rows of session ``as_of`` (default: the latest), with
    every capture kept. ``as_of`` may be a date string or a date column."""
    day = latest_snapshot_date(snapshots) if as_of is None else F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return snapshots.where(parse_date_text("date") == day)


def open_snapshot(snapshots: DataFrame, as_of=None, tickers: Sequence[str] | None = None) -> DataFrame:
    """Opening rows of one session in bar layout: date parsed, NaN as NULL,
    ``volume`` and ``captured_at`` dropped. Nothing is filled from history."""
    rows = snapshot_rows(snapshots, as_of)
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    return bar_rows(rows)


def stacked_bars(history: DataFrame, snapshots: DataFrame, as_of=None) -> DataFrame:
    """History and the session's opening rows stacked by column name, text
    dates as given and duplicates kept; columns absent on one side are NULL."""
    snap = snapshot_rows(snapshots, as_of).drop("captured_at")
    return history.unionByName(snap, allowMissingColumns=True)
