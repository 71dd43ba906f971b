"""Projections and reshapes of the technicals panel for export and review:
field selection, wide and long layouts, sorted output and cross-sections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("ticker", "date")


def field_names(df: DataFrame, fields: Sequence[str] | None = None, contains: str | None = None) -> list[str]:
    """Fields by explicit list, or every non-key column whose name contains
    ``contains`` (case-sensitive), in name order."""
    if fields is not None:
        return list(fields)
    return sorted(c for c in df.columns if c not in KEYS and contains is not None and contains in c)


def select_fields(
    df: DataFrame,
    tickers: DataFrame | Sequence[str],
    fields: Sequence[str] | None = None,
    contains: str | None = None,
) -> DataFrame:
    """Rows of the chosen tickers with ticker, date and the chosen fields.

    ``tickers`` is either a list of codes or a one-column table of them.
    """
    names = field_names(df, fields, contains)
    if isinstance(tickers, DataFrame):
        rows = df.join(tickers.select("ticker"), "ticker", "left_semi")
    else:
        rows = df.where(F.col("ticker").isin(list(tickers)))
    return rows.select(*KEYS, *names)


def wide_panel(df: DataFrame, tickers: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per date, one column ``TICKER_FIELD`` per chosen pair.

    Every date of ``df`` appears, even when all chosen tickers are absent on
    it; the pivot values are given, so no extra pass finds them.
    """
    aggs = [F.first(f).alias(f) for f in fields]
    wide = df.groupBy("date").pivot("ticker", list(tickers)).agg(*aggs)
    if len(fields) == 1:
        wide = wide.select("date", *[F.col(t).alias(f"{t}_{fields[0]}") for t in tickers])
    return wide.select("date", *[f"{t}_{f}" for t in tickers for f in fields])


def long_panel(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(ticker, date, field, value)`` rows, NULL values kept."""
    return df.select(*KEYS, *fields).unpivot(list(KEYS), list(fields), "field", "value")


def sort_panel(df: DataFrame) -> DataFrame:
    """Rows by ``(date, ticker)`` ascending, feature columns in name order.
    A global sort: use on output only."""
    features = sorted(c for c in df.columns if c not in KEYS)
    return df.select(*KEYS, *features).orderBy("date", "ticker")


def cross_section(df: DataFrame, field: str, as_of=None) -> DataFrame:
    """One field across all tickers on one date (default: the latest)."""
    day = df.select(F.max("date")).scalar() if as_of is None else F.to_date(F.lit(as_of))
    return df.where(F.col("date") == day).select("ticker", field)
