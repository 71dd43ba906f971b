"""Bar technicals: raw daily bars to the kept, calendar-aligned panel with
daily change, moving averages and one-year volatility.

Order matters and follows the vendor convention: changes are computed on
the dense panel *before* stale sessions are dropped and are not recomputed;
the averages and the volatility are computed *after* the drop, so their
frames count kept sessions.

Plan shape: one partial-aggregated shuffle on ``(ticker, date)`` for the
merge, one shuffle on ``ticker`` shared by every window, and broadcast
joins for the per-session tables (calendar, stale dates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES
from marketloom.operators.panel import kept_panel
from marketloom.operators.rolling import with_technicals
from marketloom.sources.bars import bar_rows
from marketloom.spec import DEFAULT_SPEC, FeatureSpec


def technical_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return ["PX_LAST", "CHG_PCT_1D", *[f"MOV_AVG_{n}D" for n in spec.ma_windows], "STDEV_1D"]


def technicals(bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, members: DataFrame | None = None) -> DataFrame:
    """Technicals from bar rows (date parsed, NaN as NULL, repeats allowed).

    ``members``, when given, is a one-column ``ticker`` table: the stale
    drop still looks at every ticker, but the rolling windows then run only
    for those tickers.
    """
    kept = kept_panel(bars, spec)
    if members is not None:
        kept = kept.join(members, "ticker", "left_semi")
    return with_technicals(kept, spec).select(
        "ticker", "date", *PRICES, *technical_columns(spec)
    )


def bar_technicals(daily_bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw vendor daily bars to technicals for every ticker and kept session."""
    return technicals(bar_rows(daily_bars), spec)


def members_of(instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Universe ETFs plus the index ticker, as a one-column table."""
    return universe_of(instruments, spec).union(
        instruments.sparkSession.range(1).select(F.lit(spec.index_ticker).alias("ticker"))
    )


def universe_of(instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Configured universe: the explicit list if given, else instruments
    of kind 'etf' flagged ``in_universe``."""
    if spec.universe is not None:
        return instruments.sparkSession.createDataFrame(
            [(t,) for t in spec.universe], "ticker string"
        )
    return instruments.where((F.col("kind") == "etf") & F.col("in_universe")).select("ticker").distinct()
