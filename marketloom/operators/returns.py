"""Return features over the kept panel: trailing, lagged, forward, overnight
gap, intraday, open-adjusted forward and their volatility-scaled forms.

All offsets are row offsets over ``by_ticker()`` on kept rows. ``P`` is the
close and ``O`` the open, neither filled; any NULL operand, an offset outside
the ticker's rows or a zero divisor gives NULL. Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import ratio, simple_return
from marketloom.operators.panel import by_ticker
from marketloom.spec import DEFAULT_SPEC, FeatureSpec

P, O = "close", "open"


def back_name(h: int, back: int = 0) -> str:
    return f"TOTAL_RETURN_{h}D_BK_{back}D"


def fwd_name(h: int) -> str:
    return f"TOTAL_RETURN_{h}D_FWD"


def trailing_return_column(h: int) -> Column:
    """``P[t] / P[t-h] - 1``."""
    return simple_return(P, F.lag(P, h).over(by_ticker()))


def lagged_return_column(h: int, i: int) -> Column:
    """``P[t-i*h] / P[t-(i+1)*h] - 1``: the trailing return as of ``t-i*h``."""
    w = by_ticker()
    return simple_return(F.lag(P, i * h).over(w), F.lag(P, (i + 1) * h).over(w))


def forward_return_column(h: int) -> Column:
    """``P[t+h] / P[t] - 1``, before the open adjustment."""
    return simple_return(F.lead(P, h).over(by_ticker()), P)


def overnight_gap_column() -> Column:
    """``O[t] / P[t-1] - 1``: previous kept session's close to this open."""
    return simple_return(O, F.lag(P, 1).over(by_ticker()))


def next_overnight_gap_column() -> Column:
    """The overnight gap of the next kept row, ``O[t+1] / P[t] - 1``, read
    from this row so no second window pass is needed."""
    return simple_return(F.lead(O, 1).over(by_ticker()), P)


def forward_from_open_column(h: int) -> Column:
    """Forward return minus the next session's overnight gap: re-based to
    start at the next open. A plain difference, not compounded."""
    return forward_return_column(h) - next_overnight_gap_column()


def intraday_return_column() -> Column:
    """``P[t] / O[t] - 1``: open to close of one session (despite the
    historical name ``CLOSE_TO_OPEN_RETURN``)."""
    return simple_return(P, O)


def scaled(c: str | Column, h: int, vol: str = "STDEV_1D") -> Column:
    """A return divided by ``sqrt(h)`` times the one-day volatility."""
    c = F.col(c) if isinstance(c, str) else c
    return ratio(c, F.sqrt(F.lit(float(h))) * F.col(vol))


def return_names(h: int, periods: int) -> list[str]:
    return [back_name(h, i * h) for i in range(periods)] + [fwd_name(h)]


def with_return_block(kept: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds, for every horizon ``h``: the trailing return, ``periods - 1``
    earlier non-overlapping returns, the open-adjusted forward return, and
    each of them divided by ``sqrt(h) * STDEV_1D[t]`` with suffix _SCALED.

    ``kept`` must carry ``STDEV_1D``. Raw columns come from one window layer
    and the scaled ones from a plain projection on top of it.
    """
    raw: dict[str, Column] = {}
    for h in spec.horizons:
        raw[back_name(h, 0)] = trailing_return_column(h)
        for i in range(1, spec.periods):
            raw[back_name(h, i * h)] = lagged_return_column(h, i)
        raw[fwd_name(h)] = forward_from_open_column(h)
    out = kept.withColumns(raw)
    return out.withColumns(
        {
            f"{name}_SCALED": scaled(name, h)
            for h in spec.horizons
            for name in return_names(h, spec.periods)
        }
    )


def return_block_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    raw = [n for h in spec.horizons for n in return_names(h, spec.periods)]
    return raw + [f"{n}_SCALED" for n in raw]


OPEN_BLOCK = (
    "OPEN_TO_YDAY_CLOSE_RETURN",
    "OPEN_TO_YDAY_CLOSE_RETURN_SCALED",
    "CLOSE_TO_OPEN_RETURN",
    "CLOSE_TO_OPEN_RETURN_SCALED",
    "STDEV_1D",
    "OPEN",
)


def with_open_returns(kept: DataFrame, gap: Column | None = None) -> DataFrame:
    """Adds the overnight gap, the intraday return, both divided by
    ``STDEV_1D[t]``, and ``OPEN``. ``kept`` must carry ``STDEV_1D``. ``gap``
    gives the overnight gap where the row before isn't in the table."""
    out = kept.withColumns(
        {
            "OPEN_TO_YDAY_CLOSE_RETURN": overnight_gap_column() if gap is None else gap,
            "CLOSE_TO_OPEN_RETURN": intraday_return_column(),
            "OPEN": F.col(O),
        }
    )
    return out.withColumns(
        {
            "OPEN_TO_YDAY_CLOSE_RETURN_SCALED": ratio("OPEN_TO_YDAY_CLOSE_RETURN", "STDEV_1D"),
            "CLOSE_TO_OPEN_RETURN_SCALED": ratio("CLOSE_TO_OPEN_RETURN", "STDEV_1D"),
        }
    )


def price_to_average_column(n: int) -> Column:
    """``1 / (MOV_AVG_nD / PX_LAST) - 1`` on the rounded average, in the
    vendor's operation order; NULL when either is NULL or zero."""
    return ratio(F.lit(1.0), ratio(f"MOV_AVG_{n}D", "PX_LAST")) - F.lit(1.0)


def with_price_to_averages(tech: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return tech.withColumns(
        {f"PX_LAST_TO_MOV_AVG_{n}D": price_to_average_column(n) for n in spec.ma_windows}
    )


def price_to_average_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return [f"PX_LAST_TO_MOV_AVG_{n}D" for n in spec.ma_windows] + ["PX_LAST"]
