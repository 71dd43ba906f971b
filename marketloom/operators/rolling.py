"""Rolling technicals over the kept panel: moving averages and volatility.

Both run over ``by_ticker()`` on the kept rows, so ``t`` counts kept
sessions, and a frame shorter than its length gives NULL.

A frame of ``n`` rows is evaluated as the difference of two running sums,
``S[t] - S[t-n]``: a running frame costs O(1) per row and ``lag`` another
O(1), where a sliding ``rowsBetween(1-n, 0)`` aggregate re-reads all ``n``
rows for every output row. The sums are over integers (prices in 1e-6
units, changes in 1e-4 units), so differencing is exact and the frames
carry no accumulated floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import exact_mean_rounded, scaled_units
from marketloom.operators.panel import by_ticker, change_digits
from marketloom.spec import DEFAULT_SPEC, FeatureSpec

# Daily changes are rounded to at most this many decimals.
CHANGE_UNIT_DIGITS = 4

# Sums over the volatility window: changes, their squares, and how many.
_CHANGE_FRAMES = ("_c_units_v", "_c_squares_v", "_c_count_v")


def running(c: Column) -> Column:
    """Sum of ``c`` over the ticker's rows up to this one (0 when none)."""
    return F.coalesce(F.sum(c).over(by_ticker().rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))


def frame(running_col: str, n: int) -> Column:
    """Sum over the last ``n`` rows from a running-sum column."""
    return F.col(running_col) - F.lag(running_col, n, 0).over(by_ticker())


def _running_columns(spec: FeatureSpec, price: str, change: str) -> dict[str, Column]:
    units = F.rint(F.col(change) * F.lit(10.0**CHANGE_UNIT_DIGITS))
    return {
        "_p_units": running(scaled_units(price)),
        "_p_count": running(F.col(price).isNotNull().cast("bigint")),
        "_c_units": running(units.cast("bigint")),
        "_c_squares": running(F.try_multiply(units.cast("decimal(19,0)"), units.cast("decimal(19,0)")).cast("decimal(38,0)")),
        "_c_count": running(F.col(change).isNotNull().cast("bigint")),
    }


def _framed_columns(spec: FeatureSpec) -> dict[str, Column]:
    cols = {}
    for n in spec.ma_windows:
        cols[f"_p_units_{n}"] = frame("_p_units", n)
        cols[f"_p_count_{n}"] = frame("_p_count", n)
    v = spec.vol_window
    cols["_c_units_v"] = frame("_c_units", v)
    cols["_c_squares_v"] = frame("_c_squares", v)
    cols["_c_count_v"] = frame("_c_count", v)
    return cols


def moving_average_from_frames(n: int, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """``MOV_AVG_{n}D``: mean of the last ``n`` unfilled prices, NULL unless
    all ``n`` exist, rounded half to even (on the exact decimal mean) to the
    ticker's decimals."""
    return F.when(
        F.col(f"_p_count_{n}") == n, exact_mean_rounded(F.col(f"_p_units_{n}"), n, change_digits(spec))
    )


def volatility_from_frames(spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """``STDEV_1D``: sample deviation (divisor ``n - 1``) of the last
    ``vol_window`` rounded daily changes, divided by 100; NULL unless all
    present. Not annualised."""
    n = spec.vol_window
    # In whole numbers, so an extreme change leaves no trace once it has left
    # the window.
    s1 = F.col("_c_units_v").cast("decimal(19,0)")
    spread = F.try_subtract(F.try_multiply(F.col("_c_squares_v"), F.lit(n)), F.try_multiply(s1, s1))
    variance = spread.cast("double") / F.lit(float(n * (n - 1)))
    deviation = F.sqrt(F.greatest(variance, F.lit(0.0))) / F.lit(10.0**CHANGE_UNIT_DIGITS)
    return F.when(F.col("_c_count_v") == n, deviation / F.lit(100.0))


def with_last_changes(kept: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, change: str = "CHG_PCT_1D") -> DataFrame:
    """Adds what the row after this one needs for its volatility: sums over the
    last ``vol_window - 1`` changes."""
    shorter = spec.replace(vol_window=spec.vol_window - 1)
    framed = kept.withColumns(_running_columns(spec, "close", change)).withColumns(_framed_columns(shorter))
    return framed.select(*kept.columns, *_CHANGE_FRAMES)


def next_volatility(rows: DataFrame, change: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Replaces the sums of :func:`with_last_changes` by ``STDEV_1D`` of one
    more row, whose change is ``change``."""
    units = F.rint(F.col(change) * F.lit(10.0**CHANGE_UNIT_DIGITS)).cast("decimal(19,0)")
    own = dict(zip(_CHANGE_FRAMES, (units, F.try_multiply(units, units), F.col(change).isNotNull().cast("bigint"))))
    whole = rows.withColumns({c: F.col(c) + F.coalesce(own[c], F.lit(0)) for c in _CHANGE_FRAMES})
    return whole.withColumn("STDEV_1D", volatility_from_frames(spec)).drop(*_CHANGE_FRAMES)


def with_technicals(kept: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, price: str = "close", change: str = "CHG_PCT_1D") -> DataFrame:
    """Adds ``PX_LAST``, every moving average and ``STDEV_1D``: one running
    window layer, one offset layer on the same ticker ordering (so no extra
    shuffle or sort) and a final projection."""
    framed = kept.withColumns(_running_columns(spec, price, change)).withColumns(_framed_columns(spec))
    out = [F.col(c) for c in kept.columns]
    out.append(F.col(price).alias("PX_LAST"))
    out += [moving_average_from_frames(n, spec).alias(f"MOV_AVG_{n}D") for n in spec.ma_windows]
    out.append(volatility_from_frames(spec).alias("STDEV_1D"))
    return framed.select(*out)


def moving_averages(kept: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    tech = with_technicals(kept, spec)
    return tech.drop("STDEV_1D", "PX_LAST")


def rolling_volatility(kept: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    tech = with_technicals(kept, spec)
    return tech.drop("PX_LAST", *[f"MOV_AVG_{n}D" for n in spec.ma_windows])
