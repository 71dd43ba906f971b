"""Bars as mergeable partials: per ``(ticker, date)`` and price, the sum and
the count of its non-NULL values.

Merging them (sum over sum of counts) equals averaging every row ever received
for the key, in any order of arrival. :mod:`marketloom.streaming.sinks` keeps
the partials of each batch, counts a batch once and folds old ones together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES
from marketloom.operators.panel import any_price


def bar_partials(rows: DataFrame) -> DataFrame:
    """Per ``(ticker, date)``: sum and count of each price's non-NULL values."""
    aggs = []
    for c in PRICES:
        aggs += [F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n")]
    return rows.groupBy("ticker", "date").agg(*aggs)


BAR_PARTIALS = "ticker string, date date, " + ", ".join(f"{c}_sum double, {c}_n bigint" for c in PRICES)


def combine_partials(partials: DataFrame) -> DataFrame:
    """One partial per ``(ticker, date)`` out of several."""
    aggs = []
    for c in PRICES:
        aggs += [F.sum(f"{c}_sum").alias(f"{c}_sum"), F.sum(f"{c}_n").alias(f"{c}_n")]
    return partials.groupBy("ticker", "date").agg(*aggs)


def merge_partials(partials: DataFrame) -> DataFrame:
    """Bars from partials: each price the mean over every contribution."""
    bars = combine_partials(partials).select(
        "ticker", "date", *[F.try_divide(F.col(f"{c}_sum"), F.col(f"{c}_n")).alias(c) for c in PRICES]
    )
    return bars.where(any_price())
