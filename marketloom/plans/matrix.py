"""The model matrices: inference (features plus label, sliced to a range)
and training (the same, restricted to complete sessions).

Output row ``t`` of a ticker holds close-time features as of its previous
kept session ``t-1`` (scaled by ``STDEV_1D[t-1]``), open-time features as of
``t`` and the label ``(P[t-1+h] - O[t]) / P[t-1]`` scaled by
``sqrt(h) * STDEV_1D[t-1]``. The date slice comes last, so every window ran
on the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.panel import per_session
from marketloom.plans.features import close_time_columns, feature_rows, shift_close_features
from marketloom.spec import DEFAULT_SPEC, FeatureSpec


def full_matrix(bars: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every feature block of every universe ETF on every kept session,
    close-time columns shifted one kept session later; before ticker
    choice, column selection and the date slice."""
    return shift_close_features(feature_rows(bars, instruments, spec), close_time_columns(spec))


def null_count_by_ticker(df: DataFrame, field: str, name: str = "nulls") -> DataFrame:
    """Per ticker: rows whose ``field`` is NULL, against all its rows."""
    return df.groupBy("ticker").agg(
        F.count_if(F.col(field).isNull()).alias(name), F.count(F.lit(1)).alias("rows")
    )


def label_null_counts(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per ticker: rows lacking the first label, against all its rows."""
    return null_count_by_ticker(matrix, spec.labels[0], "null_labels")


def labelled_tickers(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Tickers with at least one value of the first label over all dates."""
    counts = label_null_counts(matrix, spec)
    return counts.where(F.col("null_labels") < F.col("rows")).select("ticker")


def keep_labelled(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of tickers with at least one label value. Evaluated as a window
    over the ticker partition the matrix already has, so no shuffle."""
    label = spec.labels[0]
    has_label = F.max(F.col(label).isNotNull()).over(Window.partitionBy("ticker"))
    return matrix.withColumn("_has_label", has_label).where("_has_label").drop("_has_label")


def select_columns(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return matrix.select("ticker", "date", *spec.columns)


def complete_date_counts(chosen: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per session: whether every chosen ticker has every selected column,
    and how many chosen tickers have a row. One row per complete session."""
    row_complete = F.lit(True)
    for c in spec.columns:
        row_complete = row_complete & F.col(c).isNotNull()
    return (
        chosen.groupBy("date")
        .agg(F.bool_and(row_complete).alias("complete"), F.count(F.lit(1)).alias("tickers"))
        .where("complete")
        .select("date", "tickers")
    )


def keep_complete_dates(chosen: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Drops every session on which any chosen ticker lacks a value."""
    return chosen.join(per_session(complete_date_counts(chosen, spec).select("date")), "date", "left_semi")


def date_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with ``start <= date <= end``, both inclusive."""
    return df.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def choose(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled tickers, selected columns; no rows dropped beyond tickers."""
    return select_columns(keep_labelled(matrix, spec), spec)


def inference_from_full(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    return date_range(choose(matrix, spec), spec.start, spec.end).select("ticker", "date", *spec.columns)


def training_from_full(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    chosen = choose(matrix, spec)
    return date_range(keep_complete_dates(chosen, spec), spec.start, spec.end).select(
        "ticker", "date", *spec.columns
    )


def split_xy(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Predictor and label projections, both keyed by ``(ticker, date)``."""
    return (
        matrix.select("ticker", "date", *spec.features),
        matrix.select("ticker", "date", *spec.labels),
    )


def feature_drift(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per matrix column and calendar month: rows, NULLs, mean, sample
    deviation, minimum and maximum, to spot regime shifts before retraining.

    The columns are unpivoted into ``(field, value)`` rows and aggregated
    with partial aggregation, so one month of every ticker never lands as
    raw rows in a single task.
    """
    long = matrix.unpivot(["ticker", "date"], list(spec.columns), "field", "value")
    return long.groupBy("field", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
