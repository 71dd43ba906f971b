"""How closely predictors rank with the label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.spec import DEFAULT_SPEC, FeatureSpec

GROUP = ("ticker", "year", "feature")


def _twice_mean_rank(c: str) -> Column:
    """Twice the rank of ``c`` in its group, equal values sharing the mean of
    their ranks; twice, so that it stays whole."""
    ordered = Window.partitionBy(*GROUP, "_paired").orderBy(c)
    peers = F.count(F.lit(1)).over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    return 2 * F.rank().over(ordered) + peers - 1


def predictor_signal(matrix: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per ticker, calendar year and feature: the rows that hold both the
    feature and the label (``pairs``), and Spearman's rank correlation of the
    two over them. It is NULL when either side has fewer than two distinct
    values. A group has at most one row per session of a year.
    """
    label = spec.labels[0]
    long = matrix.withColumn("year", F.year("date")).unpivot(
        ["ticker", "year", label], list(spec.features), "feature", "value"
    )
    paired = long.withColumn("_paired", F.col("value").isNotNull() & F.col(label).isNotNull())
    ranked = paired.withColumns({"x": _twice_mean_rank("value"), "y": _twice_mean_rank(label)}).withColumns(
        {c: F.when(F.col("_paired"), F.col(c).cast("double")) for c in ("x", "y")}
    )
    sums = ranked.groupBy(*GROUP).agg(
        F.count_if("_paired").alias("pairs"),
        *[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in ("xx", "yy", "xy")],
        F.sum("x").alias("x"),
        F.sum("y").alias("y"),
    )
    spread = lambda a, b: F.col("pairs") * F.col(a + b) - F.col(a) * F.col(b)
    correlation = F.try_divide(spread("x", "y"), F.sqrt(spread("x", "x") * spread("y", "y")))
    return sums.select(*GROUP, "pairs", correlation.alias("rank_correlation"))
