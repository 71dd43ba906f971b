"""Least-squares forecasts, refitted each month on what was known by then."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.panel import per_session

# Below this share of the largest, a direction counts as not determined.
LEAST_EIGENVALUE = 1e-10


def label_known_dates(sessions: DataFrame, ahead: int) -> DataFrame:
    """For each of ``sessions`` (``date``), the date ``ahead`` sessions later;
    NULL for the last ones. One row a session, so one task orders them."""
    order = Window.partitionBy(F.lit(0)).orderBy("date")
    return sessions.select("date").distinct().withColumn("known", F.lead("date", ahead).over(order))


def _solve(moments: np.ndarray) -> list[float] | None:
    """Coefficients from the sums of products of (1, features, label), or None
    if they aren't unique."""
    scale = np.sqrt(np.diag(moments)[:-1])
    if not (scale > 0).all():
        return None
    products = moments[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(products)[0] < LEAST_EIGENVALUE:
        return None
    return (np.linalg.solve(products, moments[:-1, -1] / scale) / scale).tolist()


def walk_forward(rows: DataFrame, train: DataFrame, known: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``signal`` for each of ``rows``: the label predicted by a fit on those
    rows of ``train`` whose label was ``known`` before the row's month began,
    and ``fitted_rows``, how many they are.

    Rows are read once: a month's fit needs only sums of products over all
    earlier months. One row of them for each month reaches the driver.
    """
    names = [*features, label]
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in names]).first()
    # Centred on the means, the sums keep their digits; the fit is the same.
    parts = [F.lit(1.0), *[F.col(c) - means[c] for c in names]]
    pairs = [(i, j) for i in range(len(parts)) for j in range(i + 1)]
    sums = [F.sum(parts[i] * parts[j]) for i, j in pairs]
    dated = train.join(per_session(known.where("known is not null")), "date")
    by_month = dated.groupBy(F.trunc("known", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect()
    by_month.sort(key=lambda row: row["month"])
    totals = list(accumulate((np.array([row["n"], *row["sums"]]) for row in by_month), np.add))

    fits = []
    for (month,) in rows.select(F.trunc("date", "month")).distinct().collect():
        earlier = sum(row["month"] < month for row in by_month)
        if earlier:
            moments = np.zeros((len(parts), len(parts)))
            for (i, j), value in zip(pairs, totals[earlier - 1][1:]):
                moments[i, j] = moments[j, i] = value
            fits.append((month, int(totals[earlier - 1][0]), _solve(moments)))
    table = rows.sparkSession.createDataFrame(fits, "month date, fitted_rows bigint, weights array<double>")
    scored = rows.withColumn("month", F.trunc("date", "month")).join(per_session(table), "month", "left")
    signal = F.get("weights", F.lit(0)) + means[label]
    for i, c in enumerate(features):
        signal = signal + F.get("weights", F.lit(i + 1)) * (F.col(c) - means[c])
    return scored.select(
        "ticker", "date", signal.alias("signal"), F.col(label).alias("label"), F.coalesce("fitted_rows", F.lit(0)).alias("fitted_rows")
    )
