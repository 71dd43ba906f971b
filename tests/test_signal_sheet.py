"""The morning sheet against a least-squares fit and plain look-ups."""

import math

import numpy as np

from marketloom.jobs import matrix, positions
from marketloom.sources.tables import read_table


def test_signal_sheet(spark, sf0001):
    sheet = {r.ticker: r for r in matrix.morning_signal_sheet(spark, sf0001).collect()}
    full = matrix.fresh_full_matrix(spark, sf0001)
    train = matrix.mx.training_from_full(full).toPandas()
    rows = matrix.mx.inference_from_full(full).toPandas()
    prices = full.select("ticker", "date", "OPEN", "STDEV_1D").toPandas().sort_values("date")
    x, y = list(matrix.SPEC.features), matrix.SPEC.labels[0]
    weights, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[x]]), train[y], rcond=None)
    held = positions.tradable_stock_positions(spark, sf0001).toPandas().groupby("ticker")["shares"].sum()
    tradable = {r.ticker for r in read_table(spark, sf0001, "instruments").where("tradable").collect()}

    latest = rows[rows["date"] == rows["date"].max()]
    assert set(sheet) == set(latest["ticker"]) & tradable
    for row in latest.to_dict("records"):
        if row["ticker"] not in tradable:
            continue
        got, own = sheet[row["ticker"]], prices[prices["ticker"] == row["ticker"]]
        signal = weights[0] + sum(w * row[c] for w, c in zip(weights[1:], x))
        assert got.date == row["date"]
        assert got.shares_held == held.get(row["ticker"], 0.0)
        assert got.open == own["OPEN"].iloc[-1] or got.open is None and math.isnan(own["OPEN"].iloc[-1])
        if math.isnan(signal):
            assert got.signal is None and got.expected_return is None
        else:
            np.testing.assert_allclose(got.signal, signal, rtol=1e-6)
            np.testing.assert_allclose(got.expected_return, signal * 5**0.5 * own["STDEV_1D"].iloc[-2], rtol=1e-6)
