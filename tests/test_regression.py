"""The fitted model equals a brute-force least-squares fit of the same rows."""

import os
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from marketloom.jobs import matrix
from tests.test_streams import fresh_root


def test_fit_matches_normal_equations(spark, sf001):
    spec = matrix.SPEC
    train = matrix.training_feature_matrix(spark, sf001).toPandas()
    x = np.column_stack([np.ones(len(train)), train[list(spec.features)].to_numpy(float)])
    y = train[spec.labels[0]].to_numpy(float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    scored = matrix.label_regression_fit(spark, sf001).toPandas().dropna(subset=["prediction"])
    inference = matrix.inference_feature_matrix(spark, sf001).toPandas()
    merged = scored.merge(inference, on=["ticker", "date"])
    assert len(merged) > 1000
    expected = np.column_stack([np.ones(len(merged)), merged[list(spec.features)].to_numpy(float)]) @ coef
    np.testing.assert_allclose(merged["prediction"].to_numpy(float), expected, rtol=1e-6, atol=1e-9)


def test_holdout_matches_brute_force(spark, sf001):
    spec = matrix.SPEC
    train = matrix.training_feature_matrix(spark, sf001).toPandas()
    cut = np.datetime64(matrix.HOLDOUT_FROM)
    dates = train["date"].astype("datetime64[ns]")
    # Labels of the last five sessions before the cut look past it.
    last = sorted(dates[dates < cut].unique())[-5]
    fit_rows, held = train[dates < last], train[dates >= cut]
    assert len(fit_rows) > 100 and len(held) > 100
    x = np.column_stack([np.ones(len(fit_rows)), fit_rows[list(spec.features)].to_numpy(float)])
    coef, *_ = np.linalg.lstsq(x, fit_rows[spec.labels[0]].to_numpy(float), rcond=None)
    pred = np.column_stack([np.ones(len(held)), held[list(spec.features)].to_numpy(float)]) @ coef
    err = pred - held[spec.labels[0]].to_numpy(float)
    got = {r.ticker: r for r in matrix.label_regression_holdout(spark, sf001).collect()}
    for ticker in held["ticker"].unique():
        mask = (held["ticker"] == ticker).to_numpy()
        assert got[ticker].rows == mask.sum()
        np.testing.assert_allclose(got[ticker].rmse, np.sqrt(np.mean(err[mask] ** 2)), rtol=1e-6)
        np.testing.assert_allclose(got[ticker].bias, np.mean(err[mask]), rtol=1e-6, atol=1e-9)


def test_no_prediction_without_a_complete_session(spark, sf0001):
    root = fresh_root()
    for name in ("instruments.parquet", "open_snapshots.parquet"):
        shutil.copy(os.path.join(sf0001, name), root)
    bars = pq.read_table(os.path.join(sf0001, "daily_bars.parquet"))
    tickers = sorted({r.ticker for r in matrix.labelled_universe(spark, sf0001).collect()})
    # One ticker stops when another one starts, so no session has both.
    early, late = pc.equal(bars["ticker"], tickers[0]), pc.equal(bars["ticker"], tickers[1])
    before = pc.less(bars["date"], "20210101")
    dropped = pc.or_(pc.and_(early, pc.invert(before)), pc.and_(late, before))
    pq.write_table(bars.filter(pc.invert(dropped)), os.path.join(root, "daily_bars.parquet"))
    assert matrix.training_feature_matrix(spark, root).count() == 0
    scored = matrix.label_regression_fit(spark, root).collect()
    assert len(scored) == matrix.inference_feature_matrix(spark, root).count() > 0
    assert all(r.prediction is None for r in scored)
    assert matrix.label_regression_holdout(spark, root).count() == 0


def test_holdout_without_rows_to_fit_on(spark, sf001):
    train = matrix.training_feature_matrix(spark, sf001).groupBy("ticker").count().collect()
    got = matrix.label_regression_holdout(spark, sf001, "2000-01-01").collect()
    assert {r.ticker: r.rows for r in got} == {r.ticker: r["count"] for r in train}
    assert all(r.rmse is None and r.bias is None and r.correlation is None for r in got)
