"""Stream jobs over several arrivals, and jobs that a statement can't express:
the results equal those of plain loops, whatever arrives when."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np

from marketloom.jobs import bars, matrix, ticks as jobs
from marketloom.functions.joins import meet
from marketloom.operators import forecasts
from marketloom.operators.moves import largest_moves, scaled_moves
from marketloom.sources.tables import read_table
from marketloom.streaming import spells
from marketloom.streaming import ticks as tk
from tests.compare import assert_same_rows, spark_rows
from tests.test_streams import D1, D2, batch_ticks, fresh_root, write_ticks

OPEN = tk.SESSION_OPEN_MS


def made_up_ticks(seed, n=400):
    rng = random.Random(seed)
    syms = ["QMKT", "qmkt", "BNDL", ""]
    return [
        (rng.choice([D1, D2]), OPEN + rng.randrange(0, 4 * 3600_000, 20_000), rng.choice(syms), rng.choice([10.0, 10.5, 11.25, math.nan]))
        for _ in range(n)
    ]


def stamp(day, ms):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(milliseconds=ms)


def brute_bursts(rows):
    times = defaultdict(list)
    for day, ms, sym, price in rows:
        if not math.isnan(price):
            times[sym].append((stamp(day, ms), price))
    out = []
    for sym, own in times.items():
        own.sort()
        burst = [own[0]]
        for tick in [*own[1:], None]:
            if tick is None or tick[0] - burst[-1][0] >= dt.timedelta(minutes=2):
                prices = [p for _, p in burst]
                out.append((sym, burst[0][0], burst[-1][0], len(burst), min(prices), max(prices)))
                burst = []
            burst.append(tick)
    return out


def test_bursts_and_their_late_ticks(spark):
    root = fresh_root()
    first = [(D1, OPEN + s * 1000, "A", 1.0) for s in (0, 60, 119, 400, 1000)] + [(D1, OPEN + 990_000, "B", 2.0)]
    # Joins two reported bursts; touches the open one of B; belongs to no known symbol; is new.
    later = [(D1, OPEN + 230_000, "A", 3.0), (D1, OPEN + 871_000, "B", 2.5), (D1, OPEN, "C", 1.0), (D1, OPEN + 1_100_000, "A", 4.0)]
    write_ticks(root, "trade_ticks.parquet/part-0.parquet", first)
    assert_same_rows(spark_rows(jobs.tick_bursts(spark, root)), brute_bursts(first))
    assert jobs.late_burst_ticks(spark, root).count() == 0
    write_ticks(root, "trade_ticks.parquet/part-1.parquet", later)
    assert_same_rows(spark_rows(jobs.tick_bursts(spark, root)), brute_bursts(first + later))
    assert_same_rows(spark_rows(jobs.late_burst_ticks(spark, root)), [later[0], later[2]])
    assert_same_rows(spark_rows(jobs.tick_bursts(spark, root)), brute_bursts(first + later))


def test_late_ticks_are_found_where_they_are(spark):
    earlier = spells.burst_partials(batch_ticks(spark, [(D1, OPEN + 600_000, "A", 1.0)]))
    clock = earlier.first()["last_ms"]
    # Two bursts long over, and a tick that is less than a pause before the open one.
    rows = [(D1, OPEN, "A", 1.0), (D1, OPEN, "B", 1.0), (D1, OPEN + 500_000, "A", 1.0)]
    late = spells.late_for_burst(batch_ticks(spark, rows), earlier, clock)
    # Dealt by symbol, the ticks of a busy one would meet in one task.
    assert "SortMergeJoin" not in late._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(spark_rows(late), rows[:2])


def test_bursts_of_many_arrivals(spark):
    root, everything = fresh_root(), []
    for i in range(3):
        rows = made_up_ticks(i)
        everything += rows
        write_ticks(root, f"trade_ticks.parquet/part-{i}.parquet", rows)
        got = spark_rows(jobs.tick_bursts(spark, root))
        assert_same_rows(got, brute_bursts(everything))
    assert sum(r[3] for r in got) == sum(not math.isnan(r[3]) for r in everything)


def test_silences_and_alerts(spark):
    root, minute = fresh_root(), 60_000
    first = [(D1, OPEN + m * minute, "A", 1.0) for m in (0, 29, 60)] + [(D1, OPEN + 100 * minute, "B", math.nan)]
    write_ticks(root, "trade_ticks.parquet/part-0.parquet", first)
    a = [("A", D1, stamp(D1, OPEN + 29 * minute), stamp(D1, OPEN + 60 * minute)), ("A", D1, stamp(D1, OPEN + 60 * minute), None)]
    b = [("B", D1, stamp(D1, OPEN + 100 * minute), None)]
    assert_same_rows(spark_rows(jobs.silent_symbols(spark, root)), a + b)
    # At B's tick, A had been silent for forty minutes; B itself hadn't.
    raised = [("A", D1, stamp(D1, OPEN + 60 * minute), stamp(D1, OPEN + 100 * minute))]
    assert_same_rows(spark_rows(jobs.silence_alerts(spark, root)), raised)
    # A late tick withdraws one silence, a new one ends another.
    write_ticks(root, "trade_ticks.parquet/part-1.parquet", [(D1, OPEN + 40 * minute, "A", 1.0), (D1, OPEN + 110 * minute, "A", 1.0)])
    a = [("A", D1, stamp(D1, OPEN + 60 * minute), stamp(D1, OPEN + 110 * minute)), ("A", D1, stamp(D1, OPEN + 110 * minute), None)]
    for _ in range(2):
        assert_same_rows(spark_rows(jobs.silent_symbols(spark, root)), a + b)
        assert_same_rows(spark_rows(jobs.silence_alerts(spark, root)), raised)


def test_quantiles_keep_their_bound(spark):
    root, rng = fresh_root(), random.Random(1)
    prices = defaultdict(list)
    for part in range(3):
        rows = [(D1, OPEN + i, "BUSY" if i % 10 else "CALM", round(rng.lognormvariate(3, 1), 2)) for i in range(30_000)]
        rows += [(D2, OPEN, "SAME", 7.0), (D2, OPEN, "SAME", math.nan)]
        for day, _, sym, price in rows:
            if not math.isnan(price):
                prices[day, sym].append(price)
        write_ticks(root, f"trade_ticks.parquet/part-{part}.parquet", rows)
        found = jobs.tick_price_quantiles(spark, root).collect()
    assert {(r.session_date, r.sym): r.tick_count for r in found} == {k: len(v) for k, v in prices.items()}
    for row in found:
        own = np.array(prices[row.session_date, row.sym])
        for name, q in tk.QUANTILES.items():
            assert row[name] in own
            assert (own < row[name]).mean() <= q + 0.01 and (own <= row[name]).mean() >= q - 0.01


def test_deviation_across_slices(spark):
    rows = made_up_ticks(5, 600)
    times = defaultdict(list)
    for day, ms, sym, price in rows:
        if not math.isnan(price):
            times[sym].append((stamp(day, ms), price))
    want = []
    for sym, own in times.items():
        for at, price in own:
            near = [p for t, p in own if dt.timedelta() <= at - t <= dt.timedelta(minutes=5)]
            want.append((sym, at, price, len(near), float(np.std(near, ddof=1)) if len(near) > 1 else None))
    for slice_ms in (60_000, 420_000, tk.SLICE_MS):
        assert_same_rows(spark_rows(tk.rolling_deviation(batch_ticks(spark, rows), slice_ms=slice_ms)), want, tol=1e-7)


def test_moves_of_late_ticks_use_their_own_session(spark):
    daily = spark.createDataFrame(
        [("A", D1, 10.0, 0.1), ("B", D1, 5.0, None), ("A", D2, 20.0, 0.2), ("B", D2, None, 0.2)],
        "ticker string, date date, PX_LAST double, STDEV_1D double",
    )
    d3, t = dt.date(2024, 1, 9), stamp
    rows = [(d3, 5, "A", 22.0), (D2, 5, "A", 11.0), (D1, 5, "A", 9.0), (D2, 5, "B", 6.0), (d3, 5, "B", 6.0), (D2, 5, "a", 1.0), (D2, 5, "A", math.nan)]
    got = scaled_moves(batch_ticks(spark, rows), daily)
    want = [
        (t(d3, 5), "A", 22.0, 20.0, 0.1, 0.5), (t(D2, 5), "A", 11.0, 10.0, 0.1, 1.0), (t(D1, 5), "A", 9.0, None, None, None),
        (t(D2, 5), "B", 6.0, 5.0, 0.2, None), (t(d3, 5), "B", 6.0, None, None, None), (t(D2, 5), "A", None, 10.0, None, None),
    ]
    assert_same_rows(spark_rows(got), want)


def test_calendar_is_searched_once_a_session(spark, sf0001):
    daily = spark.createDataFrame([("QMKT", D1, 10.0, 0.1)], "ticker string, date date, PX_LAST double, STDEV_1D double")
    moves = scaled_moves(read_table(spark, sf0001, "trade_ticks"), daily)

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    aggregates = [n for n in nodes(moves._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Aggregate"]
    assert aggregates
    # Below an aggregate are the ticks themselves.
    assert not any("lambdafunction" in n.child().toString() for n in aggregates)


def test_moves_stream_repeats_nothing(spark, sf0001):
    import os
    import shutil

    root = fresh_root()
    shutil.copy(os.path.join(sf0001, "daily_bars.parquet"), root)
    day = dt.date(2024, 12, 30)
    write_ticks(root, "trade_ticks.parquet/part-0.parquet", [(day, 1, "QMKT", 10.0), (day, 2, "QMKT", 11.0)])
    assert jobs.stream_scaled_moves(spark, root).count() == 2
    write_ticks(root, "trade_ticks.parquet/part-1.parquet", [(day, 1, "QMKT", 10.0)])
    for _ in range(2):
        assert jobs.stream_scaled_moves(spark, root).count() == 3


def test_meet_spreads_a_busy_key(spark):
    rows = spark.createDataFrame([("hot" if i % 4 else "cold", i) for i in range(80)] + [("none", 1)], "k string, i int")
    table = spark.createDataFrame([("hot", "x"), ("hot", "y"), ("cold", "z")], "k string, v string")
    for how in ("inner", "left"):
        small, salted = (meet(rows, table, ["k"], how, broadcast_limit=limit) for limit in (10, 0))
        assert_same_rows(spark_rows(salted), spark_rows(small))


def test_largest_moves_are_pruned_before_the_shuffle(spark, sf0001):
    found = bars.largest_moves_by_session(spark, sf0001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
    three = spark_rows(largest_moves(bars.technicals_table(spark, sf0001), 3))
    assert_same_rows(three, [r for r in spark_rows(found) if r[1] <= 3])


def test_served_features_equal_single_runs(spark, sf0001):
    rows = matrix.serving_skew_report(spark, sf0001).collect()
    served = {(r.ticker, r.date, r.feature): r.served_value for r in rows}
    days = sorted({r.date for r in rows})
    stale = dt.date(2024, 1, 4) + dt.timedelta(days=1)
    for day in [days[0], days[1], days[40], days[99], days[-1], stale]:
        run = [r for r in matrix.feature_matrix_as_of(spark, sf0001, day.isoformat()).collect() if r.date == day]
        want = [(r.ticker, f, r[f]) for r in run for f in matrix.SPEC.features]
        assert_same_rows([(t, f, v) for (t, d, f), v in served.items() if d == day], want)
    final = {(r.ticker, r.date): r for r in matrix.inference_feature_matrix(spark, sf0001).collect()}
    for row in rows:
        now = final.get((row.ticker, row.date))
        assert row.final_value == (now and now[row.feature])


def test_walk_forward_matches_separate_fits(spark, sf0001):
    got = matrix.walk_forward_forecasts(spark, sf0001).toPandas().set_index(["ticker", "date"])
    rows = matrix.inference_feature_matrix(spark, sf0001).toPandas().set_index(["ticker", "date"])
    assert len(got) == len(rows)
    full = matrix.fresh_full_matrix(spark, sf0001)
    dates = sorted(r.date for r in full.select("date").distinct().collect())
    known = dict(zip(dates, dates[4:]))
    train = matrix.mx.training_from_full(full).toPandas()
    x, y = list(matrix.SPEC.features), matrix.SPEC.labels[0]
    for month in (dt.date(2019, 1, 1), dt.date(2020, 3, 1), dt.date(2022, 7, 1), dt.date(2024, 12, 1)):
        fit = train[[known.get(d, dt.date.max) < month for d in train["date"]]]
        own = [k for k in rows.index if k[1].replace(day=1) == month]
        assert own and (got.loc[own, "fitted_rows"] == len(fit)).all()
        if len(fit) <= len(x):
            assert got.loc[own, "signal"].isna().all()
            continue
        weights, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(fit)), fit[x]]), fit[y], rcond=None)
        want = weights[0] + rows.loc[own, x].to_numpy(float) @ weights[1:]
        np.testing.assert_allclose(got.loc[own, "signal"].to_numpy(float), want, rtol=1e-6, atol=1e-9)


def test_fit_without_a_unique_solution():
    assert forecasts._solve(np.array([[3.0, 6, 1], [6, 12, 2], [1, 2, 5]])) is None
    np.testing.assert_allclose(forecasts._solve(np.array([[3.0, 0, 6], [0, 2, 4], [6, 4, 30]])), [2.0, 2.0])
