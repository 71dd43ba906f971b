"""Worked cases on small hand-built inputs: duplicates, gaps, stale
sessions, rounding, label timing, positions and tick routing."""

import datetime as dt

from pyspark.sql import functions as F

from marketloom.operators import panel
from marketloom.operators.positions import tradable_stock_positions
from marketloom.operators.returns import with_return_block
from marketloom.plans.technicals import technicals
from marketloom.sources.bars import bar_rows, split_valid_bars
from marketloom.sources.tables import DAILY_BARS, TICK_MESSAGES
from marketloom.spec import FeatureSpec
from marketloom.streaming import ticks as tk
from tests.compare import assert_same_rows, spark_rows

D = dt.date


def raw_bars(spark, rows):
    return spark.createDataFrame(
        [(d, t, c, c, c, c, 1) if not isinstance(c, tuple) else (d, t, *c, 1) for d, t, c in rows], DAILY_BARS
    )


def test_duplicates_gaps_and_stale_sessions(spark):
    rows = [
        ("20240102", "AAA", 100.0), ("20240102", "VIX", 20.0),
        ("20240103", "AAA", 101.0), ("20240103", "AAA", 103.0), ("20240103", "VIX", 21.0),
        ("20240104", "AAA", 102.0), ("20240104", "VIX", 21.0),
        ("20240105", "VIX", 20.0),
        ("20240108", "AAA", 104.04), ("20240108", "VIX", 20.0),
    ]
    merged = panel.merge_duplicate_bars(bar_rows(raw_bars(spark, rows)))
    changes = panel.with_pct_change(panel.dense_panel(merged))
    kept = panel.drop_stale_dates(changes).select("ticker", "date", "close", "CHG_PCT_1D")
    assert_same_rows(
        spark_rows(kept),
        [
            ("AAA", D(2024, 1, 2), 100.0, None), ("VIX", D(2024, 1, 2), 20.0, None),
            ("AAA", D(2024, 1, 3), 102.0, 2.0), ("VIX", D(2024, 1, 3), 21.0, 5.0),
            ("AAA", D(2024, 1, 5), None, 0.0), ("VIX", D(2024, 1, 5), 20.0, -4.76),
            ("AAA", D(2024, 1, 8), 104.04, 2.0), ("VIX", D(2024, 1, 8), 20.0, 0.0),
        ],
    )
    stale = panel.stale_dates(changes)
    assert spark_rows(stale) == [(D(2024, 1, 4), 4)]


def test_change_rounds_half_to_even(spark):
    # 100 -> 100.000125 is a change of exactly 0.000125 %, a tie at four
    # decimals that rounds to the even 0.0001, while 100 -> 100.000375 rounds
    # up to 0.0004.
    rows = [("20240102", "AAA", 100.0), ("20240103", "AAA", 100.000125),
            ("20240102", "BBB", 100.0), ("20240103", "BBB", 100.000375)]
    changes = panel.with_pct_change(panel.dense_panel(panel.merge_duplicate_bars(bar_rows(raw_bars(spark, rows)))))
    got = {(r.ticker, r.date): r.CHG_PCT_1D for r in changes.collect()}
    assert abs(got[("AAA", D(2024, 1, 3))] - 0.0001) < 1e-12
    assert abs(got[("BBB", D(2024, 1, 3))] - 0.0004) < 1e-12


def test_moving_average_tie_uses_exact_decimal(spark):
    # The index averages to two decimals: (10.01 + 10.02) / 2 = 10.015 is a
    # tie that rounds half to even to 10.02; (10.02 + 10.03) / 2 = 10.025 to 10.02.
    spec = FeatureSpec(ma_windows=(2,), vol_window=2)
    rows = [("20240102", "VIX", 10.01), ("20240103", "VIX", 10.02), ("20240104", "VIX", 10.03)]
    tech = technicals(bar_rows(raw_bars(spark, rows)), spec)
    got = {r.date: r.MOV_AVG_2D for r in tech.collect()}
    assert got[D(2024, 1, 3)] == 10.02
    assert got[D(2024, 1, 4)] == 10.02


def test_label_timing_one_session(spark):
    spec = FeatureSpec(horizons=(1,), periods=1)
    kept = spark.createDataFrame(
        [("AAA", D(2024, 1, 2), 100.0, 100.0), ("AAA", D(2024, 1, 3), 105.0, 110.0), ("AAA", D(2024, 1, 4), 110.0, 121.0)],
        "ticker string, date date, open double, close double",
    ).withColumn("STDEV_1D", F.lit(1.0))
    block = with_return_block(kept, spec)
    rows = {r.date: r for r in block.collect()}
    assert abs(rows[D(2024, 1, 2)].TOTAL_RETURN_1D_FWD - 0.05) < 1e-12
    assert abs(rows[D(2024, 1, 3)].TOTAL_RETURN_1D_FWD - 0.10) < 1e-12
    assert rows[D(2024, 1, 4)].TOTAL_RETURN_1D_FWD is None
    assert rows[D(2024, 1, 2)].TOTAL_RETURN_1D_BK_0D is None
    assert abs(rows[D(2024, 1, 4)].TOTAL_RETURN_1D_BK_0D - 0.10) < 1e-12


def test_positions_filter(spark):
    positions = spark.createDataFrame(
        [("A1", "AAA", "STK", 10.0, 1.0), ("A1", "BBB", "STK", -5.0, 1.0), ("A1", "BBB", "STK", None, 1.0),
         ("A1", "AAA", "STK", 0.0, 1.0), ("A1", "AAA", "OPT", 3.0, 1.0), ("A1", "ZZZ", "STK", 7.0, 1.0),
         ("A1", "AAA", "stk", 2.0, 1.0), ("A1", "AAA", "STK ", 2.0, 1.0), ("A1", "AAA", None, 2.0, 1.0)],
        "account string, ticker string, sec_type string, shares double, avg_cost double",
    )
    instruments = spark.createDataFrame(
        [("AAA", "etf", True, True, D(2017, 1, 2)), ("BBB", "etf", True, True, D(2017, 1, 2)),
         ("ZZZ", "etf", False, False, D(2017, 1, 2))],
        "ticker string, kind string, in_universe boolean, tradable boolean, first_session date",
    )
    got = spark_rows(tradable_stock_positions(positions, instruments))
    assert_same_rows(got, [("A1", "AAA", "STK", 10.0, 1.0), ("A1", "BBB", "STK", -5.0, 1.0), ("A1", "BBB", "STK", None, 1.0)])


def test_ticks_unpack_and_route(spark):
    rows = [(34200123, b"FB", 101.0), (34201000, b"AAPL", 102.0), (34202000, b"IBM", 103.0)]
    messages = spark.createDataFrame(
        [(1, D(2024, 1, 2), dt.datetime(2024, 1, 2, 14, 30), "upd", "trade", rows),
         (2, D(2024, 1, 2), dt.datetime(2024, 1, 2, 14, 31), "ping", "trade", None),
         (3, D(2024, 1, 2), dt.datetime(2024, 1, 2, 14, 32), "UPD", "trade", rows),
         (4, D(2024, 1, 2), dt.datetime(2024, 1, 2, 14, 33), "upd", "quote", rows)],
        TICK_MESSAGES,
    )
    subs = spark.createDataFrame(
        [("s1", "trade", "FB"), ("s1", "trade", "GOOG"), ("s1", "trade", "FB"), ("s2", "trade", "AAPL"),
         ("s2", "trade", "AMZN"), ("s3", "quote", "IBM"), ("s4", "trade", "fb")],
        "subscriber string, tbl string, sym string",
    )
    got = spark_rows(tk.fan_out(messages, subs).select("subscriber", "ts", "ticker", "price"))
    assert_same_rows(
        got,
        [("s1", dt.datetime(2024, 1, 2, 9, 30, 0, 123000), "FB", 101.0),
         ("s2", dt.datetime(2024, 1, 2, 9, 30, 1), "AAPL", 102.0)],
    )


def test_salted_route_equals_broadcast_route(spark):
    rows = [(34200000 + i, b"HOT" if i % 3 else b"COLD", float(i)) for i in range(60)]
    messages = spark.createDataFrame([(1, D(2024, 1, 2), dt.datetime(2024, 1, 2), "upd", "trade", rows)], TICK_MESSAGES)
    subs = spark.createDataFrame([("a", "trade", "HOT"), ("b", "trade", "HOT"), ("b", "trade", "COLD")], "subscriber string, tbl string, sym string")
    broadcast = spark_rows(tk.fan_out(messages, subs))
    salted = spark_rows(tk.fan_out(messages, subs, broadcast_limit=0, salt_buckets=4))
    assert len(broadcast) == 60 + 40
    assert_same_rows(salted, broadcast)


def test_validation_splits_every_row(spark):
    # Malformed dates of the kinds vendors send, made up for the test.
    rows = [("20190304", "AAA", 1.0), ("2019-03-04", "AAA", 1.0), ("20190304 ", "AAA", 1.0),
            ("2019034", "AAA", 1.0), ("", "AAA", 1.0), ("20190230", "AAA", 1.0), ("20190305", "", 1.0)]
    valid, rejected = split_valid_bars(raw_bars(spark, rows))
    assert valid.count() == 1
    assert rejected.count() == 6
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_load_daily_bars_accounts_for_every_row(spark, sf001):
    from marketloom.jobs.bars import load_daily_bars
    from marketloom.sources.tables import read_table

    raw = read_table(spark, sf001, "daily_bars")
    valid, rejected = split_valid_bars(raw)
    assert valid.count() + rejected.count() == raw.count()
    assert rejected.count() > 0
    assert load_daily_bars(spark, sf001).count() == valid.count()


def test_exposure_uses_earliest_capture(spark):
    from marketloom.operators.positions import position_exposure_at_open
    from marketloom.sources.tables import OPEN_SNAPSHOTS

    t0, t1 = dt.datetime(2024, 1, 3, 14, 30), dt.datetime(2024, 1, 3, 14, 31)
    snaps = spark.createDataFrame(
        [("20240103", "AAA", 10.0, None, None, None, None, t1), ("20240103", "AAA", 12.0, None, None, None, None, t0),
         ("20240103", "BBB", 7.0, None, None, None, None, t0), ("20240103", "BBB", 6.0, None, None, None, None, t0),
         ("20240103", "CCC", None, None, None, None, None, t0), ("20240103", "CCC", 5.0, None, None, None, None, t1),
         ("20240102", "DDD", 9.0, None, None, None, None, t0)],
        OPEN_SNAPSHOTS,
    )
    positions = spark.createDataFrame(
        [("A1", "AAA", "STK", 2.0, 1.0), ("A1", "BBB", "STK", -3.0, 1.0), ("A1", "CCC", "STK", 4.0, 1.0),
         ("A1", "DDD", "STK", 1.0, 1.0), ("A2", "AAA", "STK", 1.0, 1.0)],
        "account string, ticker string, sec_type string, shares double, avg_cost double",
    )
    instruments = spark.createDataFrame(
        [(t, "etf", True, True, D(2017, 1, 2)) for t in ("AAA", "BBB", "CCC", "DDD")],
        "ticker string, kind string, in_universe boolean, tradable boolean, first_session date",
    )
    got = spark_rows(position_exposure_at_open(positions, instruments, snaps))
    assert_same_rows(
        got,
        [("A1", "AAA", 2.0, 12.0, 24.0), ("A1", "BBB", -3.0, 6.0, -18.0), ("A1", "CCC", 4.0, None, None),
         ("A1", "DDD", 1.0, None, None), ("A2", "AAA", 1.0, 12.0, 12.0)],
    )


def test_index_opening_level_ties_and_absence(spark):
    from marketloom.operators.index import index_opening_level
    from marketloom.sources.tables import OPEN_SNAPSHOTS

    t0, t1 = dt.datetime(2024, 1, 3, 14, 30), dt.datetime(2024, 1, 3, 14, 31)
    snaps = spark.createDataFrame(
        [("20240103", "VIX", 14.0, None, None, None, None, t0), ("20240103", "VIX", 13.5, None, None, None, None, t0),
         ("20240103", "VIX", 12.0, None, None, None, None, t1), ("20240103", "vix", 1.0, None, None, None, None, t0),
         ("20240104", "AAA", 10.0, None, None, None, None, t0)],
        OPEN_SNAPSHOTS,
    )
    assert spark_rows(index_opening_level(snaps, as_of="2024-01-03")) == [(D(2024, 1, 3), 13.5)]
    # The latest session has no index capture: empty, not an error.
    assert spark_rows(index_opening_level(snaps)) == []


def test_volatility_forgets_an_extreme_price(spark):
    """One price a million times too small, then more sessions than the window."""
    import datetime as dt
    import statistics

    from marketloom.operators.rolling import rolling_volatility
    from marketloom.spec import DEFAULT_SPEC

    spec = DEFAULT_SPEC.replace(vol_window=5)
    changes = [0.5, -99.9999, 99999900.0, 1.25, -0.75, 0.5, 2.0, -1.5, 0.25]
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0, c) for i, c in enumerate(changes)]
    kept = spark.createDataFrame(rows, "ticker string, date date, close double, CHG_PCT_1D double")
    got = {r.date: r.STDEV_1D for r in rolling_volatility(kept, spec).collect()}
    want = statistics.stdev(changes[-5:]) / 100
    assert abs(got[rows[-1][1]] - want) < 1e-12
