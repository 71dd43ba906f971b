"""Snapshots, the upserted bars table and incremental technicals: reruns
change nothing, partial writes are ignored, results equal full builds."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketloom.jobs import bars, matrix
from marketloom.jobs.maintained import SPEC, bars_history_upsert, incremental_technicals
from marketloom.jobs.sql import statement
from marketloom.plans.cache import cached_snapshot, snapshot_folder
from marketloom.plans.incremental import IncrementalTechnicals
from marketloom.plans.maintained import bar_partials, merge_partials
from marketloom.plans.technicals import technicals
from marketloom.storage import complete_version, location, save_version
from marketloom.streaming import sinks
from tests.compare import assert_same_rows, duck_rows, spark_rows


def test_partial_version_is_ignored(spark):
    folder = location(spark, "tests", os.path.basename(tempfile.mkdtemp()))
    complete = save_version(spark.range(3), folder)
    # A version folder without its commit marker, as left by a stop mid-write.
    partial = f"{folder}/v-99999999999999999999-deadbeef"
    spark.range(5).write.parquet(partial)
    os.remove(partial.removeprefix("file:") + "/_SUCCESS")
    assert complete_version(spark, folder) == complete


def test_snapshot_hit_equals_miss_and_skips_inputs(spark, sf0001):
    built = spark_rows(matrix.feature_snapshot_cache(spark, sf0001, run_date="20990101"))
    again = matrix.feature_snapshot_cache(spark, sf0001, run_date="20990101")
    assert_same_rows(spark_rows(again), built)
    folder = snapshot_folder(spark, "feature_matrix", "20990101", SPEC.digest(sf0001, "full_matrix"))
    assert all(folder.removeprefix("file:") in f.removeprefix("file:") for f in again.inputFiles())


def test_cached_snapshot_builds_once(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(4).withColumn("x", F.col("id") * 2)

    key = os.path.basename(tempfile.mkdtemp())
    first = spark_rows(cached_snapshot(spark, "tests", "20240102", key, build))
    second = spark_rows(cached_snapshot(spark, "tests", "20240102", key, build))
    assert calls == [1]
    assert_same_rows(first, second)


def test_upsert_equals_merge_of_union_and_is_idempotent(spark, sf001):
    union_merge = (
        statement("stacked_source")
        .replace("AND CAST(strptime(date, '%Y%m%d') AS DATE) = (SELECT d FROM snap_dates)", "")
        + statement("technicals_prelude")
        + "\nSELECT ticker, date, open, high, low, close FROM merged"
    )
    expected = duck_rows(sf001, union_merge)
    assert_same_rows(spark_rows(bars_history_upsert(spark, sf001)), expected)
    assert_same_rows(spark_rows(bars_history_upsert(spark, sf001)), expected)


def test_incremental_equals_full_build(spark, sf001):
    cols = ["ticker", "date", "PX_LAST", "CHG_PCT_1D", "MOV_AVG_5D", "MOV_AVG_10D", "MOV_AVG_30D",
            "MOV_AVG_60D", "MOV_AVG_100D", "STDEV_1D"]
    full = spark_rows(bars.bar_technicals(spark, sf001).select(*cols))
    assert_same_rows(spark_rows(incremental_technicals(spark, sf001)), full)
    assert_same_rows(spark_rows(incremental_technicals(spark, sf001)), full)
    job = IncrementalTechnicals(spark, location(spark, "tables", "incremental_technicals", SPEC.state_key(sf001, "2024-07-01")))
    starts = [start for _, start, _ in job.segments()]
    assert starts[-1] >= "2024-07-01", "the second batch must extend, not rebuild"


DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
BARS = "ticker string, date date, open double, high double, low double, close double"
SMALL = SPEC.replace(vol_window=3, ma_windows=(2,))


def bar(ticker, i, close):
    return (ticker, DAYS[i], close, close, close, close)


def new_job(spark, fold_after):
    folder = location(spark, "tests", os.path.basename(tempfile.mkdtemp()))
    return IncrementalTechnicals(spark, folder, SMALL, fold_after)


def assert_equals_full_build(spark, job, rows):
    cols = ["ticker", "date", "PX_LAST", "CHG_PCT_1D", "MOV_AVG_2D", "STDEV_1D"]
    everything = spark.createDataFrame(rows, BARS)
    full = technicals(merge_partials(bar_partials(everything)), SMALL).select(*cols)
    assert_same_rows(spark_rows(job.table().select(*cols)), spark_rows(full))


def test_batch_resumes_after_a_stop(spark):
    """A batch whose bars, or whose bars and half a segment, were written before
    a stop counts once when it comes again."""
    job = new_job(spark, fold_after=16)
    batches = [[bar(t, i, 10.0 + i * k) for k, t in ((1, "AAA"), (2, "BBB")) for i in days] for days in (range(5), range(4, 8))]
    job.run_batch(0, spark.createDataFrame(batches[0], BARS))
    second = spark.createDataFrame(batches[1], BARS)
    # A whole attempt at the bars, then one without its commit marker.
    for stopped in (False, True):
        sinks.write_part(bar_partials(second), job.bar_folder, 1)
        if stopped:
            part = f"{job.bar_folder}/{sinks.PARTS}/batch={1:012d}".removeprefix("file:")
            os.remove(f"{part}/{max(os.listdir(part))}/_SUCCESS")
    half = save_version(job.stored(), f"{job.segment_folder}/seg0001-from-{DAYS[4]}")
    os.remove(half.removeprefix("file:") + "/_SUCCESS")
    assert not job.is_applied(1)
    for _ in range(2):
        job.run_batch(1, second)
        assert_equals_full_build(spark, job, batches[0] + batches[1])


def test_many_batches_are_folded(spark):
    """What is read doesn't grow with the number of batches."""
    job, rows, read = new_job(spark, fold_after=3), [], []
    for i in range(11):
        new = [bar(t, i, 10.0 + (i * k) % 7) for k, t in ((3, "AAA"), (5, "BBB"))]
        rows += new
        job.run_batch(i, spark.createDataFrame(new, BARS).coalesce(1))
        scanned = {os.path.dirname(f) for f in job.bars(i).inputFiles()}
        read.append((len(job.segments()), len(scanned)))
    assert max(segments for segments, _ in read) <= 3
    assert max(folders for _, folders in read) <= 4
    assert_equals_full_build(spark, job, rows)


@pytest.mark.parametrize("fold_after", [1, 16])
def test_batches_may_start_before_earlier_ones(spark, fold_after):
    """A first load, an extension, a new ticker and a correction to an old
    session: after each, the table equals a full build."""
    batches = [
        [bar(t, i, 10.0 + i * k) for k, t in ((1, "AAA"), (2, "BBB")) for i in range(6)],
        [bar(t, i, 10.0 + i * k) for k, t in ((1, "AAA"), (2, "BBB")) for i in range(6, 10)],
        [bar("CCC", i, 5.0 + i) for i in range(3, 11)],
        [bar("AAA", 7, 40.0)],
    ]
    job = new_job(spark, fold_after)
    for i, rows in enumerate(batches):
        job.run_batch(i, spark.createDataFrame(rows, BARS))
        assert_equals_full_build(spark, job, [r for b in batches[: i + 1] for r in b])


def write_bars(root, path, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    columns = {c: [r[2] for r in rows] for c in ("open", "high", "low", "close")}
    table = pa.table({"date": [r[0] for r in rows], "ticker": [r[1] for r in rows], **columns,
                      "volume": pa.array([1] * len(rows), pa.int64())})
    if path.startswith("open_snapshots"):
        times = pa.array([dt.datetime(2024, 1, 2)] * len(rows), pa.timestamp("us", tz="UTC"))
        table = table.append_column("captured_at", times)
    os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
    pq.write_table(table, os.path.join(root, path))


def test_new_bars_and_late_captures_enter_once(spark):
    root = tempfile.mkdtemp()
    write_bars(root, "daily_bars.parquet/a.parquet", [("20240102", "AAA", 10.0)])
    write_bars(root, "open_snapshots.parquet/a.parquet", [("20240102", "AAA", 20.0)])
    closes = lambda: {(r.ticker, r.date.day): r.close for r in bars_history_upsert(spark, root).collect()}
    assert closes() == {("AAA", 2): 15.0}
    write_bars(root, "daily_bars.parquet/b.parquet", [("20240103", "AAA", 7.0)])
    write_bars(root, "open_snapshots.parquet/b.parquet", [("20240102", "AAA", 30.0)])
    for _ in range(2):
        assert closes() == {("AAA", 2): 20.0, ("AAA", 3): 7.0}


def test_technicals_take_files_that_arrive_later(spark):
    root = tempfile.mkdtemp()
    days = [f"202406{d:02d}" for d in range(27, 31)] + [f"202407{d:02d}" for d in range(1, 9)]
    for i, part in enumerate((days[:6], days[6:9], days[9:])):
        write_bars(root, f"daily_bars.parquet/{i}.parquet", [(d, t, float(int(d) % 7 + k)) for d in part for k, t in ((5, "AAA"), (9, "VIX"))])
        got = incremental_technicals(spark, root)
        assert_same_rows(spark_rows(got), spark_rows(bars.bar_technicals(spark, root).select(*got.columns)))
