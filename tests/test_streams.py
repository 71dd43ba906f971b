"""Stream jobs over file sources in fresh folders: every run drains what is
present, a rerun adds nothing, and files that land later are taken once."""

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.jobs import ticks as jobs
from marketloom.streaming import ticks as tk
from tests.compare import assert_same_rows, spark_rows

TICK_SCHEMA = pa.schema([("session_date", pa.date32()), ("timestamp", pa.int32()), ("sym", pa.string()), ("price", pa.float64())])

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)

FIRST = [
    (D1, 34200000, "QMKT", 10.0), (D1, 34200000, "QMKT", 10.0), (D1, 34230000, "QMKT", 11.0),
    (D1, 34259999, "QMKT", 9.5), (D1, 34260000, "QMKT", 12.0), (D1, 34200500, "BNDL", math.nan),
    (D1, 34200500, "BNDL", math.nan), (D1, 34201000, "bndl", 5.0), (D1, 34202000, "", 7.0),
]
# Arrives later: a copy of an earlier tick, a late tick of the first session
# and a new session.
LATER = [
    (D1, 34230000, "QMKT", 11.0), (D1, 34210000, "QMKT", 8.0), (D2, 34200000, "QMKT", 13.0),
    (D2, 34200000, "QMKT", 14.0),
]


def write_ticks(root, name, rows):
    os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, TICK_SCHEMA)], schema=TICK_SCHEMA)
    pq.write_table(table, os.path.join(root, name))


def fresh_root():
    return tempfile.mkdtemp(prefix="marketloom-stream-test-")


def batch_ticks(spark, rows):
    return spark.createDataFrame(rows, "session_date date, timestamp int, sym string, price double")


def test_capture_keeps_every_row_once_across_runs(spark):
    root = fresh_root()
    write_ticks(root, "trade_ticks.parquet/part-0.parquet", FIRST)
    assert_same_rows(spark_rows(jobs.trade_tick_capture(spark, root)), FIRST)
    assert_same_rows(spark_rows(jobs.trade_tick_capture(spark, root)), FIRST)
    write_ticks(root, "trade_ticks.parquet/part-1.parquet", LATER)
    assert_same_rows(spark_rows(jobs.trade_tick_capture(spark, root)), FIRST + LATER)
    assert_same_rows(spark_rows(jobs.trade_tick_capture(spark, root)), FIRST + LATER)


def test_a_table_is_a_file_or_a_folder(spark):
    file, folder = fresh_root(), fresh_root()
    write_ticks(file, "trade_ticks.parquet", FIRST)
    write_ticks(file, "trade_ticks_backup.parquet", LATER)
    write_ticks(folder, "trade_ticks.parquet/part-0.parquet", FIRST)
    for job in (jobs.trade_tick_capture, jobs.symbol_subscription, jobs.tick_dedup_stream, jobs.tick_minute_bars, jobs.latest_tick_per_symbol):
        rows = spark_rows(job(spark, file))
        assert rows
        assert_same_rows(spark_rows(job(spark, folder)), rows)


def test_state_outlives_a_change_of_code(spark, monkeypatch):
    root = fresh_root()
    write_ticks(root, "trade_ticks.parquet", FIRST)
    before = jobs._folder(spark, "trade_tick_capture", root)
    monkeypatch.setattr("marketloom.spec.code_digest", lambda: "another")
    assert jobs._folder(spark, "trade_tick_capture", root) == before


def test_dedup_keeps_one_copy_however_late(spark):
    root = fresh_root()
    write_ticks(root, "trade_ticks.parquet/part-0.parquet", FIRST)
    jobs.tick_dedup_stream(spark, root)
    write_ticks(root, "trade_ticks.parquet/part-1.parquet", LATER)
    got = spark_rows(jobs.tick_dedup_stream(spark, root))
    distinct = []
    for r in FIRST + LATER:
        key = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
        if key not in [tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in d) for d in distinct]:
            distinct.append(r)
    assert_same_rows(got, distinct)


def test_minute_bars_and_last_price_match_batch_after_late_rows(spark):
    root = fresh_root()
    write_ticks(root, "trade_ticks.parquet/part-0.parquet", FIRST)
    jobs.tick_minute_bars(spark, root)
    jobs.latest_tick_per_symbol(spark, root)
    write_ticks(root, "trade_ticks.parquet/part-1.parquet", LATER)
    everything = batch_ticks(spark, FIRST + LATER)
    expected_bars = spark_rows(tk.minute_bars(tk.minute_partials(everything)))
    assert_same_rows(spark_rows(jobs.tick_minute_bars(spark, root)), expected_bars)
    qmkt_first_minute = [r for r in expected_bars if r[0] == "QMKT" and r[1] == dt.datetime(2024, 1, 2, 9, 30)]
    assert qmkt_first_minute == [("QMKT", dt.datetime(2024, 1, 2, 9, 30), 10.0, 11.0, 8.0, 9.5, 6)]
    latest = {r[0]: r for r in spark_rows(jobs.latest_tick_per_symbol(spark, root))}
    assert latest["QMKT"] == ("QMKT", dt.datetime(2024, 1, 3, 9, 30), 14.0)
    assert "BNDL" not in latest
    assert_same_rows(spark_rows(jobs.latest_tick_per_symbol(spark, root)), list(latest.values()))


def test_symbol_subscription_is_exact(spark):
    root = fresh_root()
    write_ticks(root, "trade_ticks.parquet", FIRST)
    got = spark_rows(jobs.symbol_subscription(spark, root, symbols=("QMKT", "BNDL")))
    assert_same_rows(got, [r for r in FIRST if r[2] in ("QMKT", "BNDL")])


def test_daily_bars_from_ticks_use_regular_session(spark):
    rows = FIRST + LATER + [(D1, 34199999, "QMKT", 99.0), (D1, 57600000, "QMKT", 98.0)]
    got = spark_rows(tk.daily_bars_from_ticks(batch_ticks(spark, rows)))
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[(D1, "QMKT")] == (D1, "QMKT", 10.0, 12.0, 8.0, 12.0, 7)
    assert (D1, "") not in by_key


def test_partials_of_uncommitted_batches_are_ignored(spark):
    from marketloom.jobs.ticks import DELIVERY_PARTIAL_SCHEMA
    from marketloom.storage import save_version
    from marketloom.streaming import sinks

    folder = os.path.join(fresh_root(), "sink")
    stream_root = fresh_root()
    write_ticks(stream_root, "trade_ticks.parquet", FIRST)
    stream = spark.readStream.schema(jobs.TRADE_TICKS).option("pathGlobFilter", "trade_ticks*.parquet").parquet(stream_root)
    sinks.append_partials(
        stream, folder, lambda b: b.groupBy(b.sym.alias("subscriber"), "session_date").count().withColumnRenamed("count", "ticks")
    )
    committed = spark_rows(sinks.read_partials(spark, folder, DELIVERY_PARTIAL_SCHEMA))
    # A fully written partial of a batch the checkpoint never committed, as
    # left by a stop between the write and the commit.
    save_version(
        spark.createDataFrame([("QMKT", D1, 1000)], DELIVERY_PARTIAL_SCHEMA),
        f"{folder}/{sinks.PARTS}/batch={999:012d}",
    )
    assert_same_rows(spark_rows(sinks.read_partials(spark, folder, DELIVERY_PARTIAL_SCHEMA)), committed)


def test_fan_out_writes_a_folder_per_subscriber(spark):
    from marketloom.storage import list_dirs

    root = fresh_root()
    rows = [(34200000 + i, sym.encode(), float(i)) for i, sym in enumerate(["QMKT", "BNDL", "ERGY", "QMKT"])]
    row_type = pa.struct([("timestamp", pa.int32()), ("sym", pa.binary()), ("price", pa.float64())])
    message_schema = pa.schema([
        ("msg_id", pa.int64()), ("session_date", pa.date32()), ("received_at", pa.timestamp("us", tz="UTC")),
        ("fn", pa.string()), ("tbl", pa.string()), ("rows", pa.list_(row_type)),
    ])
    messages = pa.table({
        "msg_id": [1], "session_date": [D1], "received_at": [dt.datetime(2024, 1, 2, 14, 30, tzinfo=dt.timezone.utc)],
        "fn": ["upd"], "tbl": ["trade"],
        "rows": [[{"timestamp": t, "sym": s, "price": p} for t, s, p in rows]],
    }, schema=message_schema)
    pq.write_table(messages, os.path.join(root, "tick_messages.parquet"))
    subs = pa.table({"subscriber": ["a", "b", "b"], "tbl": ["trade"] * 3, "sym": ["QMKT", "BNDL", "QMKT"]})
    pq.write_table(subs, os.path.join(root, "subscriptions.parquet"))
    got = spark_rows(jobs.subscriber_fan_out(spark, root))
    assert sorted((r[0], r[2]) for r in got) == [("a", "QMKT"), ("a", "QMKT"), ("b", "BNDL"), ("b", "QMKT"), ("b", "QMKT")]
    sink = jobs._folder(spark, "subscriber_fan_out", root) + "/table"
    assert sorted(n for n in list_dirs(spark, sink) if n.startswith("subscriber=")) == ["subscriber=a", "subscriber=b"]


def test_folding_partials_changes_nothing(spark):
    from marketloom.storage import list_dirs
    from marketloom.streaming import sinks

    root, folder = fresh_root(), os.path.join(fresh_root(), "sink")
    expected = []
    for i in range(5):
        write_ticks(root, f"trade_ticks.parquet/part-{i}.parquet", FIRST if i % 2 else LATER)
        expected += FIRST if i % 2 else LATER
        stream = jobs.stream_table(spark, root, "trade_ticks")
        sinks.append_partials(stream, folder, tk.minute_partials, tk.combine_minute_partials, jobs.MINUTE_PARTIAL_SCHEMA, compact_after=2)
        got = tk.minute_bars(sinks.read_partials(spark, folder, jobs.MINUTE_PARTIAL_SCHEMA))
        assert_same_rows(spark_rows(got), spark_rows(tk.minute_bars(tk.minute_partials(batch_ticks(spark, expected)))))
    assert len(list_dirs(spark, f"{folder}/{sinks.BASE}")) == 2
