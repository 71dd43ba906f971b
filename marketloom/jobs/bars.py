"""Jobs over raw daily bars: loading, merging, calendar, panel, changes,
stale sessions, technicals and their reshapes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES, is_date_text
from marketloom.operators import moves, panel, quality, reshape, rolling
from marketloom.plans import technicals
from marketloom.plans.cache import snapshot_folder
from marketloom.sources import bars as sources
from marketloom.sources.tables import read_table
from marketloom.spec import DEFAULT_SPEC
from marketloom.storage import location, save_version

SPEC = DEFAULT_SPEC


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars")


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return panel.merge_duplicate_bars(sources.bar_rows(_bars(spark, root)))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return panel.with_pct_change(panel.dense_panel(_merged(spark, root)), SPEC)


def technicals_table(spark: SparkSession, root: str) -> DataFrame:
    return technicals.bar_technicals(_bars(spark, root), SPEC)


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Valid-date bars in the six-column layout plus the close-price fields."""
    return sources.normalize_bars(_bars(spark, root))


def load_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw bars, write rejected rows with a reason to a quarantine
    table and the normalized rows to the bars table; return the bars table."""
    valid, rejected = sources.split_valid_bars(_bars(spark, root))
    folder = location(spark, "tables", "daily_bars", SPEC.digest(root))
    save_version(rejected, f"{folder}/quarantine")
    bars_path = save_version(valid, f"{folder}/bars")
    return spark.read.parquet(bars_path)


def requested_bars_history(
    spark: SparkSession,
    root: str,
    tickers: Sequence[str] | None = None,
    start: str = SPEC.start,
    end: str = SPEC.end,
    run_date: str | None = None,
) -> DataFrame:
    """Daily bars of the requested tickers (default: the universe and the
    indexes) and date range, saved as the raw history of ``run_date``
    (``yyyyMMdd``, default today) and read back from there."""
    if tickers is None:
        inst = read_table(spark, root, "instruments")
        wanted = inst.where(F.col("in_universe") | (F.col("kind") == "index")).select("ticker")
    else:
        wanted = tickers
    run_date = run_date or f"{date.today():%Y%m%d}"
    key = SPEC.digest(root, "raw_history", start, end, *(tickers or ()))
    rows = sources.bars_history(_bars(spark, root), wanted, start, end)
    return spark.read.parquet(save_version(rows, snapshot_folder(spark, "raw_history", run_date, key)))


def merge_duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root)


def stacked_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bar history and the latest opening snapshot, stacked by name."""
    return sources.stacked_bars(_bars(spark, root), read_table(spark, root, "open_snapshots")).select(
        "date", "ticker", *PRICES, "volume"
    )


def shared_calendar(spark: SparkSession, root: str) -> DataFrame:
    return panel.shared_calendar(_merged(spark, root))


def dense_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel.dense_panel(_merged(spark, root)).select("ticker", "date", *PRICES)


def daily_pct_change(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root).select("ticker", "date", "CHG_PCT_1D")


def index_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """The index's daily change alone; its dense rows only, so the filter on
    the partition key prunes every other ticker before the window."""
    return (
        _changes(spark, root)
        .where(F.col("ticker") == SPEC.index_ticker)
        .select("date", "CHG_PCT_1D")
    )


def unchanged_count_by_date(spark: SparkSession, root: str) -> DataFrame:
    return panel.unchanged_count_by_date(_changes(spark, root))


def stale_dates(spark: SparkSession, root: str) -> DataFrame:
    return panel.stale_dates(_changes(spark, root))


def drop_stale_dates(spark: SparkSession, root: str) -> DataFrame:
    return panel.drop_stale_dates(_changes(spark, root)).select("ticker", "date", *PRICES, "CHG_PCT_1D")


def bar_technicals(spark: SparkSession, root: str) -> DataFrame:
    return technicals_table(spark, root)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    kept = panel.kept_panel(sources.bar_rows(_bars(spark, root)), SPEC)
    return rolling.moving_averages(kept, SPEC).select("ticker", "date", *[f"MOV_AVG_{n}D" for n in SPEC.ma_windows])


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    kept = panel.kept_panel(sources.bar_rows(_bars(spark, root)), SPEC)
    return rolling.rolling_volatility(kept, SPEC).select("ticker", "date", "STDEV_1D")


def date_range_slice(spark: SparkSession, root: str, start: str = "2020-01-01", end: str = "2020-12-31") -> DataFrame:
    """Technicals computed on all history, then sliced to ``[start, end]``."""
    tech = technicals_table(spark, root)
    return tech.where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).select(
        "ticker", "date", "PX_LAST", "CHG_PCT_1D", "MOV_AVG_100D", "STDEV_1D"
    )


def select_fields(spark: SparkSession, root: str, tickers=None, fields=None, contains: str = "MOV_AVG") -> DataFrame:
    """Chosen tickers (default: the universe ETFs) and fields (default:
    every column whose name contains ``MOV_AVG``) of the technicals."""
    tech = technicals_table(spark, root)
    chosen = technicals.universe_of(read_table(spark, root, "instruments"), SPEC) if tickers is None else tickers
    return reshape.select_fields(tech, chosen, fields, contains)


WIDE_TICKERS = ("VIX", "QMKT", "BNDL", "ERGY", "TCHX")
WIDE_FIELDS = ("PX_LAST", "CHG_PCT_1D")


def wide_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    return reshape.wide_panel(technicals_table(spark, root), WIDE_TICKERS, WIDE_FIELDS)


LONG_FIELDS = ("CHG_PCT_1D", "MOV_AVG_5D", "STDEV_1D")


def long_feature_panel(spark: SparkSession, root: str) -> DataFrame:
    return reshape.long_panel(technicals_table(spark, root), LONG_FIELDS)


def sorted_panel(spark: SparkSession, root: str) -> DataFrame:
    return reshape.sort_panel(technicals_table(spark, root))


def feature_cross_section(spark: SparkSession, root: str, field: str = "CHG_PCT_1D", as_of=None) -> DataFrame:
    return reshape.cross_section(technicals_table(spark, root), field, as_of)


def universe_intersection(spark: SparkSession, root: str) -> DataFrame:
    """Universe ETFs that appear in the bar history on a valid-date row."""
    present = _bars(spark, root).where(is_date_text("date")).select("ticker").distinct()
    return present.join(technicals.universe_of(read_table(spark, root, "instruments"), SPEC), "ticker", "left_semi")


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_quality_report(_bars(spark, root))


def largest_moves_by_session(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per session, the ``k`` ETFs that moved most against the previous close."""
    return moves.largest_moves(technicals_table(spark, root), k, SPEC)
