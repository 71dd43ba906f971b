"""Technicals kept current as bar batches arrive, equal to a full rebuild.

State lives under one folder:

* ``bars``: sums and counts of each batch's bars per ticker and session (see
  :mod:`marketloom.plans.maintained`);
* ``segments``: technicals segments. Segment ``i`` holds every ticker's
  dense row from its start date on, each with ``_filled`` (the forward-filled
  close) and ``_stale`` (the session was dropped as stale).

A batch whose first date is ``d0`` recomputes only rows from ``d0``: the
forward fill is seeded from each ticker's last stored row before ``d0``,
stale sessions are judged on the new dates, and the rolling frames read the
last ``vol_window - 1`` kept sessions before ``d0`` from the stored rows.
The table is the union of segments, each covering its start date up to the
earliest start of all later ones; one that later ones cover isn't read. Bars
and segments are each folded into one table when many have gathered, so reads
and plans stay small however many batches arrive. A batch that brings a new ticker, or arrives with no stored
segment, is built in full, because a new ticker's NULL changes alter which
past sessions count as stale.

Runs are idempotent: a batch whose segment is committed is skipped, and a
stop mid-run leaves an uncommitted segment that the next run ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES
from marketloom.operators.panel import (
    by_ticker,
    calendar_dates,
    dense_panel,
    per_session,
    stale_dates,
    with_filled,
    with_pct_change,
)
from marketloom.operators.rolling import with_technicals
from marketloom.plans.maintained import BAR_PARTIALS, bar_partials, combine_partials, merge_partials
from marketloom.plans.technicals import technical_columns
from marketloom.spec import DEFAULT_SPEC, FeatureSpec
from marketloom.storage import checkpointed, complete_version, list_dirs, save_version
from marketloom.streaming import sinks

EARLIEST = "0001-01-01"

# Calendar days read back per session of context: weekends, holidays and
# dropped stale sessions fit well inside three days per session.
LOOKBACK_DAYS_PER_SESSION = 3

# Batches and segments that are read one by one before they are folded.
FOLD_AFTER = 16


def flag_stale(changes: DataFrame) -> DataFrame:
    changes = checkpointed(changes)
    stale = per_session(stale_dates(changes).select("date", F.lit(True).alias("_stale")))
    return changes.join(stale, "date", "left").withColumn("_stale", F.coalesce("_stale", F.lit(False)))


def segment_rows(dense_flagged: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rolling technicals over the kept rows; stale rows kept with NULLs."""
    kept = with_technicals(dense_flagged.where(~F.col("_stale")), spec)
    stale = dense_flagged.where("_stale").withColumn("PX_LAST", F.col("close"))
    return kept.unionByName(stale, allowMissingColumns=True)


class IncrementalTechnicals:
    def __init__(self, spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_SPEC, fold_after: int = FOLD_AFTER):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self.fold_after = fold_after

    @property
    def segment_folder(self) -> str:
        return f"{self.folder}/segments"

    @property
    def bar_folder(self) -> str:
        return f"{self.folder}/bars"

    def bars(self, last: int) -> DataFrame:
        """The merged bars of all batches up to ``last``."""
        return merge_partials(sinks.read_partials(self.spark, self.bar_folder, BAR_PARTIALS, last=last))

    def segments(self) -> list[tuple[int, str, str]]:
        """Committed segments that no later ones cover, as ``(index, start
        date, path)``, in order. Each starts before all later ones."""
        named = []
        for name in list_dirs(self.spark, self.segment_folder):
            index, start = name.removeprefix("seg").split("-from-")
            named.append((int(index), start, name))
        out: list[tuple[int, str, str]] = []
        for index, start, name in sorted(named, reverse=True):
            if out and start >= out[-1][1]:
                continue
            path = complete_version(self.spark, f"{self.segment_folder}/{name}")
            if path is not None:
                out.append((index, start, path))
                if start == EARLIEST:
                    break
        return out[::-1]

    def is_applied(self, index: int) -> bool:
        """Whether batch ``index`` has a committed segment."""
        names = [name for name in list_dirs(self.spark, self.segment_folder) if name.startswith(f"seg{index:04d}-from-")]
        return any(complete_version(self.spark, f"{self.segment_folder}/{name}") for name in names)

    def stored(self) -> DataFrame | None:
        """Every stored dense row, each from the segment covering its date."""
        out, end = None, None
        for _, start, path in reversed(self.segments()):
            rows = self.spark.read.parquet(path).where(F.col("date") >= F.to_date(F.lit(start)))
            if end is not None:
                rows = rows.where(F.col("date") < F.to_date(F.lit(end)))
            out, end = rows if out is None else rows.unionByName(out), start
        return out

    def table(self) -> DataFrame:
        rows = self.stored()
        if rows is None:
            return self.spark.createDataFrame([], "ticker string, date date")
        return rows.where(~F.col("_stale")).select("ticker", "date", *technical_columns(self.spec))

    def _write_segment(self, index: int, start: str, rows: DataFrame) -> None:
        cols = ["ticker", "date", *PRICES, *technical_columns(self.spec), "_filled", "_stale"]
        # Sorted by date within files, so the lookback of the next batch skips
        # older row groups.
        save_version(
            rows.select(*cols).sortWithinPartitions("date"), f"{self.segment_folder}/seg{index:04d}-from-{start}"
        )

    def run_batch(self, index: int, rows: DataFrame) -> None:
        """Apply batch ``index`` (bar rows, date parsed) and extend the table."""
        if self.is_applied(index):
            return
        sinks.write_part(bar_partials(rows), self.bar_folder, index)
        first = rows.select(F.min("date")).first()[0]
        stored = self.stored()
        new_tickers = (
            stored is None
            or rows.select("ticker").distinct().join(stored.select("ticker").distinct(), "ticker", "left_anti").limit(1).count() > 0
        )
        bars = self.bars(index)
        if new_tickers or first is None:
            self._write_segment(index, EARLIEST, self._full(bars))
        else:
            self._write_segment(index, first.isoformat(), self._tail(bars, stored, first.isoformat()))
        if len(self.segments()) > self.fold_after:
            self._write_segment(index, EARLIEST, self.stored())
        sinks.fold_partials(self.spark, self.bar_folder, combine_partials, BAR_PARTIALS, self.fold_after, last=index)

    def _full(self, bars: DataFrame) -> DataFrame:
        flagged = flag_stale(with_filled(with_pct_change(dense_panel(bars), self.spec)))
        return segment_rows(flagged, self.spec)

    def _tail(self, bars: DataFrame, stored: DataFrame, start: str) -> DataFrame:
        d0 = F.to_date(F.lit(start))
        merged = bars.where(F.col("date") >= d0)
        tickers = stored.select("ticker").distinct()
        grid = tickers.select("ticker", F.explode(calendar_dates(merged)).alias("date"))
        new_dense = grid.join(merged, ["ticker", "date"], "left")
        # Only the last context_size kept sessions before d0 matter (plus the
        # last dense row for the fill seed). Read a calendar lookback that
        # normally holds them, pruned in the scan; widen to all history only
        # when it holds fewer.
        context_size = max(self.spec.vol_window, *self.spec.ma_windows) - 1
        before = stored.where(F.col("date") < d0)
        recent = before.where(F.col("date") >= F.date_sub(d0, LOOKBACK_DAYS_PER_SESSION * context_size))
        if recent.where(~F.col("_stale")).select("date").distinct().count() >= context_size:
            before = recent
        # Seed: each ticker's last stored row before d0, its close replaced by
        # the filled close so the forward fill continues across the boundary.
        last = Window.partitionBy("ticker").orderBy(F.col("date").desc())
        seed = (
            before.withColumn("_rank", F.row_number().over(last))
            .where(F.col("_rank") == 1)
            .select("ticker", "date", F.col("_filled").alias("close"), F.lit(True).alias("_seed"))
        )
        both = new_dense.withColumn("_seed", F.lit(False)).unionByName(seed, allowMissingColumns=True)
        changes = with_filled(with_pct_change(both, self.spec)).where(~F.col("_seed")).drop("_seed")
        flagged = flag_stale(changes)
        # Context: the last context_size kept sessions before d0.
        kept_before = before.where(~F.col("_stale"))
        recent = kept_before.select("date").distinct().orderBy(F.col("date").desc()).limit(context_size)
        context = kept_before.join(per_session(recent), "date", "left_semi").select(
            "ticker", "date", *PRICES, "CHG_PCT_1D", "_filled", "_stale", F.lit(True).alias("_context")
        )
        combined = flagged.withColumn("_context", F.lit(False)).unionByName(context, allowMissingColumns=True)
        rows = segment_rows(combined, self.spec)
        return rows.where(~F.col("_context")).drop("_context")
