"""What the model was served at the open of many past sessions.

The run of a session knows the bars of earlier sessions and its own opening
rows. Two such runs differ in little: the merged bars, the daily changes and all
windows over earlier sessions are the same, but for the stale sessions. A
session counts as stale when every ticker known to the run stands still, so it
depends on the run only through the number of its tickers. Runs that drop the
same sessions therefore share one pass over the history, and each adds nothing
but its own opening rows.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import simple_return
from marketloom.operators.index import attach_per_session, index_close_block, index_open_block
from marketloom.operators.panel import (
    by_ticker,
    dense_panel,
    merge_duplicate_bars,
    per_session,
    rounded_change,
    sessions_before,
    with_filled,
    with_pct_change,
)
from marketloom.operators.returns import (
    next_overnight_gap_column,
    scaled,
    with_open_returns,
    with_price_to_averages,
    with_return_block,
)
from marketloom.operators.rolling import next_volatility, with_last_changes, with_technicals
from marketloom.plans.features import close_time_columns
from marketloom.plans.technicals import members_of, universe_of
from marketloom.sources.bars import bar_rows
from marketloom.spec import DEFAULT_SPEC, FeatureSpec
from marketloom.storage import checkpointed


def _opened(history: DataFrame, opens: DataFrame, first_bars: DataFrame, spec: FeatureSpec) -> DataFrame:
    """For every run and every ticker it knows: the opening row, if any, and
    its change since the last close before (``change``)."""
    before = sessions_before(opens.select(F.col("date").alias("run")), "run", history).select("run", F.col("before").alias("date"))
    # History rows exist for all tickers; a run knows those with an earlier bar.
    known = history.join(per_session(before), "date").join(first_bars, "ticker").where(F.col("first_bar") < F.col("run"))
    rows = known.select("ticker", "run", F.col("_filled").alias("_before"))
    joined = rows.join(opens.withColumnRenamed("date", "run"), ["ticker", "run"], "full")
    return joined.withColumn("change", rounded_change(F.coalesce("close", "_before"), F.col("_before"), spec))


def _runs_by_dropped(history: DataFrame, opened: DataFrame) -> dict[tuple[dt.date, ...], list[dt.date]]:
    """Runs that aren't stale themselves, by the sessions they drop. One row a
    session reaches the driver."""
    runs = opened.groupBy("run").agg(F.count("*").alias("tickers"), F.count_if(F.col("change") == 0).alias("unchanged"))
    still = history.groupBy("date").agg(F.count_if(F.col("CHG_PCT_1D") == 0).alias("unchanged")).where("unchanged > 0")
    dates = defaultdict(list)
    for row in still.orderBy("date").collect():
        dates[row["unchanged"]].append(row["date"])
    groups = defaultdict(list)
    for row in runs.where("unchanged < tickers").collect():
        groups[tuple(day for day in dates[row["tickers"]] if day < row["run"])].append(row["run"])
    return _widest(groups)


def _widest(groups: dict[tuple[dt.date, ...], list[dt.date]]) -> dict[tuple[dt.date, ...], list[dt.date]]:
    """Join groups whose dropped sessions only differ by those after a run."""
    out: dict[tuple[dt.date, ...], list[dt.date]] = {}
    for dropped in sorted(groups, key=len, reverse=True):
        same = next((d for d in out if d[: len(dropped)] == dropped and all(d[len(dropped)] >= r for r in groups[dropped])), None)
        out.setdefault(dropped if same is None else same, []).extend(groups[dropped])
    return out


def _before_open(history: DataFrame, dropped: tuple[dt.date, ...], runs: list[dt.date], horizon: int, spec: FeatureSpec) -> DataFrame:
    """Each member's last kept row before every run, with all features known by
    then, for runs that drop the same sessions."""
    spark = history.sparkSession
    kept = history.where((F.col("date") < max(runs)) & ~F.col("date").isin(list(dropped)))
    tech = with_last_changes(with_technicals(kept, spec), spec)
    rows = with_price_to_averages(with_return_block(tech, spec), spec)
    rows = attach_per_session(rows, index_close_block(tech, spec))
    so_far = by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    label = F.col(spec.labels[0]).isNotNull()
    rows = rows.withColumns(
        {
            # A label is known once the close it looks ahead to is.
            "_known": F.lag(label, horizon, False).over(by_ticker()),
            # The run's own session may bring the close that is missing.
            "_ready": F.lag(scaled(next_overnight_gap_column(), horizon).isNotNull(), horizon - 1, False).over(by_ticker()),
        }
    ).withColumn("_labelled", F.max("_known").over(so_far))
    sessions = kept.select("date").distinct().select(F.collect_set("date")).scalar()
    wanted = spark.createDataFrame([(run,) for run in runs], "run date").withColumn("days", sessions)
    last = wanted.select("run", F.array_max(F.filter("days", lambda day: day < F.col("run"))).alias("date"))
    return rows.join(per_session(last), "date").select(
        "ticker", "run", *close_time_columns(spec), F.col("close").alias("_last"), "_c_units_v", "_c_squares_v", "_c_count_v", "_ready", "_labelled"
    )


def served_features(bars: DataFrame, snapshots: DataFrame, instruments: DataFrame, horizon: int, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """``ticker``, ``date`` and the features that a run at the open of each
    session of ``snapshots`` gives for that session itself.

    ``horizon`` is the number of sessions that the label looks ahead: a run
    serves only tickers with a label by then. A session that its own run finds
    stale gives no rows.
    """
    merged = checkpointed(merge_duplicate_bars(bars))
    opens = checkpointed(merge_duplicate_bars(bar_rows(snapshots)))
    history = checkpointed(with_filled(with_pct_change(dense_panel(merged), spec)))
    first_bars = merged.groupBy("ticker").agg(F.min("date").alias("first_bar"))
    opened = checkpointed(_opened(history, opens, first_bars, spec))
    groups = _runs_by_dropped(history, opened)
    columns = ["ticker", F.col("run").alias("date"), *spec.features]
    members = members_of(instruments, spec)
    own = history.join(members, "ticker", "left_semi")
    parts = [_before_open(own, dropped, runs, horizon, spec) for dropped, runs in groups.items()]
    if not parts:
        schema = ", ".join(["ticker string", "date date", *(f"{c} double" for c in spec.features)])
        return bars.sparkSession.createDataFrame([], schema)

    known = opened.join(members, "ticker", "left_semi")
    rows = known.join(reduce(DataFrame.unionByName, parts), ["ticker", "run"])
    rows = with_open_returns(next_volatility(rows, "change", spec), simple_return("open", "_last"))
    opening = index_open_block(rows.withColumn("date", F.col("run")), spec).withColumnRenamed("date", "run")
    served = rows.where(F.col("_labelled") | (F.col("_ready") & F.col("close").isNotNull()))
    served = served.join(universe_of(instruments, spec), "ticker", "left_semi").join(per_session(opening), "run", "left")
    return served.where(F.col("run") >= F.to_date(F.lit(spec.start))).select(columns)


def skew(served: DataFrame, final: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Each served value beside the one that the full history gives."""
    keys = ["ticker", "date"]
    now = final.select(*keys, *[F.col(c).alias(f"_{c}") for c in spec.features])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("served_value"), F.col(f"_{c}").alias("final_value")) for c in spec.features])
    return served.join(now, keys, "left").select(*keys, F.inline(pairs))
