"""Jobs that keep tables current batch by batch instead of rebuilding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.plans.incremental import IncrementalTechnicals
from marketloom.plans.maintained import BAR_PARTIALS, bar_partials, combine_partials, merge_partials
from marketloom.sources.bars import bar_rows
from marketloom.sources.tables import stream_table
from marketloom.spec import DEFAULT_SPEC
from marketloom.storage import location
from marketloom.streaming import sinks

SPEC = DEFAULT_SPEC


def bars_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The bars table, merged from daily bars and opening snapshots.

    Files of either table that arrived since the last run are taken once, as
    sums and counts per ticker and session, so the order of arrival doesn't
    matter: late captures and new bars enter the means, reruns and restarts
    change nothing.
    """
    folder = location(spark, "tables", "bars_history", SPEC.state_key(root))
    parts = []
    for name in ("daily_bars", "open_snapshots"):
        sinks.append_partials(
            stream_table(spark, root, name),
            f"{folder}/{name}",
            lambda batch: bar_partials(bar_rows(batch)),
            combine_partials,
            BAR_PARTIALS,
        )
        parts.append(sinks.read_partials(spark, f"{folder}/{name}", BAR_PARTIALS))
    return merge_partials(parts[0].unionByName(parts[1]))


# A first load is applied in two batches split at this date.
SECOND_BATCH_FROM = "2024-07-01"


def incremental_technicals(spark: SparkSession, root: str, split: str = SECOND_BATCH_FROM) -> DataFrame:
    """Technicals kept current as files of daily bars arrive.

    What arrived since the last run is applied as two batches, the rows before
    ``split`` and the rest. A batch recomputes only from its first session on,
    and the result equals a full rebuild.
    """
    folder = location(spark, "tables", "incremental_technicals", SPEC.state_key(root, split))
    cut = F.to_date(F.lit(split))

    def apply(batch: DataFrame, batch_id: int) -> None:
        job = IncrementalTechnicals(batch.sparkSession, folder, SPEC)
        rows = bar_rows(batch)
        for i, part in enumerate((rows.where(F.col("date") < cut), rows.where(F.col("date") >= cut))):
            if batch_id == 0 or not part.isEmpty():
                job.run_batch(2 * batch_id + i, part)

    sinks.drain(stream_table(spark, root, "daily_bars", max_files_per_trigger=None), folder, apply)
    return IncrementalTechnicals(spark, folder, SPEC).table()
