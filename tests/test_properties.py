"""Properties that must hold on the real tables: input order and
partitioning never matter, close-time predictors never look ahead, and a
scaled return times its scale is the raw return."""

import math

from pyspark.sql import functions as F

from marketloom.operators.returns import return_names, with_return_block
from marketloom.plans import features as blocks
from marketloom.plans.matrix import full_matrix
from marketloom.plans.technicals import technicals
from marketloom.sources.bars import bar_rows
from marketloom.sources.tables import read_table
from marketloom.spec import DEFAULT_SPEC
from tests.compare import assert_same_rows, spark_rows


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    raw = read_table(spark, sf001, "daily_bars")
    base = spark_rows(technicals(bar_rows(raw)))
    shuffled = raw.repartition(13, "close").sortWithinPartitions(F.rand(7))
    assert_same_rows(spark_rows(technicals(bar_rows(shuffled))), base)


def test_close_time_predictors_do_not_look_ahead(spark, sf001):
    raw = read_table(spark, sf001, "daily_bars")
    inst = read_table(spark, sf001, "instruments")
    cut = "20210615"
    predictors = [
        c for c in blocks.close_time_columns(DEFAULT_SPEC) if "_FWD" not in c
    ]
    cols = ["ticker", "date", *predictors]
    keep = F.col("date") <= F.to_date(F.lit("2021-06-15"))
    full = full_matrix(bar_rows(raw), inst).where(keep).select(*cols)
    truncated = full_matrix(bar_rows(raw.where(F.col("date") <= cut)), inst).where(keep).select(*cols)
    assert_same_rows(spark_rows(truncated), spark_rows(full))


def test_scaled_times_scale_is_raw(spark, sf001):
    raw = read_table(spark, sf001, "daily_bars")
    inst = read_table(spark, sf001, "instruments")
    tech = blocks.etf_rows(blocks.member_technicals(bar_rows(raw), inst), inst)
    rows = with_return_block(tech).collect()
    checked = 0
    for r in rows:
        for h in DEFAULT_SPEC.horizons:
            for name in return_names(h, DEFAULT_SPEC.periods):
                raw_value, scaled_value = r[name], r[f"{name}_SCALED"]
                if scaled_value is None:
                    assert raw_value is None or not r.STDEV_1D
                    continue
                assert math.isclose(scaled_value * math.sqrt(h) * r.STDEV_1D, raw_value, rel_tol=1e-12, abs_tol=1e-15)
                checked += 1
    assert checked > 1000
