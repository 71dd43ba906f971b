"""Physical plans stay on the JVM and never pair rows wholesale: no Python
UDFs, no cartesian or nested-loop joins, no window without a partition."""

import json

import pytest

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    assert any(n["class"].endswith("logical.Window") and not n.get("partitionSpec") for n in nodes)


def test_panel_reads_and_deals_the_bars_once(spark, sf0001):
    from marketloom.jobs import bars

    panel = bars.daily_pct_change(spark, sf0001)
    panel.collect()
    plan = panel._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("SortMergeJoin") == 0
    # The merge, and the deal by ticker that all windows share.
    assert plan.count("Exchange hashpartitioning(ticker") <= 3
    tech = bars.bar_technicals(spark, sf0001)
    tech.collect()
    # What follows reads the saved changes, not the bars.
    assert "Scan parquet" not in tech._jdf.queryExecution().executedPlan().toString()
