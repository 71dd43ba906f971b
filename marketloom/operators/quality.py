"""Defect counts of raw daily bars per ticker, before the feature job
absorbs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import PRICES, is_date_text, nan_to_null, parse_date_text
from marketloom.operators.panel import calendar_dates, merge_duplicate_bars, per_session
from marketloom.sources.bars import bar_rows


def bar_quality_report(raw: DataFrame) -> DataFrame:
    valid = is_date_text("date")
    day = parse_date_text("date")
    counts = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid | F.col("date").isNull()).alias("bad_dates"),
        F.count_if(nan_to_null("close").isNull()).alias("null_close"),
        F.count_if(F.greatest(*[F.col(c) == 0 for c in PRICES])).alias("zero_price"),
        F.count_if(F.col("high") < F.col("low")).alias("high_below_low"),
    )
    calendar = calendar_dates(merge_duplicate_bars(bar_rows(raw)))
    sessions = raw.sparkSession.range(1).select(F.explode(calendar).alias("date"), F.lit(True).alias("is_session"))
    per_day = (
        raw.where(valid)
        .groupBy("ticker", day.alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(per_session(sessions), "date", "left")
    )
    span = Window.partitionBy("ticker")
    own = per_day.withColumns({"first_date": F.min("date").over(span), "last_date": F.max("date").over(span)})
    inside = (F.col("date") > F.col("first_date")) & (F.col("date") < F.col("last_date"))
    spans = own.groupBy("ticker").agg(
        F.count_if(F.col("n") >= 2).alias("repeated_keys"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(inside & F.col("is_session")).alias("own_inside"),
    )
    # Calendar sessions strictly inside the ticker's span, counted on the
    # sorted calendar array: at most one pass over the sessions per ticker.
    spans = spans.withColumn("_calendar", calendar)
    between = F.size(
        F.filter("_calendar", lambda d: (d > F.col("first_date")) & (d < F.col("last_date")))
    )
    missing = between - F.col("own_inside")
    report = counts.join(spans, "ticker", "left")
    return report.select(
        "ticker",
        "rows",
        "bad_dates",
        F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
        "first_date",
        "last_date",
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("missing_sessions"),
        "null_close",
        "zero_price",
        "high_below_low",
    )
