"""Jobs building the model matrices from history plus today's opening
snapshot, and the model fitted on them."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import nan_to_null, parse_date_text
from marketloom.operators.forecasts import label_known_dates, walk_forward
from marketloom.operators.positions import tradable_stock_positions
from marketloom.operators.signals import predictor_signal
from marketloom.plans import matrix as mx
from marketloom.plans import serving
from marketloom.plans.cache import cached_snapshot, snapshot_folder
from marketloom.sources.bars import bar_rows, latest_snapshot_date, open_snapshot
from marketloom.sources.tables import read_table
from marketloom.spec import DEFAULT_SPEC, FeatureSpec
from marketloom.storage import save_version

SPEC = DEFAULT_SPEC

# Training reuses one pinned snapshot instead of rebuilding per run date.
TRAINING_RUN_DATE = "20181031"

# Sessions that the label looks ahead.
LABEL_HORIZON = 5


def stacked_bar_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bar history plus the opening rows of the latest snapshot session, in
    bar layout; a snapshot row overlapping a bar is later averaged into it."""
    history = bar_rows(read_table(spark, root, "daily_bars"))
    return history.unionByName(open_snapshot(read_table(spark, root, "open_snapshots")))


def latest_run_date(spark: SparkSession, root: str) -> str:
    """The latest snapshot session as ``yyyyMMdd``: the run's date."""
    snaps = read_table(spark, root, "open_snapshots")
    day = snaps.select(F.date_format(latest_snapshot_date(snaps), "yyyyMMdd")).first()[0]
    return day or "00000000"


def build_full_matrix(spark: SparkSession, root: str, spec: FeatureSpec = SPEC) -> DataFrame:
    return mx.full_matrix(stacked_bar_rows(spark, root), read_table(spark, root, "instruments"), spec)


def full_matrix_snapshot(spark: SparkSession, root: str, run_date: str | None = None, spec: FeatureSpec = SPEC) -> DataFrame:
    """The run's full unselected matrix, from its dated snapshot when one
    was completely written, else built and saved first."""
    run_date = latest_run_date(spark, root) if run_date is None else run_date
    digest = spec.digest(root, "full_matrix")
    return cached_snapshot(spark, "feature_matrix", run_date, digest, lambda: build_full_matrix(spark, root, spec))


def fresh_full_matrix(spark: SparkSession, root: str, spec: FeatureSpec = SPEC) -> DataFrame:
    """The full matrix of the inputs as they are now, saved as the run date's
    newest snapshot so that its several readers compute it once."""
    folder = snapshot_folder(spark, "feature_matrix", latest_run_date(spark, root), spec.digest(root, "full_matrix"))
    return spark.read.parquet(save_version(build_full_matrix(spark, root, spec), folder))


def inference_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Labelled universe ETFs, chosen features plus label, sliced to the range."""
    return mx.inference_from_full(fresh_full_matrix(spark, root), SPEC)


def feature_snapshot_cache(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The inference matrix for a run date, served from its snapshot."""
    return mx.inference_from_full(full_matrix_snapshot(spark, root, run_date), SPEC)


def training_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Complete-case matrix on the pinned training snapshot, which stays as it
    was first built."""
    key = SPEC.state_key(root, "full_matrix")
    pinned = cached_snapshot(spark, "training_matrix", TRAINING_RUN_DATE, key, lambda: build_full_matrix(spark, root))
    return mx.training_from_full(pinned, SPEC)


def feature_matrix_as_of(spark: SparkSession, root: str, as_of: str = "2024-06-30") -> DataFrame:
    """The inference matrix as a past run would have built it.

    The run date is the latest snapshot session up to ``as_of``. Its opening
    rows and the bars of earlier sessions are the only prices used, so labels
    that need a later close are NULL. The full matrix is saved as the snapshot
    of that run date. Empty when no session is that old.
    """
    snaps = read_table(spark, root, "open_snapshots")
    sessions = snaps.select(parse_date_text("date").alias("date")).where(F.col("date") <= F.to_date(F.lit(as_of)))
    day = sessions.select(F.max("date")).first()[0]
    run_date = day or date.min
    history = bar_rows(read_table(spark, root, "daily_bars")).where(F.col("date") < F.lit(run_date))
    rows = history.unionByName(open_snapshot(snaps, run_date.isoformat()))
    full = mx.full_matrix(rows, read_table(spark, root, "instruments"), SPEC)
    folder = snapshot_folder(spark, "feature_matrix_as_of", f"{run_date:%Y%m%d}", SPEC.digest(root))
    saved = spark.read.parquet(save_version(full, folder))
    return mx.inference_from_full(saved, SPEC.replace(end=run_date.isoformat()))


def serving_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per session with opening rows, ticker and feature: the value served at
    that open, as :func:`feature_matrix_as_of` gives it, and the one that the
    full history gives now."""
    bars, snaps, instruments = (read_table(spark, root, t) for t in ("daily_bars", "open_snapshots", "instruments"))
    served = serving.served_features(bar_rows(bars), snaps, instruments, LABEL_HORIZON, SPEC)
    return serving.skew(served, inference_feature_matrix(spark, root), SPEC)


def predictor_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mx.split_xy(inference_feature_matrix(spark, root), SPEC)[0]


def label_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mx.split_xy(inference_feature_matrix(spark, root), SPEC)[1]


def label_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return mx.label_null_counts(fresh_full_matrix(spark, root), SPEC)


def labelled_universe(spark: SparkSession, root: str) -> DataFrame:
    return mx.labelled_tickers(fresh_full_matrix(spark, root), SPEC)


def complete_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, before the slice, on which every chosen ticker is complete."""
    return mx.complete_date_counts(mx.choose(fresh_full_matrix(spark, root), SPEC), SPEC)


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distribution of every column of the inference matrix."""
    return mx.feature_drift(inference_feature_matrix(spark, root), SPEC)


def predictor_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation of every predictor with the label, per ETF and year."""
    return predictor_signal(inference_feature_matrix(spark, root), SPEC)


def _fit(train: DataFrame):
    """Least-squares fit of the label on the features (normal equations
    aggregated on the executors; only coefficients reach the driver). None
    without rows: a large universe may have no session on which all tickers
    are complete."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assemble = VectorAssembler(inputCols=list(SPEC.features), outputCol="features", handleInvalid="skip")
    rows = assemble.transform(train).select("features", F.col(SPEC.labels[0]).alias("label"))
    if rows.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0).fit(rows)


def _score(model, rows: DataFrame) -> DataFrame:
    """Each row's label beside its prediction, which is NULL without a model."""
    from pyspark.ml.feature import VectorAssembler

    if model is None:
        return rows.select("ticker", "date", F.col(SPEC.labels[0]).alias("label"), F.lit(None).cast("double").alias("prediction"))
    scoring = VectorAssembler(inputCols=list(SPEC.features), outputCol="features", handleInvalid="keep")
    scored = model.transform(scoring.transform(rows))
    return scored.select("ticker", "date", F.col(SPEC.labels[0]).alias("label"), "prediction")


def label_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of the label on the features over the training
    matrix, scored on the inference matrix: ticker, date, label, prediction.
    Predictions are NULL if the training matrix is empty."""
    return _score(_fit(training_feature_matrix(spark, root)), inference_feature_matrix(spark, root))


# Below this many training rows the signal sheet gives no prediction.
MIN_FITTED_ROWS = 10


def morning_signal_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Per tradable ETF on the latest session: the predicted label (``signal``),
    the return it stands for, the opening price and the shares held.

    Training and scoring rows come from one matrix of the inputs as they are
    now. The label is a return over ``sqrt(h)`` times the volatility of the
    ticker's previous session, so the expected return multiplies them back.
    """
    full = fresh_full_matrix(spark, root)
    instruments = read_table(spark, root, "instruments")
    train = mx.training_from_full(full, SPEC)
    rows = mx.inference_from_full(full, SPEC)
    last = rows.where(F.col("date") == rows.select(F.max("date")).scalar())
    if train.count() >= MIN_FITTED_ROWS:
        complete = reduce(and_, [F.col(c).isNotNull() for c in SPEC.features])
        signals = _score(_fit(train), last.where(complete)).select("ticker", F.col("prediction").alias("signal"))
    else:
        signals = last.select("ticker", F.lit(None).cast("double").alias("signal")).limit(0)
    before = F.lag("STDEV_1D").over(Window.partitionBy("ticker").orderBy("date"))
    prices = full.select("ticker", "date", before.alias("volatility"), F.col("OPEN").alias("open"))
    held = (
        tradable_stock_positions(read_table(spark, root, "account_positions"), instruments)
        .groupBy("ticker")
        .agg(F.sum(nan_to_null("shares")).alias("shares_held"))
    )
    tradable = instruments.where("tradable").select("ticker")
    sheet = last.select("ticker", "date").join(tradable, "ticker", "left_semi")
    sheet = sheet.join(prices, ["ticker", "date"], "left").join(signals, "ticker", "left").join(held, "ticker", "left")
    return sheet.select(
        "ticker",
        "date",
        "signal",
        (F.col("signal") * F.sqrt(F.lit(float(LABEL_HORIZON))) * F.col("volatility")).alias("expected_return"),
        "open",
        F.coalesce("shares_held", F.lit(0.0)).alias("shares_held"),
    )


# Training rows from this date on are held out of the fit and scored.
HOLDOUT_FROM = "2023-01-01"


def label_regression_holdout(spark: SparkSession, root: str, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Out-of-sample check of the regression: fit on training rows before
    ``holdout_from``, score the later ones, and report per ticker the rows,
    root mean squared error, mean error (bias) and the correlation of
    prediction and label. The measures are NULL if nothing is left to fit on."""
    train = training_feature_matrix(spark, root)
    cut = F.to_date(F.lit(holdout_from))
    # Labels of the last sessions before the cut look past it.
    ahead = train.where(F.col("date") < cut).select("date").distinct().orderBy(F.desc("date")).limit(max(SPEC.horizons))
    before = train.where(F.col("date") < cut).join(F.broadcast(ahead), "date", "left_anti")
    scored = _score(_fit(before), train.where(F.col("date") >= cut))
    error = F.col("prediction") - F.col("label")
    return scored.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
        F.corr("prediction", "label").alias("correlation"),
    )


def walk_forward_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the inference matrix with the forecast of a model that was
    refitted at the start of its month, beside the label that followed."""
    full = fresh_full_matrix(spark, root)
    # A label of date t needs the close of the session h - 1 rows later.
    known = label_known_dates(full, LABEL_HORIZON - 1)
    train = mx.training_from_full(full, SPEC)
    return walk_forward(mx.inference_from_full(full, SPEC), train, known, SPEC.features, SPEC.labels[0])
