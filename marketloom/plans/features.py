"""Feature blocks of universe ETFs on kept sessions: open block, return
block, price-to-average block and the index's close and open copies.

Each block is ``(ticker, date)``-keyed and built on the technicals of the
universe plus the index only; the stale drop inside the technicals still
sees every ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.index import (
    attach_per_session,
    index_close_block,
    index_close_columns,
    index_open_block,
    index_open_columns,
)
from marketloom.operators.returns import (
    OPEN_BLOCK,
    price_to_average_columns,
    return_block_columns,
    with_open_returns,
    with_price_to_averages,
    with_return_block,
)
from marketloom.operators.panel import by_ticker
from marketloom.plans.technicals import members_of, technicals, universe_of
from marketloom.spec import DEFAULT_SPEC, FeatureSpec
from marketloom.storage import checkpointed


def member_technicals(bars: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Technicals of universe ETFs and the index, from bar rows."""
    return technicals(bars, spec, members=members_of(instruments, spec))


def etf_rows(tech: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of universe ETFs that occur in ``tech``."""
    return tech.join(universe_of(instruments, spec), "ticker", "left_semi")


def open_feature_block(tech: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per universe ETF and kept session: its open block and the index's."""
    opens = with_open_returns(tech)
    etf = etf_rows(opens, instruments, spec).select("ticker", "date", *OPEN_BLOCK)
    return attach_per_session(etf, index_open_block(opens, spec)).select(
        "ticker", "date", *OPEN_BLOCK, *index_open_columns(spec)
    )


def return_feature_block(tech: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per universe ETF and kept session: trailing, lagged and open-adjusted
    forward returns for every horizon, raw and volatility-scaled."""
    etf = etf_rows(tech, instruments, spec)
    return with_return_block(etf, spec).select("ticker", "date", *return_block_columns(spec))


def price_to_moving_average(tech: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per universe ETF and kept session: the close's distance from each
    rounded moving average, with ``PX_LAST`` passed on."""
    etf = etf_rows(tech, instruments, spec)
    return with_price_to_averages(etf, spec).select("ticker", "date", *price_to_average_columns(spec))


def index_close_features(tech: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per universe ETF and kept session: the index's end-of-day copies."""
    etf = etf_rows(tech, instruments, spec).select("ticker", "date")
    return attach_per_session(etf, index_close_block(tech, spec)).select(
        "ticker", "date", *index_close_columns(spec)
    )


def index_open_features(tech: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per universe ETF and kept session: the index's open-time copies."""
    opens = with_open_returns(tech)
    etf = etf_rows(tech, instruments, spec).select("ticker", "date")
    return attach_per_session(etf, index_open_block(opens, spec)).select(
        "ticker", "date", *index_open_columns(spec)
    )


def align_features(*blocks: DataFrame) -> DataFrame:
    """Full outer alignment of separately built blocks on ``(ticker, date)``:
    one row per pair present in any block, NULL where a block lacks it.

    Blocks must each be unique on ``(ticker, date)``; the join keys are
    coalesced by Spark's ``using`` semantics, so no pair appears twice.
    """
    out = blocks[0]
    for block in blocks[1:]:
        out = out.join(block, ["ticker", "date"], "full")
    return out


def close_time_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """End-of-day columns: known only after the close of their session."""
    return [*return_block_columns(spec), *price_to_average_columns(spec), *index_close_columns(spec)]


def open_time_columns(spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    return [*OPEN_BLOCK, *index_open_columns(spec)]


def feature_rows(bars: DataFrame, instruments: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every block for universe ETFs on kept sessions, side by side, before
    the shift: built in one pass over the member technicals so all blocks
    share the per-ticker partitioning instead of being joined back. The
    member technicals feed the ETF rows and both index blocks, so they are
    checkpointed once rather than re-derived per branch."""
    tech = checkpointed(member_technicals(bars, instruments, spec))
    opens = with_open_returns(tech)
    etf = etf_rows(opens, instruments, spec)
    etf = with_price_to_averages(with_return_block(etf, spec), spec)
    etf = attach_per_session(etf, index_close_block(tech, spec))
    etf = attach_per_session(etf, index_open_block(opens, spec))
    return etf.select("ticker", "date", *close_time_columns(spec), *open_time_columns(spec))


def shift_close_features(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Moves ``columns`` one kept session later per ticker, labels included,
    so each row holds only what was known at its open. First rows get NULL;
    no row is dropped and the last row's values are carried nowhere."""
    w = by_ticker()
    return rows.withColumns({c: F.lag(c, 1).over(w) for c in columns})
