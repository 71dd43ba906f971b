"""Parameters of the feature job, in one frozen value.

Every output schema is a pure function of a ``FeatureSpec``; its digest keys
saved snapshots so that a run with other tickers, ranges or settings never
reuses another run's result.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import json
from dataclasses import dataclass
from pathlib import Path


# Layout of kept state; a new number starts it afresh.
STATE_FORMAT = 2


@functools.cache
def code_digest() -> str:
    """Hash of this package's source, so saved results are never reused by
    code that computes them differently."""
    h = hashlib.sha256()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            h.update(str(path.relative_to(root)).encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:16]


@dataclass(frozen=True)
class FeatureSpec:
    # Ticker of the volatility index; it is rounded by its own convention and
    # its features are copied onto every universe ETF.
    index_ticker: str = "VIX"
    # Lengths of the simple moving averages of the close, in sessions.
    ma_windows: tuple[int, ...] = (5, 10, 30, 60, 100)
    # Decimals of the daily change and the moving averages; the index uses
    # ``index_digits`` for its averages and two-decimal percent changes.
    digits: int = 4
    index_digits: int = 2
    # Sessions in the one-day volatility window (a trading year).
    vol_window: int = 250
    # Return horizons in sessions, and how many non-overlapping periods back.
    horizons: tuple[int, ...] = (1, 5)
    periods: int = 3
    # Explicit universe; ``None`` takes instruments with kind 'etf' and
    # in_universe true.
    universe: tuple[str, ...] | None = None
    features: tuple[str, ...] = (
        "TOTAL_RETURN_1D_BK_0D_SCALED",
        "TOTAL_RETURN_5D_BK_0D_SCALED",
        "TOTAL_RETURN_5D_BK_5D_SCALED",
        "PX_LAST_TO_MOV_AVG_5D",
        "PX_LAST_TO_MOV_AVG_10D",
        "VIX_CHG_PCT_1D",
        "VIX_PX_LAST_TO_MOV_AVG_10D",
        "OPEN_TO_YDAY_CLOSE_RETURN_SCALED",
        "VIX_OPEN",
    )
    labels: tuple[str, ...] = ("TOTAL_RETURN_5D_FWD_SCALED",)
    # Inclusive date slice applied after every window ran on full history.
    start: str = "2019-01-01"
    end: str = "2024-12-31"

    @property
    def index_prefix(self) -> str:
        return f"{self.index_ticker}_"

    @property
    def columns(self) -> tuple[str, ...]:
        """Output columns of the feature matrix after selection."""
        return self.features + self.labels

    def digest(self, *context: str) -> str:
        """Stable hash of every parameter, any context (paths, run date) and
        the code version."""
        payload = dataclasses.asdict(self)
        blob = json.dumps([payload, list(context), code_digest()], sort_keys=True, default=list)
        return hashlib.sha256(blob.encode()).hexdigest()[:16]

    def state_key(self, *context: str) -> str:
        """Stable hash of every parameter and any context, for state that must
        outlive changes of the code: checkpoints, maintained tables, pinned
        snapshots. Raise ``STATE_FORMAT`` when their layout changes."""
        blob = json.dumps([dataclasses.asdict(self), list(context), STATE_FORMAT], sort_keys=True, default=list)
        return hashlib.sha256(blob.encode()).hexdigest()[:16]

    def replace(self, **changes) -> "FeatureSpec":
        return dataclasses.replace(self, **changes)


DEFAULT_SPEC = FeatureSpec()
