"""Column-level helpers: null handling, safe division, rounding, dates."""

from marketloom.functions.columns import (
    PRICES,
    exact_mean_rounded,
    is_date_text,
    midnight_plus_millis,
    nan_to_null,
    parse_date_text,
    price_key,
    ratio,
    round_half_even,
    scaled_units,
    simple_return,
)

__all__ = [
    "PRICES",
    "exact_mean_rounded",
    "is_date_text",
    "midnight_plus_millis",
    "nan_to_null",
    "parse_date_text",
    "price_key",
    "ratio",
    "round_half_even",
    "scaled_units",
    "simple_return",
]
