"""Column expressions shared by the operators."""

from chainsieve.functions.columns import (
    byte_diversity,
    in_window,
    is_address,
    log_tvl,
    normalize_address,
    normalize_chain,
    raw_to_double,
)
from chainsieve.functions.vectorized import byte_diversity_fast

__all__ = [
    "byte_diversity",
    "byte_diversity_fast",
    "in_window",
    "is_address",
    "log_tvl",
    "normalize_address",
    "normalize_chain",
    "raw_to_double",
]
