"""Parameters shared by the jobs.

Windows are half-open ``[start, end)`` and all times are UTC.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The chains the tables carry and how incident write-ups spell them.
CHAINS = ("ethereum", "bnb")
CHAIN_ALIASES = {
    "ethereum": "ethereum",
    "mainnet": "ethereum",
    "eth": "ethereum",
    "bsc": "bnb",
    "bnb": "bnb",
    "binance": "bnb",
}

ZERO_ADDRESS = "0x" + "0" * 40
ADDRESS_PATTERN = r"^0x[0-9a-f]{40}\z"


@dataclass(frozen=True)
class Window:
    """A half-open time window ``[start, end)`` on a timestamp column."""

    start: dt.datetime
    end: dt.datetime


def _utc(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)


# Contracts deployed (and activity counted) in this window form the universe.
DEPLOYMENT_WINDOW = Window(_utc(2020, 1, 1), _utc(2026, 4, 1))
# Code older than this floor is ignored by the bytecode features.
HISTORY_FLOOR = _utc(2015, 1, 1)
# A token "was traded" when it was bought or sold in this window.
TRADE_WINDOW = Window(_utc(2025, 9, 1), _utc(2025, 10, 1))
# The daily liquidity job values pools on this day.
VALUATION_DAY = dt.date(2025, 10, 3)

# Thresholds of the activity filters.
MIN_TX = 5
MIN_CALLERS = 5
MIN_CODE_LEN = 2000
# Funding gate of the scoring universe (strictly above) and inflow floors (at or above).
MIN_FUNDING_USD = 1000.0
MIN_INFLOW_USD = 1000.0
MIN_LIQUIDITY_USD = 1000.0
# The scoring universe ignores contracts with this little code (strictly above).
UNIVERSE_MIN_CODE_LEN = 100

# Token interface probes: the three core ERC-20 functions.
ERC20_PROBES = ("transfer", "balanceOf", "totalSupply")

# Native coin price used to value native inflow, per chain. The source
# project never states one, so jobs take it as an argument; these are
# round defaults for the example runs.
DEFAULT_NATIVE_PRICE_USD = {"ethereum": 2000.0, "bnb": 300.0}

# Review queue size, recall cut-offs and the negative sample size.
QUEUE_SIZE = 5000
RECALL_KS = (100, 500, 1000, 2000, 5000)
NEGATIVE_SAMPLE_SIZE = 2000
FALSE_NEGATIVE_CUTOFF = 500

# Feature order of the models.
MODEL_FEATURES = (
    "bytecode_len",
    "unique_byte_pairs",
    "tx_count",
    "unique_callers",
    "avg_gas",
    "token_transfer_count",
    "distinct_tokens",
    "total_tvl_usd",
    "log_tvl",
    "is_erc20",
    "is_verified",
    "was_traded",
)
FLAG_FEATURES = ("is_erc20", "is_verified", "was_traded")
