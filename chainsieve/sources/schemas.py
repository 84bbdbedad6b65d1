"""Declared schemas of the decoded chain tables.

Every reader passes one of these to ``spark.read.schema`` so that no job
depends on schema inference, and a file with a drifted type fails at read
time instead of producing wrong numbers later.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()
_D = T.DoubleType()
_B = T.BooleanType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "creations": _schema(
        ("address", _S), ("blockchain", _S), ("creator", _S), ("tx_hash", _S),
        ("block_number", _L), ("block_time", _TS), ("code", T.BinaryType()),
    ),
    "source_registry": _schema(
        ("address", _S), ("blockchain", _S), ("contract_name", _S),
        ("compiler_version", _S), ("abi", _S), ("verified_at", _TS),
    ),
    "transactions": _schema(
        ("hash", _S), ("blockchain", _S), ("block_number", _L), ("block_time", _TS),
        ("from", _S), ("to", _S), ("gas_used", _L), ("value", _S), ("success", _B),
    ),
    "traces": _schema(
        ("tx_hash", _S), ("trace_address", _S), ("blockchain", _S), ("block_number", _L),
        ("block_time", _TS), ("from", _S), ("to", _S), ("value", _S), ("success", _B),
        ("call_type", _S),
    ),
    "token_transfers": _schema(
        ("tx_hash", _S), ("evt_index", _L), ("blockchain", _S), ("block_number", _L),
        ("block_time", _TS), ("contract_address", _S), ("from", _S), ("to", _S),
        ("amount_raw", _S), ("amount_usd", _D),
    ),
    "tokens": _schema(
        ("contract_address", _S), ("blockchain", _S), ("symbol", _S), ("name", _S),
        ("decimals", _I), ("quote_role", _S),
    ),
    "dex_pools": _schema(
        ("pool", _S), ("blockchain", _S), ("project", _S), ("version", _S),
        ("token0", _S), ("token1", _S), ("fee", _I), ("created_block", _L),
        ("created_time", _TS),
    ),
    "pool_updates": _schema(
        ("pool", _S), ("blockchain", _S), ("block_number", _L), ("evt_index", _L),
        ("block_time", _TS), ("kind", _S), ("reserve0", _S), ("reserve1", _S),
        ("sqrt_price_x96", _S),
    ),
    "dex_trades": _schema(
        ("tx_hash", _S), ("evt_index", _L), ("blockchain", _S), ("project", _S),
        ("version", _S), ("block_number", _L), ("block_time", _TS), ("pool", _S),
        ("token_bought_address", _S), ("token_sold_address", _S),
        ("token_bought_amount_raw", _S), ("token_sold_amount_raw", _S),
        ("amount_usd", _D),
    ),
    "token_prices": _schema(
        ("contract_address", _S), ("blockchain", _S), ("timestamp", _TS), ("price", _D),
    ),
    "daily_balances": _schema(
        ("day", T.DateType()), ("blockchain", _S), ("address", _S), ("token_address", _S),
        ("balance_raw", _S), ("balance", _D), ("balance_usd", _D),
    ),
    "liquidity_events": _schema(
        ("pool", _S), ("blockchain", _S), ("block_number", _L), ("evt_index", _L),
        ("block_time", _TS), ("kind", _S), ("owner", _S), ("tick_lower", _I), ("tick_upper", _I),
        ("liquidity", _S),
    ),
    "incidents": _schema(
        ("address", _S), ("chain", _S), ("block_number", _L),
        ("incident_date", T.DateType()), ("incident_name", _S), ("loss_usd", _D),
        ("source", _S),
    ),
}

# Natural key of each event table: rows equal on these columns are copies of
# one event and must count once.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "creations": ("blockchain", "address", "tx_hash"),
    "transactions": ("blockchain", "hash"),
    "traces": ("blockchain", "tx_hash", "trace_address"),
    "token_transfers": ("blockchain", "tx_hash", "evt_index"),
    "dex_trades": ("blockchain", "tx_hash", "evt_index"),
    "pool_updates": ("blockchain", "pool", "block_number", "evt_index"),
    "liquidity_events": ("blockchain", "pool", "block_number", "evt_index"),
    "dex_pools": ("blockchain", "pool", "project"),
    "tokens": ("blockchain", "contract_address"),
    "token_prices": ("blockchain", "contract_address", "timestamp"),
    "daily_balances": ("blockchain", "address", "day", "token_address"),
}

# Time column used to partition curated tables by month.
TIME_COLUMNS: dict[str, str] = {
    "creations": "block_time",
    "transactions": "block_time",
    "traces": "block_time",
    "token_transfers": "block_time",
    "dex_trades": "block_time",
    "pool_updates": "block_time",
}
