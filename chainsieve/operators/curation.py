"""Curation of raw event tables: drop repeated events, quarantine malformed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.config import CHAINS
from chainsieve.functions.columns import is_address
from chainsieve.sources.schemas import NATURAL_KEYS, TIME_COLUMNS

# Address columns that must hold 0x + 40 lowercase hex digits, per table,
# and the columns that may be NULL.
ADDRESS_COLUMNS = {
    "transactions": ["from", "to"],
    "traces": ["from", "to"],
    "token_transfers": ["contract_address", "from", "to"],
    "dex_trades": ["pool", "token_bought_address", "token_sold_address"],
    "pool_updates": ["pool"],
    "creations": ["address", "creator"],
}
NULLABLE_ADDRESS = {("transactions", "to")}
# Raw amounts held as decimal integer text.
AMOUNT_COLUMNS = {
    "transactions": ["value"],
    "traces": ["value"],
    "token_transfers": ["amount_raw"],
    "dex_trades": ["token_bought_amount_raw", "token_sold_amount_raw"],
    "pool_updates": ["reserve0", "reserve1", "sqrt_price_x96"],
    "creations": [],
}
NULLABLE_AMOUNT = {("pool_updates", "sqrt_price_x96")}
CURATED_TABLES = list(ADDRESS_COLUMNS)


def malformed_reason(table: str) -> Column:
    """Why a row of ``table`` is malformed, NULL when it is well formed."""
    checks: list[tuple[Column, str]] = [
        (~F.coalesce(F.col("blockchain").isin(*CHAINS), F.lit(False)), "unknown chain")]
    for c in ADDRESS_COLUMNS[table]:
        ok = is_address(c)
        if (table, c) in NULLABLE_ADDRESS:
            ok = ok | F.col(c).isNull()
        checks.append((~ok, f"malformed {c}"))
    for c in AMOUNT_COLUMNS[table]:
        ok = F.coalesce(F.col(c).rlike(r"^[0-9]+\z"), F.lit(False))
        if (table, c) in NULLABLE_AMOUNT:
            ok = ok | F.col(c).isNull()
        checks.append((~ok, f"malformed {c}"))
    reason = None
    for bad, text in checks:
        reason = F.when(bad, F.lit(text)) if reason is None else reason.when(bad, F.lit(text))
    return reason


def curate(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Curated rows (one per natural key, with a ``month`` column), quarantined rows
    (with ``reason``) and a one-row summary of the table."""
    keys = list(NATURAL_KEYS[table])
    tagged = df.withColumn("reason", malformed_reason(table))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    curated = (good.dropDuplicates(keys)
               .withColumn("month", F.date_format(TIME_COLUMNS[table], "yyyy-MM")))
    ok = F.col("reason").isNull()
    stats = (tagged.agg(F.count("*").alias("rows_read"),
                        F.count_if(~ok).alias("rows_malformed"),
                        F.count_distinct(F.when(ok, F.struct(*keys))).alias("_kept"))
             .select(F.lit(table).alias("table_name"), "rows_read", "rows_malformed",
                     (F.col("rows_read") - F.col("rows_malformed") - F.col("_kept")).alias("duplicates"),
                     F.col("_kept").alias("rows_kept")))
    return curated, quarantine, stats
