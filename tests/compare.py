"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["creations", "source_registry", "transactions", "traces", "token_transfers", "tokens",
          "dex_pools", "pool_updates", "dex_trades", "token_prices", "daily_balances", "incidents",
          "liquidity_events"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, cols):
    res = con.sql(sql)
    names = res.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same(spark_rows, duck_rows, label=""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9), f"{label}: {a} != {b}"
            else:
                assert x == y, f"{label}: {a} != {b}"
