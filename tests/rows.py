"""Hand-built table rows for the tests (all addresses and hashes are made up)."""

from __future__ import annotations

import datetime as dt

from chainsieve.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def addr(i: int) -> str:
    return "0x" + f"{i:040x}"


def h(i: int) -> str:
    return "0x" + f"{i:064x}"


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)
