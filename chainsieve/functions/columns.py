"""Column expressions. All are built-in Spark functions, so they stay inside
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainsieve.config import ADDRESS_PATTERN, CHAIN_ALIASES, Window


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_window(c: str | Column, window: Window) -> Column:
    """``start <= c < end``; ``between`` would wrongly include the end."""
    c = _col(c)
    return (c >= F.lit(window.start)) & (c < F.lit(window.end))


def byte_diversity(code: str | Column) -> Column:
    """Number of distinct byte values in a binary column (0 to 256; 0 when empty).

    The hex text is cut into two-digit groups, one per byte, and the distinct
    groups are counted. Example: ``00 FF 00`` gives 2.
    """
    return F.size(F.array_distinct(F.regexp_extract_all(F.hex(_col(code)), F.lit(".."), 0)))


def raw_to_double(c: str | Column) -> Column:
    """A decimal-text raw amount (up to 256 bits) as a double; NULL if unreadable.

    Doubles keep values near 2^256 finite, where ``decimal(38, 0)`` overflows.
    """
    return _col(c).try_cast("double")


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_address(c: str | Column) -> Column:
    """Trim white space and lower-case an address text."""
    return F.lower(strip_space(c))


def normalize_chain(c: str | Column) -> Column:
    """Map a free-text chain name to ``ethereum`` / ``bnb``; NULL if it names no known chain."""
    key = F.lower(strip_space(c))
    mapping = F.create_map(*[F.lit(x) for kv in CHAIN_ALIASES.items() for x in kv])
    return F.try_element_at(mapping, key)


def is_address(c: str | Column) -> Column:
    """True for ``0x`` plus 40 lowercase hex digits; NULL input gives false."""
    return F.coalesce(_col(c).rlike(ADDRESS_PATTERN), F.lit(False))


def log_tvl(total: str | Column) -> Column:
    """``log10(total + 1)`` for a positive total, else 0."""
    total = _col(total)
    return F.when(total > 0, F.log10(total + F.lit(1.0))).otherwise(F.lit(0.0))


def day_start(day: dt.date) -> Column:
    """Midnight UTC of ``day`` as a timestamp literal."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
