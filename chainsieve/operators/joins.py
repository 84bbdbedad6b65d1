"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Largest row count that a derived dimension (labels, targets, quote assets)
# may have for us to broadcast it. Beyond it the join falls back to a shuffle
# join, which AQE can still turn into a broadcast at run time.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it has at most ``max_rows`` rows.

    The check runs ``limit(max_rows + 1).count()``, which stops early on a large
    input, so it costs little on the small tables it is meant for.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


KEYS = ["blockchain", "address"]


# A Bloom filter's blocks have 8 words of 64 bits. Each key sets a bit in every word of
# one block, so with 32 keys in a block about one other key in 1,000 passes.
FILTER_WORDS = 8
KEYS_PER_BLOCK = 32
# At most 72 MB are sent to the tasks. Beyond 32 million keys more other keys pass.
MAX_BLOCKS = 1_000_000


def _bits(blockchain: Column, address: Column) -> list[Column]:
    """For each word of a key's block, the word with the key's bit alone."""
    places = F.xxhash64(address, blockchain)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
            for i in range(FILTER_WORDS)]


def _block(blockchain: Column, address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(blockchain, address), F.lit(blocks))


def likely_sent_to(events: DataFrame, contracts: DataFrame, size: int) -> DataFrame:
    """The ``events`` whose recipient ``to`` is one of ``contracts``, and a few of other recipients.

    ``contracts`` has about ``size`` rows. They become a Bloom filter, which is built by an
    aggregation and broadcast: the events are not shuffled.
    """
    blocks = min(size // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    own = [F.col("blockchain"), F.col("address")]
    words = contracts.groupBy(_block(*own, blocks).alias("_block")).agg(
        *(F.bit_or(bit).alias(f"_word{i}") for i, bit in enumerate(_bits(*own))))
    to = [F.col("blockchain"), F.col("to")]
    has = _block(*to, blocks) == F.col("_block")
    for i, bit in enumerate(_bits(*to)):
        has &= F.col(f"_word{i}").bitwiseAND(bit) != 0
    return events.join(F.broadcast(words), has, "left_semi")


def sent_to(events: DataFrame, contracts: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """The ``events`` whose recipient ``to`` is one of ``contracts``, and what is left to check.

    The rows of other recipients leave before the events are first shuffled. A
    small contract list is broadcast whole. Of a large one only a Bloom filter is,
    which lets a few other recipients pass; the contracts then come back as the
    second value, for ``only`` to compare with one aggregated row per recipient.
    """
    if contracts is None:
        return events, None
    contracts = contracts.select(*KEYS)
    if contracts.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        wanted = contracts.withColumnRenamed("address", "to")
        return events.join(F.broadcast(wanted), ["blockchain", "to"], "left_semi"), None
    return likely_sent_to(events, contracts, contracts.count()), contracts


def only(rows: DataFrame, contracts: DataFrame | None) -> DataFrame:
    """The ``rows`` of ``contracts``; all of them for None."""
    return rows if contracts is None else rows.join(contracts, KEYS, "left_semi")


RANK_PARTS = 64


def leading_per_chain(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Drop rows that cannot be among the first ``n`` of their chain in ``order``.

    Ranks within hashed parts of a chain, so no task sorts a whole chain. At
    most ``n`` rows of each part stay, for the caller to rank.
    """
    part = F.pmod(F.xxhash64("address"), F.lit(RANK_PARTS))
    w = W.partitionBy("blockchain", part).orderBy(*order)
    return df.withColumn("_part_rank", F.row_number().over(w)).where(F.col("_part_rank") <= n).drop("_part_rank")
