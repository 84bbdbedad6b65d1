"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.joins import broadcast_if_small
from chainsieve.sources.workspace import Workspace

SEED = 17
# A higher rate is drawn as a sum of counts with this mean at most.
MAX_MEAN = 20.0
# The largest such count; with a mean of MAX_MEAN more would come up once in 10^12 draws.
MAX_COUNT = 64


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                 size: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source, rate``: how often each source's documents repeat on average.

    ``weights`` gives sources their shares of the mix's characters; sources
    that it leaves out get none. Without it a source's share follows its
    characters to the power ``exponent``, which lifts small sources. The mix has
    ``size`` times the input's characters.
    """
    chars = (documents.groupBy(F.col(source_col).alias("source"))
             .agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("double").alias("chars")))
    if weights is None:
        wanted = chars.withColumn("weight", F.pow("chars", F.lit(exponent)))
    else:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        wanted = chars.join(given, "source", "left").fillna(0.0, ["weight"])
    all_chars, all_weight = wanted.agg(F.sum("chars"), F.sum("weight")).first()
    rate = F.col("weight") / F.col("chars") * ((all_chars or 0.0) * size / (all_weight or 1.0))
    return wanted.select("source", rate.alias("rate"))


def poisson(rate, uniform):
    """The count at which the Poisson distribution with mean ``rate`` passes ``uniform`` (0 to 1)."""
    steps = F.sequence(F.lit(1), F.lit(MAX_COUNT))
    start = F.struct(F.lit(0).alias("count"), F.exp(-rate).alias("chance"), F.exp(-rate).alias("below"))

    def step(state, k):
        chance = state["chance"] * rate / k
        return F.when(state["below"] > uniform, state).otherwise(
            F.struct((state["count"] + 1).alias("count"), chance.alias("chance"), (state["below"] + chance).alias("below")))

    return F.aggregate(steps, start, step, lambda state: state["count"])


def poisson_sum(rate, draw):
    """A Poisson count with mean ``rate`` of any size, from the random long ``draw``."""
    parts = F.greatest(F.ceil(rate / MAX_MEAN), F.lit(1)).cast("int")

    def add(total, k):
        own = F.when(k == 0, draw).otherwise(F.xxhash64(draw, k))
        uniform = (F.shiftrightunsigned(own, 11).cast("double") + 0.5) / math.ldexp(1, 53)
        return total + poisson(rate / parts, uniform)

    return F.aggregate(F.sequence(F.lit(0), parts - 1), F.lit(0), add)


def _hash(id_col: str, *rest):
    """A hash of ``rest`` and the id of ``row``, or all its columns if it has no id."""
    row = F.col("row")
    return F.when(row[id_col].isNotNull(), F.xxhash64(row[id_col], *rest)).otherwise(F.xxhash64(F.to_json(row), *rest))


def copies(documents: DataFrame, rates: DataFrame, seed: int = SEED, id_col: str = "doc_id",
           source_col: str = "source") -> DataFrame:
    """``row, copies``: each of ``documents`` as a struct, and the number of times it enters the mix.

    The count depends on the id, the seed and the source's rate only, so a
    second run or a larger corpus draws the same. For a row without an id all its
    columns take the id's place, so only equal rows share a draw. A source without
    a rate gets 0.
    """
    packed = documents.select(F.struct("*").alias("row"))
    return (packed.join(broadcast_if_small(rates, 100_000), F.col("row")[source_col].eqNullSafe(F.col("source")), "left")
            .select("row", F.coalesce("rate", F.lit(0.0)).alias("rate"), _hash(id_col, F.lit(seed)).alias("draw"))
            .select("row", poisson_sum(F.col("rate"), F.col("draw")).alias("copies")))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                size: float = 1.0, seed: int = SEED) -> DataFrame:
    """The mix: every document repeated by its count, in one global random order.

    Adds ``copy`` (from 0) and keeps all other columns; an input column of that
    name gives way. Rows are dealt to partitions and sorted within them by a hash
    of id, copy and seed, which is a random order of the whole table when files
    are read in turn. Rows without an id are drawn and placed by a hash of all
    their columns. Null sources form a source of their own; null and empty
    texts take part. No rows give no rows.
    """
    spark = documents.sparkSession
    rates = Workspace(spark, "mixing").write("rates", source_rates(documents, weights, exponent, size))
    place = _hash("doc_id", F.col("copy"), F.lit(seed + 1))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = copies(documents.drop("copy"), rates, seed).where("copies > 0")
    return (drawn.select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
            .repartition(parts, place).sortWithinPartitions(place, "row.doc_id").select("row.*", "copy"))
