"""Sharding by size: longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.sources.workspace import Workspace

# Units that the schedule deals out, at most twice as many: each group of at
# least 1/UNITS of all bytes, and the other groups in UNITS bundles.
UNITS = 8192
# Parts of a shard that number their rows side by side.
PARTS = 256
OVERHEAD = 16


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each unit: the largest first, always to the shard with the least so far."""
    loads = [(0, s) for s in range(shards)]
    dealt = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        dealt[unit] = shard
    return dealt


def assign_shards(documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead for each row. Equal
    texts get the same shard; null counts as the empty text. Large groups are
    scheduled one by one and small ones in bundles made by a hash, so the
    schedule's length doesn't depend on the number of documents. ``slot``
    numbers the rows of a shard from 0 without gaps. Repeated ids are rows of their own.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = work.write("rows", documents.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = work.write("groups", rows.groupBy("content").agg(F.sum("size").alias("size")))
    alone = F.col("size") >= total / UNITS
    large = {r["content"]: r["size"] for r in groups.where(alone).collect()}
    bundle = F.pmod("content", F.lit(UNITS))
    small = {r["bundle"]: r["size"] for r in groups.where(~alone).groupBy(bundle.alias("bundle"))
             .agg(F.sum("size").alias("size")).collect()}
    units = schedule({(1, k): v for k, v in large.items()} | {(0, k): v for k, v in small.items()}, shards)
    own = spark.createDataFrame([(k, s) for (one, k), s in units.items() if one], "content long, own int")
    shared = spark.createDataFrame([(k, s) for (one, k), s in units.items() if not one], "bundle long, shared int")
    dealt = work.write("dealt", rows.withColumn("bundle", bundle).join(F.broadcast(own), "content", "left")
                       .join(F.broadcast(shared), "bundle", "left")
                       .select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                               F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PARTS)).alias("part")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy("shard", "part").count()
             .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    order = Window.partitionBy("shard", "part").orderBy("id", "text_crc32")
    return (dealt.withColumn("place", F.row_number().over(order)).join(F.broadcast(first), ["shard", "part"])
            .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))
