"""Pool updates stored by spans of blocks, each with the state of all pools when it begins.

The state of a pool at some block is then in one span: its last update there, or
else the state that the span began with. A lookup reads the spans of its
blocks and not the history before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from chainsieve.sources.schemas import SCHEMAS

# About five months on a chain with a block every 12 seconds.
SPAN_BLOCKS = 1_000_000
POOL = ["blockchain", "pool", "kind"]


def opening_states(updates: DataFrame, blocks: int = SPAN_BLOCKS) -> DataFrame:
    """Every pool's last update before each span, with the span's number; of each kind of update one.

    Spans reach to the one after the last update of the chain.
    """
    number = F.floor(F.col("block_number") / blocks)
    others = [c for c in updates.columns if c not in (*POOL, "block_number", "evt_index")]
    last = (updates.groupBy(*POOL, number.alias("number"))
            .agg(F.max(F.struct("block_number", "evt_index", *others)).alias("last")))
    end = updates.groupBy("blockchain").agg((F.max(number) + 1).alias("end"))  # a row for each chain
    following = F.coalesce(F.lead("number").over(W.partitionBy(*POOL).orderBy("number")), F.col("end"))
    return (last.join(F.broadcast(end), "blockchain").withColumn("following", following)
            .select(*POOL, "last.*", F.explode(F.sequence(F.col("number") + 1, F.col("following"))).alias("number")))


def write_pool_history(updates: DataFrame, path: str, blocks: int = SPAN_BLOCKS) -> None:
    """Store ``updates`` and the opening states under ``path``, one folder for each chain and span; replaces what was there."""
    changes = updates.distinct().withColumn("number", F.floor(F.col("block_number") / blocks))
    for name, rows in (("changes", changes), ("states", opening_states(updates, blocks))):
        (rows.withColumn("span", F.concat_ws("-", "blockchain", "number")).drop("number").hint("rebalance", "span")
         .write.mode("overwrite").partitionBy("span").parquet(f"{path}/{name}"))
    (updates.groupBy("blockchain").agg((F.max(F.floor(F.col("block_number") / blocks)) + 1).alias("end"))
     .withColumn("blocks", F.lit(blocks)).write.mode("overwrite").parquet(f"{path}/spans"))


def updates_for(spark: SparkSession, path: str, targets: DataFrame) -> DataFrame:
    """The stored pool updates that decide the state of any pool at the blocks of ``targets``.

    ``targets`` has ``blockchain`` and ``block_number``, for few enough spans to list them. Only
    these spans are read.
    """
    ends = {r["blockchain"]: r for r in spark.read.parquet(f"{path}/spans").collect()}
    blocks = next((r["blocks"] for r in ends.values()), SPAN_BLOCKS)
    wanted = targets.select("blockchain", F.floor(F.col("block_number") / blocks).alias("number")).distinct().collect()
    spans = sorted({f"{r['blockchain']}-{min(r['number'], ends[r['blockchain']]['end'])}" for r in wanted
                    if r["blockchain"] in ends and r["number"] is not None})
    schema = SCHEMAS["pool_updates"]
    stored = T.StructType([*schema.fields, T.StructField("span", T.StringType())])
    parts = [spark.read.schema(stored).parquet(f"{path}/{name}")
             .where(F.col("span").isin(spans)).select(*schema.fieldNames()) for name in ("changes", "states")]
    return parts[0].unionByName(parts[1])
