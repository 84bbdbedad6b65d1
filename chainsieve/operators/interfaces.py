"""Functions that exploited contracts publish more often than others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.joins import KEYS, broadcast_if_small
from chainsieve.session import materialize


def published_functions(registry: DataFrame) -> DataFrame:
    """``blockchain, address, name`` of each function in any listing of a contract, once; unreadable listings have none."""
    entries = F.from_json("abi", "array<struct<type: string, name: string>>")
    return (registry.select(*KEYS, F.explode(entries).alias("entry"))
            .where((F.col("entry.type") == "function") & F.col("entry.name").isNotNull())
            .select(*KEYS, F.col("entry.name").alias("name")).distinct())


def _patterns(sets: DataFrame) -> DataFrame:
    """Each one, two or three names of each row's sorted ``names``, as ``functions`` beside the row's counts."""
    counts = ["contracts", "targets"]
    after = lambda names, at: F.slice(names, F.col(at) + 2, F.greatest(F.size(names), F.lit(1)))
    one = sets.select(*counts, "names", F.posexplode("names").alias("i", "a"))
    two = one.select(*counts, "a", after("names", "i").alias("rest")).select(*counts, "a", "rest", F.posexplode("rest").alias("j", "b"))
    three = two.select(*counts, "a", "b", F.explode(after("rest", "j")).alias("c"))
    return reduce(DataFrame.unionByName, (df.select(*counts, F.array(*names).alias("functions"))
                                          for df, names in ((one, ["a"]), (two, ["a", "b"]), (three, ["a", "b", "c"]))))


def interface_patterns(registry: DataFrame, labels: DataFrame, min_targets: int = 5) -> DataFrame:
    """``functions, target_count, contract_count, lift`` of each set of up to three functions that enough exploited contracts have.

    Lift is the share of exploited contracts that have them over the share of all
    contracts with functions. Names that too few exploited contracts have go
    first, then contracts with equal names are counted as one row. Patterns are found among the
    exploited contracts, and only these are counted in the rest.
    """
    marks = broadcast_if_small(labels.select(*KEYS, F.lit(1).alias("target")))
    names = materialize(published_functions(registry).join(marks, KEYS, "left"))
    total = names.groupBy(*KEYS).agg(F.count("target").alias("t")).agg(F.count("*").alias("n"), F.count_if(F.col("t") > 0).alias("t")).first()
    common = names.groupBy("name").agg(F.count("target").alias("t")).where(F.col("t") >= min_targets)
    sets = materialize(names.join(broadcast_if_small(common.select("name")), "name", "left_semi")
                       .groupBy(*KEYS).agg(F.array_sort(F.collect_set("name")).alias("names"), F.max("target").alias("target"))
                       .groupBy("names").agg(F.count("*").alias("contracts"), F.count("target").alias("targets")))
    counted = lambda rows: rows.groupBy("functions").agg(F.sum("targets").alias("target_count"), F.sum("contracts").alias("contract_count"))
    found = materialize(counted(_patterns(sets.where("targets > 0"))).where(F.col("target_count") >= min_targets).select("functions"))
    lift = (F.col("target_count") / F.lit(max(total["t"], 1))) / (F.col("contract_count") / F.lit(max(total["n"], 1)))
    return counted(_patterns(sets).join(broadcast_if_small(found), "functions", "left_semi")).withColumn("lift", lift)
