"""Connected components: inside one task with numpy, and over a whole graph with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.sources.workspace import Workspace


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a[i]`` and ``b[i]`` for every i.

    ``root[i]`` is the smallest index of i's tree so far, for all i; the result
    keeps that property.
    """
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node, component`` (the smallest node reachable) of every node in ``links(a, b)``.

    Alternates two steps until nothing changes. Each replaces a node's links by
    links to its smallest neighbour, first for the larger neighbours, then for
    the smaller ones, so chains shrink by a factor each time and every node ends
    linked to its component's smallest one. The number of links never grows.
    Nulls and links of a node to itself are ignored; no links give no rows.
    """
    def smallest(pairs: DataFrame, name: str) -> DataFrame:
        return work.write(name, pairs.groupBy("node").agg(F.min("other").alias("least")))

    def ordered(df: DataFrame) -> DataFrame:
        return (df.where("a <> b")
                .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())

    edges, state, step = work.write("edges-0", ordered(links)), None, 0
    while True:
        row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if tuple(row) == state or row[0] == 0:
            return edges.select("node", F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = tuple(row)
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = smallest(both, f"least-{step}")
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("a"), F.least("node", "least").alias("b")))
        large = work.write(f"large-{step}", ordered(large))
        down = smallest(large, f"down-{step}")
        met = large.join(down, "node")
        small = met.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            met.select(F.col("node").alias("a"), F.col("least").alias("b")))
        new = work.write(f"edges-{step + 1}", ordered(small))
        for name in ("edges", "least", "large", "down"):
            work.remove(f"{name}-{step}")
        edges, step = new, step + 1
