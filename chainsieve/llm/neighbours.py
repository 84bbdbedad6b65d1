"""Approximate nearest neighbours with learned partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.llm.vectors import by_length, matrix, unit, usable
from chainsieve.sources.workspace import Workspace

# Partitions at least and at most. In between their number grows with the root of the number of vectors.
PARTS, MOST_PARTS = 32, 512
# Vectors that the partitions are learned from: this many, or 32 for each partition. Every vector is indexed.
SAMPLE = 4096
GRAPH_NEIGHBOURS = 10
# Share of a sample's true neighbours that the probed partitions must hold.
RECALL = 0.97
# Indexed rows, and queries, that are compared in one group at most, on average.
CHUNK = 4096


@dataclass
class Router:
    """A softmax classifier over the partitions, and how many of them a query probes."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked(self, rows: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable partitions of each row, the most probable first."""
        return np.argsort(-(unit(rows) @ self.weights + self.bias), axis=1, kind="stable")[:, :n]


def _neighbours(rows: np.ndarray, k: int) -> np.ndarray:
    found = []
    for at in range(0, len(rows), 1024):
        near = rows[at:at + 1024] @ rows.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argsort(-near, axis=1)[:, :k])
    return np.concatenate(found)


def parts_for(total: int) -> int:
    """How many partitions suit ``total`` vectors: a power of two."""
    return min(MOST_PARTS, max(PARTS, 1 << int(math.log2(max(1.0, math.sqrt(total) / 4)))))


def partition_graph(rows: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Cut a neighbour graph into equally large parts with few edges between them.

    Starts from halves along the direction of most spread, then moves vertices
    to the part where most of their neighbours are, as far as it has room.
    """
    part = np.zeros(len(rows), int)
    for _ in range(int(math.log2(parts))):
        new = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = rows[own] - rows[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            new[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += 1
        part = new
    room, fill = math.ceil(len(rows) / parts * 1.1), np.bincount(part, minlength=parts)
    both = [set(g) for g in graph.tolist()]
    for i, near in enumerate(graph.tolist()):
        for j in near:
            both[j].add(i)
    both = [np.array(sorted(b), int) for b in both]
    for _ in range(rounds):
        moved = 0
        for i, near in enumerate(both):
            votes = np.bincount(part[near], minlength=parts)
            best = int(np.argmax(np.where(fill < room, votes, -1)))
            if votes[best] > votes[part[i]]:
                fill[part[i]] -= 1
                fill[best] += 1
                part[i], moved = best, moved + 1
        if not moved:
            break
    return part


def train_router(sample: np.ndarray, parts: int = PARTS, recall: float = RECALL, k: int = 5, steps: int = 300) -> Router:
    """Learn partitions from ``sample`` and probe as many as hold ``recall`` of its true neighbours."""
    rows = unit(sample)
    parts = 1 << max(0, min(int(math.log2(parts)), int(math.log2(max(1, len(rows) // 16)))))
    if parts == 1:
        return Router(np.zeros((rows.shape[1], 1)), np.zeros(1), 1)
    graph = _neighbours(rows, GRAPH_NEIGHBOURS)
    wanted = np.eye(parts)[partition_graph(rows, graph, parts)]
    weights, bias, pace = np.zeros((rows.shape[1], parts)), np.zeros(parts), 20.0
    for _ in range(steps):
        z = rows @ weights + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        gap = (wanted - p / p.sum(axis=1, keepdims=True)) / len(rows)
        weights += pace * (rows.T @ gap - 1e-5 * weights)
        bias += pace * gap.sum(axis=0)
    router = Router(weights, bias, parts)
    order = router.ranked(rows, parts)
    place = np.argsort(order, axis=1)  # of each partition in each row's order
    depth = np.sort(place[np.arange(len(rows))[:, None], order[graph[:, :k], 0]].ravel())
    router.probes = int(depth[min(len(depth) - 1, math.ceil(recall * len(depth)))]) + 1
    return router


def _best(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(rows):
            ids, wanted = rows["id"].to_numpy(), queries["id"].to_numpy()
            all_rows, all_queries = unit(matrix(rows["vector"])), unit(matrix(queries["vector"]))
            found = []
            for at in range(0, len(wanted), 256):
                own = wanted[at:at + 256]
                near = all_queries[at:at + 256] @ all_rows.T
                near[own[:, None] == ids[None, :]] = -np.inf
                least = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                q, r = np.nonzero((near >= least[:, None] - 1e-12) & (near > -np.inf))
                score = np.einsum("ij,ij->i", all_queries[q + at], all_rows[r])
                order = np.lexsort((ids[r], -score, q))
                q, r, score = q[order], r[order], score[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < k
                found.append((own[q[top]], ids[r[top]], score[top]))
            out = [np.concatenate(x) for x in zip(*found)]
        return pa.table({"query_id": out[0], "id": out[1], "score": out[2]})
    return run


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5, parts: int | None = None, recall: float = RECALL,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows of largest cosine found for each query, itself left out.

    Equal scores go by the smaller id. There are ``parts`` partitions, by
    default more for more vectors. They are learned from a bounded sample: a balanced cut of its neighbour graph, and a
    classifier that predicts a vector's part. Every row is filed under its most
    probable partition; a query is compared exactly with all rows of its most
    probable ones, and of more if those hold too few rows. Full partitions are compared in chunks. Vectors without a
    direction take no part, as query or as row; queries are rows of ``embeddings``.
    Vectors of each length have partitions and neighbours of their own.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "neighbours")
    rows = work.write("rows", usable(embeddings, id_col, vector_col))
    asked = work.write("asked", usable(queries, id_col, vector_col).select("id", "vector"))
    found = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    for length, own in by_length(asked):
        found = found.unionByName(_nearest(rows.where(F.size("vector") == length), own, k, parts, recall))
    return found


def _nearest(rows: DataFrame, asked: DataFrame, k: int, parts: int | None, recall: float) -> DataFrame:
    """``query_id, rank, id, score`` for vectors of one length."""
    spark = rows.sparkSession
    work = Workspace(spark, "neighbours")
    parts = parts or parts_for(rows.count())
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE, 32 * parts)).select("vector").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    router = train_router(matrix(sample["vector"]), parts, recall, k)

    def route(n: int, held: np.ndarray | None = None):
        """Send each row to its ``n`` most probable partitions, or to more until they have ``held`` over ``k`` rows."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    order = router.ranked(matrix(batch.column(1)), n if held is None else len(held))
                    before = np.zeros(order.shape) if held is None else np.cumsum(held[order], axis=1) - held[order]
                    for depth, part in enumerate(order.T):
                        wanted = (before[:, depth] <= k) | (depth < n)
                        yield batch.append_column("part", pa.array(part.astype(np.int32))).filter(pa.array(wanted))
        return run

    shape = "id long, vector array<double>, part int"
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("key", "check").orderBy("id"))
    filed = work.write("filed", rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "vector")
                       .mapInArrow(route(1), shape))
    held = np.zeros(len(router.bias), np.int64)
    for part, n in filed.groupBy("part").count().collect():  # a row for each partition
        held[part] = n
    sent = work.write("sent", asked.mapInArrow(route(router.probes, held), shape))
    count = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))
    cuts = F.broadcast(count(filed, "chunks").join(count(sent, "turns"), "part"))  # a row for each partition
    one = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = sent.join(cuts, "part").withColumn("turn", one("turns")).withColumn("chunk", each("chunks"))
    right = filed.join(cuts, "part").withColumn("chunk", one("chunks")).withColumn("turn", each("turns"))
    keys = ["part", "chunk", "turn"]
    best = (left.select(*keys, "id", "vector").groupBy(*keys).cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
            .applyInArrow(_best(k), "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
