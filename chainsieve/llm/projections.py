"""Near-duplicate embeddings by counting collisions on one-dimensional projections."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.vectors import by_length, matrix, unit, usable
from chainsieve.operators.components import connected_components, unite
from chainsieve.sources.workspace import Workspace

PROJECTIONS = 16
# Half a window's width as a multiple of how far a pair at the threshold spreads on a projection.
WIDTH = 1.6
RECALL = 0.9995
# Vectors of a block; a task compares two blocks.
BLOCK = 4096
# Cells at most, and sampled vectors for each; they decide how much is compared, not what is found.
CELLS, SAMPLED = 4096, 16
# Comparing this many pairs takes as long as sending one vector to one more task.
PAIRS_PER_COPY = 1000
SEED = 23


def collisions_needed(recall: float = RECALL, projections: int = PROJECTIONS, width: float = WIDTH) -> int:
    """The largest count that a pair at the threshold reaches with probability ``recall``.

    Such a pair's distance on a random projection is normal, so projections
    collide independently, each with the same probability.
    """
    p = math.erf(width / math.sqrt(2))
    tail, need = 0.0, projections + 1
    while tail < recall and need > 0:
        need -= 1
        tail += math.comb(projections, need) * p ** need * (1 - p) ** (projections - need)
    return need


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, PROJECTIONS))


@dataclass
class Cells:
    """Parts of the space, each around a centre, for vectors that link up to a distance of ``reach``."""

    centres: np.ndarray
    reach: float

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each row, and which later cells can hold partners of it.

        Partners in two cells lie on both sides of the plane between the centres,
        so neither is farther from it than they are from each other.
        """
        near = rows @ self.centres.T
        own = near.argmax(axis=1)
        norms = (self.centres ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(0, norms[own, None] + norms - 2 * self.centres[own] @ self.centres.T))
        ahead = near[np.arange(len(rows)), own][:, None] - near
        return own, (ahead <= self.reach * apart + 1e-7) & (np.arange(len(norms)) > own[:, None])


def _centres(rows: np.ndarray, n: int, rounds: int = 5) -> np.ndarray:
    """Centres of ``n`` clusters of unit vectors, themselves of length 1."""
    centres = rows[np.random.default_rng(SEED).choice(len(rows), n, replace=False)]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        size = np.sqrt((sums ** 2).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def choose_cells(sample: np.ndarray, total: int, reach: float) -> Cells:
    """The number of cells with the least work for ``total`` vectors like those of ``sample``.

    Clustered vectors get many cells and few comparisons. Where no plane keeps
    vectors apart, one cell remains, and all of its blocks are compared.
    """
    best, least, n = Cells(sample[:1], reach), math.inf, 1
    while n <= max(1, len(sample) // SAMPLED):
        cells = Cells(_centres(sample, n), reach)
        homes, guests = np.zeros(n), np.zeros(n)
        for at in range(0, len(sample), 2048):
            own, later = cells.place(sample[at:at + 2048])
            homes += np.bincount(own, minlength=n)
            guests += later.sum(axis=0)
        homes, guests = homes * total / len(sample), guests * total / len(sample)
        blocks, more = np.ceil(homes / BLOCK), np.ceil(guests / BLOCK)
        work = (homes * (homes / 2 + guests) + PAIRS_PER_COPY * (homes * (blocks + more) + guests * blocks)).sum()
        if work < least:
            best, least = cells, work
        n *= 4
    return best


def colliding(queries: np.ndarray, others: np.ndarray, half: float, need: int) -> np.ndarray:
    """Bit sets, one for each query: the others that at least ``need`` of its windows hold.

    Both arguments have a row for each projection. On each, the others are sorted;
    the bit sets of the first 0, 1, 2, ... of them make every window the difference
    of two. Collisions are counted in binary, all pairs at once, starting
    so that the last digit overflows at ``need``.
    """
    n, words = others.shape[1], -(-others.shape[1] // 64)
    bits = len(others).bit_length()
    start = (1 << bits) - need
    digits = [np.full((queries.shape[1], words), -(start >> d & 1), np.int64).view(np.uint64) for d in range(bits)]
    reached = np.zeros_like(digits[0])
    for query, line in zip(queries, others):
        order = np.argsort(line)
        first = np.zeros((n + 1, words), np.uint64)
        first[np.arange(1, n + 1), order >> 6] = np.uint64(1) << (order & 63).astype(np.uint64)
        np.bitwise_or.accumulate(first, axis=0, out=first)
        line = line[order]
        carry = first[np.searchsorted(line, query + half, "right")] ^ first[np.searchsorted(line, query - half, "left")]
        for digit in digits:
            over = digit & carry
            digit ^= carry
            carry = over
        reached |= carry
    return reached


def _compare(threshold: float):
    """All linked pairs of two blocks, as each vector's smallest partner and number of links."""
    half, need = WIDTH * math.sqrt(2 - 2 * threshold), collisions_needed()

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, first, second = (k.as_py() for k in key)
        # The first block's vectors come first; from ``other`` on are those that they are compared with.
        order = np.lexsort((table["node"].to_numpy(), table["block"].to_numpy()))
        node, copies = table["node"].to_numpy()[order], table["copies"].to_numpy()[order]
        rows = unit(matrix(table["vector"])[order])
        cut = int((table["block"].to_numpy() == first).sum())
        other = cut if first != second else 0
        smallest, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        if other < len(node):
            line = (rows @ _directions(rows.shape[1])).T
            met = colliding(line[:, :cut], line[:, other:], half, need).view(np.uint8)
            for at in range(0, cut, 64):
                all_a, all_b = np.nonzero(np.unpackbits(met[at:at + 64], axis=1, bitorder="little"))
                for part in range(0, len(all_a), 1 << 14):
                    a, b = all_a[part:part + (1 << 14)] + at, all_b[part:part + (1 << 14)] + other
                    a, b = a[a < b], b[a < b]
                    near = np.einsum("ij,ij->i", rows[a], rows[b]) >= threshold
                    a, b = a[near], b[near]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    smallest = unite(smallest, a, b)
        found = np.flatnonzero(links)
        return pa.table({"a": node[found], "b": node[smallest[found]], "links": links[found]})
    return run


def _pairs(vectors: DataFrame, threshold: float, work: Workspace, name: str) -> DataFrame:
    """``a, b, links`` of ``vectors(node, copies, vector)``, all of one length: smallest partners and numbers of links."""
    total = vectors.count()
    wanted = SAMPLED * min(CELLS, math.isqrt(total)) if total > BLOCK else 1
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").toArrow()
    cells = choose_cells(unit(matrix(sample["vector"])), total, math.sqrt(2 - 2 * threshold))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, len(batch), 1024)):
                own, later = cells.place(unit(matrix(part.column(2))))
                row, cell = np.nonzero(later)
                sent = part.take(pa.array(np.concatenate([np.arange(len(part)), row])))
                yield pa.record_batch(
                    [pa.array(np.concatenate([own, cell]).astype(np.int32)),
                     pa.array(np.arange(len(sent)) >= len(part)), *sent.columns], ["cell", "guest", *part.schema.names])

    placed = work.write(f"placed-{name}", vectors.select("node", "copies", "vector").mapInArrow(
        place, "cell int, guest boolean, node long, copies long, vector array<double>"))
    blocks = lambda rows: F.ceil(F.count(F.when(rows, 1)) / BLOCK).cast("int")
    # A row for each cell, of which there are at most CELLS.
    sizes = F.broadcast(placed.groupBy("cell").agg(blocks(~F.col("guest")).alias("homes"), blocks(F.col("guest")).alias("guests")))
    # Guests are compared with the cell's own vectors only: their blocks are numbered after these.
    own = F.when(F.col("guest"), F.col("homes") + F.pmod(F.xxhash64("node"), F.col("guests"))).otherwise(
        F.pmod(F.xxhash64("node"), F.col("homes"))).cast("int")
    others = F.col("homes") + F.when(F.col("guest"), 0).otherwise(F.col("guests"))
    dealt = (placed.join(sizes, "cell").where("homes > 0").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .select("cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "block", "node", "copies", "vector"))
    return work.write(f"pairs-{name}", dealt.groupBy("cell", "first", "second").applyInArrow(
        _compare(threshold), "a long, b long, links long"))


def near_vectors(embeddings: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``id, n_links, component`` of every vector.

    Two vectors link if their cosine is at least ``threshold`` and they collide
    on as many projections as all but 1 - ``RECALL`` of such pairs do. The space is
    cut into cells, as many as suit the data; a vector also visits the later cells that can
    hold partners of it, so cells lose no link. Full cells are cut into blocks. A task
    sorts two blocks along every projection, counts in how many windows around a vector
    each other one lies, and checks those with enough collisions. It returns each vector's count and a
    spanning forest, never all pairs. Equal vectors are compared once and count
    as linked. ``component`` is the smallest id reachable, the own one included.
    Vectors of different lengths never link. Vectors without a direction have no
    links; rows that repeat an id share one result. For clustered vectors the work grows with
    their number in a cluster's reach, for vectors without any structure with the square of all.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "near-vectors")
    every = embeddings.select(F.col(id_col).cast("long").alias("id"))
    rows = work.write("rows", usable(embeddings, id_col, vector_col))
    classes = work.write("classes", rows.groupBy("key", "check").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    single = rows.join(classes.select("node", "copies"), F.col("id") == F.col("node"))
    pairs = spark.createDataFrame([], "a long, b long, links long")
    for length, own in by_length(single.select("node", "copies", "vector")):
        pairs = pairs.unionByName(_pairs(own, threshold, work, str(length)))
    linked = work.write("linked", pairs.groupBy("a").agg(F.sum("links").alias("links")))
    found = connected_components(pairs.select("a", "b"), work)
    named = work.write("named", classes.join(linked, F.col("node") == F.col("a"), "left").join(found, "node", "left")
                       .select("key", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                               F.coalesce("component", "node").alias("component")))
    known = rows.join(named, ["key", "check"]).select(F.col("id").alias("known"), "n_links", "component")
    return every.join(known, F.col("id") == F.col("known"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
