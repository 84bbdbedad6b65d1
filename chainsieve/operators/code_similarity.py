"""Contracts whose bytecode is nearly equal.

The similarity of two codes is the number of distinct 4-byte sequences, taken
at every offset, that both hold, divided by the number that either holds. Codes
under 4 bytes resemble nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.vectorized import byte_diversity_fast
from chainsieve.operators.components import connected_components
from chainsieve.operators.joins import KEYS, broadcast_if_small
from chainsieve.operators.universe import code_length
from chainsieve.sources.workspace import Workspace

THRESHOLD = 0.8
SHORTEST = 4
# Bytes of known code that one scan of all contracts compares with, what codes share counted once;
# more of them take more scans.
SLICE_BYTES = 8 << 20
# Minimum hashes of a code. Codes meet if all hashes of one band agree: of pairs
# with similarity 0.8 all but 4 in 10,000 do.
BANDS, ROWS = 20, 5
# Codes of one band that are compared with each other or with another block at once.
BLOCK = 2048


def sequences(code: bytes) -> np.ndarray:
    """The distinct 4-byte sequences of a code as sorted numbers."""
    b = np.frombuffer(code, np.uint8).astype(np.uint32)
    if len(b) < SHORTEST:
        return b[:0]
    every = np.sort(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
    return every[np.append(True, every[1:] != every[:-1])]


def similarity(a: bytes, b: bytes) -> float:
    """The exact similarity of two codes, 0 if either is too short."""
    x, y = sequences(a), sequences(b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both) if both else 0.0


def latest_code(creations: DataFrame, contracts: DataFrame) -> DataFrame:
    """``blockchain, address, code`` of the latest deployment of each of ``contracts``.

    Within a block the longer code wins, then the one with more distinct bytes.
    """
    own = creations.join(broadcast_if_small(contracts.select(*KEYS)), KEYS, "left_semi")
    last = F.max(F.struct("block_number", code_length().alias("len"), byte_diversity_fast("code").alias("div"), "code"))
    return own.groupBy(*KEYS).agg(last.alias("last")).select(*KEYS, F.col("last.code").alias("code"))


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each sequence of each code, some codes at a time."""
    for batch in batches:
        for at in range(0, len(batch), 64):
            owners, codes = (c.to_pylist() for c in batch.slice(at, 64).columns)
            own = [sequences(c) for c in codes]
            yield pa.record_batch([pa.array(np.concatenate(own).view(np.int32)),
                                   pa.array(np.repeat(np.array(owners, np.int64), [len(x) for x in own]))],
                                  ["sequence", "owner"])


def holder_lists(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For ``held(sequence, owner)`` the list of each sequence, and the owners on each list.

    Sequences that the same codes hold share one list, named by the smallest of
    them. Two 64-bit checksums of the owners tell lists apart.
    """
    sums = [F.bit_xor(F.xxhash64("owner", F.lit(seed))).alias(f"sum{seed}") for seed in (0, 1)]
    sets = held.groupBy("sequence").agg(*sums)
    lists = sets.groupBy("sum0", "sum1").agg(F.min("sequence").alias("list"))
    return (sets.join(lists, ["sum0", "sum1"]).select("sequence", "list"),
            held.join(lists.select(F.col("list").alias("sequence")), "sequence").select(F.col("sequence").alias("list"), "owner"))


class CodeIndex:
    """For each 4-byte sequence of some known codes, the codes that hold it.

    Codes are numbered by their place in ``codes``. Near copies differ in few
    sequences, so their common part takes one list and is counted at once.
    """

    def __init__(self, lists: pa.Table, holders: pa.Table, codes: np.ndarray):
        known = lists["sequence"].to_numpy().view(np.uint32)
        order = np.argsort(known)
        names, list_of = np.unique(lists["list"].to_numpy(), return_inverse=True)
        self.known, self.lists = known[order], list_of[order].astype(np.int32)
        held_by = np.searchsorted(names, holders["list"].to_numpy())
        place = np.argsort(codes)
        owners = place[np.searchsorted(codes, holders["owner"].to_numpy(), sorter=place)]
        self.owners = owners[np.argsort(held_by, kind="stable")].astype(np.int32)
        self.starts = np.append(0, np.cumsum(np.bincount(held_by, minlength=len(names))))
        self.sizes = np.bincount(self.owners, np.repeat(np.bincount(list_of), np.diff(self.starts)), len(codes))

    def best(self, code: bytes, threshold: float) -> tuple[int, float] | None:
        """The most similar known code and its exact similarity, if that reaches ``threshold``."""
        own = sequences(code)
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        at = at[self.known[at] == own]
        if not len(at) or len(at) < threshold * len(own):  # too few for any of the known codes
            return None
        lists, shared = np.unique(self.lists[at], return_counts=True)
        first, count = self.starts[lists], self.starts[lists + 1] - self.starts[lists]
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        both = np.bincount(self.owners[places], np.repeat(shared, count), len(self.sizes))
        alike = both / (self.sizes + len(own) - both)
        top = int(np.argmax(alike))
        return (top, float(alike[top])) if alike[top] >= threshold else None


def code_matches(creations: DataFrame, targets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Contracts outside ``targets`` whose latest code resembles a target's latest code.

    Gives ``blockchain, address, target_blockchain, target_address, similarity``
    with the most similar target. The targets' codes are indexed and sent to
    all tasks, which compare each deployment where it is read, so no other
    bytecode is shuffled. Targets with more different code than ``SLICE_BYTES`` are
    indexed in slices that keep near copies together, one scan for each. Equal
    codes in a batch are compared once.
    """
    work = Workspace(creations.sparkSession, "code-matches")
    name = F.struct(F.col("blockchain").alias("target_blockchain"), F.col("address").alias("target_address"))
    known = work.write("known", latest_code(creations, targets).where(code_length() >= SHORTEST)
                       .groupBy("code").agg(F.min(name).alias("target"))
                       .select(F.monotonically_increasing_id().alias("owner"), "code", "target.*"))
    held = work.write("held", known.select("owner", "code").mapInArrow(_held, "sequence int, owner long"))
    slices = max(1, math.ceil(held.select("sequence").distinct().count() / SLICE_BYTES))
    if slices > 1:  # near copies mostly agree in the smallest hash of their sequences
        dealt = held.groupBy("owner").agg(F.pmod(F.min(F.xxhash64("sequence")), F.lit(slices)).alias("slice"))
        known, held = (work.write(f"dealt-{n}", df.join(dealt, "owner")) for n, df in (("known", known), ("held", held)))
    others = creations.join(broadcast_if_small(targets.select(*KEYS)), KEYS, "left_anti").select(
        *KEYS, "block_number", "code", byte_diversity_fast("code").alias("div"))
    shape = ("blockchain string, address string, block_number long, len int, div int, "
             "similarity double, target_blockchain string, target_address string")

    def compare(number: int) -> DataFrame:
        own = lambda df: df.where(F.col("slice") == number) if slices > 1 else df
        part = own(known).select("owner", "target_blockchain", "target_address").toArrow()
        names = [part[c].to_pylist() for c in ("target_blockchain", "target_address")]
        lists, holders = (df.toArrow() for df in holder_lists(own(held).select("sequence", "owner")))
        index = CodeIndex(lists, holders, part["owner"].to_numpy()) if len(part) else None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                coded = batch.column(3).dictionary_encode()
                codes = coded.dictionary.to_pylist()
                found = [index.best(c, threshold) if index else None for c in codes]
                hits = pa.table({"similarity": pa.array([f and f[1] for f in found], pa.float64()),
                                 "chain": pa.array([f and names[0][f[0]] for f in found], pa.string()),
                                 "address": pa.array([f and names[1][f[0]] for f in found], pa.string()),
                                 "len": pa.array(map(len, codes), pa.int32())}).take(coded.indices).combine_chunks()
                column = lambda c: hits[c].combine_chunks() if len(batch) else pa.array([], hits[c].type)
                yield pa.record_batch([*batch.columns[:3], column("len"), batch.column(4), column("similarity"),
                                       column("chain"), column("address")],
                                      [f.split()[0] for f in shape.split(", ")])
        return others.mapInArrow(run, shape)

    seen = compare(0)
    for number in range(1, slices):
        seen = work.write(f"slice-{number}", seen.unionByName(compare(number)))
    # Null similarities come first in the order, so a match wins over none for the same deployment only.
    last = F.max(F.struct("block_number", "len", "div", "similarity", "target_blockchain", "target_address"))
    return (seen.groupBy(*KEYS).agg(last.alias("last")).where("last.similarity is not null")
            .select(*KEYS, "last.target_blockchain", "last.target_address", "last.similarity"))


def signature(code: bytes) -> np.ndarray:
    """Minimum hashes of a code's sequences; two codes agree in each with the probability of their similarity."""
    own = sequences(code).astype(np.uint64)
    rng = np.random.default_rng(11)
    factor = rng.integers(1 << 63, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(1 << 63, size=BANDS * ROWS, dtype=np.uint64)
    return np.array([((own * f + s) >> np.uint64(32)).min() for f, s in zip(factor, shift)], np.uint64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band of each code, with one byte of every hash to estimate similarities from."""
    for batch in batches:
        if not len(batch):
            continue
        hashes = np.array([signature(c.as_py()) for c in batch.column(1)])
        short = [h.astype(np.uint8).tobytes() for h in hashes]
        for band in range(BANDS):
            key = np.full(len(hashes), band, np.uint64)
            for column in hashes[:, band * ROWS:(band + 1) * ROWS].T:
                key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(31)
            yield pa.record_batch([pa.array(key.view(np.int64)), batch.column(0), pa.array(short, pa.binary())],
                                  ["band", "node", "hashes"])


def strongest_links(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spanning tree over the rows of ``hashes`` that links the most similar rows.

    Rows joined by a chain of pairs above any similarity are also joined by
    such pairs within the tree, so it can stand for all pairs.
    """
    n = len(hashes)
    near, best, left = np.zeros(n, int), np.full(n, -1), np.ones(n, bool)
    a, b, at = [], [], 0
    for _ in range(n - 1):
        left[at] = False
        alike = (hashes == hashes[at]).sum(axis=1)
        closer = left & (alike > best)
        near[closer], best[closer] = at, alike[closer]
        at = int(np.argmax(np.where(left, best, -2)))
        a.append(at)
        b.append(near[at])
    return np.array(a, int), np.array(b, int)


def _tree_links(table: pa.Table) -> pa.Table:
    table = table.sort_by([("bucket", "ascending"), ("node", "ascending")])
    bucket, out = table["bucket"].to_numpy(), []
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(len(table), -1)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bucket)]):
        out += [x + lo for x in strongest_links(hashes[lo:hi])],
    a, b = (np.concatenate(x) for x in zip(*out))
    return pa.table({"a": table["node"].take(pa.array(a)), "b": table["node"].take(pa.array(b))})


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [similarity(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3))]
        yield pa.record_batch([*batch.columns[:2], pa.array(near, pa.float64())], ["a", "b", "similarity"])


def code_groups(codes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``blockchain, address, group_id`` of each row of ``codes(blockchain, address, code)``.

    A group holds all contracts that chains of similar pairs link; ``group_id`` is
    its smallest ``blockchain:address``. Equal codes count as one. Codes that meet
    in a band are linked by a tree of the most similar pairs, never by all
    pairs; each link is then checked exactly. A full band is cut into blocks
    that are compared two by two. Hashing may split a group, but never joins two.
    """
    work = Workspace(codes.sparkSession, "code-groups")
    named = codes.select(*KEYS, F.concat_ws(":", *KEYS).alias("name"), "code", F.sha2("code", 256).alias("digest"))
    named = work.write("named", named)
    classes = work.write("classes", named.where(code_length() >= SHORTEST)
                         .groupBy("digest").agg(F.min("name").alias("node"), F.first("code").alias("code")))
    bands = work.write("bands", classes.select("node", "code").mapInArrow(_bands, "band long, node string, hashes binary"))
    met = work.write("met", bands.groupBy("band").count().where("count > 1")
                     .select("band", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = bands.join(met, "band").select("band", "node", "hashes", own, other).select(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "node", "hashes")
    tasks = max(64, bands.count() // 20_000)
    pairs = (dealt.groupBy(F.pmod("bucket", F.lit(tasks))).applyInArrow(_tree_links, "a string, b string")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    code = lambda side: classes.select(F.col("node").alias(side), F.col("code").alias(f"code_{side}"))
    links = work.write("links", pairs.join(code("a"), "a").join(code("b"), "b").select("a", "b", "code_a", "code_b")
                       .mapInArrow(_exact, "a string, b string, similarity double").where(F.col("similarity") >= threshold))
    found = connected_components(links.select("a", "b"), work)
    groups = classes.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("group_id"))
    return named.join(groups, "digest", "left").select(*KEYS, F.coalesce("group_id", "name").alias("group_id"))
