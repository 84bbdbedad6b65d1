"""Near-duplicate texts: SimHash fingerprints joined through anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.components import connected_components, unite
from chainsieve.sources.workspace import Workspace

HASH_SEED = 42
# Shingles whose bits are counted at once, so a very long text needs little memory.
BLOCK = 1 << 15
# Rows of one anchor that one group compares; a fuller anchor is cut into blocks.
ANCHOR_ROWS = 8192


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    A bit is 1 if it is set in over half of the shingles' hashes. Words are
    separated by ASCII white space and A-Z are lower-cased. A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(parts) - words + 1)
    first, last = starts[:n].tolist(), (ends[-n:] - 1).tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = b"".join([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(first[at:at + BLOCK], last[at:at + BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (the unsigned value's 64 bits in a long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, fingerprint long"))


class CoveringCode:
    """Anchors for a pair of fingerprints that differ in few of 64 bits.

    The 64 bits are cut into segments so that a linked pair differs in at most
    ``slack`` bits of some segment. A segment's anchors are the words of a code:
    its first 15 bits form a word of the Hamming code, the others are free. This
    code's covering radius is 1: every segment has an anchor within 1 bit, its
    home. If two segments differ in ``slack`` bits, the second lies within
    ``1 + slack`` bits of the first one's home, so copying each fingerprint to
    all anchors within that distance brings every linked pair together.
    """

    RADIUS, HAMMING = 1, 15

    def __init__(self, max_distance: int, segments: int = 3):
        self.segments, self.slack = segments, max_distance // segments
        edges = np.linspace(0, 64, segments + 1).astype(int)
        self.spans = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
        if min(b - a for a, b in self.spans) < self.HAMMING:
            raise ValueError(f"at most {64 // self.HAMMING} segments")
        self.flips = [self._flips(b - a) for a, b in self.spans]

    def _flips(self, width: int) -> dict[int, np.ndarray]:
        """By syndrome: the flips of few bits that turn such a segment into an anchor, nearest first."""
        syndrome = [i + 1 if i < self.HAMMING else 0 for i in range(width)]
        found: dict[int, list[int]] = {s: [] for s in range(self.HAMMING + 1)}
        level = {0: 0}
        for _ in range(self.RADIUS + self.slack + 1):
            for flip, s in level.items():
                found[s].append(flip)
            level = {flip | 1 << i: s ^ syndrome[i] for flip, s in level.items()
                     for i in range(flip.bit_length(), width)}
        return {s: np.array(flips, np.int64) for s, flips in found.items()}

    def anchors(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Index of the fingerprint, its anchor's key, and whether the anchor is its home."""
        for k, (a, b) in enumerate(self.spans):
            part = ((values.view(np.uint64) >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)).view(np.int64)
            syndrome = np.zeros(len(part), np.int64)
            for i in range(self.HAMMING):
                syndrome ^= ((part >> i) & 1) * (i + 1)
            for s, flips in self.flips[k].items():
                at = np.flatnonzero(syndrome == s)
                keys = (part[at, None] ^ flips[None, :]) | (k << 40)
                home = np.zeros(keys.shape, bool)
                home[:, 0] = True
                yield np.repeat(at, len(flips)), keys.ravel(), home.ravel()


def _linked(max_distance: int):
    """Compare homes with copies within each anchor's block; give each node's smallest partner so far."""
    def run(table: pa.Table) -> pa.Table:
        t = table.select(["block", "home", "node", "fingerprint"]).sort_by("block")
        block, home, node, value = (t.column(i).to_numpy() for i in range(4))
        value = value.view(np.uint64)  # bits of a signed number are counted without its sign
        names, node = np.unique(node, return_inverse=True)
        root = np.arange(len(names))
        cuts = np.flatnonzero(np.diff(block)) + 1
        lo = np.concatenate(([0], cuts))
        hi = np.concatenate((cuts, [len(block)]))
        mine = np.flatnonzero(home)
        group = np.searchsorted(lo, mine, "right") - 1
        size = (hi - lo)[group]
        done = np.concatenate(([0], np.cumsum(size)))
        at = 0
        while at < len(mine):  # so many pairs at once as fit in a few MB
            to = max(at + 1, int(np.searchsorted(done, done[at] + (1 << 20), "right")) - 1)
            n = size[at:to]
            left = np.repeat(mine[at:to], n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo[group[at:to]], n)
            near = np.bitwise_count(value[left] ^ value[right]) <= max_distance
            root = unite(root, node[left[near]], node[right[near]])
            at = to
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names[moved], "b": names[root[moved]]})
    return run


def near_links(classes: DataFrame, max_distance: int, work: Workspace, segments: int = 3) -> DataFrame:
    """Links ``a, b`` that join all of ``classes(node, fingerprint)`` within ``max_distance`` bits.

    Instead of every pair, each compared group gives the links of a spanning
    forest, so a group of many near copies gives few rows. Anchors with many
    rows are cut into blocks that are compared two by two in separate groups.
    """
    code = CoveringCode(max_distance, segments)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = (batch.column(i).to_numpy() for i in range(2))
            for at, key, home in code.anchors(value):
                yield pa.record_batch([pa.array(key), pa.array(home), pa.array(node[at]), pa.array(value[at])],
                                      ["anchor", "home", "node", "fingerprint"])

    rows = (classes.select("node", "fingerprint").where("node is not null")
            .mapInArrow(spread, "anchor long, home boolean, node long, fingerprint long"))
    # One row for each full anchor: never more than the code has words.
    full = work.write("full-anchors", rows.groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS)
                      .select("anchor", F.ceil(F.col("count") / ANCHOR_ROWS).cast("int").alias("cuts")))
    mine = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    cut = rows.join(F.broadcast(full), "anchor", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    # Block (i, j) compares the homes of part i with the copies of part j and, if i < j, with its homes.
    # A home's turns from ``cuts`` on are those in which it is only compared with.
    turns = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1 + F.when(F.col("home"), F.col("own")).otherwise(0)))
    sent = cut.withColumn("own", mine).select("*", turns.alias("turn")).select(
        "anchor", (F.col("home") & (F.col("turn") < F.col("cuts"))).alias("home"), "own",
        (F.col("turn") % F.col("cuts")).alias("other"), "node", "fingerprint")
    dealt = sent.select(
        F.xxhash64("anchor", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")),
                   F.when(F.col("home"), F.col("other")).otherwise(F.col("own"))).alias("block"),
        "home", "node", "fingerprint")
    groups = max(256, classes.count() // 2000)
    return (dealt.groupBy(F.pmod("block", F.lit(groups)).alias("part"))
            .applyInArrow(_linked(max_distance), "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 4, max_distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, fingerprint, component`` of every document.

    Fingerprints link when they differ in at most ``max_distance`` bits;
    ``component`` is the smallest id reachable over links, the document's own
    included. Documents without words share fingerprint 0 and link like others.
    Documents with equal fingerprints are one node, so copies cost nothing.
    Null texts count as empty. A null id takes part in no link of its own; its
    row carries the component of its fingerprint. No rows give no rows.
    """
    work = Workspace(documents.sparkSession, "simhash")
    prints = work.write("fingerprints", fingerprints(documents, words, id_col, text_col))
    classes = work.write("classes", prints.groupBy("fingerprint").agg(F.min("id").alias("node")))
    links = work.write("links", near_links(classes, max_distance, work))
    found = connected_components(links, work)
    named = work.write("named", classes.join(found, "node", "left")
                       .select("fingerprint", F.coalesce("component", "node").alias("component")))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(documents: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` with one document of each component: the one with the smallest doc_id.

    Rows with a null doc_id stay only if their component has no other id. Of
    rows that repeat both doc_id and text one stays.
    """
    found = near_duplicates(documents, words, max_distance)
    kept = found.where("id <=> component").select(F.col("id").alias("kept_id")).distinct()
    left = documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    repeated = found.groupBy("id").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])
