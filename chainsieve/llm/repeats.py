"""Repeated passages: long word sequences that also occur in an earlier document.

Recompression names pairs of neighbouring words, then pairs of those names, for
some rounds. A pair's name is a hash of its parts, so all tasks give equal pairs
equal names without a shared table. Whether two neighbours form a pair depends
on the two alone. Equal passages therefore get equal names inside, wherever they
stand, and only names near the passage's ends may differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.sources.workspace import Workspace

ROUNDS = 4
# Texts that a task handles at once.
SLICE = 256
# Words at either end of a passage whose names may depend on what stands beside it: 1 + 2 + 4 + 8.
FRINGE = (1 << ROUNDS) - 1
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def name_words(words: pa.Array) -> np.ndarray:
    """A 64-bit name for each word that depends on its bytes only."""
    if not len(words):
        return np.zeros(0, np.uint64)
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].astype(np.uint64) + np.uint64(1)
    sizes, starts = np.diff(bounds), bounds[:-1] - bounds[0]
    powers = np.cumprod(np.full(sizes.max() + 1, 0x9E3779B97F4A7C15, np.uint64))
    return mix(np.add.reduceat(mix(data) * powers[np.arange(len(data)) - np.repeat(starts, sizes)], starts))


class Texts:
    """The words of some texts in one row, each text followed by a gap of one.

    ``names`` has a name for each word and gap, ``starts`` and ``counts`` tell
    where each text's words lie. No word has a gap's name, so what is found
    across a gap matches nothing inside a text.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words, owner = lists.flatten(), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(words), 0)
        words, owner = words.filter(real), owner.filter(real).to_numpy()
        coded = words.dictionary_encode()
        self.counts = np.bincount(owner, minlength=len(texts))
        self.starts = np.cumsum(self.counts + 1) - self.counts - 1
        self.names = np.zeros(len(owner) + len(texts), np.uint64)
        self.names[np.arange(len(owner)) + owner] = name_words(coded.dictionary)[coded.indices.to_numpy()]

    def split(self, places: np.ndarray) -> np.ndarray:
        """Where the ascending ``places`` of each text begin and end among them."""
        return np.searchsorted(places, np.append(self.starts, len(self.names)))


def compress(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names after all rounds, and the word at which each one starts.

    A round splits all names into two classes by a hash and joins each
    neighbouring pair of a first-class and a second-class name.
    """
    starts = np.arange(len(names))
    for step in range(1, ROUNDS + 1):
        second = (mix(names, step) >> np.uint64(63)).astype(bool)
        pair = np.flatnonzero(~second[:-1] & second[1:])
        names = names.copy()
        names[pair] = mix(mix(names[pair], step + 100) + names[pair + 1], step + 200)
        kept = np.ones(len(names), bool)
        kept[pair + 1] = False
        names, starts = names[kept], starts[kept]
    return names, starts


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def landmarks(names: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """High-level names to compare across documents, and where they start.

    A passage of ``window`` words has equal names throughout but for its fringes.
    The name of most words in any stretch of that length is a landmark, so equal
    passages share one at least. Hashes break ties. Long names rarely recur by
    chance, as common words do.
    """
    inner = window - 2 * FRINGE
    high, starts = compress(names)
    span = np.diff(np.append(starts, len(names))).astype(np.uint64)
    high = (np.uint64(1 << ROUNDS) - span) << np.uint64(64 - ROUNDS) | high >> np.uint64(ROUNDS)
    placed = np.full(len(names) + 2 * (inner - 1), LAST)
    placed[starts + inner - 1] = high
    least = _sliding(placed, inner, np.minimum)
    chosen = high == _sliding(least, inner, np.maximum)[starts]
    return high[chosen], starts[chosen]


def window_names(names: np.ndarray, window: int, seed: int) -> np.ndarray:
    """A name for each run of ``window`` words, by the word at which it starts."""
    n = len(names) - window + 1
    level, span, at = mix(names, seed), 1, 0
    total = np.zeros(n, np.uint64)
    while window >> span.bit_length() - 1:
        if window & span:
            total = mix(total + level[at:at + n], seed + span)
            at += span
        if span * 2 <= window:
            level = mix(mix(level[:-span], seed + 7) + level[span:], seed + span)
        span *= 2
    return total


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _joined_sha(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _describe(window: int):
    """For each text: its number of words, the digest of its words and its landmarks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = Texts(batch.column(1))
            high, at = landmarks(texts.names, window)
            bounds = texts.split(at)
            place = (at - np.repeat(texts.starts, np.diff(bounds))).astype(np.int32)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(texts.counts),
                                   pa.array([_joined_sha(_words(t.as_py())) for t in batch.column(1)]),
                                   _lists(high.view(np.int64), bounds), _lists(place, bounds)],
                                  ["id", "row", "n_words", "digest", "names", "places"])
    return run


def _windows(window: int):
    """Names of the windows that hold a shared landmark between their fringes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = Texts(batch.column(1))
            n = len(texts.names) - window + 1
            if n <= 0:
                continue
            marks = batch.column(3)
            at = marks.flatten().to_numpy() + np.repeat(texts.starts, pc.list_value_length(marks).to_numpy())
            change = np.zeros(len(texts.names) + 1, np.int64)
            np.add.at(change, np.maximum(at - (window - FRINGE - 1), 0), 1)
            np.add.at(change, np.maximum(at - FRINGE + 1, 0), -1)
            text = np.repeat(np.arange(len(batch)), texts.counts + 1)[:n]
            inside = np.arange(n) + window <= (texts.starts + texts.counts)[text]
            found = np.flatnonzero((np.cumsum(change)[:n] > 0) & inside)
            names = [window_names(texts.names, window, seed)[found].view(np.int64) for seed in (1, 2)]
            own = pa.array(text[found])
            yield pa.record_batch([*map(pa.array, names), batch.column(0).take(own), batch.column(2).take(own),
                                   pa.array((found - texts.starts[text[found]]).astype(np.int32))],
                                  ["name", "check", "id", "row", "start"])
    return run


def _cut(window: int):
    """Each text without the words that its repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = _words(text.as_py())
                change = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                kept.append([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()])
            yield pa.record_batch([batch.column(0), pa.array(map(len, kept), pa.int64()),
                                   pa.array([b" ".join(k).decode("utf-8", "replace") for k in kept], pa.string())],
                                  ["row", "n_kept", "kept"])
    return run


def remove_repeats(documents: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept, kept_sha256`` of every document.

    A word goes if it lies in ``window`` consecutive words that also occur in a
    document with a smaller id; the input decides, not what is left of it. ``kept``
    is the rest, joined by single spaces; it is null where nothing was removed.
    Null and empty texts have no words. Rows that repeat an id take no words from
    each other. A row without an id keeps its words and takes none from others.

    Equal texts are handled once: all but the first go whole. Landmarks shared by
    different texts point out the windows worth comparing; those get a 128-bit
    name each, and the smallest id of every name decides.
    """
    if window <= 2 * FRINGE + 1:
        raise ValueError(f"a window needs more than {2 * FRINGE + 1} words")
    work = Workspace(documents.sparkSession, "repeats")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))  # tells apart texts that share an id
    facts = work.write("facts", texts.mapInArrow(
        _describe(window), "id long, row long, n_words long, digest string, names array<long>, places array<int>"))
    first = work.write("first", facts.groupBy("digest").agg(F.min("id").alias("first_id")))

    marks = facts.select("id", "row", F.xxhash64("digest").alias("text_key"), F.arrays_zip("names", "places").alias("marks"))
    marks = marks.select("id", "row", "text_key", F.inline("marks").alias("name", "place"))
    shared = work.write("shared", marks.groupBy("name").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"))
                        .where("a <> b").select("name"))
    hits = work.write("hits", marks.join(shared, "name").groupBy("id", "row").agg(F.collect_list("place").alias("places"))
                      .join(first, F.col("id") == F.col("first_id"), "left_semi").select("row", "places"))
    windows = work.write("windows", texts.join(hits, "row").select("id", "text", "row", "places")
                         .mapInArrow(_windows(window), "name long, check long, id long, row long, start int"))
    earliest = work.write("earliest", windows.groupBy("name", "check").agg(
        F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("name", "check", "least"))
    repeated = work.write("repeated", windows.join(earliest, ["name", "check"]).where("id > least")
                          .groupBy("row").agg(F.collect_list("start").alias("starts")))
    cut = work.write("cut", texts.join(repeated, "row").dropDuplicates(["row"]).select("row", "text", "starts")
                     .mapInArrow(_cut(window), "row long, n_kept long, kept string"))
    for name in ("shared", "hits", "windows", "earliest", "repeated"):
        work.remove(name)

    copy = (F.col("id") > F.col("first_id")) & (F.col("n_words") >= window)
    kept = F.when(copy, F.lit("")).otherwise(F.col("kept"))
    return (facts.select("id", "row", "n_words", "digest").join(first, "digest").join(cut, "row", "left").select(
        "id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        kept.alias("kept"), F.coalesce(F.sha2(kept, 256), "digest").alias("kept_sha256")))
