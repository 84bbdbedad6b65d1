"""Spelling variants: words one letter apart, and the commoner form that each one probably stands for.

Two words are near if their common beginning and common end together reach all
letters but one. Words that may be near share two of their three parts, so such
groups are compared whole, as padded matrices of letters. Groups of many words are
cut into blocks, and each pair of blocks is a task's work of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.sources.workspace import Workspace

# Latin letters of one byte in Latin-1, ASCII ones in lower case.
WORD = re.compile(r"[a-zÀ-ÿ]+")
PARTS = 3
# Words and letters that one block of a large group holds, about.
BLOCK_WORDS = 1024
BLOCK_LETTERS = 1 << 17
# Rows that one call compares, about, and pairs of words held at once.
BUCKET_ROWS = 50_000
PAIRS_AT_ONCE = 1 << 21


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """``word, n`` of the words with that many letters and occurrences; null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            words = [w for w in found if len(w) >= min_letters]
            yield pa.record_batch([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    counts = documents.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _parts(words: DataFrame) -> DataFrame:
    """Each word once for every group in which it may have near words.

    ``least`` is the length of the shorter word of a pair. Its letters are cut
    into ``PARTS`` parts; a pair belongs to the group of the part, from ``low`` to
    before ``high``, in which the two first differ.
    """
    size = F.length("word")
    keyed = words.withColumn("least", F.explode(F.array(size, size - 1))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    cut = lambda part: F.floor(F.col("least") * part / PARTS).cast("int")
    keyed = keyed.withColumn("low", cut(F.col("part"))).withColumn("high", cut(F.col("part") + 1))
    after = F.col("least") - F.col("high")
    end = F.when(after > 0, F.substring("word", size - after + 1, after)).otherwise("")
    return keyed.where("low < high").withColumn("group", F.xxhash64("least", "low", F.substring("word", F.lit(1), F.col("low")), end))


def near_matrix(left: np.ndarray, right: np.ndarray, least: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For groups of words, which two are one edit apart and first differ in their group's part.

    ``left`` and ``right`` hold the letters of each word, [group, word, letter],
    shifted to either end of ``least + 1`` columns.
    """
    def common(letters: np.ndarray) -> np.ndarray:
        total = np.zeros((*letters.shape[:2], letters.shape[1]), np.int16 if least < 30_000 else np.int64)
        alive = np.ones(total.shape, bool)
        for column in range(letters.shape[2]):
            alive &= letters[:, :, None, column] == letters[:, None, :, column]
            if not alive.any():
                break
            total += alive
        return total

    begin, end = common(left), common(right[:, :, ::-1])
    longer = left[:, :, -1] > 0
    either, both = longer[:, :, None] | longer[:, None, :], longer[:, :, None] & longer[:, None, :]
    first = np.minimum(begin, least - 1)
    near = (begin + end >= least - 1 + either) & ~both
    near &= (first >= low[:, None, None]) & (first < high[:, None, None])
    near[:, np.arange(left.shape[1]), np.arange(left.shape[1])] = False
    return near


def _compare(table: pa.Table) -> pa.Table:
    """For each word of some tiles: how many near words its tile has, and the commonest of them."""
    table = table.sort_by([("least", "ascending"), ("tile", "ascending"), ("n", "descending"), ("word", "ascending")])
    tile, least, side, low, high, n = (table.column(c).to_numpy() for c in ("tile", "least", "side", "low", "high", "n"))
    words = table.column("word").to_pylist()
    starts = np.flatnonzero(np.append(True, (np.diff(tile) != 0) | (np.diff(least) != 0)))
    sizes = np.diff(np.append(starts, len(tile)))
    width = 1 << np.ceil(np.log2(sizes)).astype(int)
    count, best = np.zeros(len(tile), np.int64), np.full(len(tile), -1)
    for letters, square in sorted(set(zip(least[starts].tolist(), width.tolist()))):
        own = np.flatnonzero((least[starts] == letters) & (width == square))
        step = max(1, PAIRS_AT_ONCE // square ** 2)
        for at in range(0, len(own), step):
            groups = own[at:at + step]
            place = starts[groups][:, None] + np.arange(square)
            real = np.arange(square) < sizes[groups][:, None]
            place = np.where(real, place, starts[groups][:, None])
            rows, where = np.unique(place, return_inverse=True)
            left = np.array([words[i] for i in rows], f"<U{letters + 1}").view(np.uint32).reshape(len(rows), letters + 1)
            right = np.where(left[:, -1:] > 0, left, np.roll(left, 1, axis=1))
            where = where.reshape(place.shape)
            near = near_matrix(left[where], right[where], letters, low[starts[groups]], high[starts[groups]])
            half = side[place]
            near &= real[:, None, :] & real[:, :, None] & ((half[:, :, None] == 0) | (half[:, :, None] != half[:, None, :]))
            found = near.any(axis=2)
            count[place[found]] = near.sum(axis=2)[found]
            best[place[found]] = np.take_along_axis(place, near.argmax(axis=2), axis=1)[found]
    has = np.flatnonzero(count)
    return pa.table({"word": pa.array([words[i] for i in has], pa.string()), "n_near": count[has], "form_n": n[best[has]],
                     "form": pa.array([words[i] for i in best[has]], pa.string())})


def near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """``word, n_near, form, form_n`` of each of ``words(word, n)`` that has near words; ``form`` is the commonest.

    Ties go to the first word in code-point order.
    """
    groups = work.write("groups", _parts(words))
    sizes = groups.groupBy("group", "least").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_WORDS, F.col("members") * F.col("least") / BLOCK_LETTERS))
    sizes = work.write("sizes", sizes.select("group", F.least(blocks, "members").cast("int").alias("blocks")))
    own, other = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"), F.col("other")
    tiles = groups.join(sizes, "group").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(other == F.col("own"), 0).when(other > F.col("own"), 1).otherwise(2)
    tiles = work.write("tiles", tiles.select(
        "word", "n", "least", "low", "high", side.alias("side"),
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("tile")))
    buckets = tiles.count() // BUCKET_ROWS + 1
    found = tiles.groupBy(F.pmod("tile", F.lit(buckets))).applyInArrow(_compare, "word string, n_near long, form_n long, form string")
    first = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    found = work.write("near", found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")))
    for name in ("groups", "sizes", "tiles"):
        work.remove(name)
    return found.select("word", "n_near", "first.form", (-F.col("first.rank")).alias("form_n"))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """``word, root``: the end of the chain of ``forms(word, form)``, halving all chains each time.

    A form occurs more often than its word, so chains end.
    """
    roots, step = work.write("roots-0", forms.select("word", F.col("form").alias("root"))), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        roots = work.write(f"roots-{step + 1}", joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        work.remove(f"roots-{step}")
        step += 1
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3, min_ratio: int = 2, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each word of the texts, as ``count_words`` counts them.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. The commonest of them is
    the word's ``form`` if it occurs ``min_ratio`` times as often, else null. ``root`` follows forms to the
    last one; a word without a form is its own root.
    """
    if min_ratio < 2 or min_letters < PARTS + 1:
        raise ValueError(f"forms need twice a word's count, words {PARTS + 1} letters")
    work = Workspace(documents.sparkSession, "spelling")
    words = work.write("words", count_words(documents, min_letters, min_count, text_col))
    near = near_words(words, work)
    common = F.col("form_n") >= min_ratio * F.col("n")
    joined = work.write("forms", words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")))
    roots = _roots(joined.where("form is not null"), work)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
