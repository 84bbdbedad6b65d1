"""Stretches of a text in which the same words come round again and again.

A run has period q if words q apart are equal. Runs of small period show when a
text is compared with itself a few words on. Larger periods come from
synchronising positions: places chosen by a hash of the words that follow, so
equal surroundings have equal places. A run therefore holds two chosen places one
period apart with equal contexts, and neighbouring equal contexts propose periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.repeats import LAST, SLICE, Texts, mix

# A run repeats its period this often at least. The proof in ``proposed_periods`` needs three.
REPEATS = 3
# Periods up to this one are compared directly; the first scale begins there. A power of two.
SMALL_PERIOD = 8


def _least_around(values: np.ndarray, width: int) -> np.ndarray:
    """Where a value is the least of some ``width`` neighbouring ones that hold it."""
    def sliding(row, best):
        span = 1
        while span * 2 <= width:
            row, span = best(row[:-span], row[span:]), span * 2
        return best(row[:span - width], row[width - span:]) if span < width else row

    padded = np.full(len(values) + 2 * (width - 1), LAST)
    padded[width - 1:width - 1 + len(values)] = values
    return np.flatnonzero(sliding(sliding(padded, np.minimum), np.maximum) == values)


def proposed_periods(names: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and the periods above ``SMALL_PERIOD`` that they may have, for texts of up to ``longest`` words.

    Each scale s covers the periods above s and up to 2s in two halves. Contexts
    have c words, the longest period of the half, and of each w neighbouring ones the
    least is chosen. A run of three periods p holds two equal windows p apart, as
    w + c - 1 <= 2p; both choose a context at the same place. An equal context in between
    would give the run a shorter period, since c >= p. So the two are neighbours.
    """
    half, scale = names, 1
    level = names
    while REPEATS * (scale + 1) <= longest:
        double = mix(mix(level[:-scale], 1) + level[scale:], 2)
        if scale >= SMALL_PERIOD:
            middle = mix(mix(level[:len(half) - scale], 3) + half[scale:], 4)
            for context, low, high, width in ((middle, scale, scale * 3 // 2, scale // 2), (double, scale * 3 // 2, scale * 2, scale)):
                chosen = _least_around(context, width)
                order = np.argsort(context[chosen], kind="stable")
                place, name = chosen[order], context[chosen][order]
                period = np.diff(place)
                fits = (name[1:] == name[:-1]) & (period > low) & (period <= high)
                yield place[:-1][fits], period[fits]
        half, level, scale = level, double, scale * 2


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal."""
    at, size = 0, 64
    while at < len(a):
        differ = a[at:at + size] != b[at:at + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, size * 2
    return len(a)


def find_runs(names: np.ndarray, longest: int, min_words: int) -> np.ndarray:
    """``start, length, period`` of each run, by start and period.

    Of all periods that a stretch has, the smallest counts. The others are its
    multiples and belong to the same stretch.
    """
    found: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(min_words, REPEATS * period):
            found[start, end] = min(period, found.get((start, end), period))

    for period in range(1, min(SMALL_PERIOD, longest // REPEATS) + 1):
        same = np.flatnonzero(names[period:] == names[:-period])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            for a, b in zip(same[np.append(0, breaks + 1)].tolist(), same[np.append(breaks, len(same) - 1)].tolist()):
                add(a, b + 1 + period, period)
    proposed = {(d, i) for places, periods in proposed_periods(names, longest) for d, i in zip(periods.tolist(), places.tolist())}
    seen = (0, 0)
    for period, place in sorted(proposed):
        if seen[0] == period and place < seen[1]:
            continue  # in the stretch looked at last
        end = place + _agree(names[place:-period], names[place + period:])
        start = place - _agree(names[:place][::-1], names[period:place + period][::-1])
        add(start, end + period, period)
        seen = (period, end)
    return np.array(sorted((a, b - a, p) for (a, b), p in found.items()), np.int64).reshape(-1, 3)


def periodic_runs(documents: DataFrame, min_words: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, runs, kept`` of every document.

    ``runs`` lists the stretches of at least ``min_words`` words and three periods, as ``start``
    (a word's number from 0), ``length`` and ``period`` in words, by start, then period. ``kept`` holds
    the text's words, joined by single spaces, without those that lie in a run beyond its first
    period. Words end at ASCII white space and must be equal in every character.
    Null and empty texts have no runs and keep an empty text. Rows are judged one by one, repeated ones too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                texts = Texts(batch.column(1))
                gaps = texts.starts + texts.counts
                texts.names[gaps] = mix(np.arange(len(gaps), dtype=np.uint64), 9)  # no run crosses texts
                runs = find_runs(texts.names, int(texts.counts.max(initial=0)), min_words)
                bounds = np.searchsorted(runs[:, 0], np.append(texts.starts, len(texts.names)))
                kept = []
                for number, text in enumerate(batch.column(1)):
                    words = (text.as_py() or "").encode().split()
                    drop = np.zeros(len(words), bool)
                    own = runs[bounds[number]:bounds[number + 1]]
                    own[:, 0] -= texts.starts[number]
                    for start, length, period in own.tolist():
                        drop[start + period:start + length] = True
                    kept.append(b" ".join([words[i] for i in np.flatnonzero(~drop)] if len(own) else words).decode())
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), fields),
                                       pa.array(kept, pa.string())], ["id", "runs", "kept"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, runs array<struct<start: long, length: long, period: long>>, kept string")


def run_digest(documents: DataFrame, min_words: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its number of runs, the run that repeats most often, and digests of all runs and of the kept words.

    Of runs that repeat equally often the first counts. Without runs its columns are null.
    """
    def first(run):
        return F.struct((run["length"] / run["period"]).alias("repeats"), -run["start"], -run["period"], run.alias("run"))

    found = periodic_runs(documents, min_words, id_col, text_col)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", first))["run"]
    return found.withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
