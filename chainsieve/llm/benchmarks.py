"""Benchmark items in training texts: find their words, cut them out or drop the text.

A generalised suffix automaton holds every word sequence that occurs in an item.
A document's words run through it once; the automaton always knows the longest
sequence ending at the current word that some item has too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsieve.sources.workspace import Workspace

# Item words in one automaton, about 300 MB. Larger benchmarks take several passes.
PACK_WORDS = 1_000_000
# Longer items are cut into pieces that overlap, so every window lies in one piece.
PIECE_WORDS = 10_000
# Neighbouring words that are looked up before a text is read word by word.
PROBE_WORDS = 3
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# ASCII letters in lower case, other ASCII characters but digits as blanks.
NORMAL = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Letters and digits in a row, ASCII letters in lower case; every other character beyond ASCII counts as a letter."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class ItemAutomaton:
    """All word sequences of some items, with the items that have each window.

    A window is ``window`` consecutive words of an item; an item of fewer words is
    one window itself. States are numbered; state 0 is the empty sequence. ``size`` is the
    longest sequence of a state, ``link`` the state of its longest suffix that
    occurs in more places.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.go: list[dict[bytes, int]] = [{}]
        self.size, self.link = [0], [-1]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._name_windows(items)

    def _state(self, size: int, link: int, go: dict[bytes, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.go.append(go)
        return len(self.size) - 1

    def _reached(self, state: int, word: bytes) -> int:
        """The state of ``state``'s longest sequence and ``word``; splits a state that also holds longer ones."""
        found = self.go[state][word]
        if self.size[found] == self.size[state] + 1:
            return found
        part = self._state(self.size[state] + 1, self.link[found], dict(self.go[found]))
        self.link[found] = part
        while state >= 0 and self.go[state].get(word) == found:
            self.go[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.go[state]:
            return self._reached(state, word)
        new = self._state(self.size[state] + 1, 0, {})
        while state >= 0 and word not in self.go[state]:
            self.go[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._reached(state, word)
        return new

    def _name_windows(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """``items`` of each window's state, and for every state where to look for the windows that end there.

        ``full`` is the state of the last ``window`` words, ``short`` the nearest
        state, up the links, of a whole item with fewer words, ``least`` the
        shortest match that ends in a window.
        """
        count = len(self.size)
        ends = {}
        self.items: dict[int, set[str | None]] = {}
        for name, words in items:
            if len(words) < self.window:
                state = 0
                for word in words:
                    state = self.go[state][word]
                ends[state] = True
                self.items.setdefault(state, set()).add(name)
        self.full, self.short, self.least = list(range(count)), [0] * count, [self.window] * count
        for state in sorted(range(1, count), key=self.size.__getitem__):
            up = self.link[state]
            if self.size[up] >= self.window:
                self.full[state] = self.full[up]
            self.short[state] = state if state in ends else self.short[up]
            self.least[state] = min(self.least[up], self.size[state]) if state in ends else self.least[up]
        shortest = min((len(words) for _, words in items), default=self.window)
        self.probe = min(PROBE_WORDS, shortest, self.window)
        self.stride = min(shortest, self.window) - self.probe + 1
        for name, words in items:
            state = 0
            for number, word in enumerate(words, 1):
                state = self.go[state][word]
                if number >= self.window:
                    self.items.setdefault(self.full[state], set()).add(name)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Where ``words`` hold windows, as ordered ``(start, end)`` that may touch, and the items that have them.

        A window covers all ``probe`` words at one of every ``stride`` places, so the words
        between two places go unread unless the words at one of them occur in an item.
        """
        go, link, size, least, probe, stride = self.go, self.link, self.size, self.least, self.probe, self.stride
        spans: list[tuple[int, int]] = []
        states: set[int] = set()
        end = 0
        for place in range(0, len(words) - probe + 1, stride):
            if place + probe <= end:
                continue
            state = 0
            for word in words[place:place + probe]:
                state = go[state].get(word)
                if state is None:
                    break
            if state is None:
                continue
            end = max(place - stride + 1, 0)
            state = length = 0
            for word in words[end:]:
                end += 1
                step = go[state].get(word)
                while step is None and state:
                    state = link[state]
                    length = size[state]
                    step = go[state].get(word)
                if step is not None:
                    state = step
                    length += 1
                    if length >= least[state]:
                        self._note(state, length, end, spans, states)
                if length < probe and end >= place + probe:
                    break
        return spans, set().union(*(self.items[s] for s in states))

    def _note(self, state: int, length: int, end: int, spans: list[tuple[int, int]], states: set[int]) -> None:
        """Add the windows that end at ``end`` with the last ``length`` words."""
        covered = 0
        if length >= self.window:
            covered = length
            states.add(self.full[state])
        whole = self.short[state]
        while whole:
            if self.size[whole] <= length:
                covered = max(covered, self.size[whole])
                states.add(whole)
            whole = self.short[self.link[whole]]
        start = end - covered
        while spans and spans[-1][1] >= start:
            had = spans.pop()
            start, end = min(start, had[0]), max(end, had[1])
        spans.append((start, end))


def join_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _packs(items: DataFrame, window: int, id_col: str, text_col: str, work: Workspace) -> Iterator[ItemAutomaton]:
    """Automata that hold all items together, each of about ``PACK_WORDS`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                starts = range(0, max(len(words) - window, 0) + 1, PIECE_WORDS)
                pieces = [words[at:at + PIECE_WORDS + window - 1] for at in starts] if words else []
                yield pa.record_batch([pa.array([name] * len(pieces), pa.string()), pa.array(map(len, pieces), pa.int64()),
                                       pa.array(pieces, pa.list_(pa.binary()))], ["name", "size", "words"])

    texts = items.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
    pieces = work.write("items", texts.mapInArrow(run, "name string, size long, words array<binary>"))
    packs = -(-(pieces.agg(F.sum("size")).first()[0] or 0) // PACK_WORDS) or 1
    for pack in range(packs):
        own = pieces.where(F.pmod(F.xxhash64("name", "words"), F.lit(packs)) == pack).collect()
        yield ItemAutomaton(((r["name"], [bytes(w) for w in r["words"]]) for r in own), window)


def _marked(documents: DataFrame, items: DataFrame, window: int, text_col: str, row: F.Column, keep_text: bool,
            item_id: str, item_text: str) -> DataFrame:
    """``row, n_words, spans, items`` of each document, and ``text`` if asked for.

    Every pack of items takes one pass over the texts and adds to what the passes
    before it found.
    """
    if window < 1:
        raise ValueError("a window needs a word at least")
    spark = documents.sparkSession
    work = Workspace(spark, "benchmarks")
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    found = documents.select(row.alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                             F.array().cast(spans).alias("spans"), F.array().cast("array<string>").alias("items"))

    def mark(automaton):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, places, names = [], [], []
                for text, had, known in zip(batch.column(1), batch.column(3), batch.column(4)):
                    words = words_of(text.as_py())
                    new, has = automaton.value.find(words)
                    sizes.append(len(words))
                    places.append([{"start": a, "end": b} for a, b in join_spans(
                        [*new, *((s["start"], s["end"]) for s in had.as_py())])] if new else had.as_py())
                    names.append(sorted((has - {None}) | set(known.as_py())))
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                       pa.array(places, batch.schema.field("spans").type),
                                       pa.array(names, batch.schema.field("items").type)], batch.schema.names)
        return run

    for number, automaton in enumerate(_packs(items, window, item_id, item_text, work)):
        if number:
            found = work.write(f"pass-{number}", found)
            work.remove(f"pass-{number - 1}")
        found = found.mapInArrow(mark(spark.sparkContext.broadcast(automaton)), found.schema)
    return found if keep_text else found.drop("text")


def find_items(documents: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``id, n_words, spans, items``: where each document holds words of ``items``.

    ``spans`` are word numbers ``start`` to before ``end`` that lie in ``window``
    consecutive words of an item, or in a whole item of fewer words. ``items``
    lists the ids of those items as text, in order. Null and empty texts have no
    words. Items that share an id count as one; one without an id marks words but
    isn't listed. Repeated documents are all judged.
    """
    found = _marked(documents, items, window, text_col, F.col(id_col), False, item_id, item_text)
    return found.withColumnRenamed("row", "id")


def remove_items(documents: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5,
                 text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``documents`` without words of ``items``; columns stay as they are.

    What ``find_items`` marks is cut out of the texts. A document goes whole if
    that is more than ``max_share`` of its words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                if spans:
                    places = [m.span() for m in WORD.finditer(text)]
                    bounds = [0, *(x for s in spans for x in (places[s["start"]][0], places[s["end"] - 1][1])), len(text)]
                    text = "".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                texts.append(text)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    others = F.struct(F.lit(0).alias("-"), *(F.col(f"`{c}`") for c in documents.columns if c != text_col))
    found = _marked(documents, items, window, text_col, others, True, item_id, item_text)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = found.where(hit <= F.lit(max_share) * F.col("n_words"))
    schema = T.StructType([kept.schema["row"], T.StructField("text", T.StringType())])
    return kept.mapInArrow(cut, schema).select(
        *(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))
