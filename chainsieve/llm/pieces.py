"""SentencePiece encoding and decoding as shortest paths through a weighted transducer."""

from __future__ import annotations

import gc
import math
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BLANK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Encoded words that a worker remembers; the store starts anew when it is full.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 48
MODEL_FILE = "piece_bpe_32k.model"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


def read_model(model: bytes) -> tuple[list[tuple[str, float, int]], int, bool]:
    """Pieces with scores and types, the kind of model, and whether it puts a blank in front of a text."""
    pieces, kind, prefix = [], UNIGRAM, True
    for field, value in _fields(model):
        if field == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif field == 2:
            kind = dict(_fields(value)).get(3, UNIGRAM)
        elif field == 3:
            rules = dict(_fields(value))
            prefix = bool(rules.get(3, 1))
            if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
                raise ValueError("only models that keep all characters and white space are supported")
    if kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and merge models are supported")
    return pieces, kind, prefix


def piece_bytes(pieces: list[tuple[str, float, int]]) -> list[bytes]:
    """What each id stands for in a text; nothing for control pieces."""
    return [bytes([int(p[3:5], 16)]) if t == BYTE else p.replace(BLANK, " ").encode() if t in (NORMAL, USER) else b""
            for p, _, t in pieces]


class PieceTransducer:
    """A model's normaliser, pieces and byte fallback as one transducer.

    Reading a text, it first puts a blank in front and turns spaces into blanks.
    Each piece is an arc that reads its characters and writes its id; a
    character that no piece holds goes over arcs that write its UTF-8 bytes. An
    arc costs the piece's negative score, and costs add up, so the cheapest path
    is the tropical shortest path. In a model of merges an arc may only follow
    one that it fits: two pieces fit if merging their characters in order of
    score gives just these two. Other continuations cost infinity, which leaves
    one path for each text, the one that merging finds.
    """

    def __init__(self, pieces: list[tuple[str, float, int]], kind: int = BPE, prefix: bool = True):
        self.kind, self.prefix = kind, prefix
        self.ids = {p: i for i, (p, _, t) in enumerate(pieces) if t in (NORMAL, USER)}
        self.cost = {p: -pieces[i][1] for p, i in self.ids.items()}
        unknown = next((i for i, p in enumerate(pieces) if p[2] == UNKNOWN), 0)
        self.bytes = [unknown] * 256
        for i, (p, _, t) in enumerate(pieces):
            if t == BYTE:
                self.bytes[int(p[3:5], 16)] = i
        self.fallback = max(self.cost.values(), default=0.0) + 10
        self.made_of: dict[str, tuple[str, str]] = {}
        if kind == BPE:
            words = [p for p in self.ids if p.strip(BLANK)]
            blanks = {self.cost[p] for p in self.ids if not p.strip(BLANK)}
            if len(blanks) > 1 or blanks and words and min(blanks) <= max(self.cost[p] for p in words):
                raise ValueError("runs of blanks must merge after all other pieces, the leftmost first")
            self.made_of = {p: parts[-1] for p in words if len(p) > 1 and len((parts := self._merge(p))[0]) == 1}
        arcs = {p for p in self.ids if kind == UNIGRAM or len(p) == 1 or p in self.made_of}
        self.arcs = {p[:n]: None for p in arcs for n in range(1, len(p) + 1)} | {p: self.ids[p] for p in arcs}
        # The longest piece that each start of a piece begins with.
        self.shorter: dict[str, str] = {}
        for start in sorted(self.arcs, key=len):
            self.shorter[start] = start if self.arcs[start] is not None else self.shorter.get(start[:-1], "")
        self.trie, self.widest = ahocorasick.Automaton(), max(map(len, self.arcs), default=1)
        for piece in arcs:
            self.trie.add_word(piece, 0)
        self.fits = lru_cache(1 << 18)(self._fits)

    @classmethod
    def load(cls, model: bytes) -> PieceTransducer:
        """Compile a SentencePiece model file's bytes."""
        return cls(*read_model(model))

    def _merge(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Merge a short text's characters, best score first and leftmost first; also the last pair merged."""
        parts, last = list(text), ("", "")
        while True:
            pairs = [(self.cost[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.cost]
            if not pairs:
                return parts, last
            i = min(pairs)[1]
            last = parts[i], parts[i + 1]
            parts[i:i + 2] = ["".join(last)]

    def blanks(self, count: int) -> list[int]:
        """Ids of a run of blanks, in which the leftmost pair always merges first."""
        run: list[str] = []
        for _ in range(count):
            run.append(BLANK)
            while len(run) > 1 and run[-2] + run[-1] in self.ids:
                run[-2:] = [run[-2] + run[-1]]
        return [i for p in run for i in self.shortest_path(p)] if BLANK not in self.ids else [self.ids[p] for p in run]

    def _fits(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before the merges that make ``left`` and ``right``.

        Takes back the merges at the border from the latest to the first.
        """
        made, cost, before, ties = self.made_of, self.cost, math.inf, False
        while True:
            across = cost.get(left + right)
            if across is not None and (across < before or ties and across == before):
                return False
            a = cost[left] if left in made else -math.inf
            b = cost[right] if right in made else -math.inf
            if a == b == -math.inf:
                return True
            if b >= a:
                before, ties, right = b, True, made[right][0]
            else:
                before, ties, left = a, False, made[left][1]

    def _arcs_from(self, text: str, start: int) -> list[str]:
        """What arcs can read from ``start`` on, the shortest first; at least one character."""
        arcs, end, found = self.arcs, start + 1, []
        piece = text[start:end]
        if arcs.get(piece) is None:
            found.append(piece)
        while piece in arcs:
            if arcs[piece] is not None:
                found.append(piece)
            if end == len(text):
                break
            end += 1
            piece = text[start:end]
        return found

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the cheapest path over ``text``, in which blanks stand for spaces."""
        path = self._only_path(text) if self.kind == BPE else self._cheapest_path(text)
        if all(map(self.ids.__contains__, path)):
            return [self.ids[p] for p in path]
        return [i for p in path for i in ([self.ids[p]] if p in self.ids else
                                          [self.bytes[b] for b in p.encode("utf-8", "replace")])]

    def _only_path(self, text: str) -> list[str]:
        """The one path of finite cost, by trying long arcs first.

        Arcs that fit each other up to some place are the merged form of the text
        up to there, so a place is reached in one way only: once it proves a dead
        end, it stays one.
        """
        fits, shorter, dead = self.fits, self.shorter, set()
        path: list[str] = []
        at, fresh = 0, True
        while at < len(text):
            if fresh:
                piece = shorter.get(text[at:at + self.trie.longest_prefix(text[at:at + self.widest])]) or text[at]
            while piece and (at + len(piece) in dead or path and not fits(path[-1], piece)):
                piece = shorter.get(piece[:-1])
            fresh = bool(piece)
            if fresh:
                path.append(piece)
                at += len(piece)
            else:
                dead.add(at)
                back = path.pop()
                at -= len(back)
                piece = shorter.get(back[:-1])
        return path

    def _cheapest_path(self, text: str) -> list[str]:
        """The path of least total cost, place by place; of equal ones the one found first."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(math.inf, 0)] * len(text)
        for start in range(len(text)):
            for piece in self._arcs_from(text, start):
                total = best[start][0] + self.cost.get(piece, self.fallback)
                if total < best[start + len(piece)][0]:
                    best[start + len(piece)] = (total, start)
        path, at = [], len(text)
        while at:
            path.append(text[best[at][1]:at])
            at = best[at][1]
        return path[::-1]


class Encoder(dict):
    """Encodes texts word by word; holds the ids of words seen so far.

    No piece has a blank after another character, so every word with the blanks
    before it has a path of its own. Line breaks are cut off where no piece holds one.
    """

    def __init__(self, transducer: PieceTransducer):
        super().__init__()
        self.transducer = transducer
        if any(BLANK in p.lstrip(BLANK) for p in transducer.ids):
            raise ValueError("pieces that span words are not supported")
        line = "" if any("\n" in p for p in transducer.ids) else "\n"
        self.words = re.compile(f" *[^ {line}]+| +" + ("|\n" if line else "")).findall

    def __missing__(self, word: str) -> bytes:
        t, bare = self.transducer, word.lstrip(" ")
        blanks = len(word) - len(bare)
        ids = t.shortest_path(BLANK * min(blanks, 1) + bare) if bare else []
        if t.kind == BPE and blanks:
            if bare and ids[0] != t.ids.get(BLANK):
                blanks -= 1
            elif bare:
                ids = ids[1:]
            ids = t.blanks(blanks) + ids
        elif blanks > 1 or not bare:
            ids = t.shortest_path(BLANK * blanks + bare)
        found = np.array(ids, np.int32).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for null and for the empty text."""
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(BLANK, " ")
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(" " * self.transducer.prefix + text))), np.int32)


class Decoder:
    """The bytes of all pieces in one row, so that ids turn into text by look-up."""

    def __init__(self, outputs: list[bytes], prefix: bool):
        self.prefix, self.data = prefix, np.frombuffer(b"".join(outputs), np.uint8)
        self.sizes = np.fromiter(map(len, outputs), np.int64, len(outputs))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for."""
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        data = self.data[np.repeat(self.starts[ids] - before, sizes) + np.arange(sizes.sum())].tobytes()
        return data[self.prefix and data[:1] == b" ":].decode("utf-8", "replace")


def _model(name: str) -> bytes:
    with open(SparkFiles.get(name), "rb") as file:
        return file.read()


@lru_cache(1)
def _encoder(name: str) -> Encoder:
    return Encoder(PieceTransducer.load(_model(name)))


@lru_cache(1)
def _decoder(name: str) -> Decoder:
    pieces, _, prefix = read_model(_model(name))
    return Decoder(piece_bytes(pieces), prefix)


def _shared(documents: DataFrame, model: str | None) -> str:
    """Send the model file to all executors; its name there."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    documents.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(documents: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, ids`` of every document; ``ids`` are the piece ids of the whole text.

    ``model`` is the path of a SentencePiece model, by default the one in the
    folder that ``TOKENIZER_DIR`` names. Null and empty texts have no ids.
    """
    name = _shared(documents, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        gc.disable()  # encoding makes no cycles; looking for them in the large tables takes a third of the time
        try:
            for batch in batches:
                for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                    ids = [encoder.encode(t.as_py()) for t in part.column(1)]
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    yield pa.record_batch([part.column(0), part.column(1), pa.ListArray.from_arrays(
                        pa.array(ends), pa.array(np.concatenate(ids)))], ["id", "text", "ids"])
        finally:
            gc.enable()

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, text string, ids array<int>"))


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that its ``ids`` stand for; null ids give the empty text."""
    name = _shared(encoded, model)
    rows = encoded.drop("decoded")
    at = rows.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(name)
        for batch in batches:
            texts = [decoder.decode(ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)) for ids in batch.column(at)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("decoded", StringType())]))
