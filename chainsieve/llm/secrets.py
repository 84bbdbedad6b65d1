"""Secret scans: regular expressions narrowed by an inverted index of trigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Alternatives of a literal part that are followed one by one; beyond it the part ends.
MAX_STRINGS = 32
REDACTED = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


def _private_key() -> str:
    """A PEM key from its BEGIN line to its END line, or to the end of its base64 lines if that is missing.

    Lines may be indented, quoted, marked as comments or changes, or joined by
    spaces or a written-out ``\\n``. Repeats never give back what they took, so a
    scan takes linear time.
    """
    name, base64 = "[A-Z ]*PRIVATE KEY-----", r"(?:[A-Za-z0-9+/=]|\\/)"
    line_end, edge = r"(?:\r?\n|(?:\\r)?\\n)", r"""[\x20\t"'`,;>#*|+]"""
    gap = f"(?:{line_end}|{edge})"
    whole = rf"""(?:[A-Za-z0-9+/=\s"'`,;:&<>#*|\\]|-(?!-))*+-{{5,}}END {name}"""
    headers = rf"(?:(?:{gap}*+(?:Proc-Type|DEK-Info):\x20*[\w,-]++)++(?:{line_end}(?={line_end}))?+)?+"
    lines = rf"(?:{gap}++{base64}{{32,}}+|{line_end}{edge}*+{base64}++(?={edge}*+(?:{line_end}|\Z)))*+"
    return f"-----BEGIN {name}(?:{whole}|{headers}{lines})"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", _private_key()),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


def _parts(tokens) -> list[frozenset[str] | None]:
    """What every match holds, in order: sets of strings of which one occurs, and None for anything else."""
    found: list[frozenset[str] | None] = []
    for name, value in tokens:
        if name is op.LITERAL:
            found.append(frozenset({chr(value)}))
        elif name is op.IN and all(k is op.LITERAL for k, _ in value):
            found.append(frozenset(chr(v) for _, v in value))
        elif name is op.SUBPATTERN:
            found += _parts(value[3])
        elif name is op.BRANCH:
            ways = [_joined(_parts(way)) for way in value[1]]
            whole = all(len(way) == 1 and way[0] is not None for way in ways)
            found.append(frozenset().union(*(way[0] for way in ways)) if whole else None)
        elif name in (op.MAX_REPEAT, op.MIN_REPEAT):
            low, high, inner = value
            once = _joined(_parts(inner))
            if high == 1 and len(once) == 1 and once[0] is not None:
                found.append(once[0] | {""} if low == 0 else once[0])
            else:
                found += [*(once if low else []), None]
        elif name is not op.AT:
            found.append(None)
    return found


def _joined(parts: list[frozenset[str] | None]) -> list[frozenset[str] | None]:
    """Join neighbouring sets while their combinations stay few."""
    out: list[frozenset[str] | None] = [frozenset({""})]
    for part in parts:
        last = out[-1]
        if part is None or last is None or len(part) * len(last) > MAX_STRINGS:
            out.append(part)
        else:
            out[-1] = frozenset(a + b for a, b in product(last, part))
    return [p for p in out if p != frozenset({""})] or [frozenset({""})]


def trigram_query(rule: Rule) -> list[list[frozenset[str]]]:
    """The rule's Boolean query: of each entry one set must occur whole. Empty: the rule has no mandatory trigrams.

    Trigrams are in lower case, so the query holds for rules of either case.
    """
    clauses = []
    for part in _joined(_parts(parser.parse(rule.pattern))):
        sets = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in part or [""]}
        if all(sets):
            clauses.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
    return clauses


class Scanner:
    """Finds the spans of all rules in a batch of texts.

    A batch is a segment with an index of its own: a posting list, as a bitmap
    over the batch, for every trigram that some rule needs.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule)) for rule in rules]
        self.trigrams = sorted({t for *_, query in self.rules for clause in query for s in clause for t in s})

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """For each rule, the rows whose postings meet its query."""
        lower = pc.ascii_lower(texts)
        postings = {t: pc.fill_null(pc.match_substring(lower, t), False).to_numpy(zero_copy_only=False)
                    for t in self.trigrams}
        hits = []
        for *_, query in self.rules:
            rows = np.ones(len(texts), bool)
            for clause in query:
                rows &= np.logical_or.reduce([np.logical_and.reduce([postings[t] for t in s]) for s in clause])
            hits.append(np.flatnonzero(rows))
        return hits

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text, ``(start, end, number of the rule)`` in that order; offsets are code points."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for k, ((rule, pattern, _), rows) in enumerate(zip(self.rules, self.candidates(texts))):
            for i in rows.tolist():
                for m in pattern.finditer(texts[i].as_py() or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), m.end(), k))
        for spans in found:
            spans.sort(key=lambda s: (s[0], s[2]))
        return found


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id, spans`` of every document; ``spans`` is an array of ``kind, start, end``, by start and rule.

    Null texts count as empty; documents without secrets have no spans.
    """
    kind = "array<struct<kind:string,start:long,end:long>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, b, k in one]
                     for one in scanner.spans(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(spans, arrow)], ["id", "spans"])

    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id long, spans {kind}"))


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = REDACTED) -> DataFrame:
    """``documents`` with every found span of ``text`` replaced by ``mark``; overlapping spans become one mark.

    All rows and columns stay; ``n_chars``, where there is one, is counted anew for changed texts.
    """
    schema = documents.schema
    at = schema.fieldNames().index("text")

    def cut(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, done = [], 0
        for a, b, _ in spans:
            if a >= done:
                out += [text[done:a], mark]
            done = max(done, b)
        return "".join(out) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = batch.column(at)
            new = [cut(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, scanner.spans(texts))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, texts.type))

    changed = documents.mapInArrow(run, schema)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("text").contains(mark), F.length("text").cast("long"))
                                     .otherwise(F.col("n_chars")).cast(schema["n_chars"].dataType))
    return changed
