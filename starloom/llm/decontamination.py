"""Benchmark items inside training texts, found with a generalised suffix automaton.

The automaton accepts every stretch of words of every item.  A text is read once, word by word; the
state tells the longest stretch of some item that ends at the current word.  Where that is as long as
a window, the text repeats part of an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from .batches import byte_spans, text_bytes

WINDOW_WORDS = 10
MOST_HIT = 0.5
PART_WORDS = 100_000
PIECE_WORDS = 10_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bytes of words stay, in lower case; every other byte becomes a space.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
WORD = re.compile(rb"[^ ]+")
SPANS = "array<struct<start:bigint,length:bigint>>"


class SuffixAutomaton:
    """All stretches of words of the items, with the items that each window belongs to."""

    def __init__(self, window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, dict[int, set[str]]] = {}  # state -> length of the window -> items
        self.ending: list[int] = []  # state -> the nearest suffix that is a short item, or 0

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` followed by ``word`` alone, apart from longer stretches."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        """Accept all stretches of ``words``."""
        last = 0
        for text in words:
            word = self.words.setdefault(text, len(self.words))
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def label(self, item: str | None, words: list[bytes]) -> None:
        """Note which windows ``item`` has; call after all items were added."""
        size = min(self.window, len(words))
        state = 0
        for i, text in enumerate(words):
            state = self.next[state][self.words[text]]
            if i + 1 >= size:
                own = self.items.setdefault(self.suffix(state, size), {}).setdefault(size, set())
                if item is not None:
                    own.add(item)

    def finish(self) -> "SuffixAutomaton":
        """Note for each state the nearest suffix that ends a short item; call last."""
        self.ending = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            short = any(size < self.window for size in self.items.get(state, ()))
            self.ending[state] = state if short else self.ending[self.link[state]]
        return self

    def suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a stretch in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Where ``words`` repeat windows, as start and end of joined spans, and of which items."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        following, link, length, ending, window = self.next, self.link, self.length, self.ending, self.window
        state = matched = 0
        for i, word in enumerate(map(self.words.get, words)):
            if word is None:
                state = matched = 0
                continue
            to = following[state].get(word)
            while to is None:
                state = link[state]
                matched = length[state]
                to = following[state].get(word)
            state, matched = to, matched + 1
            longest = 0
            if matched >= window:
                longest = window
                items |= self.items[self.suffix(state, window)][window]
            short = ending[state]
            while short:
                for size, own in self.items[short].items():
                    if size < window and size <= matched:
                        longest = max(longest, size)
                        items |= own
                short = ending[link[short]]
            if longest:
                start = i + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


def _items(benchmark: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """The words of all items, long ones in pieces that overlap so that no window is cut."""
    words = F.split(F.translate(F.col(text_column), UPPER, UPPER.lower()), SEPARATORS)
    rows = benchmark.select(F.col(id_column).cast("string").alias("item"), F.filter(words, lambda w: w != "").alias("words"))
    rows = rows.where("size(words) > 0").distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)), F.lit(PIECE_WORDS))
    pieces = F.transform(starts, lambda start: F.slice("words", start, PIECE_WORDS + window - 1))
    return rows.select("item", F.explode(pieces).alias("words"))


def _automaton(pieces: DataFrame, part: int, parts: int, window: int) -> SuffixAutomaton:
    """The automaton of one part of the items' pieces."""
    own = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()
    automaton, texts = SuffixAutomaton(window), [[word.encode() for word in row.words] for row in own]
    for words in texts:
        automaton.add(words)
    for row, words in zip(own, texts):
        automaton.label(row.item, words)
    return automaton.finish()


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(text: bytes, folded: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what lies between them."""
    at = [found.span() for found in WORD.finditer(folded)]
    kept, place = [], 0
    for start, end in spans:
        kept.append(text[place : at[start][0]])
        place = at[end - 1][1]
    return b"".join([*kept, text[place:]])


def _found(rows: DataFrame, text_column: str, index, cut: bool) -> DataFrame:
    """Add one automaton's matches to each row's ``spans`` and ``items``; ``cut`` removes all spans."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = index.value
        for batch in batches:
            texts = text_bytes(pc.struct_field(batch["doc"], text_column))
            for first, last in byte_spans(texts):
                part = batch.slice(first, last - first)
                counts, spans, items, left = [], [], [], []
                before = zip(part["spans"].to_pylist(), part["items"].to_pylist())
                for text, (old, known) in zip(texts.slice(first, last - first).to_pylist(), before):
                    folded = text.translate(FOLDED)
                    words = folded.split()
                    own, names = automaton.matches(words)
                    own = _joined(own + [(s["start"], s["start"] + s["length"]) for s in old]) if old else own
                    counts.append(len(words))
                    spans.append([{"start": s, "length": e - s} for s, e in own])
                    items.append(sorted(names.union(known)))
                    left.append(_without(text, folded, own) if cut and own else text)
                doc = part["doc"]
                if cut:
                    fields = [
                        pc.if_else(pc.is_null(old), old, pa.array(left, pa.binary()).cast(old.type)) if field.name == text_column else old
                        for field, old in zip(doc.type, doc.flatten())
                    ]
                    doc = pa.StructArray.from_arrays(fields, fields=list(doc.type))
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(counts, pa.int64()), pa.array(spans, part["spans"].type), pa.array(items, part["items"].type)],
                    ["doc", "n_words", "spans", "items"],
                )

    doc = rows.schema["doc"].dataType.simpleString()
    return rows.select("doc", "spans", "items").mapInArrow(search, f"doc {doc}, n_words bigint, spans {SPANS}, items array<string>")


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, text_column: str, item_column: str, item_text: str, cut: bool) -> DataFrame:
    """All columns of ``docs`` in ``doc``, with ``n_words``, ``spans`` and ``items``."""
    rows = docs.select(
        F.struct(*docs.columns).alias("doc"), F.expr(f"cast(array() as {SPANS})").alias("spans"), F.expr("cast(array() as array<string>)").alias("items")
    )
    pieces = materialize(_items(benchmark, window, item_column, item_text), "benchmark-items")
    parts = 1 + (pieces.agg(F.sum(F.size("words"))).first()[0] or 0) // PART_WORDS
    for part in range(parts):
        index = docs.sparkSession.sparkContext.broadcast(_automaton(pieces, part, parts, window))
        last = part == parts - 1
        rows = _found(rows, text_column, index, cut and last)
        rows = rows if last else materialize(rows, "benchmark-spans")
    return rows


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; the case of
    ASCII letters does not count.  ``spans`` has the start (from 0) and length in words of every
    stretch that repeats a window, ``window`` consecutive words of an item; overlapping and adjoining
    ones are one.  An item with fewer words is one window.  ``items`` has the ids of the items whose
    windows occur, as text and in order.

    Null and empty texts have no words.  Items without words have no windows; windows of an item
    without an id count in ``spans`` only.  Other columns are ignored.

    Large benchmarks are matched part by part, so that an automaton has a bounded size.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    found = _searched(rows, benchmark, window, "text", item_column, item_text, cut=False)
    return found.select("doc.doc_id", "n_words", "spans", "items")


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    most_hit: float = MOST_HIT,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` without the stretches that :func:`benchmark_matches` finds.

    Rows with more than the share ``most_hit`` of their words in such stretches go.  Null texts stay null.
    """
    found = _searched(docs, benchmark, window, text_column, item_column, item_text, cut=True)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return found.where(hit <= most_hit * F.col("n_words")).select("doc.*")
