"""Token ids as fixed-length rows for training, packed by best fit.

Texts are encoded and packed where they are read, some million tokens at a time, so no ids are
shuffled.  Longer documents first, each piece goes to the sequence with the least room that still
takes it; a tree over the possible amounts of room finds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .batches import byte_batches
from .byte_bpe import SPLIT_PATTERN, read_ranks

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 8 << 20

SEQUENCES = (
    "sequence_id bigint, ids binary, doc_ids array<bigint>, doc_starts array<bigint>, "
    "cumulative_lengths array<int>, position_resets array<int>"
)


class Rooms:
    """Open sequences by the room they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = [0] * (2 * self.leaves)  # per node of the tree: sequences below it
        self.sequences: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.sequences.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of ``needed`` or more."""
        node = needed + self.leaves
        while not self.used[node]:
            while node & 1:  # up while there is nothing to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.used[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.sequences[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of the given lengths: the sequence of each, and its offset there."""
    rooms, sequence, offset, made = Rooms(capacity), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = rooms.take(length)
        if found is None:
            found, made = (capacity, made), made + 1
        room, number = found
        sequence[piece], offset[piece] = number, capacity - room
        if room > length:
            rooms.add(room - length, number)
    return sequence, offset


@lru_cache(maxsize=2)
def text_encoder(path: str):
    """This worker's encoder for a rank file, and the id that the ranks leave free for an end."""
    os.environ["RAYON_NUM_THREADS"] = "1"
    import tiktoken

    ranks = read_ranks(path)
    return tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), max(ranks.values()) + 1


def packed_rows(documents: list[tuple[int | None, np.ndarray]], capacity: int, first_id: int, padding: int) -> pa.RecordBatch:
    """Some documents' ids as rows of exactly ``capacity`` ids."""
    cut = [(doc, start, ids[start : start + capacity]) for doc, ids in documents for start in range(0, len(ids), capacity)]
    sequence, offset = best_fit_decreasing(np.array([len(ids) for *_, ids in cut], np.int64), capacity)
    n = int(sequence.max()) + 1
    matrix = np.full((n, capacity), padding, "<u2")
    inside: list[list[int]] = [[] for _ in range(n)]
    for piece in np.argsort(offset, kind="stable").tolist():
        row, at, ids = sequence[piece], offset[piece], cut[piece][2]
        matrix[row, at : at + len(ids)] = ids
        inside[row].append(piece)
    resets = [[int(offset[p]) for p in pieces] for pieces in inside]
    columns = [
        pa.array(range(first_id, first_id + n), pa.int64()),
        pa.array([row.tobytes() for row in matrix], pa.binary()),
        pa.array([[cut[p][0] for p in pieces] for pieces in inside], pa.list_(pa.int64())),
        pa.array([[cut[p][1] for p in pieces] for pieces in inside], pa.list_(pa.int64())),
        pa.array([[*starts, starts[-1] + len(cut[pieces[-1]][2])] for starts, pieces in zip(resets, inside)], pa.list_(pa.int32())),
        pa.array(resets, pa.list_(pa.int32())),
    ]
    names = ["sequence_id", "ids", "doc_ids", "doc_starts", "cumulative_lengths", "position_resets"]
    return pa.RecordBatch.from_arrays(columns, names)


def token_sequences(docs: DataFrame, ranks: str, capacity: int = SEQUENCE_TOKENS, block: int = BLOCK_TOKENS) -> DataFrame:
    """All documents as rows of ``capacity`` token ids, ready to be read as a matrix.

    ``ids`` holds little-endian unsigned 16-bit ids; each document ends with the id after the last
    rank, which also fills the room at a row's end.  Of the pieces in a row, in order, ``doc_ids``
    names the documents and ``doc_starts`` the place in their ids; ``cumulative_lengths`` has the
    boundaries from 0 to the last piece's end, and ``position_resets`` the offsets at which position
    ids start again at 0.  Longer documents are cut and nothing is lost.  Null and empty texts are
    one end.  Repeated rows are packed one by one; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(ranks)
        if end >= 1 << 16:
            raise ValueError("ids of more than 16 bits")
        held, tokens, next_id = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ids_of, at = batch["doc_id"].to_pylist(), 0
            for texts in byte_batches(batch["text"]):
                for text in texts:
                    ids = np.array([*encoder.encode_ordinary(text.decode()), end], np.uint16)
                    held.append((ids_of[at], ids))
                    tokens += len(ids)
                    at += 1
                if tokens >= block:
                    packed = packed_rows(held, capacity, next_id, end)
                    held, tokens, next_id = [], 0, next_id + packed.num_rows
                    yield packed
        if held:
            yield packed_rows(held, capacity, next_id, end)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(rows, SEQUENCES)
