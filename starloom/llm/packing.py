"""Packing documents into as few token sequences as possible, by bin completion.

Token ids are only needed to cut and describe the pieces; packing works on their lengths.  Pieces are
dealt into blocks of bounded size, and each block is packed on its own: it wastes at most part of its
last sequence over what its lengths allow, which is small beside the thousands that it fills.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..operators.prefix import materialize
from .batches import byte_batches

CAPACITY = 2048
END_ID = 0
BLOCK_PIECES = 50_000
REMEMBERED_WORDS = 1_000_000
SEARCHED_FILLINGS = 3_000

Filling = tuple[int, ...]


class WordIds:
    """Token ids by a tokenizer that drops white space, so that words can be encoded one by one."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}

    def packed_ids(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        # The tokenizer folds case, but finds special tokens before that.  Folding first leaves
        # fewer words to encode.
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        encodings = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, encodings))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """This worker's encoder for a tokenizer file."""
    return WordIds(path)


def best_fit(lengths: dict[int, int], capacity: int) -> list[Filling]:
    """Best fit decreasing: each piece goes where it leaves the least room.  ``lengths`` has counts."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has r left
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, number = capacity, len(bins)
                bins.append([])
            bins[number].append(length)
            if room > length:
                with_room[room - length].append(number)
                rooms |= 1 << room - length
    return [tuple(b) for b in bins]


def completions(lengths: dict[int, int], capacity: int) -> Iterator[Filling]:
    """Undominated fillings around the largest piece, with any number of pieces, fullest first.

    A filling is dominated if another piece still fits, or if one piece could take the place of two or
    more.  An empty filling stands for each dominated one that was met, so that the search can count it.

    Sums that pieces can reach are bits of a number, kept for every size from the largest down.  They
    lead to all fillings of a sum, and those of the largest pieces are found before smaller sizes are read.
    """
    largest = max(lengths)
    left = lengths | {largest: lengths[largest] - 1}
    room = capacity - largest
    sizes = sorted((s for s, n in left.items() if n and s <= room), reverse=True)
    unused = sum(1 << s for s in sizes)
    reached = [1]

    def summing(total: int, upto: int) -> Iterator[Filling]:
        """Fillings of exactly ``total`` from the first ``upto`` sizes."""
        if not total:
            yield ()
        for i in range(upto, 0, -1) if total else ():
            if not reached[i] >> total & 1:
                return
            size = sizes[i - 1]
            for copies in range(1, min(left[size], total // size) + 1):
                if reached[i - 1] >> total - copies * size & 1:
                    yield from (f + (size,) * copies for f in summing(total - copies * size, i - 1))

    def undominated(filling: Filling) -> bool:
        one, several, spare = 0, 0, room - sum(filling)
        free = unused
        for size in set(filling):
            free ^= (filling.count(size) == left[size]) << size
        for size in filling:
            several |= (one | several) << size
            one |= 1 << size
        spread = 0
        while spread < spare:
            step = min(spread + 1, spare - spread)
            several |= several << step
            spread += step
        return not free & (several | (2 << spare) - 1)

    for i, size in enumerate(sizes, 1):
        sums, copies, step = reached[-1], min(left[size], room // size), 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * size
            copies -= step
            step *= 2
        reached.append(sums & (2 << room) - 1)
        for copies in range(1, min(left[size], room // size) + 1):
            if not reached[i - 1] >> room - copies * size & 1:
                continue
            for filling in summing(room - copies * size, i - 1):
                filling += (size,) * copies
                yield (largest, *filling) if undominated(filling) else ()
    for total in (t for t in range(room - 1 if sizes else 0, -1, -1) if reached[-1] >> t & 1):
        for filling in summing(total, len(sizes)):
            yield (largest, *filling) if undominated(filling) else ()


def pack(lengths: dict[int, int], capacity: int = CAPACITY, searched: int = SEARCHED_FILLINGS) -> list[Filling]:
    """Fill bins with pieces of the given lengths (length to count), in as few bins as found.

    The best-fit solution is the first incumbent.  Branch and bound completes the bin of the
    largest piece, with one filling after the other, as often as its pieces allow.  A branch ends
    when its waste exceeds what a better solution than the incumbent may waste.  The search stops
    at a solution that cannot be beaten or after ``searched`` fillings.
    """
    lengths = {s: n for s, n in lengths.items() if n}
    total = sum(s * n for s, n in lengths.items())
    fewest = -(-total // capacity)
    best = best_fit(lengths, capacity)
    chosen: list[tuple[Filling, int]] = []
    branches: list[Iterator[Filling]] = []
    wasted = bins = 0
    if len(best) > fewest and lengths:
        branches.append(completions(dict(lengths), capacity))
    while branches and searched > 0 and len(best) > fewest:
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            if chosen:
                filling, times = chosen.pop()
                for size in filling:
                    lengths[size] = lengths.get(size, 0) + times
                wasted -= times * (capacity - sum(filling))
                bins -= times
            continue
        searched -= 1
        if not filling:
            continue
        times = min(lengths[size] // filling.count(size) for size in filling)
        waste = times * (capacity - sum(filling))
        if wasted + waste > (len(best) - 1) * capacity - total:
            continue
        for size in filling:
            lengths[size] -= times
            if not lengths[size]:
                del lengths[size]
        chosen.append((filling, times))
        wasted += waste
        bins += times
        if lengths:
            branches.append(completions(dict(lengths), capacity))
        else:
            best = [f for f, n in chosen for _ in range(n)]
            branches.append(iter(()))
    return best


PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token pieces of at most ``capacity``; each document's ids end with ``end_id``.

    Only longer documents are cut.  ``start`` counts the document's ids before the piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows, at, ids_of = [], 0, batch["doc_id"].to_pylist()
            for texts in byte_batches(batch["text"]):
                for ids in encoder.packed_ids(texts):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        rows.append((ids_of[at], piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    at += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(cut, PIECES)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, block: int = BLOCK_PIECES) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (checksum of the piece's ids),
    ``sequence_id`` and ``offset`` in the sequence, without gaps from 0.  Null and empty texts are
    one token, their end.  Repeated rows are packed one by one; other columns are ignored.
    """
    cut = materialize(pieces(docs, tokenizer, capacity), "pieces")
    blocks = max(1, -(-cut.count() // block))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches), schema=cut_schema)
        if not rows.num_rows:
            return
        # The order of rows that were shuffled may differ when a task runs again.
        rows = rows.sort_by([(name, "ascending") for name in ("length", "doc_id", "piece", "start", "ids_crc32")])
        lengths = rows["length"].to_numpy()
        sizes, first, counts = np.unique(lengths, return_index=True, return_counts=True)
        following = dict(zip(sizes.tolist(), first.tolist()))
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int32)
        base = TaskContext.get().partitionId() << 32
        for number, filling in enumerate(pack(dict(zip(sizes.tolist(), counts.tolist())), capacity)):
            used = 0
            for size in filling:
                row = following[size]
                following[size] = row + 1
                sequence[row], offset[row] = base + number, used
                used += size
        rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset, pa.int64()))
        yield from rows.to_batches()

    cut_schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return cut.repartition(blocks, "doc_id", "piece").mapInArrow(place, PIECES + ", sequence_id bigint, offset bigint")
