"""Near-duplicate texts by MinHash signatures and a multi-index Hamming join.

A text is the set of its word shingles, and its signature keeps the low byte of one minimum for each
of many hash functions; two sets differ in about as many bytes as they differ in shingles.  Close
signatures are found through an index: the first bytes are split into chunks, few enough that two
signatures within the distance allowed differ in at most one byte of some chunk.  A text is entered
once for each byte that may be wrong, with that byte left out, so such a pair shares an entry.

Texts with equal sets are one from the start.  The others are compared within their entries by whole
signatures, which gives small families of texts, and within families by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from .batches import byte_batches
from .grouping import EDGES, components, connected, edges, in_blocks

SIGNATURE = 128  # bytes
INDEXED = 32  # bytes at the front of the signature
CHUNKS = 7
ALLOWED_INDEXED = 2 * CHUNKS - 1  # then some chunk has one wrong byte at most
BLOCK_SIGNATURES = 1000
BLOCK_SETS = 200
SHINGLES_AT_ONCE = 1 << 14
COLUMNS_AT_ONCE = 1 << 12

# A to Z become small letters and ASCII white space blanks.
FOLDED = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
MULTIPLIERS = np.random.default_rng(0).integers(1, 1 << 63, (SIGNATURE,), np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different values stay different."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and how many words each text has."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(FOLDED), np.uint8)
    inner = np.concatenate(([False], data != 32, [False]))
    starts = np.flatnonzero(inner[1:] & ~inner[:-1])
    ends = np.flatnonzero(~inner[1:] & inner[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # Each byte is weighed by its place in its word, and the word's length is part of its hash.
    places = np.arange(len(data)) - np.repeat(np.append(starts, len(data)), np.diff(np.append(np.append(0, starts[1:]), [len(data), len(data)])))
    longest = int((ends - starts).max())
    weights = mixed(np.arange(1, longest + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    letters = mixed(np.arange(256, dtype=np.uint64) + np.uint64(1))
    values = letters[data] * weights[np.clip(places, 0, longest - 1)]
    values = mixed(values)
    values[data == 32] = 0
    hashes = mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of so many words, as sorted hashes.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    found, start = [], 0
    for n in counts.tolist():
        own = hashes[start : start + n]
        start += n
        size = min(words, n)
        total = np.full(max(n - size + 1, 0) if n else 0, size, np.uint64)
        for i in range(size):
            total = mixed(total + own[i : i + len(total)])
        found.append(np.unique(total))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of sets that are not empty, the low byte of each minimum."""
    found = np.empty((len(sets), SIGNATURE), np.uint8)
    start = 0
    while start < len(sets):
        end, size = start + 1, len(sets[start])
        while end < len(sets) and size + len(sets[end]) <= SHINGLES_AT_ONCE:
            size += len(sets[end])
            end += 1
        values = np.concatenate(sets[start:end])
        firsts = np.cumsum([0, *(len(s) for s in sets[start : end - 1])])
        for i, multiplier in enumerate(MULTIPLIERS):
            # The high bits decide the order, so the byte is taken from the middle.
            found[start:end, i] = np.minimum.reduceat(values * multiplier, firsts) >> np.uint64(20)
        start = end
    return found


def index_entries(found: np.ndarray) -> np.ndarray:
    """For each signature, its entries: one for each indexed byte, which is left out of its chunk."""
    weights = MULTIPLIERS[:INDEXED]
    chunk = np.arange(INDEXED) * CHUNKS // INDEXED
    values = mixed(found[:, :INDEXED].astype(np.uint64) + np.uint64(1)) * weights
    totals = np.stack([values[:, chunk == c].sum(1) for c in range(CHUNKS)], 1)
    return mixed(totals[:, chunk] - values + weights[::-1]).view(np.int64)


SKETCHES = "doc_id bigint, n_shingles bigint, set_hash binary, signature binary, entries array<bigint>"


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit hash of the set, and its signature and entries."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in byte_batches(batch["text"], 1 << 20):
                sets = shingle_sets(texts, words)
                full = [i for i, s in enumerate(sets) if len(s)]
                n, signature, entries, set_hash = len(texts), [None] * len(texts), [None] * len(texts), [None] * len(texts)
                if full:
                    made = signatures([sets[i] for i in full])
                    for i, own, keys in zip(full, made, index_entries(made)):
                        signature[i], entries[i] = own.tobytes(), keys
                        both = sets[i].sum(), mixed(sets[i] + np.uint64(1)).sum()
                        set_hash[i] = np.array([*both, len(sets[i])], np.uint64).tobytes()
                columns = [
                    batch["doc_id"].slice(start, n),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_hash, pa.binary()),
                    pa.array(signature, pa.binary()),
                    pa.array(entries, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "signature", "entries"])
                start += n

    return docs.mapInArrow(sketch, SKETCHES)


def close_signatures(found: np.ndarray, most: int) -> np.ndarray:
    """Which signatures of a block differ in at most ``most`` bytes."""
    differing = np.zeros((len(found), len(found)), np.uint8)
    for column in np.ascontiguousarray(found.T):
        differing += column[:, None] != column
    return differing <= most


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a block share ``percent`` of their union or more, counted exactly."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, (first, first + COLUMNS_AT_ONCE)))
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[owner[part], column[part] - first] = 1
        common += (holds @ holds.T).astype(np.int64)
    union = sizes[:, None] + sizes - common
    return 100 * common >= percent * union


def allowed_distance(percent: int) -> int:
    """Bytes in which the signatures of two similar sets may differ: the mean and 4.5 deviations."""
    share = 1 - percent / 100
    return int(SIGNATURE * share + 4.5 * (SIGNATURE * share * (1 - share)) ** 0.5)


def near_texts(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Link documents that share ``percent`` of their shingles of ``words`` words, and group linked ones.

    Columns: ``doc_id``; ``n_shingles``, the size of the document's set; ``component_id``, the smallest
    id that links lead to; and ``kept``, true for one document of each group.  Words lie between ASCII
    white space, with A to Z as small letters.  A text with fewer words is one shingle.  Null texts and
    texts without words have no shingles and are linked with nothing.  Rows that repeat an id are one
    document, and rows without an id are returned and kept.  Other columns are ignored.

    All links are confirmed on full sets.  A pair is missed if its signatures are unusually far
    apart: at 85 percent, fewer than one pair in a thousand that only just reach the limit.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = materialize(sketches(texts, words), "sketches")
    same = known.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    classes = materialize(known.select("doc_id", "n_shingles", "set_hash").join(same, "set_hash", "left").drop("set_hash"), "equal-sets")
    distinct = known.join(classes.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    most = allowed_distance(percent)

    def compare_signatures(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        found = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        return edges(ids, connected(ids, close_signatures(found, most)))

    # Most entries hold one text, so signatures are only sent to those that are shared.
    entered = distinct.select(F.col("doc_id").alias("id"), F.explode("entries").alias("entry"))
    own = distinct.select(F.col("doc_id").alias("id"), "signature")
    candidates = in_blocks(entered, "entry", "id", BLOCK_SIGNATURES).join(own, "id")
    families = components(candidates.groupBy("entry", "low", "high").applyInArrow(compare_signatures, EDGES))
    members = materialize(families.union(families.select("component", "component").distinct()).toDF("doc_id", "family"), "families")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for some in byte_batches(batch["text"], 1 << 20):
                sets = pa.array([s.tobytes() for s in shingle_sets(some, words)], pa.binary())
                part = batch.slice(start, len(some))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["family"], sets], ["id", "family", "shingles"])
                start += len(some)

    def compare_sets(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        return edges(ids, connected(ids, similar_sets(sets, percent)))

    sets = texts.join(members, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "family")
    sets = materialize(sets.mapInArrow(full_sets, "id bigint, family bigint, shingles binary"), "shingle-sets")
    links = in_blocks(sets, "family", "id", BLOCK_SETS).groupBy("family", "low", "high").applyInArrow(compare_sets, EDGES)
    groups = components(links).withColumnRenamed("id", "first")
    return (
        classes.join(groups, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
