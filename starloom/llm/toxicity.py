"""Toxic texts, told by the pieces of their words.

Each text is the average of embeddings of its character n-grams, taken within words, and a softmax
over that average gives the score.  Embeddings and softmax are trained together.  Words that were
never seen, misspellings among them, share most n-grams with words that were.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import byte_batches

BUCKETS = 1 << 18
SIZES = range(3, 7)
SAMPLE_BYTES = 24 << 20
THRESHOLD = 0.3

# Toxic words are few among many, so averages are small numbers; scaled up they train sooner.
SCALE = 5.0

# White space becomes a blank, and capital letters small ones.
FOLDED = bytes(32 if b < 33 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of every n-gram of the texts and how many each text has.

    An n-gram lies within one word and the blanks around it.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(FOLDED), np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    inner = data != 32
    hashes = data.astype(np.uint32)
    whole = np.ones(len(data), bool)
    for size in range(2, SIZES.stop):
        hashes = hashes[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        whole = whole[:-1] if size == 2 else whole[:-1] & inner[size - 2 : len(data) - 1]
        if size in SIZES:
            at = np.flatnonzero(whole)
            mixed = hashes[at] ^ np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF)
            mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            yield (mixed >> np.uint32(14)).astype(np.int32) % BUCKETS, np.diff(np.searchsorted(at, starts))


def bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram of some texts, the text that it is from, and each text's number."""
    ids, lengths = zip(*ngrams(texts))
    owners = [np.repeat(np.arange(len(texts), dtype=np.int32), n) for n in lengths]
    return np.concatenate(ids), np.concatenate(owners), sum(lengths)


@dataclass(frozen=True)
class ToxicityModel:
    """What training leaves: each n-gram's weight, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic; for a text without words, the sample's toxic share."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for ids, lengths in ngrams(texts):
            owner = np.repeat(np.arange(len(texts)), lengths)
            total += np.bincount(owner, self.weights[ids], len(texts))
            count += lengths
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -60, 60)))


def train(
    texts: list[bytes], toxic: np.ndarray, dimensions: int = 8, epochs: int = 8, rate: float = 0.5, batch: int = 64, seed: int = 0
) -> ToxicityModel:
    """Fit embeddings and softmax by AdaGrad; without texts, scores are near one half."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    # The softmax over two classes depends only on the difference of their weights.
    softmax = random.normal(0, 1, dimensions).astype(np.float32)
    seen, seen_softmax = np.full(BUCKETS, 1e-8, np.float32), 1e-8
    # The bias stays at the toxic share, so that words unlike any seen speak neither way.
    share = (toxic.sum() + 0.1) / (len(toxic) + 1)  # a tenth where nothing is known
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            ids, owner, size = bags([texts[i] for i in rows])
            size = np.maximum(size, 1) / SCALE
            logits = np.bincount(owner, (embeddings @ softmax)[ids], len(rows)) / size + bias
            error = 1 / (1 + np.exp(-np.clip(logits, -60, 60))) - toxic[rows]
            pull = np.bincount(ids, (error / size)[owner], BUCKETS).astype(np.float32)
            towards = embeddings.T @ pull
            seen += pull**2
            embeddings -= np.outer(rate * pull / np.sqrt(seen), softmax)
            seen_softmax += float(towards @ towards)
            softmax -= rate * towards / np.sqrt(seen_softmax)
    return ToxicityModel(embeddings @ softmax * SCALE, bias)


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: a fixed quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_sample(docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> tuple[list[bytes], np.ndarray]:
    """Labelled texts of about ``sample_bytes`` in total, chosen by a hash of the id, and their labels.

    Held-out documents and rows without an id or label are left out.  The bytes are the bound on
    what training needs; smaller tables are taken whole.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(known, "doc_id")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # The hash is compared in full, so that even a tiny share of a huge table is met.
    most = int(min(1.0, sample_bytes / max(total, 1)) * 2**53)
    chosen = sizes.where(F.abs(F.xxhash64("doc_id") % 2**53) <= most).select("doc_id", "toxic").distinct()
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
    table = rows.toArrow().sort_by("doc_id")
    if total and not table.num_rows:
        raise ValueError(f"none of the labelled texts fits in {sample_bytes} bytes of training texts")
    texts = [(t or "").encode() for t in table["text"].to_pylist()]
    return texts, np.array(table["toxic"].to_pylist(), float).clip(0, 1)


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Train on labelled documents; the result turns a text column into scores from 0 to 1.

    ``labels`` has ``doc_id`` and ``toxic``.  The score depends on the text alone.  A null or empty
    text scores the toxic share of the sample.
    """
    texts, toxic = training_sample(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(train(texts, toxic))

    def score(column: pa.Array) -> pa.Array:
        parts = [model.value.scores(batch) for batch in byte_batches(column, 1 << 20)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(score, "double")


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    See :func:`toxicity_score`.  Repeated rows are each scored, other columns are ignored, and an
    empty table gives no rows.
    """
    score = toxicity_score(docs, labels)
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
