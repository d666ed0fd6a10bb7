"""Exact duplicates by sorting on content.

Texts are normalised, range-partitioned by sampled splitters and sorted, so that equal texts end
up next to each other.  A neighbour is a copy when its whole text is equal.  The sort key is a short
head of the text, a hash and the document's id: splitters stay small however long the texts are, and
a text that a third of all documents share spreads over many partitions.  Each partition reports its
runs of equal texts with their digest, and runs of one text are put together by that digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize

HEAD_CHARACTERS = 16
RUNS = "text_sha256 string, ids array<bigint>"


def normalised(text: str) -> "F.Column":
    """A text column with each run of ASCII white space as one space, and null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of equal neighbours: the digest of their text and their ids."""
    for batch in batches:
        text, n = batch["text"], batch.num_rows
        if not n:
            continue
        changed = pc.not_equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate(([True], changed)))
        digests = [
            hashlib.sha256(value).hexdigest()
            for value in text.take(pa.array(starts)).cast(pa.binary()).to_pylist()
        ]
        offsets = pa.array(np.append(starts, n).astype(np.int32))
        ids = pa.ListArray.from_arrays(offsets, pa.concat_arrays([batch["doc_id"]]))
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), ids], ["text_sha256", "ids"])


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of rows with equal normalised text the one with the smallest id stays.  Null and empty texts
    are equal to each other.  Rows that repeat an id with the same text count in ``group_size``
    and share the id's verdict.  Rows without an id are never preferred to one with an id; a
    group that has no id at all has a null ``keep_id`` and all its rows are kept.  Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    key = ["head", "hash", "doc_id"]
    content = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), normalised(text_column).alias("text")
    ).select("doc_id", "text", F.substring("text", 1, HEAD_CHARACTERS).alias("head"), F.xxhash64("text").alias("hash"))
    ordered = content.repartitionByRange(*key).sortWithinPartitions("head", "hash", "text", "doc_id")
    runs = materialize(ordered.select("doc_id", "text").mapInArrow(_runs, RUNS), "equal-texts")
    groups = runs.groupBy("text_sha256").agg(
        F.min(F.array_min("ids")).alias("keep_id"), F.sum(F.size("ids")).cast("bigint").alias("group_size")
    )
    return (
        runs.join(groups, "text_sha256")
        .select(F.explode("ids").alias("doc_id"), "keep_id", "group_size", "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
