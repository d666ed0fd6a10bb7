"""Linking rows of large groups: bounded blocks of candidates, and connected components.

Rows that share a key are candidates for each other.  A group of any size is compared in blocks, each
a task's work of bounded size, and a block reports which rows it found connected, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize

EDGES = "id bigint, other bigint"


def in_blocks(rows: DataFrame, key: str, id_column: str, size: int) -> DataFrame:
    """Deal rows that share ``key`` into blocks, so that any two rows of a key meet in one block.

    Adds ``slot``, ``low`` and ``high``; group by ``key``, ``low`` and ``high``.  Each slot holds about
    ``size`` rows, and a block the rows of one or two slots.  Rows that are alone with their key are
    left out.
    """
    groups = rows.groupBy(key).agg(F.count("*").alias("members")).where("members > 1")
    slots = F.ceil(F.col("members") / size).cast("int")
    dealt = rows.join(groups, key).withColumn("slot", F.pmod(F.xxhash64(id_column), slots).cast("int"))
    return (
        dealt.withColumn("with", F.explode(F.sequence(F.lit(0), slots - 1)))
        .withColumn("low", F.least("slot", "with"))
        .withColumn("high", F.greatest("slot", "with"))
        .drop("with", "members")
    )


def connected(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row of a block, the smallest id that its links lead to.  ``linked`` is symmetric."""
    smallest = ids.copy()
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    while len(rows):
        found = np.minimum(smallest[rows], np.where(linked, smallest[rows], np.iinfo(np.int64).max).min(1))
        if (found == smallest[rows]).all():
            break
        smallest[rows] = found
    return smallest


def edges(ids: np.ndarray, smallest: np.ndarray) -> pa.Table:
    """Links from rows to the smallest id of their part of the block."""
    moved = np.unique(np.stack([ids, smallest])[:, ids != smallest], axis=1)
    return pa.table({"id": pa.array(moved[0], pa.int64()), "other": pa.array(moved[1], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: ``id`` and ``component``.

    ``links`` has ``id`` and ``other``.  Each round ties the larger neighbours of every id to its
    smallest neighbour, then its smaller neighbours to the smallest, until nothing changes; long
    chains need rounds in proportion to the logarithm of their length.  Ids without links to other ids
    are left out.
    """
    links = materialize(
        links.where("id <> other").select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("id", F.col("other").alias("component"))
        before = state
        both = links.union(links.select("other", "id"))
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        larger = both.join(least, "id").where("other > id").select(F.col("other").alias("id"), F.least("id", "least").alias("other"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "id")
        links = materialize(
            smaller.where("other <> least").select(F.col("other").alias("id"), F.col("least").alias("other"))
            .union(least.select("id", F.col("least").alias("other")))
            .distinct(),
            "links",
        )
