"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, and the pairs of codes are the cells of a
grid.  A vector lies in one cell, and looks for its neighbours in the cells that are nearest to it,
taken in order from the sorted distances to both codebooks, up to the distance at which the wanted
share of neighbours is found.  Vectors that meet in a cell are compared exactly.

Either vector of a pair may find the other, so few pairs are missed though each looks into few cells.
Equal vectors are looked up once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from .grouping import EDGES, components, connected, edges, in_blocks
from .whitening import usable_vectors

SAMPLE_VECTORS = 20_000
SAMPLES_PER_CODE = 10
REACH_VECTORS = 4000
CELL_VECTORS = 64
BLOCK_VECTORS = 1000
BATCH_DISTANCES = 4_000_000
RECALL = 0.97


def unit_vectors(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Binary vectors of one length as rows of length 1, in double precision."""
    found = np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)
    found /= np.abs(found).max(1)[:, None]
    return found / np.linalg.norm(found, axis=1)[:, None]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre that is nearest to each point."""
    step = max(1, BATCH_DISTANCES // len(centres))
    return np.concatenate([squared_distances(points[i : i + step], centres).argmin(1) for i in range(0, len(points), step)])


def codebook(points: np.ndarray, codes: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means."""
    centres = points[random.choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in points.T], 1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    """A codebook for each half, and how far beyond the nearest cell a search goes."""

    halves: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Of each half to all its codes, beyond the nearest one."""
        parts = np.split(vectors, [vectors.shape[1] // 2], axis=1)
        found = [squared_distances(part, codes) for part, codes in zip(parts, self.halves)]
        return [d - d.min(1, keepdims=True) for d in found]

    def nearest_cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[int]:
        """Cells in the order of their distance, within reach, from one vector's distances to the codes.

        The first is the vector's own cell.
        """
        a, b = (near[np.argsort(d[near], kind="stable")] for d in (first, second) for near in [np.flatnonzero(d <= self.reach)])
        first, second, codes = first[a].tolist(), second[b].tolist(), len(self.halves[1])
        waiting = [(0.0, 0, 0)]
        while waiting:
            distance, i, j = heapq.heappop(waiting)
            if distance > self.reach:
                return
            yield int(a[i]) * codes + int(b[j])
            if j + 1 < len(b):
                heapq.heappush(waiting, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(waiting, (first[i + 1] + second[0], i + 1, 0))

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int, least: float, recall: float = RECALL, seed: int = 0) -> "MultiIndex":
        """Codebooks for a sample, and the reach at which a vector finds the share ``recall`` of neighbours.

        The reach is measured on the hardest neighbours: sampled vectors and others in random
        directions from them, just as similar as ``least`` asks for.
        """
        random = np.random.default_rng(seed)
        index = cls(tuple(codebook(part, codes, random) for part in np.split(sample, [sample.shape[1] // 2], axis=1)))
        chosen = sample[random.choice(len(sample), min(REACH_VECTORS, len(sample)), replace=False)]
        away = random.normal(size=chosen.shape)
        away -= (away * chosen).sum(1)[:, None] * chosen
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        other = least * chosen + np.sqrt(1 - least**2) * away
        beyond = []
        step = max(1, BATCH_DISTANCES // codes)
        for i in range(0, len(chosen), step):
            cells = [d.argmin(1) for d in index.distances(other[i : i + step])]
            beyond.append(sum(d[np.arange(len(d)), cell] for d, cell in zip(index.distances(chosen[i : i + step]), cells)))
        index.reach = float(np.quantile(np.concatenate(beyond), recall))
        return index


PLACED = "cell bigint, id bigint, copies bigint, vector binary, own bigint, visits array<bigint>"


def _places(index, kind: type):
    """Puts each vector into its own cell, and a copy that looks for neighbours into each near cell."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BATCH_DISTANCES // max(map(len, index.value.halves)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                vectors = pa.array([np.array(v, kind).tobytes() for v in part["vector"].to_pylist()], pa.binary())
                found = [list(index.value.nearest_cells(*d)) for d in zip(*index.value.distances(unit_vectors(vectors, kind)))]
                sizes = np.array([len(cells) for cells in found])
                who = pa.array(np.repeat(np.arange(len(found)), sizes))
                cells = pa.array(np.concatenate(found).astype(np.int64))
                residents = np.cumsum(sizes) - sizes
                visits: list = [None] * len(cells)
                for row, cell in zip(residents.tolist(), found):
                    visits[row] = cell
                own = cells.take(pa.array(residents)).take(who)
                columns = [cells, part["id"].take(who), part["copies"].take(who), vectors.take(who), own, pa.array(visits, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "id", "copies", "vector", "own", "visits"])

    return place


def _compares(least: float, kind: type):
    """Compares the vectors of a cell with each other and with those that look into it.

    Per vector the number of others that it is linked with, and links that tie each linked vector to
    the smallest id of its part.  If both vectors of a pair look into the other's cell, each counts the
    other where it looks; otherwise both are counted in the cell where they meet.
    """

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        ids, slot, copies, own = (block[c].to_numpy() for c in ("id", "slot", "copies", "own"))
        units = unit_vectors(block["vector"].combine_chunks(), kind)
        lies = np.flatnonzero(own == key[0].as_py())
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[:, lies] = units @ units[lies].T >= least
        linked[np.arange(len(ids)), np.arange(len(ids))] = False
        if key[1].as_py() != key[2].as_py():  # rows of one slot meet in their own block
            linked &= slot[:, None] != slot
        counted = linked @ copies
        looks = np.flatnonzero((own != key[0].as_py()) & linked.any(1))
        if len(looks):
            cells, place = np.unique(own[looks], return_inverse=True)
            visits = block["visits"].combine_chunks().take(pa.array(lies))
            visited = visits.flatten().to_numpy()
            row = np.repeat(np.arange(len(lies)), visits.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(cells, visited), len(cells) - 1)
            returns = np.zeros((len(lies), len(cells)), bool)
            returns[row[cells[at] == visited], at[cells[at] == visited]] = True
            counted[lies] += (linked[np.ix_(looks, lies)].T & ~returns[:, place]) @ copies[looks]
        found, kept = edges(ids, connected(ids, linked | linked.T)), counted > 0
        return pa.table({
            "id": pa.concat_arrays([found["id"].chunk(0), pa.array(ids[kept])]),
            "other": pa.concat_arrays([found["other"].chunk(0), pa.nulls(int(kept.sum()), pa.int64())]),
            "links": pa.concat_arrays([pa.nulls(found.num_rows, pa.int64()), pa.array(counted[kept].astype(np.int64))]),
        })

    return compare


def near_vectors(
    vectors: DataFrame,
    least: float = 0.95,
    recall: float = RECALL,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, and group linked ones.

    Per row: ``vec_id``; ``n_links``, the other vectors that it is linked with; ``component_id``, the
    smallest id that links lead to; and ``kept``, true for one vector of each group.  Vectors that are
    null, empty, zero or of another length than most, or that hold null or non-finite components, are
    linked with nothing, as are rows without an id.  Rows that repeat an id are the same vector.  Other
    columns are ignored.

    The codebooks are fitted on a sample of at least ``SAMPLE_VECTORS`` vectors, and
    ``SAMPLES_PER_CODE`` for each code; the number of codes grows with the square root of the number of
    vectors.  All vectors are indexed, and all are looked up.  A vector finds the share ``recall`` of its
    hardest neighbours by itself; a pair is missed only if neither finds the other.
    """
    spark = vectors.sparkSession
    kind, name = (np.float32, "float") if "float" in vectors.schema[vector_column].dataType.simpleString() else (np.float64, "double")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).cast(f"array<{name}>").alias("vector"))
    usable = usable_vectors(rows.where("vec_id is not null"), "vector").where(F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])
    groups = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(groups, "distinct-vectors")
    n = distinct.count()
    codes = max(1, int(np.sqrt(n / CELL_VECTORS)))
    share = min(1.0, max(SAMPLE_VECTORS, SAMPLES_PER_CODE * codes) / max(n, 1))
    sampled = distinct.where(F.abs(F.xxhash64("id") % 2**53) <= int(share * 2**53)).select("id", "vector").toArrow().sort_by("id")
    if not len(sampled):
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = unit_vectors(pa.array([np.array(v, kind).tobytes() for v in sampled["vector"].to_pylist()], pa.binary()), kind)
    index = spark.sparkContext.broadcast(MultiIndex.fit(sample, codes, least, recall))

    placed = materialize(distinct.select("vector", "id", "copies").mapInArrow(_places(index, kind), PLACED), "cells")
    found = materialize(
        in_blocks(placed, "cell", "id", BLOCK_VECTORS).groupBy("cell", "low", "high").applyInArrow(_compares(least, kind), EDGES + ", links bigint"),
        "vector-links",
    )
    links = found.where("links is not null").groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found.where("other is not null").select("id", "other"))
    several = distinct.where("copies > 1").withColumnRenamed("id", "first")
    first = usable.join(several, "vector").select("vec_id", "first", "copies")
    return (
        rows.select("vec_id")
        .join(first, "vec_id", "left")
        .withColumn("id", F.coalesce("first", "vec_id"))
        .join(links, "id", "left")
        .join(parts, "id", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
