"""Stretches of text that repeat over and over, found with a dictionary of basic factors.

The basic factors are all stretches of 1, 2, 4, 8, ... words.  Each has a name, made from the names
of its two halves, so that equal stretches have equal names.  Where a stretch of L words occurs again
and again q words apart, with L/2 < q <= L, these occurrences form an arithmetic progression and q is
a period.  Neighbouring starts with the same distance belong to one run: it begins with the first of
them and extends L + q words from the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import byte_batches

LEAST_WORDS = 24
LEAST_REPEATS = 3
FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


def runs_of(names: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Start, length and smallest period of each run in a sequence of names, by start, then period.

    A run has at least ``least`` names and ``repeats`` periods, and no neighbour extends it.  A factor
    that is at least as long as a period returns after exactly that period, so each run is found once,
    among factors of the one length that fits its period.
    """
    if repeats < 3:
        raise ValueError("a run needs three periods at least, to hold two factors as long as its period")
    n, size, found = len(names), 1, [np.empty((0, 3), np.int64)]
    starts, keys = np.arange(n), names.astype(np.int64)
    while len(starts):
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], starts[order]
        equal = keys[1:] == keys[:-1]
        gaps = np.diff(at)
        near = np.flatnonzero(equal & (gaps <= size) & (2 * gaps > size))
        distance = np.zeros(n + 2, np.int64)
        distance[at[near] + 1] = gaps[near]
        edges = np.flatnonzero(np.diff(distance))
        first, last = edges[:-1], edges[1:]
        first, last = first[distance[first + 1] > 0], last[distance[first + 1] > 0]
        period = distance[first + 1]
        runs = np.stack([first, last - first - 1 + size + period, period], 1)
        found.append(runs[runs[:, 1] >= np.maximum(least, repeats * period)])
        # Only factors that occur twice can be halves of longer ones that do.
        again = np.append(equal, False) | np.append(False, equal)
        name = np.full(n + size, -1)
        name[at[again]] = np.append(0, np.cumsum(~equal))[again]
        starts = np.flatnonzero((name[:n] >= 0) & (name[size : n + size] >= 0))
        keys = name[starts] * n + name[starts + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(least: int, repeats: int):
    """Finds the runs of a batch of texts at once; the texts are kept apart by names that occur once."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in byte_batches(batch["text"]):
                names, bounds, split = [], [0], []
                for text in texts:
                    words = text.split()
                    place = dict(zip(words, range(len(names), len(names) + len(words))))
                    names.extend(map(place.__getitem__, words))
                    names.append(len(names))
                    bounds.append(len(names))
                    split.append(words)
                runs = runs_of(np.array(names, np.int64), least, repeats)
                of_text = np.searchsorted(runs[:, 0], bounds)
                found, collapsed = [], []
                for i, words in enumerate(split):
                    own = runs[of_text[i] : of_text[i + 1]] - [bounds[i], 0, 0]
                    found.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                    if len(own):
                        stays = np.ones(len(words), bool)
                        for start, length, period in own:
                            stays[start + period : start + length] = False
                        words = [words[j] for j in np.flatnonzero(stays)]
                    collapsed.append(b" ".join(words))
                columns = [
                    batch["doc_id"].slice(row, len(texts)),
                    pa.array([len(words) for words in split], pa.int64()),
                    pa.array(found, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                row += len(texts)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    return search


def periodic_runs(
    docs: DataFrame,
    least: int = LEAST_WORDS,
    repeats: int = LEAST_REPEATS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` and ``text`` with each run told once.

    Words are what ASCII white space separates.  ``runs`` has the start (from 0), length and smallest
    period in words of each stretch that is at least ``least`` words and ``repeats`` periods long and
    that no neighbouring word extends.  From ``text``, a run's words after its first period are left
    out, and one space separates the words that stay.  Null, empty and blank texts have no words and
    give an empty text.  Repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_searched(least, repeats), FOUND)
