"""Runs in sequences and texts, against a search of all starts and periods; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from starloom.llm.periodic import periodic_runs, runs_of


def all_runs(names, least, repeats):
    """Every run, by trying each period and extending each stretch as far as it goes."""
    found, n = {}, len(names)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and names[end] == names[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_full_search():
    pick = random.Random(1)
    for _ in range(300):
        names = []
        while len(names) < 90:
            part = [pick.randrange(pick.choice((2, 3, 40))) for _ in range(pick.randint(1, 9))]
            names += part * pick.choice((1, 1, 2, 3, 4, 9))
        for least, repeats in ((3, 3), (24, 3), (8, 4)):
            assert [tuple(r) for r in runs_of(np.array(names), least, repeats).tolist()] == all_runs(names, least, repeats)
    assert len(runs_of(np.array([], np.int64))) == 0


def test_periodic_texts(documents, odd_texts):
    texts = [*odd_texts, "a b  c " * 20 + "end", "x " * 24, "x " * 23, "so " + "é\tü " * 12 + "é", "one two three four five six seven eight " * 3]
    expected = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, len(words), 1)] if len(words) > 1000 else all_runs(words, 24, 3)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        expected[i] = (len(words), runs, b" ".join(w for j, w in enumerate(words) if j not in dropped).decode())
    found = periodic_runs(documents(texts).repartition(3)).collect()
    assert {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.text) for r in found} == expected
    assert [len(expected[i][1]) for i in range(len(odd_texts), len(texts))] == [1, 1, 0, 1, 1]
    assert periodic_runs(documents([])).count() == 0
