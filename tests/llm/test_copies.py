"""Exact and near copies of texts and vectors, against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from starloom.llm import near_vectors as near_vectors_module
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.grouping import components
from starloom.llm.near_texts import near_texts
from starloom.llm.near_vectors import near_vectors


def groups_of(ids, linked):
    """The smallest id that each id reaches, by trying all pairs."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if smallest[b] < smallest[a] and linked(a, b):
                    smallest[a], changed = smallest[b], True
    return smallest


def test_exact_copies(documents, odd_texts):
    texts = [*odd_texts, *["a hot  text"] * 50, "one\ttwo three"]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    rows = exact_duplicates(documents(texts).repartition(5)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), r.doc_id == same[0])
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_duplicates(documents([])).count() == 0


def test_chains_end_in_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "id bigint, other bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_near_texts(documents, odd_texts):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = pick.choices(words, k=120)
    texts = list(odd_texts)
    for edits in (0, 1, 2, 3, 4, 5, 6, 8, 10, 12) * 4:
        copy = list(base)
        for _ in range(edits):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(60)]

    def shingles(text):
        own = (text or "").encode().lower().split()
        return {tuple(own[i : i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} - {()}

    sets = [shingles(t) for t in texts]
    similar = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = groups_of(range(len(texts)), similar)
    found = near_texts(documents(texts), percent=85, words=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in expected
    }
    assert near_texts(documents([])).count() == 0


def test_near_vectors(spark):
    random_ = np.random.default_rng(4)
    points = random_.normal(size=(300, 16))
    near = [points[i % 5] + random_.normal(size=16) * 0.12 for i in range(200)]
    vectors = [*points.tolist(), *[p.tolist() for p in near], *[near[0].tolist()] * 20]
    vectors += [None, [], [0.0] * 16, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], (points[7] * 1e200).tolist()]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    valid = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([np.array(vectors[i]) / np.abs(vectors[i]).max() for i in valid])
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    links = {i: 0 for i in range(len(vectors))} | dict(zip(valid, (linked.sum(1) - 1).tolist()))
    place = {i: at for at, i in enumerate(valid)}
    groups = groups_of(valid, lambda a, b: linked[place[a], place[b]])
    table = spark.createDataFrame([*rows, rows[3]], "vec_id bigint, embedding array<double>, id int")
    found = near_vectors(table, recall=1.0).collect()
    assert len(found) == len(vectors) + 1
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (links[i], groups.get(i, i), groups.get(i, i) == i) for i in links
    }
    assert near_vectors(table.limit(0)).count() == 0


def test_most_near_vectors_are_found_and_counted_for_both(spark, monkeypatch):
    monkeypatch.setattr(near_vectors_module, "CELL_VECTORS", 4)
    monkeypatch.setattr(near_vectors_module, "BLOCK_VECTORS", 50)
    random_ = np.random.default_rng(5)
    points = random_.normal(size=(1500, 24))
    points /= np.linalg.norm(points, axis=1)[:, None]
    away = random_.normal(size=points.shape)
    away -= (away * points).sum(1)[:, None] * points
    away /= np.linalg.norm(away, axis=1)[:, None]
    vectors = np.concatenate([points, 0.951 * points + np.sqrt(1 - 0.951**2) * away, points[0] + random_.normal(size=(150, 24)) * 0.02])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id bigint, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (units @ units.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in near_vectors(table).collect()}
    pairs = [(i, i + 1500) for i in range(1, 1500)]
    assert np.mean([found[a].component_id == found[b].component_id for a, b in pairs]) > 0.99
    assert all(found[a].n_links == found[b].n_links for a, b in pairs if expected[a] == expected[b] == 1)
    assert all(found[i].n_links == expected[i] for i in range(3000, 3150))
    assert all(found[i].n_links <= expected[i] for i in found)
