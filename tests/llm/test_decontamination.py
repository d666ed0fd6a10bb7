"""Benchmark items in texts, against a search for every window; all texts and items are made up."""

from __future__ import annotations

import random
import re

from starloom.llm import decontamination
from starloom.llm.decontamination import benchmark_matches, without_benchmark

ITEMS = "item_id bigint, text string, doc_id int"


def words_of(text):
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    """The hit words and the items whose windows occur."""
    words, hit, found = words_of(text), set(), set()
    for item, content in items:
        own = words_of(content)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(words), hit, sorted(found)


def made_up(odd_texts):
    pick = random.Random(5)
    vocabulary = ["a", "b", "Äb", "c3", "日本", "d"]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice((1, 2, 3, 4, 5, 9, 30))))) for i in range(25)]
    items += [(100, None), (101, "?!"), (None, "no one has named this item"), (3, "its id occurs twice here"), (4, items[4][1])]
    texts = list(odd_texts)
    for _ in range(60):
        parts = [" ".join(pick.choices([*vocabulary, "unseen"], k=pick.randint(0, 30))) for _ in range(3)]
        parts.insert(1, pick.choice(items)[1] or "")
        texts.append(pick.choice((" ", ", ", "\n")).join(parts).upper())
    return items, [*texts, "No one has named this item!", "its ID occurs; twice here"]


def test_matches_equal_a_full_search(spark, documents, odd_texts, monkeypatch):
    items, texts = made_up(odd_texts)
    benchmark = spark.createDataFrame([(i, text, 0) for i, text in items], ITEMS)
    for window, part, piece in ((4, 10**5, 10**4), (10, 10**5, 10**4), (4, 60, 7)):
        monkeypatch.setattr(decontamination, "PART_WORDS", part)
        monkeypatch.setattr(decontamination, "PIECE_WORDS", piece)
        rows = benchmark_matches(documents(texts).repartition(3), benchmark, window).collect()
        assert len(rows) == len(texts)
        for row in rows:
            hit = {i for span in row.spans for i in range(span.start, span.start + span.length)}
            assert (row.n_words, hit, row["items"]) == expected(texts[row.doc_id], items, window)
            assert all(a.start + a.length < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_empty_tables(spark, documents):
    empty = spark.createDataFrame([], ITEMS)
    assert benchmark_matches(documents([]), empty).count() == 0
    assert [(r.n_words, r.spans, r["items"]) for r in benchmark_matches(documents(["a b", None]), empty).collect()] == [(2, [], []), (0, [], [])]


def test_stretches_and_texts_are_removed(spark, documents):
    benchmark = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog", 0)], ITEMS)
    texts = ["Before it: The quick,\nbrown FOX jumps; and more words after it.", "The quick brown fox jumps!", None, "", "Clean  text."]
    rows = without_benchmark(documents(texts), benchmark, window=4).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.component) for r in rows] == [
        (0, "Before it: ; and more words after it.", "x"), (2, None, "x"), (3, "", "x"), (4, "Clean  text.", "x"),
    ]
