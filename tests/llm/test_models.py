"""The language model and the toxicity model, on held-out texts, and the pipeline's stages."""

from __future__ import annotations

import collections
import math
import random
import zlib

import corpus_pipeline
import numpy as np
import pytest

from starloom.llm.language_model import Groups, LogBilinear, text_scores
from starloom.llm.toxicity import toxicity_scores, training_sample


def test_scores_by_frequency_are_exact_and_the_model_is_better(documents, odd_texts):
    pick = random.Random(5)
    # Each text keeps to one of two vocabularies, which only context can tell.
    texts = [" ".join(pick.choices([f"{kind}{i}" for i in range(30)], k=80)) for kind in "ab" * 150]
    texts = [*odd_texts, *texts]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = collections.Counter(t for own, out in zip(tokens, held_out) if not out for t in own)
    n, distinct = sum(counts.values()), len(counts)
    base = model = 0.0
    rows = text_scores(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        expected = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (distinct + 1))) for t in own)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        if r.held_out and r.doc_id >= len(odd_texts):
            base, model = base + r.base_score, model + r.score
    assert model > base
    assert text_scores(documents([])).count() == 0


def test_context_tells_all_words_apart(documents):
    pick = random.Random(7)
    # Two vocabularies of 600 equally frequent words that all end alike; a text keeps to one of them.
    texts = [" ".join(pick.choices([f"{i}{kind}ing" for i in range(600)], k=500)) for kind in "ab" * 150]
    rows = [r for r in text_scores(documents(texts)).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.6 * math.log10(2)


def test_word_probabilities_sum_to_one():
    random = np.random.default_rng(1)
    groups = Groups.of(random.pareto(1, 5000) + 0.5, 3)
    model = LogBilinear.start(groups)
    assert len(groups.sizes) < 600 and groups.sizes.max() > 1
    model.rows += random.normal(0, 0.3, model.rows.shape).astype(np.float32)
    logs = model.logs(np.arange(5000), np.full((5000, 2), 7))
    assert math.isclose(np.exp(logs).sum(), 1, rel_tol=1e-4)


def labelled(spark, documents, extra=()):
    """Texts of made-up words, a fifth of them with an insult, misspelt in those that are held out."""
    pick = random.Random(6)
    texts, labels = [], []
    for i in range(600):
        words = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            insult = "blockheaad" if zlib.crc32(str(i).encode()) % 4 == 2 else "blockhead"
            words[pick.randrange(40)] = words[pick.randrange(40)] = insult
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    return documents([*texts, *extra]), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id bigint, toxic int")


def test_misspelt_insults_are_found(spark, documents, odd_texts):
    docs, labels = labelled(spark, documents, odd_texts)
    rows = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert len(rows) == 600 + len(odd_texts)
    held_out = [r for r in rows.values() if r.held_out and r.doc_id < 600]
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in held_out)
    assert right >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    assert rows[600].predicted == rows[601].predicted == 0  # null and empty


def test_stages_keep_clean_documents(spark, documents, tmp_path):
    clean = " ".join(f"word{i}" for i in range(60))
    docs, labels = labelled(spark, documents, [None, "", clean, clean.replace(" ", "  "), clean + " more", "tin roses"])
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "component"]
        kept.append({r.doc_id for r in docs.collect()})
    toxic, copies, near = kept
    assert {600, 601, 602, 603, 604, 605} <= toxic and len(toxic & set(range(0, 600, 5))) < 12
    assert toxic - copies == {601, 603}
    assert copies - near == {604}
    name, pack = corpus_pipeline.STAGES[3]
    assert {r.doc_id for r in pack(spark, docs, str(tmp_path)).collect()} == near


def test_a_small_sample_is_never_silently_empty(spark, documents):
    docs, labels = labelled(spark, documents)
    texts, toxic = training_sample(docs, labels, sample_bytes=20_000)
    assert 0 < sum(map(len, texts)) < 60_000 and len(texts) == len(toxic)
    with pytest.raises(ValueError):
        training_sample(docs, labels, sample_bytes=0)


def test_repeated_ids_lose_no_text(spark, documents):
    words = [" ".join(f"{kind}{i}" for i in range(60)) for kind in "abc"]
    docs = documents([words[0], words[1]]).union(documents([words[0], words[2], words[1] + " more"], first=1))
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(0, words[0]), (1, words[1]), (2, words[2]), (3, words[1] + " more")}
    near = documents([words[0], words[1], words[1] + " more"]).union(documents([words[2]], first=2))
    assert {r.text for r in corpus_pipeline.drop_near_copies(spark, near, "").collect()} >= {*words}
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, documents([]), "").count() == 0, name
