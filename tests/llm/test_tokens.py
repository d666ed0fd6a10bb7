"""Token counts, byte-level BPE and packing, against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encoding_round_trip, read_ranks
from starloom.llm.packing import best_fit, completions, pack, packed_sequences
from starloom.llm.sequences import best_fit_decreasing, token_sequences
from starloom.llm.token_counts import token_counts


def test_counts_equal_the_library(documents, odd_texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts(documents(odd_texts), path, limit=10).collect()}
    for i, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 10)
    assert token_counts(documents([]), path).count() == 0


@pytest.fixture(scope="module")
def ranks_file(tokenizers):
    return f"{tokenizers}/byte_bpe_multi_50k.tiktoken"


def test_transducer_equals_merging(ranks_file):
    ranks = read_ranks(ranks_file)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(ranks, remembered=100)
    bpe.transducer.remembered = 500
    pick = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "\t", "é", "'s", "1", "!!", "日本", "the", "ing", "\x1c", "🙂", "\r\n", "tion"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 30)))
        ids = np.frombuffer(bpe.packed_ids(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert "".join(bpe.decode([[i] for i in ids])) == text  # characters are spread over tokens


def test_round_trip(documents, odd_texts, ranks_file):
    for row in encoding_round_trip(documents(odd_texts), ranks_file).collect():
        text = (odd_texts[row.doc_id] or "").encode()
        assert row.decoded_sha256 == hashlib.sha256(text).hexdigest()
        assert (row.n_tokens == 0) == (not text)


def fillings_are_right(fillings, lengths, capacity):
    assert Counter(s for f in fillings for s in f) == lengths
    assert all(sum(f) <= capacity for f in fillings)


@pytest.mark.parametrize("sizes", [(300, 1100), (500, 900), (1, 2048)])
def test_bin_completion_is_never_worse_than_best_fit(sizes):
    pick = random.Random(2)
    lengths = Counter(pick.randint(*sizes) for _ in range(800))
    found = pack(lengths, 2048)
    fillings_are_right(found, lengths, 2048)
    assert len(found) <= len(best_fit(lengths, 2048))


def test_bin_completion_beats_best_fit():
    # Best fit puts 6 with 4 and then needs a third bin.
    lengths = Counter([6, 5, 5, 4, 4, 3, 3])
    assert len(pack(lengths, 15)) == 2
    assert pack({}, 15) == []


def test_packing_places_every_piece(documents, odd_texts, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = packed_sequences(documents(odd_texts), path, capacity=512).collect()
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(odd_texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for r in sorted(pieces[i], key=lambda r: r.piece):
            part = ids[r.start : r.start + 512]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        assert sum(r.length for r in pieces[i]) == len(ids)
    for placed in sequences.values():
        ends = 0
        for offset, length in sorted(placed):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert packed_sequences(documents([]), path).count() == 0


def test_sequences_hold_every_id(documents, odd_texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    ranks = read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = defaultdict(dict)
    for row in token_sequences(documents(odd_texts), path, capacity=256).collect():
        ids, bounds = np.frombuffer(row.ids, "<u2"), row.cumulative_lengths
        assert len(ids) == 256 and bounds[0] == 0 and row.position_resets == bounds[:-1]
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, bounds, bounds[1:]):
            found[doc][start] = ids[a:b].tolist()
    for i, text in enumerate(odd_texts):
        assert sum((part for _, part in sorted(found[i].items())), []) == [*library.encode_ordinary(text or ""), len(ranks)]


def test_best_fit_takes_the_least_room():
    sequence, offset = best_fit_decreasing(np.array([7, 6, 3, 4, 1]), 10)
    assert sequence[2] == sequence[0] and sequence[3] == sequence[1]
    assert offset.tolist()[:4] == [0, 0, 7, 6]


def test_completions_are_all_undominated_fillings():
    pick = random.Random(1)
    for _ in range(200):
        capacity = pick.randint(5, 24)
        lengths = Counter(pick.randint(1, capacity) for _ in range(pick.randint(1, 7)))
        others = lengths - Counter([max(lengths)])
        room = capacity - max(lengths)

        def dominated(filling):
            free, spare = others - Counter(filling), room - sum(filling)
            parts = [sum(c) for n in range(2, len(filling) + 1) for c in combinations(filling, n)]
            return any(x <= spare or any(part <= x <= part + spare for part in parts) for x in free)

        every = {tuple(sorted(c)) for n in range(others.total() + 1) for c in combinations(others.elements(), n)}
        found = [tuple(sorted(f[1:])) for f in completions(dict(lengths), capacity) if f]
        assert sorted(found) == sorted(f for f in every if sum(f) <= room and not dominated(f))


def test_search_beats_best_fit_where_sequences_hold_many_pieces():
    pick = random.Random(2)
    lengths = Counter(pick.randint(300, 420) for _ in range(300))
    packed = pack(dict(lengths))
    assert Counter(size for filling in packed for size in filling) == lengths
    assert all(sum(filling) <= 2048 for filling in packed)
    assert len(packed) < len(best_fit(lengths, 2048))
