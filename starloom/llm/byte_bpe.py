"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

A list of tokens is what BPE makes of its bytes exactly when BPE leaves every two neighbours apart.
So the tokens of a word can be found from left to right: follow all tokens that may cover the next
bytes, let a token end only where it may stand beside the one before, and emit a token once every
open alternative agrees on it.  The sets of open alternatives are the states of a deterministic
transducer.  States and steps are built when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .batches import byte_batches
from .token_counts import safe_parts

# How texts are cut into words before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_PARTS = 400_000
REMEMBERED_STATES = 100_000
REMEMBERED_NEIGHBOURS = 400_000
DECODED_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which tokens BPE builds, and which may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[bytes, ...]] = {}
        self.edges: dict[int, list[tuple[bytes, float]]] = {}
        self.apart: dict[int, bool] = {}

    def last_merge(self, rank: int) -> tuple[bytes, ...]:
        """The parts that are left of a token's bytes just before its own merge."""
        found = self.halves.get(rank)
        if found is None:
            parts = [bytes([b]) for b in self.bytes_of[rank]]
            while len(parts) > 1:
                merges = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
                first = min(merges)
                if first >= rank:
                    break
                i = merges.index(first)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            found = self.halves[rank] = tuple(parts)
        return found

    def edge(self, rank: int, side: int) -> list[tuple[bytes, float]]:
        """Tokens that stood at one edge of a token while it was built, each with the merge that took it.

        ``side`` is 0 for the first byte's edge and 1 for the last byte's.
        """
        found = self.edges.get(rank << 1 | side)
        if found is None:
            found = [(self.bytes_of[rank], math.inf)]
            if len(self.bytes_of[rank]) > 1:
                part = self.ranks[self.last_merge(rank)[-side]]
                (token, _), *inner = self.edge(part, side)
                found += [(token, rank), *inner]
            self.edges[rank << 1 | side] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins bytes across the seam of two neighbouring tokens.

        A merge across the seam happens when it comes before both merges that take its parts
        away; of equal merges the left one comes first.
        """
        found = self.apart.get(left << 32 | right)
        if found is None:
            found, merge_of, starts = True, self.ranks.get, self.edge(right, 0)
            for a, until_a in self.edge(left, 1):
                for b, until_b in starts:
                    merge = merge_of(a + b)
                    if merge is not None and merge < until_a and merge <= until_b:
                        found = False
            if len(self.apart) >= REMEMBERED_NEIGHBOURS:
                self.apart.clear()
            self.apart[left << 32 | right] = found
        return found


class State:
    """What is still open after some bytes of a word, and the steps from here that are known.

    ``open`` holds a (place in the tree of tokens, tokens before it) for each token that may be
    under way; ``ended`` holds the tokens if the word ends here.  Tokens that are certain have been
    emitted, but for the last, which the next token is held against.
    """

    __slots__ = ("open", "ended", "steps")

    def __init__(self, open_: tuple, ended: tuple[int, ...]):
        self.open, self.ended = open_, ended
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}


class Transducer:
    """Turns the bytes of one word into token ids; states are made when first reached.

    The first ``remembered`` states are kept, which are those that frequent words reach; others are
    made again when needed.
    """

    def __init__(self, merges: Merges, remembered: int = REMEMBERED_STATES):
        self.merges = merges
        self.remembered = remembered
        children: dict[int, int] = {}
        token_at, inner = {}, set()
        for token, rank in merges.ranks.items():
            node = 0
            for byte in token:
                inner.add(node)
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            if len(merges.last_merge(rank)) <= 2:  # else BPE never builds it
                token_at[node] = rank
        # Per place and next byte: the next place (0 if no token goes on from it) and the token
        # that ends there, if any.
        self.tree = {k: (node if node in inner else 0, token_at.get(node)) for k, node in children.items()}
        self.start = State((), ())
        self.states = {((), ()): self.start}

    def step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The next state, and the tokens that are certain by then."""
        open_, ended, next_in, known = [], None, self.tree.get, self.merges.apart.get
        for place, before in (*state.open, (0, state.ended)):
            if (found := next_in(place << 8 | byte)) is None:
                continue
            place, token = found
            if place:
                open_.append((place, before))
            if ended is None and token is not None:
                # Exactly one of the tokens that may end here can stand beside the one before it.
                if not before:
                    ended = (token,)
                else:
                    apart = known(before[-1] << 32 | token)
                    if self.merges.stay_apart(before[-1], token) if apart is None else apart:
                        ended = (*before, token)
        emitted = ()
        if len(ended) > 1:
            certain = len(ended) - 1
            for _, before in open_:
                certain = min(certain, len(before) - 1)
                while certain > 0 and before[: certain + 1] != ended[: certain + 1]:
                    certain -= 1
                if certain <= 0:
                    break
            else:
                emitted, ended = ended[:certain], ended[certain:]
                open_ = [(place, before[certain:]) for place, before in open_]
        key = tuple(open_), ended
        following = self.states.get(key)
        if following is None:
            following = State(*key)
            if len(self.states) >= self.remembered:
                return following, emitted
            self.states[key] = following
        state.steps[byte] = following, emitted
        return following, emitted

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        state, ids = self.start, []
        for byte in word:
            state, certain = state.steps.get(byte) or self.step(state, byte)
            if certain:
                ids += certain
        ids += state.ended
        return ids


class ByteBpe:
    """Encodes texts to token ids and decodes them again."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_PARTS):
        self.merges = Merges(ranks)
        self.words = regex.compile(pattern)
        self.remembered = remembered
        self.after_space: dict[str, bytes] = {}

    @cached_property
    def transducer(self) -> Transducer:
        """Built on first use, as workers that only decode need none."""
        return Transducer(self.merges)

    def ids(self, text: str) -> list[int]:
        """The token ids of ``text``, each match of the split pattern on its own."""
        encode = self.transducer.encode
        return [i for word in self.words.findall(text) for i in encode(word.encode())]

    def packed_ids(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers.

        The text is cut where tokens always end, and parts seen before are looked up.
        """
        first, *parts = safe_parts(text)
        known = self.after_space
        if len(known) > self.remembered:
            known.clear()
        for part in set(parts).difference(known):
            known[part] = np.array(self.ids(" " + part), "<u4").tobytes()
        return np.array(self.ids(first), "<u4").tobytes() + b"".join(map(known.__getitem__, parts))

    def decode(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text for a stream of lists of ids.

        Characters whose bytes are spread over tokens or lists come out once complete; bytes that
        are no UTF-8 come out as U+FFFD.
        """
        characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for some in ids:
            yield characters.decode(b"".join(map(self.merges.bytes_of.__getitem__, some)))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """This worker's encoder for a rank file."""
    return ByteBpe(read_ranks(path))


def id_lists(packed: bytes, at_once: int = DECODED_AT_ONCE) -> Iterator[list[int]]:
    """Packed ids as lists of bounded length."""
    ids = np.frombuffer(packed, "<u4")
    for start in range(0, len(ids), at_once):
        yield ids[start : start + at_once].tolist()


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the token ids as little-endian 32-bit integers.

    ``ranks`` is the path of a rank file that every executor can read.  Null and empty texts have
    no tokens.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch in batches:
            start = 0
            for texts in byte_batches(batch["text"]):
                ids = pa.array([bpe.packed_ids(t.decode()) for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), ids], ["doc_id", "ids"])
                start += len(texts)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def encoding_round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the packed ids) and ``decoded_sha256`` (of
    the decoded text in UTF-8).  Null and empty texts have no tokens and the digests of nothing.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for packed in batch["ids"].to_pylist():
                text = hashlib.sha256()
                for some in bpe.decode(id_lists(packed)):
                    text.update(some.encode())
                counts.append(len(packed) // 4)
                ids_digests.append(hashlib.sha256(packed).hexdigest())
                text_digests.append(text.hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded(docs, ranks).mapInArrow(
        decode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
