"""Token counts of whole texts, without keeping the tokens.

A byte-level tokenizer never joins two words across a single space, so a text can be cut there and
the parts counted on their own.  Every distinct part is encoded once and remembered by the worker,
and a text of any length is only ever held as its parts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import byte_batches

REMEMBERED_PARTS = 400_000

# A space between two other white-space characters belongs to a run that is one token or more,
# so a text is not cut there.
INNER_SPACE = re.compile(r" (?<=\s )(?=\s)")
SAFE_SPACE = re.compile(r"(?<!\s) | (?!\s)")


def safe_parts(text: str) -> list[str]:
    """``text`` cut at the spaces where tokens always end; the parts after the first lose their space."""
    return SAFE_SPACE.split(text) if INNER_SPACE.search(text) else text.split(" ")


class TokenCounter:
    """Counts tokens with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str, remembered: int = REMEMBERED_PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.after_space: dict[str, int] = {}

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, as the library counts them for the whole text."""
        parts = [safe_parts(text) for text in texts]
        totals = self.encoded_lengths([p[0] for p in parts])
        if len(self.after_space) > self.remembered:
            self.after_space.clear()
        known = self.after_space
        new = list(set().union(*(p[1:] for p in parts)).difference(known))
        known.update(zip(new, self.encoded_lengths([" " + part for part in new])))
        return [total + sum(map(known.__getitem__, p[1:])) for total, p in zip(totals, parts)]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """This worker's counter for a tokenizer file."""
    return TokenCounter(path)


def n_tokens(text: Column, tokenizer: str) -> Column:
    """The number of tokens of a text column (0 for null), by the tokenizer file at ``tokenizer``.

    The file must be readable at that path by every executor.
    """

    @F.arrow_udf("bigint")
    def lengths(column: pa.Array) -> pa.Array:
        counter, found = token_counter(tokenizer), []
        for batch in byte_batches(column):
            found += counter.count([data.decode() for data in batch])
        return pa.array(found, pa.int64())

    return lengths(text)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Null and empty texts have no bytes and no tokens.  Repeated rows are each returned; other
    columns are ignored.  ``limit`` is the number of tokens that a text may have.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_tokens(F.col("text"), tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
