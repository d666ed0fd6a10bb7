"""Jobs over a folder of Parquet tables, one for each operator, with the parameters for production.

Tokenizer files are read from the folder in the environment variable ``TOKENIZER_DIR``, which must be
the same on all executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_bpe import encoding_round_trip
from .decontamination import benchmark_matches
from .exact_dedup import exact_duplicates
from .language_model import text_scores
from .near_texts import near_texts
from .near_vectors import near_vectors
from .packing import packed_sequences
from .sequences import token_sequences
from .shipping import ship_package
from .token_counts import token_counts
from .toxicity import toxicity_scores
from .warc import archived_pages


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the folder's tables, for operators whose functions run on executors."""
    ship_package(spark)
    return read_table(spark, root, name)


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read them back."""
    return archived_pages(table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into few sequences of at most 2048 tokens."""
    return packed_sequences(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    return encoding_round_trip(table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of 2048 token ids for training."""
    return token_sequences(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Find documents whose text equals another's but for white space."""
    return exact_duplicates(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a language model of the corpus."""
    return text_scores(table(spark, root, "documents"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings that are nearly equal."""
    return near_vectors(table(spark, root, "embeddings"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 85 percent of their three-word shingles."""
    return near_texts(table(spark, root, "documents"), percent=85, words=3)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find documents that repeat ten words or more of a benchmark item."""
    found = benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
