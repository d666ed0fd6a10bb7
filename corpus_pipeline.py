"""From raw documents to packed training sequences.

Toxic documents, copies and near copies go, and the documents that stay are packed.  Each stage takes
what the one before kept, and returns the same columns; the last returns the packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import exact_duplicates, normalised
from starloom.llm.near_texts import near_texts
from starloom.llm.packing import packed_sequences
from starloom.llm.shipping import ship_package
from starloom.llm.toxicity import THRESHOLD, toxicity_score
from starloom.operators.prefix import materialize
from starloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the table ``labels`` teaches the model.

    Null and empty texts score the toxic share of the labels, and so stay unless that is high.
    """
    ship_package(spark)
    score = toxicity_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score("text") < THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, keep the one with the smallest id.

    Null and empty texts are copies of each other.  Verdicts hold for an id with its text, so where an id
    stands for several texts, only those that are copies go.  Of rows that repeat in full, one stays.
    """
    ship_package(spark)
    copies = exact_duplicates(docs).where("not kept").select("doc_id", F.col("text_sha256").alias("_text")).distinct()
    marked = docs.withColumn("_text", F.sha2(normalised("text"), 256))
    return marked.join(copies, ["doc_id", "_text"], "left_anti").select(*docs.columns).dropDuplicates()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles.

    Texts without words are in no group and stay, as do rows without an id and all rows of an id that
    stands for several texts.
    """
    ship_package(spark)
    copies = near_texts(docs).groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
    return docs.join(copies.where("rows = 1 and not kept"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of at most 2048 tokens."""
    ship_package(spark)
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
