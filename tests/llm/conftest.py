"""Tests of the operators for language-model data; every row in them is made up."""

from __future__ import annotations

import os

import pytest

from starloom.llm.shipping import ship_package

DOCUMENTS = "doc_id bigint, text string, lang string, component string"


@pytest.fixture(scope="session", autouse=True)
def package_on_executors(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Builds a table of documents, with a column whose name an operator uses itself."""

    def build(texts: list, first: int = 0):
        rows = [(first + i, text, "en", "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, repeated, non-Latin and very long texts, and one with a special string."""
    return [
        None, "", " ", "\n\t ", "one", "One  two\nthree", "one two three", "one two three", "naïve Ωmega ΣΑΣ 日本語 🙂",
        "a   b\n \n c", "x<|endoftext|>y <|startoftext|>", "été   it's 12,345!!", "word " * 30_000, "z" * 50_000,
    ]
