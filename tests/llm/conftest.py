"""Documents for the text operators: a dataset's table and made-up odd rows."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows: null, empty and blank texts, repeats, one long text, an extra column named like an internal one."""
    long = " ".join(f"word{k % 977} number {k}" for k in range(60_000))
    texts = [None, "", "  \n ", "one", "One  two", "one two three four five six", "one two three four five six", long, long + " end", "é ü 字 😀 <|end|>"]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(5, texts[5], "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")
