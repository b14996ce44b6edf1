import os

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from a list of texts; ids count from 1."""

    def make(texts, langs=None):
        rows = [(i + 1, t, (langs or ["en"])[i % len(langs or ["en"])], f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return make


@pytest.fixture(scope="session")
def stored(spark, odd_dir):
    """The small table with nulls and repeats, as the library reads it and as plain rows."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    return docs, {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
