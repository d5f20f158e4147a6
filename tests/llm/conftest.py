import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from anaquel.llm.tokens import DEFAULT_TOKENIZER_FILE, EOS_TOKEN_ID, Vocabulary
from anaquel.scratch import materialize
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def make_docs(large_spark):
    """Return a factory for materialized documents with extra conflicting columns and broadcast joins disabled."""

    def create_docs_df(rows):
        docs_df = large_spark.createDataFrame(rows, SCHEMA).coalesce(2)
        return materialize(
            docs_df.selectExpr(
                "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
            )
        )

    return create_docs_df


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def quality(corpus_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenizes the whole text in one call and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
