import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from anaquel.llm import jobs
from anaquel.llm.neighbours import _weighted_vote, fit_knn_model, predict_quality
from tests.llm.samples import EDGE_CASE_ROWS, to_document_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, label int"


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, corpus, quality, tmp_path
):
    rows = sorted(jobs.classify_quality(spark, corpus_dir).collect())
    assert len(rows) == len(corpus)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and quality.get(row.doc_id) == label
            )
            >= 0.9
        )

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_ids)}
        for doc_id, label in quality.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert sorted(jobs.classify_quality(spark, str(tmp_path)).collect()) == rows


def test_votes_are_weighted_by_similarity_and_include_ties():
    similarities = np.array(
        [[0.9, 0.3, 0.2, 0.1], [0.5, 0.25, 0.25, 0.25], [-0.1, 0.0, -0.5, -1.0]],
        np.float32,
    )
    assert _weighted_vote(similarities, np.array([1, 0, 1, 1]), 2) == pytest.approx(
        [0.75, 0.8, 0.5]
    )


def test_edge_case_rows_and_max_examples_limit(large_spark, make_docs, odd_docs):
    train_df = make_docs(
        EDGE_CASE_ROWS
        + to_document_rows(
            generate_text(n, 60) if n % 2 else generate_text(n, 60).upper()
            for n in range(100)
        )[20:]
    )
    labels_df = large_spark.createDataFrame(
        [*((n, n % 2) for n in range(100)), (1, 0), (None, 1), (2, None)], LABELS_SCHEMA
    )
    model = fit_knn_model(train_df, labels_df, max_examples=60)
    assert 50 < len(model.labels) <= 60
    scores = predict_quality(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {row.score for row in scores if row.doc_id in (6, 7, 8)} == {0}
    (duplicate_score,) = {row.score for row in scores if row.doc_id in (1, 2)}
    assert duplicate_score > 0.5


def test_empty_tables(large_spark, no_docs, odd_docs):
    model = fit_knn_model(odd_docs, large_spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in predict_quality(odd_docs, model).collect()} == {0, 0.5}
    assert predict_quality(no_docs, model).isEmpty()
