import random
from collections import defaultdict

import pytest

from anaquel.llm import jobs
from anaquel.llm.suffix_arrays import find_duplicate_passages, remove_duplicate_passages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_document_rows,
    generate_text,
    split_words,
)
from tests.support.datasets import assert_same_rows


def brute_force(rows, width=50):
    docs = [
        (doc_id, split_words(text))
        for doc_id, text in {row[:2] for row in rows}
        if doc_id is not None
    ]
    window_hashes = [
        [hash(tuple(words[pos : pos + width])) for pos in range(len(words) - width + 1)]
        for _, words in docs
    ]
    doc_ids_by_hash = defaultdict(set)
    for (doc_id, _), doc_hashes in zip(docs, window_hashes):
        for window_hash in doc_hashes:
            doc_ids_by_hash[window_hash].add(doc_id)
    for (doc_id, words), doc_hashes in zip(docs, window_hashes):
        shared, removed = set(), set()
        for pos, window_hash in enumerate(doc_hashes):
            if len(doc_ids_by_hash[window_hash]) > 1:
                shared.update(range(pos, pos + width))
            if min(doc_ids_by_hash[window_hash]) < doc_id:
                removed.update(range(pos, pos + width))
        if shared:
            remaining_words = tuple(
                word for pos, word in enumerate(words) if pos not in removed
            )
            yield doc_id, len(words), len(shared), len(removed), tuple(
                sorted(removed)
            ), remaining_words


def normalize_results(result_df):
    for row in result_df.collect():
        yield *row[:4], tuple(
            pos for span in row.removed for pos in range(*span)
        ), tuple(split_words(row.text))


@pytest.fixture
def rows_per_batch(large_spark):
    """Yield a setter for the Arrow batch size, which limits how much of the suffix array a task processes at once."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    yield lambda n_rows: large_spark.conf.set(config_key, n_rows)
    large_spark.conf.unset(config_key)


def test_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        normalize_results(jobs.cut_shared_passages(spark, corpus_dir)),
        brute_force(corpus),
    )


def test_edge_case_rows_and_passages_near_minimum_length(make_docs, rows_per_batch):
    rows_per_batch(150)
    passage = generate_text(100, 70).split()
    texts = [
        f"{generate_text(n, n % 7)} {' '.join(passage[n % 23 : 70 - n % 5])} {generate_text(-n, n % 3)}"
        for n in range(200, 500)
    ]
    texts += [
        f"{boundary} {generate_text(n, n)} {boundary}"
        for n in (49, 50, 51)
        for boundary in ("left", "right")
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, text, "web")
        for n, text in enumerate([*texts, "a " * 200, "a " * 60, "b " * 200])
    ]
    assert_same_rows(
        normalize_results(find_duplicate_passages(make_docs(rows))), brute_force(rows)
    )


@pytest.mark.parametrize(("width", "n_rows"), [(12, 10_000), (13, 40)])
def test_two_word_vocabulary_with_misleading_adjacent_suffixes(
    make_docs, rows_per_batch, width, n_rows
):
    rows_per_batch(n_rows)
    rng = random.Random(width)
    rows = to_document_rows(
        " ".join(rng.choices("ab", k=rng.randint(5, 40))) for _ in range(200)
    )
    assert_same_rows(
        normalize_results(find_duplicate_passages(make_docs(rows), width)),
        brute_force(rows, width),
    )


def test_removes_later_duplicates_and_preserves_other_text(make_docs):
    passage = generate_text(1, 50)
    docs = make_docs(
        to_document_rows(
            [passage, f"Head\n\n{passage}\ntail  é ", passage, None, " clean "]
        )
    )
    deduplicated_df = remove_duplicate_passages(docs)
    texts = [row.text for row in deduplicated_df.orderBy("doc_id").collect()]
    assert texts == [passage, "Head\n\ntail  é ", "", None, " clean "]
    assert deduplicated_df.columns == docs.columns


def test_empty_table(no_docs):
    assert remove_duplicate_passages(no_docs).isEmpty()
