import math
import subprocess
import sys
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest
from pyspark import cloudpickle

from anaquel.llm import jobs
from anaquel.llm.language_models import DISCOUNT, WordIds, score_documents, train_models
from tests.llm.samples import EDGE_CASE_ROWS, split_words

BOUNDARY, UNKNOWN = " boundary", " unknown"


def get_bigrams(text):
    return list(
        pairwise(
            [BOUNDARY, *(word.encode().lower() for word in split_words(text)), BOUNDARY]
        )
    )


class ReferenceModel:
    """Pure-Python reference implementation of the bigram model, evaluated one token at a time."""

    def __init__(self, rows, vocabulary):
        self.vocabulary = vocabulary
        bigram_counts = Counter(
            bigram for _, text, _ in rows for bigram in get_bigrams(text)
        )
        self.words = Counter(
            word if word in vocabulary else UNKNOWN
            for _, word in bigram_counts.elements()
        )
        self.total = self.words.total() + len(vocabulary) + 1
        self.mass = {
            bigram: n - DISCOUNT
            for bigram, n in bigram_counts.items()
            if n >= 2 and vocabulary.issuperset(bigram)
        }
        self.spent = Counter()
        for (context, _), discounted_count in self.mass.items():
            self.spent[context] += discounted_count

    def chance(self, context, word):
        unigram_prob = (
            self.words[word if word in self.vocabulary else UNKNOWN] + 1
        ) / self.total
        if not (n := self.words[context]):
            return unigram_prob
        return (
            self.mass.get((context, word), 0) / n
            + (1 - self.spent[context] / n) * unigram_prob
        )

    def loss(self, text):
        return -math.fsum(
            math.log2(self.chance(*bigram)) for bigram in get_bigrams(text)
        ) / len(get_bigrams(text))


def assert_scores(scored_rows, target_rows, corpus_rows):
    word_counts = Counter(
        word for _, text, _ in target_rows for _, word in get_bigrams(text)
    )
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    models = ReferenceModel(target_rows, vocabulary), ReferenceModel(
        corpus_rows, vocabulary
    )
    assert sum(
        models[1].chance(BOUNDARY, word) for word in [*vocabulary, UNKNOWN]
    ) == pytest.approx(1)
    distinct_docs = {(doc_id, text or "") for doc_id, text, _ in corpus_rows}
    expected = [
        (str(doc_id), len(get_bigrams(text)), *(model.loss(text) for model in models))
        for doc_id, text in distinct_docs
    ]
    actual = sorted((str(row.doc_id), *row[1:]) for row in scored_rows)
    for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
        assert actual_row == pytest.approx(
            (*expected_row, expected_row[2] - expected_row[3]), abs=1e-6
        )


def test_corpus_matches_reference_model_and_low_quality_scores_worse(
    spark, corpus_dir, corpus, quality
):
    scored_rows = jobs.score_cross_entropy(spark, corpus_dir).collect()
    assert_scores(
        scored_rows, [row for row in corpus if quality.get(row[0]) == 1], corpus
    )
    high_quality_mean, low_quality_mean = (
        mean(row.score for row in scored_rows if quality.get(row.doc_id) == label)
        for label in (1, 0)
    )
    assert high_quality_mean < low_quality_mean


@pytest.mark.parametrize(
    ("n_words", "n_terms", "n_slots"), [(500, 50, 2**20), (0, 0, 1)]
)
def test_edge_case_scores_are_independent_of_broadcast_limits(
    odd_docs, monkeypatch, n_words, n_terms, n_slots
):
    # With a single-slot filter, every unknown word is a false positive and reaches the join.
    monkeypatch.setattr("anaquel.llm.language_models._FILTER_SLOTS", n_slots)
    train_df = odd_docs.selectExpr("*", "doc_id % 2 = 0 AS in_target")
    models = train_models(train_df, broadcast_words=n_words, broadcast_terms=n_terms)
    assert n_terms // 50 <= models.common_terms.count() <= n_terms
    assert (
        n_words // 5 <= len(models.ids.common.value) <= n_words
        and models.ids.rare_filter.value.any()
    )
    target_rows = [
        row for row in EDGE_CASE_ROWS if row[0] is not None and row[0] % 2 == 0
    ]
    assert_scores(
        score_documents(odd_docs, models).collect(), target_rows, EDGE_CASE_ROWS
    )


def test_empty_tables(no_docs, odd_docs):
    models = train_models(no_docs.selectExpr("*", "true AS in_target"))
    assert {row.score for row in score_documents(odd_docs, models).collect()} == {0}
    assert score_documents(no_docs, models).isEmpty()


def test_word_ids_can_be_unpickled_without_package_installed():
    script = "import pickle, sys; sys.modules['anaquel'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(WordIds), check=True
    )
