from collections import Counter

import pytest

from anaquel.llm import jobs
from anaquel.llm.mixing import plan_mix
from tests.llm.samples import EDGE_CASE_ROWS, split_words
from tests.support.frames import get_query_plan


def compute_expected_targets(rows, budget=1.0):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = (budget * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return sizes, targets


def assert_mix_matches_targets(report, rows, budget=1.0):
    sizes, targets = compute_expected_targets(rows, budget)
    report_by_id = {row.doc_id: row for row in report}
    assert len(report) == len(rows)
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in rows:
        row = report_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and row.taken == row.copies * row.size
            and row.copies <= 3
        )
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir, corpus):
    assert_mix_matches_targets(jobs.mix_sources(spark, corpus_dir).collect(), corpus)


def test_skewed_sources_meet_targets_and_samples_nest_across_budgets(make_docs):
    rows = [
        (n, "w " * (1 + n % 3), "hot" if n % 10 else f"rare{n % 40}")
        for n in range(40_000)
    ]
    report = (
        plan_mix(make_docs(rows), (5, 2, 1), budgets=(0.1, 1.0, 2.5, 4.0))
        .report()
        .collect()
    )
    previous_copies = {}
    for budget in (0.1, 1.0, 2.5, 4.0):
        mix = [row for row in report if row.budget == budget]
        assert_mix_matches_targets(mix, rows, budget)
        assert all(row.copies >= previous_copies.get(row.doc_id, 0) for row in mix)
        previous_copies = {row.doc_id: row.copies for row in mix}


def test_apply_replicates_edge_case_rows_as_reported(odd_docs):
    mix = plan_mix(odd_docs, (5, 2, 1))
    report = mix.report().collect()
    mixed_df = mix.apply(odd_docs)
    assert sorted({row.target for row in report}) == pytest.approx(
        sorted(set(compute_expected_targets(EDGE_CASE_ROWS)[1].values()))
    )
    assert mixed_df.columns == odd_docs.columns and "Python" not in get_query_plan(
        mixed_df
    )
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in report for _ in range(row.copies)
    )
    assert set(rows) <= set(odd_docs.collect())


def test_excludes_sources_without_a_weight(make_docs):
    docs = make_docs([(1, "a b", "web"), (2, "c d", None), (3, "e f", "spam")])
    assert sorted(
        row.doc_id for row in plan_mix(docs, {"web": 1, None: 2}).apply(docs).collect()
    ) == [1, 2, 2]


def test_empty_table(no_docs):
    assert plan_mix(no_docs, (1,)).report().isEmpty()
