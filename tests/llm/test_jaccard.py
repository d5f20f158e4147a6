import random
import string
from collections import Counter, defaultdict

import pytest

from anaquel.llm import jaccard, jobs
from anaquel.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SCHEMA,
    apply_random_edits,
    to_document_rows,
    generate_text,
    split_words,
)
from tests.support.datasets import assert_same_rows
from tests.support.frames import get_query_plan

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text, _) in enumerate(rows):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets.append(
            {
                tuple(words[pos : pos + shingle_size])
                for pos in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, overlap in overlaps.items()
                if 100 * overlap
                >= threshold_pct * (len(shingles) + len(shingle_sets[j]) - overlap)
            }
        )
    for i, row in enumerate(rows):
        component = frontier = {i}
        while frontier := set().union(*(neighbors[j] for j in frontier)) - component:
            component = component | frontier
        doc_ids = [rows[j][0] for j in component if rows[j][0] is not None]
        yield row[0], len(shingle_sets[i]), min(doc_ids, default=None), len(
            neighbors[i]
        )


def test_corpus_matches_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        (row[:4] for row in jobs.find_near_copies(spark, corpus_dir).collect()),
        brute_force(corpus),
    )


def test_edge_cases_large_clusters_chains_and_boilerplate_match_brute_force(make_docs):
    base_text = generate_text(100, 120)
    boilerplate = generate_text(101, 90)
    words = generate_text(102, 400).split()
    texts = [apply_random_edits(base_text, n, n % 5) for n in range(400)] + [
        base_text
    ] * 150
    texts += [f"{boilerplate} {generate_text(200 + n, n)}" for n in range(60)]
    texts += [" ".join(words[pos : pos + 100]) for pos in range(0, 300, 10)]
    texts += [
        generate_text(103, 84),
        generate_text(103, 104),
        generate_text(104, 83),
        generate_text(104, 104),
    ]
    rows = EDGE_CASE_ROWS + [(100 + n, text, "web") for n, text in enumerate(texts)]
    clustered_rows = cluster_near_duplicates(make_docs(rows), tile_size=32).collect()
    assert_same_rows((row[:4] for row in clustered_rows), brute_force(rows))


@pytest.mark.parametrize(
    ("width", "percent", "tile_size"), [(1, 60, 1), (2, 30, 8), (1, 100, 512)]
)
def test_dense_random_sets_match_brute_force(make_docs, width, percent, tile_size):
    rng = random.Random(percent)
    rows = to_document_rows(
        " ".join(rng.choices("abcdefghijklmnopqr", k=rng.randint(1, 20)))
        for _ in range(500)
    )
    clustered_rows = cluster_near_duplicates(
        make_docs(rows), width, percent, tile_size
    ).collect()
    assert_same_rows(
        (row[:4] for row in clustered_rows), brute_force(rows, width, percent)
    )


def test_large_cluster_links_are_counted_without_pairwise_comparison(
    make_docs, monkeypatch
):
    original_probe_index = jaccard._probe_index
    pair_counts = []

    def spy_probe_index(*args):
        pairs_df = original_probe_index(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_probe_index", spy_probe_index)
    rows = to_document_rows(
        f"{apply_random_edits(generate_text(1, 200), n, 1)} copy{n}"
        for n in range(3_000)
    )
    clustered_rows = cluster_near_duplicates(make_docs(rows), tile_size=32).collect()
    assert {(row.component_id, row.n_links) for row in clustered_rows} == {
        (0, len(rows) - 1)
    } and pair_counts[0] <= 3


def test_shingles_are_counted_without_explode(make_docs, monkeypatch):
    original_settle = jaccard.settle
    row_counts = []
    plans = []

    def spy_settle(df):
        plans.append(get_query_plan(df))
        row_counts.append((materialized_df := original_settle(df)).count())
        return materialized_df

    monkeypatch.setattr(jaccard, "settle", spy_settle)
    rows = to_document_rows(
        f"{generate_text(n // 2, 1_000)} copy{n}" for n in range(20)
    )
    clustered_rows = cluster_near_duplicates(make_docs(rows)).collect()
    assert_same_rows((row[:4] for row in clustered_rows), brute_force(rows))
    assert max(row_counts) < sum(row.n_shingles for row in clustered_rows) / 5
    assert not any(
        f"explode({name}#" in plan for plan in plans for name in ("sliced", "shingles")
    )


def test_shingle_frequencies_stay_packed_with_many_shuffle_partitions(
    spark, monkeypatch
):
    original_count_shared = jaccard.count_shared
    row_counts = []

    def spy_count_shared(*args):
        frequencies_df = original_count_shared(*args)
        row_counts.append(frequencies_df.count())
        return frequencies_df

    monkeypatch.setattr(jaccard, "count_shared", spy_count_shared)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    rows = to_document_rows(f"{generate_text(1, 200)} copy{n}" for n in range(300))
    assert [
        row.doc_id
        for row in drop_near_duplicates(session.createDataFrame(rows, SCHEMA)).collect()
    ] == [0]
    assert row_counts[0] < 200 * len(rows) / 50


def test_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [1, 4, 6, 7, 8, 9, 11, 12, 13, 13, None, None, -(2**63)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
