from collections import Counter

import pytest

import corpus_pipeline
from anaquel.llm.corpus import settle
from tests.llm.test_jaccard import brute_force
from tests.llm.test_packing import get_contiguous_sequences, pieces_of
from tests.support.datasets import assert_same_rows


def test_packs_only_high_quality_deduplicated_documents(
    spark, corpus_dir, corpus, quality, ids_of
):
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    copy_counts = Counter(row.doc_id for row in packed_rows if row.piece == 0)
    selected_rows = [row for row in corpus if row[0] in copy_counts]
    assert len(selected_rows) > len(corpus) / 3 and max(copy_counts.values()) in (2, 3)
    assert all(quality.get(doc_id, 1) == 1 for doc_id in copy_counts)
    assert all(n_links == 0 for *_, n_links in brute_force(selected_rows))
    expected = [
        piece
        for piece in pieces_of(selected_rows, ids_of)
        for _ in range(copy_counts[piece[0]])
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)
    assert get_contiguous_sequences(packed_rows)


@pytest.mark.parametrize(
    ("table", "kept"),
    [
        ("no_docs", [[], [], []]),
        (
            "odd_docs",
            [
                [1, 1, 2, 3, 4, 5, 12, 13, 13, None, None, -(2**63), 2**63 - 1],
                [3, 4, 5, 12, 13, 13, None, -(2**63)],
                [3, 4, 12, 13, 13, None, -(2**63)],
            ],
        ),
    ],
)
def test_each_stage_processes_previous_stage_output(request, table, kept):
    docs = request.getfixturevalue(table)
    input_rows, outputs = set(docs.collect()), []
    for _, stage in corpus_pipeline.STAGES:
        docs = settle(stage(docs.sparkSession, docs, ""))
        outputs.append(docs.collect())
    ids_by_stage = [Counter(row.doc_id for row in rows) for rows in outputs]
    assert ids_by_stage[:3] == list(map(Counter, kept)) and set(ids_by_stage[3]) <= set(
        ids_by_stage[2]
    )
    assert all(set(rows) <= input_rows for rows in outputs[:4])
    assert (
        Counter(row.doc_id for row in outputs[4] if row.piece == 0) == ids_by_stage[3]
    )
