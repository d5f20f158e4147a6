import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from anaquel.llm import jobs
from anaquel.llm.shards import (
    Layout,
    Permutation,
    read_sequences,
    shard_path,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_ROWS


def assert_round_trip(output_dir, rows, tokenize):
    """Read the shards as a training job would, check them against `rows` and return the sequences in slot order."""
    layout = Layout.read(output_dir)
    shard_bytes = [
        Path(shard_path(output_dir, shard)).read_bytes()
        for shard in range(layout.n_shards)
    ]
    checksums = (
        pq.read_table(f"{output_dir}/checksums").sort_by("shard")["crc32"].to_pylist()
    )
    assert checksums == list(map(zlib.crc32, shard_bytes))
    sequences_by_slot = np.frombuffer(b"".join(shard_bytes), "<u2").reshape(
        layout.n_sequences, layout.sequence_length
    )
    tokens = (
        sequences_by_slot[layout.order.forward(np.arange(layout.n_sequences))]
        .ravel()
        .tolist()
    )
    doc_index = [
        row.values() for row in pq.read_table(f"{output_dir}/documents").to_pylist()
    ]
    actual = Counter(
        (doc_id, tuple(tokens[start : start + length]))
        for doc_id, start, length in doc_index
    )
    assert actual == Counter(
        (doc_id, tuple(tokenize(text))) for doc_id, text, _ in rows
    )
    assert layout.n_tokens == sum(length for _, _, length in doc_index) and set(
        tokens[layout.n_tokens :]
    ) <= {layout.end_id}
    return sequences_by_slot


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4096, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.backward(slots).tolist()


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    permutations = [
        indices,
        *(
            Permutation(len(indices), key).forward(indices)
            for key in ("epoch 0", "epoch 1")
        ),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.05


def test_corpus_round_trip(spark, corpus_dir, corpus, ids_of, tmp_path):
    manifest = sorted(
        jobs.write_token_shards(spark, corpus_dir, str(tmp_path)).collect()
    )
    sequences_by_slot = assert_round_trip(str(tmp_path), corpus, ids_of)
    assert [(row.slot, row.ids_crc32) for row in manifest] == list(
        enumerate(map(zlib.crc32, sequences_by_slot))
    )


def test_edge_case_rows_round_trip_and_reads_resume_mid_shard(
    spark, odd_docs, vocabulary, ids_of, tmp_path
):
    layout = write_shards(
        odd_docs,
        str(tmp_path),
        vocabulary,
        sequence_length=100,
        sequences_per_shard=150,
    )
    sequences_by_slot = assert_round_trip(str(tmp_path), EDGE_CASE_ROWS, ids_of)
    resumed_rows = sorted(
        read_sequences(spark, str(tmp_path), layout.n_sequences - 200).collect()
    )
    assert [row.ids for row in resumed_rows] == [
        token_ids.tobytes() for token_ids in sequences_by_slot[-200:]
    ]


def test_shard_output_is_deterministic(make_docs, vocabulary, tmp_path):
    docs = make_docs(EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[12:])
    for name in ("first", "second"):
        write_shards(docs, str(tmp_path / name), vocabulary, sequence_length=16)
    assert (
        len(
            {
                Path(shard_path(tmp_path / name, 0)).read_bytes()
                for name in ("first", "second")
            }
        )
        == 1
    )


def test_empty_table(spark, no_docs, vocabulary, tmp_path):
    assert write_shards(no_docs, str(tmp_path), vocabulary).n_shards == 0
    assert read_sequences(spark, str(tmp_path)).isEmpty()
