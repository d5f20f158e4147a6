import struct
import zlib

from hypothesis import given
from hypothesis import strategies as st

from anaquel.llm import jobs
from anaquel.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    fill_sequences,
    pack_documents,
    pack_pieces,
)
from tests.llm.samples import EDGE_CASE_ROWS, to_document_rows
from tests.support.datasets import assert_same_rows, group_by


def pieces_of(rows, tokenize):
    for doc_id, text, _ in rows:
        token_ids = tokenize(text)
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            piece_tokens = token_ids[max(end - 1024, 0) : end]
            yield doc_id, piece_index, end - len(piece_tokens), len(
                piece_tokens
            ), struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)


def get_contiguous_sequences(packed_rows):
    sequences = group_by(
        sorted(packed_rows, key=lambda row: row.offset), lambda row: row.sequence_id
    )
    for pieces in sequences.values():
        end_offsets = [row.offset + row.length for row in pieces]
        assert [row.offset for row in pieces] == [0, *end_offsets[:-1]] and end_offsets[
            -1
        ] <= 1024
    return sequences


def test_sequence_count_is_within_one_percent_of_lower_bound(
    spark, corpus_dir, corpus, ids_of
):
    packed_rows = jobs.pack_sequences(spark, corpus_dir).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in pieces_of(corpus, ids_of)
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)
    lower_bound = max(
        sum(row.length for row in packed_rows) / 1024,
        sum(row.length > 512 for row in packed_rows),
    )
    assert len(get_contiguous_sequences(packed_rows)) <= 1.01 * lower_bound


def test_packs_edge_case_rows_across_multiple_pools(make_docs, vocabulary, ids_of):
    rows = EDGE_CASE_ROWS + to_document_rows(
        " a" * n for n in (1022, 1023, 1024, 2047, 2048)
    )
    packed_df = pack_pieces(split_into_pieces(make_docs(rows), vocabulary), n_pools=3)
    pieces = packed_df.collect()
    assert_same_rows((row[:5] for row in pieces), pieces_of(rows, ids_of))
    expected = {
        sequence_id: b"".join(row.ids for row in group)
        for sequence_id, group in get_contiguous_sequences(pieces).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_pairs_large_pieces_and_places_small_pieces_by_best_fit():
    assert fill_sequences([70, 60, 50, 45, 38, 35, 30, 5, 2], 100) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 50),
        (1, 60),
        (3, 0),
        (0, 70),
        (2, 95),
        (1, 98),
    ]


@given(st.lists(st.integers(1, 30)))
def test_sequences_never_overflow_and_at_most_one_is_half_empty(lengths):
    lengths = sorted(lengths, reverse=True)
    sequence_lengths = {}
    for (sequence_id, offset), length in sorted(
        zip(fill_sequences(lengths, 30), lengths)
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert (
        max(sequence_lengths.values(), default=0) <= 30
        and sum(total <= 15 for total in sequence_lengths.values()) <= 1
    )


def test_empty_table(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).isEmpty()
