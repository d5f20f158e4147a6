"""Bin packing of documents into training sequences, without splitting any document that fits in a single sequence.

A sequence can hold at most two pieces longer than a third of its capacity, so those are paired first by greedy
matching. The smaller pieces then fill the remaining space using best-fit decreasing.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from anaquel.llm.arrays import (
    Batches,
    to_binary_column,
    enumerate_runs,
    lengths_to_offsets,
)
from anaquel.llm.tokens import Encoder, Vocabulary
from anaquel.operators.reports import summarize
from anaquel.operators.skew import ensure_parallelism

SEQUENCE_CAPACITY = 1024

# Approximate maximum size of a random pool. Pools are packed independently, which wastes about one sequence each.
PIECES_PER_POOL = 2**15


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each row and split it into pieces of `capacity` tokens. Only the first piece may be shorter.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields only the end-of-text token. Rows are split
    independently, so duplicate rows produce duplicate pieces and null ids are preserved.
    """

    def split_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, n_tokens in Encoder(vocabulary).encode(batches):
            n_pieces = -(-n_tokens // capacity)
            rows, piece_indices = enumerate_runs(n_pieces)
            ends = n_tokens[rows] - (n_pieces[rows] - 1 - piece_indices) * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_column(
                        token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = ensure_parallelism(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    return texts.mapInArrow(
        split_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def estimate_pool_count(docs: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> int:
    """Estimate the number of pools for `docs` without tokenizing, using byte length as an upper bound on tokens."""
    (max_pieces,) = docs.selectExpr(
        f"count(*) + coalesce(sum(octet_length(text) DIV {capacity}), 0)"
    ).first()
    return max_pieces // PIECES_PER_POOL + 1


def pack_pieces(
    pieces: DataFrame, n_pools: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Pieces are contiguous from offset 0.

    Only ``doc_id``, ``piece`` and ``length`` are required; other columns are passed through the single shuffle. Pieces
    of equal length are placed in ``doc_id`` order. Empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        order = pc.sort_indices(pool, sort_keys).to_numpy()
        placements = np.empty((len(pool), 2), np.int64)
        placements[order] = fill_sequences(
            pool["length"].to_numpy()[order].tolist(), capacity
        )
        sequence_ids = (pool["sequence_id"][0].as_py() << 32) + placements[:, 0]
        pool = pool.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return pool.append_column("offset", pa.array(placements[:, 1]))

    # The pool id is the upper 32 bits of the sequence id. Salting by partition id spreads duplicate rows across pools.
    pool_id = expr(
        f"pmod(xxhash64(doc_id, piece, length, spark_partition_id()), {n_pools})"
    )
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn("sequence_id", pool_id)
        .groupBy("sequence_id")
        .applyInArrow(pack_pool, schema)
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign the pieces to sequences with `pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, vocabulary, capacity),
        estimate_pool_count(docs, capacity),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus the ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = summarize(
        packed,
        ["sequence_id"],
        "sort_array(collect_list(struct(`offset`, doc_id, ids))) AS pieces",
    )
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def fill_sequences(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the sequence index and offset for each of `lengths`, which must be sorted in descending order."""
    if lengths and not 0 < lengths[-1] <= lengths[0] <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    placements = [(0, 0)] * len(lengths)
    sequence_lengths = []
    sequences_by_gap = [[] for _ in range(capacity + 1)]
    gap_mask = 0  # Bit g is set while some sequence has exactly g tokens of free space.

    def place_item(item: int, sequence: int) -> None:
        if sequence == len(sequence_lengths):
            sequence_lengths.append(0)
        placements[item] = sequence, sequence_lengths[sequence]
        sequence_lengths[sequence] += lengths[item]

    n_large = sum(3 * length > capacity for length in lengths)
    for sequence, pair in enumerate(_pair_longest_first(lengths[:n_large], capacity)):
        for item in pair:
            place_item(item, sequence)
        sequences_by_gap[capacity - sequence_lengths[sequence]].append(sequence)
        gap_mask |= 1 << (capacity - sequence_lengths[sequence])

    for item in range(n_large, len(lengths)):
        sequence = len(sequence_lengths)
        if fit_mask := gap_mask >> lengths[item]:
            best_gap = lengths[item] + (fit_mask & -fit_mask).bit_length() - 1
            sequence = sequences_by_gap[best_gap].pop()
            gap_mask ^= (not sequences_by_gap[best_gap]) << best_gap
        place_item(item, sequence)
        sequences_by_gap[capacity - sequence_lengths[sequence]].append(sequence)
        gap_mask |= 1 << (capacity - sequence_lengths[sequence])
    return placements


def _pair_longest_first(
    lengths: Sequence[int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Pair each item, longest first, with the longest unpaired item that fits. The result is a maximum matching."""
    candidates, left, right = [], 0, len(lengths) - 1
    while left <= right:
        while right > left and lengths[left] + lengths[right] <= capacity:
            candidates.append(right)
            right -= 1
        yield (left, candidates.pop()) if candidates else (left,)
        left += 1
    # Each remaining candidate fits with a longer item, so any two of them fit together.
    while candidates:
        yield tuple(candidates.pop() for _ in range(min(2, len(candidates))))
