"""Write and read token ids as binary shards in training order.

The documents' token ids, each document followed by the EOS id, are concatenated into one stream and split into
fixed-length sequences. A keyed permutation assigns each sequence a *slot*, its position in the training order. Each
shard stores a range of slots at a fixed stride, so a trainer reads files sequentially and can resume at any slot by
computing its offset.

An output directory contains ``shard-NNNNNN.bin``, the Parquet tables ``documents`` (each document's position in the
stream) and ``checksums``, and ``layout.json``, which is written last and marks the output as complete.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from anaquel.llm.arrays import (
    Batches,
    to_binary_column,
    get_column_bytes,
    enumerate_runs,
    mix64,
    lengths_to_offsets,
)
from anaquel.llm.corpus import join_narrow, settle
from anaquel.llm.files import create_whole, open_random_access
from anaquel.llm.tokens import Encoder, Vocabulary
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import ensure_parallelism

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 4096
MAX_WAVES = 4

_FEISTEL_STEPS = 8
_SEQUENCES_PER_READ = 1024


@dataclass(frozen=True)
class Permutation:
    """A keyed bijection on ``range(size)`` that needs no lookup table or sort.

    A Feistel network permutes the integers of the next even bit width. Out-of-range results are permuted again
    (cycle-walking), which takes fewer than four iterations on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        indices, pending = indices.astype(np.uint64), np.arange(len(indices))
        while len(pending):
            left = indices[pending] >> half_bits
            right = indices[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            indices[pending] = (right << half_bits) | left
            pending = pending[indices[pending] >= self.size]
        return indices.astype(np.int64)


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. Token ids are unsigned little-endian integers; the last sequence of the
    stream is padded with the EOS id."""

    n_tokens: int
    bytes_per_id: int
    end_id: int
    sequence_length: int
    sequences_per_shard: int
    key: str

    @classmethod
    def read(cls, directory: str) -> "Layout":
        with open_random_access(f"{directory}/layout.json") as file:
            return cls(**json.loads(file.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.bytes_per_id

    @property
    def order(self) -> Permutation:
        return Permutation(self.n_sequences, self.key)


def shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:06d}.bin"


def write_shards(
    docs: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    key: str = "epoch 0",
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    max_waves: int = MAX_WAVES,
) -> Layout:
    """Tokenize `docs` once and write the shards to a new `directory`, in the order determined by `key`.

    The stream concatenates the input partitions in order, each sorted by ``doc_id`` and text, so the same files and
    settings produce the same shards. Shards are written in up to `max_waves` waves, so that shuffle files hold only
    one wave's tokens at a time.

    Every row is written, including duplicates and rows with a null id. A null or empty text produces only the EOS
    id, and a long text spans multiple sequences. Empty input produces a layout with no shards.
    """
    spark = docs.sparkSession
    bytes_per_id = 2 if vocabulary.size <= 2**16 else 4
    stream = _build_token_stream(docs, vocabulary, bytes_per_id)
    stream.drop("ids").write.parquet(f"{directory}/documents")
    (n_tokens,) = stream.selectExpr("coalesce(sum(n_tokens), 0)").first()
    layout = Layout(
        n_tokens,
        bytes_per_id,
        vocabulary.end_id,
        sequence_length,
        sequences_per_shard,
        key,
    )

    shards_per_wave = max(
        -(-layout.n_shards // max_waves), spark.sparkContext.defaultParallelism
    )
    waves = [
        range(*bounds)
        for bounds in pairwise(
            [*range(0, layout.n_shards, shards_per_wave), layout.n_shards]
        )
    ]
    if checksums := [
        settle(_write_wave(stream, directory, layout, shards)) for shards in waves
    ]:
        union_by_name(checksums).write.parquet(f"{directory}/checksums")
    with create_whole(f"{directory}/layout.json") as file:
        file.write(json.dumps(vars(layout)).encode())
    return layout


def read_sequences(
    spark: SparkSession, directory: str, from_slot: int = 0
) -> DataFrame:
    """Read the sequences starting at `from_slot`, without scanning earlier ones. Columns: ``slot``, ``shard``,
    ``byte_offset``, ``sequence`` (index in the stream), ``n_tokens`` (excluding padding) and ``ids`` as stored.
    """
    layout = Layout.read(directory)

    def read_shard(shard: int) -> Iterator[pa.RecordBatch]:
        base_slot = shard * layout.sequences_per_shard
        end_slot = min(base_slot + layout.sequences_per_shard, layout.n_sequences)
        with open_random_access(shard_path(directory, shard)) as file:
            if file.size() != (end_slot - base_slot) * layout.stride:
                raise ValueError(
                    f"{shard_path(directory, shard)} does not have the size that its layout gives"
                )
            for first_slot in range(
                max(base_slot, from_slot), end_slot, _SEQUENCES_PER_READ
            ):
                slots = np.arange(
                    first_slot, min(first_slot + _SEQUENCES_PER_READ, end_slot)
                )
                sequences, offsets = (
                    layout.order.backward(slots),
                    (slots - base_slot) * layout.stride,
                )
                data = np.frombuffer(
                    file.read_at(len(slots) * layout.stride, offsets[0]), np.uint8
                )
                remaining_tokens = layout.n_tokens - sequences * layout.sequence_length
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(slots), shard),
                        "byte_offset": offsets,
                        "sequence": sequences,
                        "n_tokens": np.minimum(
                            remaining_tokens, layout.sequence_length
                        ),
                        "ids": to_binary_column(
                            data, np.arange(len(slots) + 1) * layout.stride
                        ),
                    }
                )

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield from read_shard(shard)

    first_shard = min(from_slot // layout.sequences_per_shard, layout.n_shards)
    shards = spark.range(
        first_shard,
        layout.n_shards,
        numPartitions=max(layout.n_shards - first_shard, 1),
    )
    schema = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, ids binary"
    return shards.mapInArrow(read_partition, schema)


def _build_token_stream(
    docs: DataFrame, vocabulary: Vocabulary, bytes_per_id: int
) -> DataFrame:
    """Return ``doc_id``, ``first_token``, ``n_tokens`` and ``ids`` for each document. Each task computes offsets
    within its partition, so the global prefix sum only runs over partition totals."""

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch, ids, n_ids in Encoder(vocabulary).encode(batches):
            offsets = lengths_to_offsets(n_ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "place": batch_offset + offsets[:-1],
                    "n_tokens": n_ids,
                    "ids": to_binary_column(ids.astype(f"<u{bytes_per_id}"), offsets),
                }
            )
            batch_offset += len(ids)

    texts = ensure_parallelism(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    ).sortWithinPartitions("doc_id", "text")
    tokens = settle(
        texts.mapInArrow(
            tokenize,
            "doc_id bigint, part bigint, place bigint, n_tokens bigint, ids binary",
        )
    )
    partition_totals = summarize(tokens, ["part"], "sum(n_tokens) AS total")
    partition_offsets = settle(
        partition_totals.selectExpr(
            "part", "sum(total) OVER (ORDER BY part) - total AS base"
        )
    )
    return join_narrow(tokens, partition_offsets, "part").selectExpr(
        "doc_id", "base + place AS first_token", "n_tokens", "ids"
    )


def _write_wave(
    stream: DataFrame, directory: str, layout: Layout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries, repartition the fragments by shard, and write one shard per task."""
    seq_len = layout.sequence_length
    seqs_per_shard = layout.sequences_per_shard

    def split_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_column_bytes(batch["ids"])
            first_tokens = batch["first_token"].to_numpy()
            last_tokens = first_tokens + np.diff(offsets) // layout.bytes_per_id - 1
            rows, fragment_indices = enumerate_runs(
                last_tokens // seq_len - first_tokens // seq_len + 1
            )
            sequences = first_tokens[rows] // seq_len + fragment_indices
            starts = np.maximum(sequences * seq_len, first_tokens[rows])
            split_offsets = np.append(
                offsets[rows] + (starts - first_tokens[rows]) * layout.bytes_per_id,
                len(data),
            )
            slots = layout.order.forward(sequences)
            fragments = pa.record_batch(
                {
                    "slot": slots,
                    "place": starts % seq_len,
                    "ids": to_binary_column(data, split_offsets),
                }
            )
            yield fragments.filter(
                (slots >= shards.start * seqs_per_shard)
                & (slots < shards.stop * seqs_per_shard)
            )

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first_batch = next(batches)
        shard = first_batch["slot"][0].as_py() // seqs_per_shard
        checksum = 0
        with create_whole(shard_path(directory, shard)) as file:
            for batch in chain([first_batch], batches):
                data, _ = get_column_bytes(batch["ids"])
                file.write(data)
                checksum = zlib.crc32(data, checksum)
        yield pa.record_batch({"shard": [shard], "crc32": [checksum]})

    tokens = stream.select("first_token", "ids")
    if n_padding := -layout.n_tokens % seq_len:
        padding = lit(layout.end_id.to_bytes(layout.bytes_per_id, "little") * n_padding)
        tokens = tokens.union(
            stream.sparkSession.range(
                layout.n_tokens, layout.n_tokens + 1, 1, 1
            ).select("id", padding)
        )
    fragments = tokens.mapInArrow(
        split_documents, "slot bigint, place bigint, ids binary"
    )
    by_shard = fragments.repartitionById(
        len(shards), expr(f"int(slot DIV {seqs_per_shard} - {shards.start})")
    )
    return by_shard.sortWithinPartitions("slot", "place").mapInArrow(
        write_shard, "shard bigint, crc32 bigint"
    )
