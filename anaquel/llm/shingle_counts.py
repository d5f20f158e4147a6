"""Count the owners of shingles without exploding to one row per shingle.

Nearly all shingles are distinct, so grouping by shingle gains almost nothing from partial aggregation and puts
every shingle in the hash table. Instead, each task sorts a slice of hashes and packs it into one row per hash range,
called a ``bucket``. Spark groups those rows, and each bucket is counted with another sort. The number of buckets
grows with the corpus, not their size, and each slice emits even the most frequent shingle only once.

Arrays of 64-bit integers are packed into binary values, which Spark shuffles without per-element processing.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from anaquel.llm.arrays import (
    Batches,
    to_binary_column,
    get_column_bytes,
    slice_batches_by_bytes,
)

SHINGLES_PER_GROUP = 2**20

# Groups are hash-partitioned, so each partition needs several of them to avoid skew.
_GROUPS_PER_PARTITION = 4
_SHINGLES_PER_ROW = 256
_MULTIPLE_OWNERS = 0


def choose_group_count(spark: SparkSession, n_shingles: int) -> int:
    """Return the number of groups to distribute `n_shingles` across.

    Each group emits a row for each group of the next stage, so the row count is quadratic in this number. Groups
    beyond those needed to bound memory are therefore added only while there are enough shingles to fill their rows.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parallel_groups = min(
        _GROUPS_PER_PARTITION * n_partitions, isqrt(n_shingles // _SHINGLES_PER_ROW)
    )
    return max(
        _GROUPS_PER_PARTITION, n_parallel_groups, n_shingles // SHINGLES_PER_GROUP + 1
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened int64 values of a binary column and the number of values in each row."""
    data, offsets = get_column_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return np.require(data.view(np.int64), requirements="A"), np.diff(offsets) // 8


def count_unique_shingles(
    sets: DataFrame, n_shingles: int, hash_span: int
) -> DataFrame:
    """Count the ``shingles`` unique to each ``owner`` as ``n_own``, omitting owners that have none.

    `sets` holds about `n_shingles` shingles from a range of `hash_span` hashes. Owner 0 is reserved and never counted.
    """
    n_buckets = choose_group_count(sets.sparkSession, n_shingles)

    def bucket_by_shingle(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(
            batches, 8 * SHINGLES_PER_GROUP, "shingles"
        ):
            shingles, sizes = unpack_binary_column(batch["shingles"])
            shingles, owners = _resolve_shingle_owners(
                shingles, np.repeat(batch["owner"].to_numpy(), sizes)
            )
            yield _group_runs_into_rows(
                shingles // (hash_span // n_buckets + 1),
                shingles=shingles,
                owners=owners,
            )

    def bucket_by_owner(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_shingle_owners(
            unpack_binary_column(bucket["shingles"])[0],
            unpack_binary_column(bucket["owners"])[0],
        )
        owners = np.sort(owners[owners != _MULTIPLE_OWNERS])
        return pa.Table.from_batches(
            [_group_runs_into_rows(owners // (2**64 // n_buckets), owners=owners)]
        )

    def count_per_owner(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(
                np.unique(unpack_binary_column(bucket["owners"])[0], return_counts=True)
            ),
            ["owner", "n_own"],
        )

    shingle_buckets = sets.select("owner", "shingles").mapInArrow(
        bucket_by_shingle, "bucket bigint, shingles binary, owners binary"
    )
    owner_buckets = shingle_buckets.groupBy("bucket").applyInArrow(
        bucket_by_owner, "bucket bigint, owners binary"
    )
    return owner_buckets.groupBy("bucket").applyInArrow(
        count_per_owner, "owner bigint, n_own bigint"
    )


def count_shared(sets: DataFrame, n_shingles: int) -> DataFrame:
    """Return each ``block``'s ``shingles`` that occur in two or more sets overall, with their ``frequencies``.
    A block spans several output rows and may list a shingle more than once. Its input rows should be contiguous.
    """
    bucket_width = 2**64 // choose_group_count(sets.sparkSession, n_shingles)

    def bucket_by_shingle(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for start, length in zip(*_find_runs(blocks)):
                shingles, counts = np.unique(
                    unpack_binary_column(batch["shingles"].slice(start, length))[0],
                    return_counts=True,
                )
                rows = _group_runs_into_rows(
                    shingles // bucket_width, shingles=shingles, counts=counts
                )
                yield rows.append_column(
                    "block", pa.array(np.full(len(rows), blocks[start]))
                )

    def group_shared_by_block(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        shingles, sizes = unpack_binary_column(bucket["shingles"])
        _, inverse = np.unique(shingles, return_inverse=True)
        frequencies = np.bincount(
            inverse, unpack_binary_column(bucket["counts"])[0]
        ).astype(np.int64)[inverse]
        blocks = np.repeat(bucket["block"].to_numpy(), sizes)
        is_shared = frequencies > 1
        rows = _group_runs_into_rows(
            blocks[is_shared],
            "block",
            shingles=shingles[is_shared],
            frequencies=frequencies[is_shared],
        )
        return pa.Table.from_batches([rows])

    schema = "bucket bigint, shingles binary, counts binary, block bigint"
    partial_counts = sets.select("block", "shingles").mapInArrow(
        bucket_by_shingle, schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        group_shared_by_block, "block bigint, shingles binary, frequencies binary"
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal `values`."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def _group_runs_into_rows(
    keys: np.ndarray, name: str = "bucket", **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per run of equal `keys`, with the matching slice of each of `columns` packed as binary."""
    starts, _ = _find_runs(keys)
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {name: keys[starts]}
        | {col: to_binary_column(columns[col], offsets) for col in columns}
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `shingles` in ascending order, each with its sole owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts, _ = _find_runs(shingles)
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )
