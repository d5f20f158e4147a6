"""Skew-aware joins, partitioning and ranking that stay parallel when one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import IntegralType

from anaquel.functions.sql import identifier
from anaquel.operators.reports import summarize
from anaquel.scratch import checkpoint

# A key is hot if it would fill a shuffle partition on its own, or holds 1% of the rows when there are fewer partitions.
MIN_HOT_KEY_ROWS = 100
_MIN_SHARES = 100
_COUNTERS_PER_SHARE = 10
_MAX_COUNTERS = 1_000_000

# Salts are hash-partitioned, so a small number of partitions is balanced only if there are many more salts.
_MIN_SALTS = 256

# Below this size per core, Parquet files tend to have fewer row groups than there are cores.
_BYTES_PER_CORE = 16 * 2**20

# This many samples estimate the size of a range to within about 10%.
_SAMPLES_PER_RANGE = 100


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores before a costly projection. Scans with enough splits are unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if _estimate_size_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )


def estimate_num_partitions(rows: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of about `partition_bytes` a scanned table needs, with at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        _estimate_size_bytes(rows) // partition_bytes,
    )


def repartition_by_size(
    rows: DataFrame, key: str, size_expr: str, max_size: int
) -> DataFrame:
    """Repartition `rows` so that `size_expr` sums to roughly `max_size` or less per partition.

    File size is a poor estimate of uncompressed size, so the rows are measured in a separate pass. They are shuffled
    only if a partition is too large, by the id column `key` and the source partition, which spreads out duplicates.
    Hashing can't split the duplicates of a hot id, so those go round-robin. That needs a sort, which other rows skip.
    """
    partition_sizes = summarize(
        rows, ["spark_partition_id()"], f"sum({size_expr}) AS size"
    )
    largest_size, total_size = partition_sizes.selectExpr(
        "max(size)", "sum(size)"
    ).first()
    if (largest_size or 0) <= max_size:
        return rows
    if not (hot := find_hot_keys(rows, key)):
        return rows.repartition(
            _compute_num_tasks(rows, total_size, max_size), key, spark_partition_id()
        )
    hot_rows = rows.filter(hot.condition)
    other_rows = rows.filter(f"NOT {hot.condition}")
    hot_size = _sum_size(hot_rows, size_expr)
    other_rows = other_rows.repartition(
        _compute_num_tasks(rows, total_size - hot_size, max_size),
        key,
        spark_partition_id(),
    )
    return other_rows.union(
        hot_rows.repartition(_compute_num_tasks(rows, hot_size, max_size))
    )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges covering all values of `keys`. `cuts` holds the lower bound of each range after the first."""

    keys: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...]

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def deal(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Repartition `rows` into one partition per range, adding the range index as `output_col`."""
        bounds = ", ".join(
            f"array({', '.join(f'{value}L' for value in bound)})" for bound in self.cuts
        )
        search_steps = ", ".join(
            str(2**power) for power in reversed(range(len(self.cuts).bit_length()))
        )
        is_bound_reached = (
            f"get(array({bounds}), _n + _step - 1) <= array({', '.join(self.keys)})"
        )
        range_index = f"aggregate(array({search_steps}), 0, (_n, _step) -> if({is_bound_reached}, _n + _step, _n))"
        return rows.selectExpr("*", f"{range_index} AS {output_col}").repartitionById(
            len(self.cuts) + 1, output_col
        )


def compute_range_bounds(
    rows: DataFrame, keys: Sequence[str], size_expr: str, max_size: int
) -> KeyRanges:
    """Compute ranges of `keys` (non-null integers) in which `size_expr` sums to roughly `max_size` or less.

    Spark's range partitioning balances row counts, so it would concentrate large rows in a few tasks. Here the bounds
    come from a weighted sample, in which a row's sampling probability is proportional to its size.
    """
    sample_interval = max_size // _SAMPLES_PER_RANGE + 1
    sized = rows.selectExpr(f"array({', '.join(keys)}) AS key", f"{size_expr} AS size")
    sampled = summarize(
        sized.filter(f"pmod(xxhash64(key), {sample_interval}) < size"),
        ["key"],
        f"sum(greatest(size, {sample_interval}))",
    )
    sample = sorted(sampled.collect())
    *offsets, total_size = accumulate((weight for _, weight in sample), initial=0)
    n_ranges = (
        _compute_num_tasks(rows, total_size, max_size) if total_size > max_size else 1
    )
    range_index_pairs = pairwise(offset * n_ranges // total_size for offset in offsets)
    bounds = (
        tuple(key)
        for (key, _), (previous, current) in zip(sample[1:], range_index_pairs)
        if current > previous
    )
    return KeyRanges(tuple(keys), tuple(bounds))


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that are too frequent for one partition, identified by hash. May include null."""

    key: str
    sql_type: str
    hashes: tuple[int, ...]
    n_salts: int

    @property
    def condition(self) -> str:
        return f"xxhash64(try_cast({self.key} AS {self.sql_type})) IN ({', '.join(map(str, self.hashes))})"

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign a salt to each row with a hot key. All other rows get salt 0."""
        # Ids distinguish different rows and the partition id distinguishes duplicates; both are stable across retries.
        id_cols = [
            identifier(column.name)
            for column in rows.schema
            if isinstance(column.dataType, IntegralType)
        ]
        salt_expr = f"int(pmod(xxhash64({', '.join([*id_cols, 'spark_partition_id()'])}), {self.n_salts}))"
        return rows.selectExpr(
            "*", f"if({self.condition}, {salt_expr}, 0) AS {salt_col}"
        )

    def copy(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row with a hot key once per salt. All other rows get salt 0."""
        max_salt = (
            f"if({self.key} IS NOT NULL AND {self.condition}, {self.n_salts - 1}, 0)"
        )
        return rows.selectExpr("*", f"explode(sequence(0, {max_salt})) AS {salt_col}")


_NO_HOT_KEYS = HotKeys("", "", (), 1)


def find_hot_keys_by_column(rows: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Find the hot values of each column in `keys` in a single pass, using fixed-size sketches."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = min(max(n_partitions, _MIN_SHARES), _MAX_COUNTERS // _COUNTERS_PER_SHARE)
    sketches = [
        f"approx_top_k(xxhash64({key}), {top_k}, {_COUNTERS_PER_SHARE * top_k})"
        for key in keys
    ]
    n_rows, *top_k_results = (
        rows.selectExpr("count(*)", *sketches).first() if keys else [0]
    )
    min_count = max(MIN_HOT_KEY_ROWS, n_rows / top_k)
    column_types = dict(rows.dtypes)
    hot_hashes = (
        tuple(entry["item"] for entry in entries if entry["count"] >= min_count)
        for entries in top_k_results
    )
    return {
        key: HotKeys(key, column_types[key], hashes, max(n_partitions, _MIN_SALTS))
        for key, hashes in zip(keys, hot_hashes)
    }


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys | None:
    """Return the hot values of `key`, or None if it has none."""
    return find_hot_keys_by_column(rows, [key])[key] or None


def find_keys_to_salt(
    rows: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, HotKeys]:
    """Find the hot keys that `join_lookup` must salt to join `rows` with each of `lookups`, in at most one pass."""
    shuffle_keys = [key for key, lookup in lookups.items() if not is_broadcast(lookup)]
    return dict.fromkeys(lookups, _NO_HOT_KEYS) | find_hot_keys_by_column(
        rows, shuffle_keys
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, with `lookup`, which has few rows per key.

    Spark broadcasts a lookup that is under the broadcast threshold, so `rows` are not shuffled. With a larger lookup,
    the rows of each hot key are salted across all partitions and that key's lookup rows are replicated for each salt.

    Detecting hot keys takes an extra pass over `rows`. In a chain of joins, pass `hot` from `find_keys_to_salt`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [column for column in lookup.columns if column != key]
    )
    if hot := (
        find_keys_to_salt(rows, {key: lookup})[key]
        if hot is None
        else replace(hot, key=key)
    ):
        joined = hot.scatter(rows, "_salt").join(
            hot.copy(lookup, "_salt"), [key, "_salt"], how
        )
    else:
        joined = rows.join(lookup, key, how)
    return joined.selectExpr(*map(identifier, [*rows.columns, *lookup_cols]))


def join_by_measured_size(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size_exprs: tuple[str, str],
    max_bytes: int,
) -> DataFrame:
    """Inner join wide `rows` with a narrow `lookup` that has no hot keys. `size_exprs` give each side's bytes per row.

    The planner estimates a filtered table at its full file size, and would shuffle all `rows` to join a small lookup.
    The lookup is therefore measured. If it really is too large to broadcast, the join gets one task per `max_bytes`.
    A semi join can't be sized this way, because Catalyst pushes it below the repartition.
    """
    row_size_expr, lookup_size_expr = size_exprs
    if is_broadcast(lookup) or (
        lookup_bytes := _sum_size(lookup, lookup_size_expr)
    ) <= _get_broadcast_threshold(lookup):
        lookup = lookup.hint("broadcast")
    elif (total_bytes := _sum_size(rows, row_size_expr) + lookup_bytes) > max_bytes:
        n_tasks = _compute_num_tasks(rows, total_bytes, max_bytes)
        rows = rows.repartition(n_tasks, key)
        lookup = lookup.repartition(n_tasks, key)
    return rows.join(lookup, key)


def join_children(
    parents: DataFrame, children: Sequence[DataFrame], key: str
) -> DataFrame:
    """Inner join `parents` with several child tables on `key`, producing the cross product of each parent's children.

    These joins share one shuffle, which adaptive query execution won't split, so hot keys are salted.
    """
    tables, salt_cols = [parents, *children], []
    needs_shuffle = not all(map(is_broadcast, tables))
    for child_index, child in enumerate(children, 1):
        if needs_shuffle and (hot := find_hot_keys(child, key)):
            salt_cols.append(f"_salt{child_index}")
            tables = [
                (
                    hot.scatter(table, salt_cols[-1])
                    if i == child_index
                    else hot.copy(table, salt_cols[-1])
                )
                for i, table in enumerate(tables)
            ]
    return reduce(
        lambda joined, table: joined.join(table, [key, *salt_cols]), tables
    ).drop(*salt_cols)


def add_row_number(
    rows: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each `key`, ordered by the `order_by` expressions.

    A window function would sort all rows of a key in one task. Instead, range partitioning splits large keys; each
    task numbers its own rows, and only the per-partition counts are accumulated per key. `key` must not be null.
    """
    sort_cols = [expr(expression) for expression in (key, *order_by)]
    partitioned = checkpoint(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    offsets = summarize(
        partitioned, [key, "_slice"], "count(*) AS _rows", "min(_row) AS _first"
    ).selectExpr(
        key,
        "_slice",
        f"sum(_rows) OVER (PARTITION BY {key} ORDER BY _slice) - _rows - _first AS _shift",
    )
    return partitioned.join(offsets, [key, "_slice"]).selectExpr(
        *rows.columns, f"_row + _shift AS {output_col}"
    )


def is_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the broadcast threshold."""
    return _estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _sum_size(rows: DataFrame, size_expr: str) -> int:
    return rows.selectExpr(f"sum({size_expr})").first()[0] or 0


def _compute_num_tasks(rows: DataFrame, total_size: int, max_size: int) -> int:
    """Return the smallest multiple of the core count that splits `total_size` into tasks smaller than `max_size`."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * (total_size // (cores * max_size) + 1)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, which is derived from file sizes. PySpark has no public accessor for it."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
