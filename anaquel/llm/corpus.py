"""Shared helpers for corpus operators, which compute results on narrow rows and then join them back to the texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from anaquel.functions.sql import literal
from anaquel.operators.reports import summarize
from anaquel.scratch import materialize
from anaquel.session import set_conf_defaults

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
WHITESPACE_PATTERN = literal(r"[\x20\x09-\x0D]+")

# Identifies a row even if its id is null or not unique. Sorts by id, nulls last. Duplicate rows share the same key.
ROW_KEY = "named_struct('unnamed', doc_id IS NULL, 'doc_id', bigint(doc_id), 'text_hash', xxhash64(text)) AS row_key"
ROW_KEY_FIELD = "row_key struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

MAX_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and clean up their shuffle files, which are not read again."""
    spark = rows.sparkSession
    changed_keys = set_conf_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        return materialize(rows, compression="zstd")
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def join_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide table of texts with a materialized table of a few numeric columns.

    Broadcasts `narrow_df` to avoid shuffling the texts if it has at most `MAX_BROADCAST_ROWS` rows and the session
    allows broadcast joins. Otherwise uses a shuffle hash join, which shuffles the texts once but does not sort them.
    """
    broadcast_disabled = wide_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_disabled or narrow_df.count() > MAX_BROADCAST_ROWS:
        return wide_df.join(narrow_df.hint("shuffle_hash"), key, how)
    return wide_df.join(broadcast(narrow_df), key, how)


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the `docs` marked ``kept`` in `verdicts` (``row_key`` and ``kept`` per row), deduplicated by row key."""
    key_stats = summarize(
        verdicts, ["row_key"], "any(kept) AS kept", "count(*) AS n_rows"
    )
    dropped_or_duplicated = settle(key_stats.filter("NOT kept OR n_rows > 1"))
    keyed_docs = docs.selectExpr("struct(*) AS row", ROW_KEY)
    retained = join_narrow(
        keyed_docs, dropped_or_duplicated.select("row_key"), "row_key", "anti"
    )
    if not (
        duplicate_keys := dropped_or_duplicated.filter("kept").select("row_key")
    ).isEmpty():
        retained = retained.unionByName(
            join_narrow(keyed_docs, duplicate_keys, "row_key", "semi").dropDuplicates(
                ["row_key"]
            )
        )
    return retained.select("row.*")


def salt_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    weight_expr: str,
    max_weight: int,
) -> DataFrame:
    """Add a salt column, ``part``, that hashes `hash_col` to split each group into parts of up to about `max_weight`.

    `rows` is scanned twice. Adaptive query execution can split skewed partitions in the join that adds part counts.
    """
    large_groups = summarize(
        rows, keys, f"ceil(sum({weight_expr}) / {max_weight}) AS n_parts"
    ).filter("n_parts > 1")
    with_part_counts = rows.join(settle(large_groups), list(keys), "left")
    return with_part_counts.withColumn(
        "part", expr(f"pmod(xxhash64({hash_col}), coalesce(n_parts, 1))")
    ).drop("n_parts")
