"""Enforce unique keys by accepting only the first valid document for each key.

Placeholder emails and missing keys cause heavy skew, so whole documents are never partitioned by key. The first
document per key is found with an aggregation, which combines on the map side, and is matched back by row id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from anaquel.concurrency import run_concurrently
from anaquel.functions import json_values, lookup_keys
from anaquel.functions.sql import case_when
from anaquel.model.rules import Shape
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import compute_range_bounds, find_hot_keys
from anaquel.operators.validation import (
    label_predicate,
    deduplicate_arrivals,
    validate_arrivals,
)
from anaquel.scratch import materialize

# Target partition size for validating, caching and deduplicating a load.
# Keys and validation results add about 160 bytes to each document.
BYTES_PER_TASK = 64 * 2**20
CLAIM_BYTES_EXPR = "coalesce(octet_length(documento), 0) + 160L"

_IDS_PER_BLOCK = 2**18
_STORAGE_SORT_KEYS = "xxhash64(coleccion)", "coalesce(id_llegada, 0)"


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: str, latest: bool = False
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key, or the highest if `latest` is set."""
    value_columns = ", ".join(column for column in df.columns if column != key)
    agg_expr = f"{'max_by' if latest else 'min_by'}(struct({value_columns}), {order_by}) AS _picked"
    return summarize(df, [key], agg_expr).selectExpr(key, "_picked.*")


def judge(
    validated_df: DataFrame, shape: Shape, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``status`` to validated typed documents: invalid, duplicate or accepted.

    Invalid documents are excluded from deduplication. If valid ones tie on `order_by`, exactly one is accepted.
    """
    if shape.unique_key is None:
        return validated_df.selectExpr(
            "*", "if(size(violations) > 0, 'invalid', 'accepted') AS status"
        )

    indexed_df = materialize(
        validated_df.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    first_row_expr = f"min_by(_row, struct({', '.join([*order_by, '_row'])})) AS _row"
    valid_df = indexed_df.filter("size(violations) = 0")
    accepted_df = summarize(valid_df, [shape.unique_key], first_row_expr)
    duplicates_df = valid_df.selectExpr("_row", "true AS _loses").join(
        accepted_df, "_row", "anti"
    )
    status_expr = "CASE WHEN size(violations) > 0 THEN 'invalid' WHEN _loses THEN 'duplicate' ELSE 'accepted' END"
    return indexed_df.join(materialize(duplicates_df), "_row", "left").selectExpr(
        *validated_df.columns, f"{status_expr} AS status"
    )


def extract_keys(arrivals_df: DataFrame, shapes: Sequence[Shape]) -> DataFrame:
    """Add ``violations`` to arrivals, and extract ``unique_key`` and ``lookup_keys`` from the valid ones.

    The unique key is the value's JSON text, so 7 and 7.00 are equal and all missing values share the key ``null``.
    """
    unique_key_exprs = {
        shape.name: _unique_key_expr(shape) for shape in shapes if shape.unique_key
    }
    lookup_key_exprs = {
        shape.name: lookup_keys.build_document_keys(shape, "document")
        for shape in shapes
        if shape.lookups
    }

    def null_if_invalid(exprs_by_collection: dict[str, str], sql_type: str) -> str:
        return f"cast(if(size(violations) = 0, {case_when('coleccion', exprs_by_collection)}, NULL) AS {sql_type})"

    key_exprs = (
        f"{null_if_invalid(unique_key_exprs, 'string')} AS unique_key",
        f"{null_if_invalid(lookup_key_exprs, lookup_keys.KEYS_TYPE)} AS lookup_keys",
    )
    return validate_arrivals(arrivals_df, shapes).selectExpr(
        "* EXCEPT (document)", *key_exprs
    )


def judge_claims(
    claims: DataFrame, shapes: Sequence[Shape], holders: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the output of `extract_keys` and add ``status``: unknown_collection, invalid, duplicate or accepted.

    `holders` are the stored documents that have keys; see `get_first_claims`. `claims` is read several times.

    Documents are shuffled once, in blocks of one collection and adjacent ids, which is also the best storage layout.
    Accepted arrivals are found on a narrow projection and unioned in as marker rows, each of which sorts right
    after the copies of its arrival. Input larger than `BYTES_PER_TASK` is range-partitioned into chunks of about
    that size, however few shuffle partitions the session has.
    """
    hot_keys, range_bounds = run_concurrently(
        claims.sparkSession,
        lambda: find_hot_keys(claims, "id_llegada"),
        lambda: compute_range_bounds(
            claims, _STORAGE_SORT_KEYS, CLAIM_BYTES_EXPR, BYTES_PER_TASK
        ),
    )
    df = claims
    if hot_keys:
        df = claims.filter(f"NOT {hot_keys.condition}").union(
            deduplicate_arrivals(claims.filter(hot_keys.condition))
        )
    keyed_df = claims.filter(
        label_predicate([shape for shape in shapes if shape.unique_key])
    )
    markers_df = get_first_claims(keyed_df, holders).selectExpr(
        "coleccion", "id_llegada", "true AS _mark"
    )
    marked_df = union_by_name([df, markers_df])
    partition_keys = f"coleccion, id_llegada DIV {_IDS_PER_BLOCK}"
    if range_bounds:
        marked_df = range_bounds.deal(marked_df, "_range")
        partition_keys = f"{partition_keys}, _range"
    window_spec = f"PARTITION BY {partition_keys} ORDER BY id_llegada, _mark"
    with_next_df = marked_df.selectExpr(
        "*", f"lead(struct(id_llegada, _mark)) OVER ({window_spec}) AS _next"
    )
    is_last_copy = (
        "_mark IS NULL AND (_next._mark OR NOT _next.id_llegada <=> id_llegada)"
    )
    status_expr = f"""CASE WHEN ({label_predicate(shapes)}) IS NOT TRUE THEN 'unknown_collection'
                      WHEN size(violations) > 0 THEN 'invalid'
                      WHEN unique_key IS NULL OR _next._mark THEN 'accepted'
                      ELSE 'duplicate' END"""
    return with_next_df.filter(is_last_copy).selectExpr(
        *claims.columns, f"{status_expr} AS status"
    )


def get_first_claims(claims: DataFrame, holders: DataFrame | None = None) -> DataFrame:
    """Return ``coleccion``, ``unique_key`` and ``id_llegada`` of the earliest claim for each key.

    `holders` are the stored documents, with the same columns. A holder without an arrival id precedes every claim.
    A holder that was loaded before the claim but arrived after it loses the key, and its arrival id is returned in
    the additional column ``displaced``.
    """
    key_columns = ["coleccion", "unique_key"]
    first_claims_df = summarize(
        claims.filter("unique_key IS NOT NULL"),
        key_columns,
        "min(id_llegada) AS id_llegada",
    )
    if holders is None:
        return first_claims_df
    # Semi-join the stored keys first so that a small load can be broadcast, which avoids shuffling them all.
    conflicts_df = holders.join(first_claims_df, key_columns, "semi").selectExpr(
        *key_columns, "id_llegada AS displaced", "true AS _held"
    )
    return (
        first_claims_df.join(conflicts_df, key_columns, "left")
        .filter("_held IS NULL OR id_llegada < displaced")
        .drop("_held")
    )


def _unique_key_expr(shape: Shape) -> str:
    value_expr = json_values.get_at_path(
        "document", shape.unique_key, shape.field(shape.unique_key).sql_type()
    )
    return f"coalesce(to_json(cast({value_expr} AS variant)), 'null')"
