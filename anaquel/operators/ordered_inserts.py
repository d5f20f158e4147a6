"""Ordered bulk inserts: a batch stops at its first failing document and keeps the documents before it.

The result is equivalent to inserting all arrivals sequentially in ``id_llegada`` order. Arrivals that share an
``id_lote`` form a batch, batches may interleave, and an arrival with no ``id_lote`` is a single-document batch.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame

from anaquel.model.rules import Shape
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import join_lookup
from anaquel.operators.uniqueness import extract_keys
from anaquel.operators.validation import filter_arrivals_by_shape, deduplicate_arrivals
from anaquel.scratch import materialize

CLAIMS_PER_SLICE = 200_000

_BATCH_KEY_EXPR = (
    "coalesce(concat('batch ', id_lote), concat('single ', id_llegada)) AS batch"
)


def validate_ordered_inserts(
    arrivals: DataFrame,
    schema: Shape,
    previous_verdicts: DataFrame | None = None,
    claims_per_slice: int = CLAIMS_PER_SLICE,
) -> DataFrame:
    """Return the deduplicated arrivals for `schema` with ``violations``, ``unique_key`` and ``status`` columns.

    The first invalid or duplicate document in a batch gets that status. Later documents are skipped and claim no key;
    earlier ones are accepted. `previous_verdicts` holds the results of previous loads: their accepted keys stay taken
    and their stopped batches stay stopped.
    """
    claims = materialize(
        deduplicate_arrivals(
            extract_keys(filter_arrivals_by_shape(arrivals, [schema]), [schema])
        ).selectExpr("*", _BATCH_KEY_EXPR)
    )
    failures = claims.where("size(violations) > 0").select("batch", "id_llegada")
    if previous_verdicts is not None:
        existing_keys = previous_verdicts.where(
            "status = 'accepted' AND unique_key IS NOT NULL"
        ).select("unique_key")
        key_conflicts = join_lookup(
            claims.select("batch", "id_llegada", "unique_key"),
            existing_keys,
            "unique_key",
            "semi",
        )
        previous_failures = previous_verdicts.where("status != 'accepted'").selectExpr(
            _BATCH_KEY_EXPR, "id_llegada"
        )
        failures = failures.union(key_conflicts.drop("unique_key")).union(
            previous_failures
        )
    if schema.unique_key:
        failures = failures.union(
            _find_duplicate_claims(
                _get_contested_claims(claims, failures), claims_per_slice
            )
        )

    status_expr = """CASE WHEN stopped_at IS NULL OR id_llegada < stopped_at THEN 'accepted'
                     WHEN id_llegada > stopped_at THEN 'skipped'
                     WHEN size(violations) > 0 THEN 'invalid'
                     ELSE 'duplicate' END"""
    return (
        _join_first_failures(claims, failures)
        .selectExpr("*", f"{status_expr} AS status")
        .drop("batch", "stopped_at")
    )


def add_batch_stop_ids(verdicts: DataFrame) -> DataFrame:
    """Add ``stopped_at`` to validated arrivals: the id of the arrival that stopped their batch, or null."""
    batched = verdicts.selectExpr("*", _BATCH_KEY_EXPR)
    return _join_first_failures(
        batched, batched.where("status IN ('invalid', 'duplicate')")
    ).drop("batch")


def _join_first_failures(df: DataFrame, failures: DataFrame) -> DataFrame:
    return join_lookup(
        df, summarize(failures, ["batch"], "min(id_llegada) AS stopped_at"), "batch"
    )


def _get_contested_claims(claims: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the unresolved claims: those that share a key with another claim and precede any known batch failure."""
    keyed_claims = claims.where("unique_key IS NOT NULL").select(
        "id_llegada", "batch", "unique_key"
    )
    duplicate_keys = (
        keyed_claims.groupBy("unique_key")
        .count()
        .where("count > 1")
        .select("unique_key")
    )
    contested = _join_first_failures(
        join_lookup(keyed_claims, duplicate_keys, "unique_key", "semi"), failures
    )
    return materialize(
        contested.where("stopped_at IS NULL OR id_llegada < stopped_at").drop(
            "stopped_at"
        )
    )


def _find_duplicate_claims(contested: DataFrame, claims_per_slice: int) -> DataFrame:
    """Return the claims rejected because their key is already taken.

    A rejection stops a batch, which frees its later keys, which lets other batches continue. These dependencies can
    chain through the whole feed, but always point back in time. Claims are therefore range-partitioned by arrival order
    into bounded slices and replayed in parallel, each slice using the earlier slices' results from the previous pass.
    Only slices with stale inputs are replayed again. Slices before the first stale one are final: they
    leave the loop, and the keys they took and the batches they stopped are flagged on the later claims.
    """
    n_slices = max(1, math.ceil(contested.count() / claims_per_slice))
    if n_slices > 1:
        sliced = contested.repartitionByRange(n_slices, "id_llegada")
        sliced = materialize(sliced.selectExpr("*", "spark_partition_id() AS slice"))
    else:
        sliced = contested.selectExpr("*", "0 AS slice")

    flags = ("key_gone", "batch_over", "key_taken", "batch_stopped")
    replayed = _replay_slices(
        sliced.selectExpr("*", *(f"false AS {flag}" for flag in flags))
    )
    finalized = []
    for _ in range(n_slices - 1):
        taken_keys = _add_first_slice_with_outcome(
            replayed, "unique_key", "accepted", "taken_in"
        )
        stopped_batches = _add_first_slice_with_outcome(
            replayed, "batch", "duplicate", "stopped_in"
        )
        enriched = materialize(
            replayed.join(taken_keys, ["unique_key", "slice"]).join(
                stopped_batches, ["batch", "slice"]
            )
        )
        key_taken, batch_stopped = _resolved_before_exprs("slice")
        stale_claims = enriched.where(
            f"key_taken != {key_taken} OR batch_stopped != {batch_stopped}"
        )
        if not (
            stale_slices := [
                row.slice for row in stale_claims.select("slice").distinct().collect()
            ]
        ):
            break
        finalized.append(enriched.where(f"slice < {min(stale_slices)}"))
        flag_exprs = (
            *_resolved_before_exprs(str(min(stale_slices))),
            key_taken,
            batch_stopped,
        )
        corrected = enriched.where(f"slice >= {min(stale_slices)}").selectExpr(
            *sliced.columns,
            *(f"{expr} AS {flag}" for expr, flag in zip(flag_exprs, flags)),
            "outcome",
        )
        is_stale = f"slice IN ({', '.join(map(str, stale_slices))})"
        replayed = _replay_slices(corrected.where(is_stale).drop("outcome")).union(
            corrected.where(f"NOT {is_stale}")
        )
    return (
        union_by_name([*finalized, replayed])
        .where("outcome = 'duplicate'")
        .select("batch", "id_llegada")
    )


def _add_first_slice_with_outcome(
    replayed: DataFrame, group_col: str, outcome: str, output_col: str
) -> DataFrame:
    """Return one row per `group_col` value and slice, with the earliest slice in which that value had `outcome`."""
    per_slice = summarize(
        replayed, [group_col, "slice"], f"bool_or(outcome = '{outcome}') AS happened"
    )
    first_slice_expr = f"min(if(happened, slice, NULL)) OVER (PARTITION BY {group_col})"
    return per_slice.selectExpr(
        group_col, "slice", f"{first_slice_expr} AS {output_col}"
    )


def _resolved_before_exprs(slice_expr: str) -> tuple[str, str]:
    """Build predicates for whether a claim's key was taken, and its batch stopped, before slice `slice_expr`."""
    return tuple(
        f"({flag} OR ({first_slice_col} < {slice_expr}) IS TRUE)"
        for flag, first_slice_col in (
            ("key_gone", "taken_in"),
            ("batch_over", "stopped_in"),
        )
    )


def _replay_slices(claims: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def replay_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id_llegada")
        taken_keys = set(pdf.unique_key[pdf.key_taken])
        stopped_batches = set(pdf.batch[pdf.batch_stopped])
        outcomes = []
        for batch, key in zip(pdf.batch, pdf.unique_key):
            if batch in stopped_batches:
                outcomes.append("skipped")
            elif key in taken_keys:
                stopped_batches.add(batch)
                outcomes.append("duplicate")
            else:
                taken_keys.add(key)
                outcomes.append("accepted")
        return pdf.assign(outcome=outcomes)

    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in [*claims.dtypes, ("outcome", "string")]
    )
    return materialize(claims.groupBy("slice").applyInPandas(replay_slice, schema))
