"""Foreign key resolution and checks. A target's id column must be unique and have the same name as the foreign key."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from anaquel.operators.skew import HotKeys, is_broadcast, join_lookup, find_keys_to_salt
from anaquel.scratch import materialize


class Reference(NamedTuple):
    """A foreign key column `key` whose matching row in `target` is added as the struct column `name`.

    If `via` is set, the foreign key is a field of that struct column, which an earlier reference resolves.
    """

    key: str
    target: DataFrame
    name: str
    via: str | None = None


def resolve_references(df: DataFrame, *references: Reference) -> DataFrame:
    """Add each reference's target row as a struct column, which is null for a null or unmatched foreign key.

    Hot keys for all direct references are detected in one pass. If a nested reference needs another pass, the
    intermediate result is materialized first so that no join is recomputed.
    """
    direct_refs = [
        ref for ref in references if ref.via not in {other.name for other in references}
    ]
    nested_refs = [ref for ref in references if ref not in direct_refs]
    join_keys = [f"_to_{ref.name}" for ref in direct_refs]
    key_exprs = (f"{ref.via}.{ref.key}" if ref.via else ref.key for ref in direct_refs)
    targets = {
        key: ref.target.selectExpr(f"{ref.key} AS {key}", f"struct(*) AS {ref.name}")
        for key, ref in zip(join_keys, direct_refs)
    }
    df = df.selectExpr(
        "*", *(f"{expr} AS {key}" for expr, key in zip(key_exprs, join_keys))
    )
    for key, hot_keys in find_keys_to_salt(df, targets).items():
        df = join_lookup(df, targets[key], key, hot=hot_keys).drop(key)
    if not nested_refs:
        return df
    return resolve_references(
        df if all(is_broadcast(ref.target) for ref in nested_refs) else materialize(df),
        *nested_refs,
    )


def find_orphans(
    df: DataFrame, key: str, target: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose foreign key has no match in `target`. Rows with a null key are not orphans."""
    return join_lookup(
        df.filter(f"{key} IS NOT NULL"), target.select(key), key, "anti", hot_keys
    )


def flag_broken_references(
    df: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``broken``: the sorted names of the foreign keys (the keys of `targets`) that are non-null and unmatched."""
    lookups = {
        key: targets[key].selectExpr(key, f"true AS _has_{key}")
        for key in sorted(targets)
    }
    joined, broken_exprs = df, []
    for key, hot_keys in find_keys_to_salt(df, lookups).items():
        joined = join_lookup(joined, lookups[key], key, hot=hot_keys)
        broken_exprs.append(
            f"if({key} IS NOT NULL AND _has_{key} IS NULL, '{key}', '')"
        )
    return joined.selectExpr(
        *df.columns, f"array_remove(array({', '.join(broken_exprs)}), '') AS broken"
    )
