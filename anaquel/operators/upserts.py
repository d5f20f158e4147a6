"""Upsert changed rows into a stored table."""

from pyspark.sql import DataFrame


def upsert(
    stored_df: DataFrame, changes_df: DataFrame, key: str, version_column: str
) -> DataFrame:
    """Replace or insert whole rows by `key`, which must be unique on both sides.

    `stored_df` has the columns of `changes_df` plus ``action``, which is set to inserted or replaced where a change
    applies. A change applies only if its `version_column` is greater than the stored one, so the merge is
    idempotent and ignores stale changes that arrive late.

    A full outer join would shuffle all stored rows. These joins let Spark broadcast a small set of changes instead.
    """

    def build_change_exprs(action: str) -> dict[str, str]:
        exprs = {
            name: f"cast(_change.{name} AS {dtype})" for name, dtype in stored_df.dtypes
        }
        return exprs | {"action": f"'{action}'"}

    keyed_changes_df = changes_df.selectExpr(key, "struct(*) AS _change")
    should_update = f"_change IS NOT NULL AND ({version_column} IS NULL OR _change.{version_column} > {version_column})"
    existing_df = stored_df.join(keyed_changes_df, key, "left").selectExpr(
        *(
            f"if({should_update}, {expr}, {name}) AS {name}"
            for name, expr in build_change_exprs("replaced").items()
        )
    )
    inserts_df = keyed_changes_df.join(
        stored_df.select(key).join(keyed_changes_df, key, "semi"), key, "anti"
    )
    return existing_df.union(
        inserts_df.selectExpr(*build_change_exprs("inserted").values())
    )
