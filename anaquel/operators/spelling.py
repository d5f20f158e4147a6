"""Restore lost accents using a dictionary built from the data itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from anaquel.functions import text
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, find_keys_to_salt
from anaquel.scratch import materialize


def build_accent_dictionary(values_df: DataFrame) -> DataFrame:
    """Map each ``damaged`` spelling to its most frequent ``intact`` spelling in the ``value`` column.

    A lossy encoding conversion replaces every non-ASCII character with a question mark, so applying it to the
    intact values gives their damaged form. ``share`` is the chosen spelling's fraction of the intact rows that
    have the same damaged form.
    """
    intact_df = values_df.filter(
        "NOT contains(value, '?') AND octet_length(value) > length(value)"
    )
    counts_df = summarize(
        intact_df, [f"{text.strip_whitespace('value')} AS intact"], "count(*) AS n_rows"
    )
    damaged_expr = text.replace_pattern("intact", r"\P{ASCII}", "?")
    return summarize(
        counts_df,
        [f"{damaged_expr} AS damaged"],
        "max_by(intact, struct(n_rows, intact)) AS intact",
        "max(n_rows) / sum(n_rows) AS share",
    )


def restore_accents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace damaged values in `columns` with their intact spelling, if it occurs in any of those columns."""
    dictionary_df = build_accent_dictionary(
        df.selectExpr(f"explode(array({', '.join(columns)})) AS value")
    )
    dictionary_df = materialize(dictionary_df.drop("share"))
    keyed_df = df.selectExpr(
        "*", *(f"{text.strip_whitespace(column)} AS _{column}" for column in columns)
    )
    lookups = {
        f"_{column}": dictionary_df.toDF(f"_{column}", f"_intact_{column}")
        for column in columns
    }
    for join_key, hot_keys in find_keys_to_salt(keyed_df, lookups).items():
        keyed_df = join_lookup(keyed_df, lookups[join_key], join_key, hot=hot_keys)
    return keyed_df.selectExpr(
        *(
            f"coalesce(_intact_{name}, {name}) AS {name}" if name in columns else name
            for name in df.columns
        )
    )
