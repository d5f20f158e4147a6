"""DataFrame helpers for building reports."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summarize(df: DataFrame, keys: Iterable[str], *aggregates: str) -> DataFrame:
    """Group by the `keys` expressions and compute the `aggregates` expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def create_literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of string literals. It is embedded in the query plan, so it needs no Python worker."""
    schema = f"array<struct<{', '.join(f'{column}: string' for column in columns)}>>"
    records_json = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(records_json), schema))
    )
