"""Helpers for building small DataFrames and inspecting query plans."""

import contextlib
import io
import json

from pyspark.sql import DataFrame

from anaquel.sources.extracts import SCHEMAS


def arrivals(spark, label: str, documents, batches=None, ids=None) -> DataFrame:
    """Build an arrivals DataFrame for `label`. IDs start at 1 by default; non-null, non-string documents are serialized as JSON."""
    texts = [
        doc if doc is None or isinstance(doc, str) else json.dumps(doc)
        for doc in documents
    ]
    columns = ids or range(1, len(texts) + 1), batches or [None] * len(texts), texts
    rows = [
        (arrival_id, batch, label, None, text)
        for arrival_id, batch, text in zip(*columns)
    ]
    return spark.createDataFrame(rows, SCHEMAS["llegadas"])


def column(df: DataFrame, expr: str, order_by: str | None = None) -> list:
    """Collect the values of a column or expression, sorted by `order_by` if given and by value otherwise."""
    pairs = df.selectExpr(order_by or expr, expr).collect()
    return [value for _, value in sorted(pairs, key=lambda pair: pair[0])]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def largest_partition_ratio(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    partition_sizes = column(
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Run a single-table filter query and return the Parquet scan's output row count after data skipping."""
    filtered_df.collect()
    return (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
