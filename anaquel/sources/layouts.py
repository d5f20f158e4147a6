"""Partitioned and clustered file layouts that speed up key lookups, replacing a document database's indexes."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from anaquel.model.rules import Shape
from anaquel.operators.lookups import filter_by_date_range
from anaquel.operators.reports import summarize
from anaquel.operators.skew import add_row_number
from anaquel.sources.database import Database

MAX_PARTITIONS = 1_000


def write_partitioned(
    database: Database, table: str, df: DataFrame, column: str
) -> DataFrame:
    """Write `df` partitioned by `column`, or clustered if its cardinality is too high. Large partitions get multiple files."""
    if (
        df.selectExpr(f"approx_count_distinct({column}, 0.1)").first()[0]
        > MAX_PARTITIONS
    ):
        return write_clustered(database, table, df, [column])
    return database.save(table, df.hint("rebalance", column), partition_by=[column])


def write_partitioned_by_month(
    database: Database, table: str, df: DataFrame, date_col: str
) -> DataFrame:
    """Write `df` partitioned by the ``month`` of `date_col`, with a separate partition for null dates."""
    return write_partitioned(
        database,
        table,
        df.selectExpr("*", f"trunc({date_col}, 'MM') AS month"),
        "month",
    )


def read_date_range(
    partitioned_df: DataFrame, date_col: str, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return rows from `start` (inclusive) to `end` (exclusive), scanning only the matching ``month`` partitions."""
    return filter_by_date_range(
        filter_by_date_range(partitioned_df, "month", start.replace(day=1), end),
        date_col,
        start,
        end,
    )


def write_clustered(
    database: Database,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    files: int | None = None,
) -> DataFrame:
    """Write `df` clustered by high-cardinality `keys`, so reads can skip most files using Parquet min/max statistics.

    Keys may be nested fields, and filters on any prefix of them benefit. A skewed key is split across files by
    the row id (the first column), and duplicate rows by their source partition. If `files` is not set,
    adaptive query execution chooses the file count based on data size.
    """
    sort_cols = [expr(key) for key in keys]
    range_cols = [*sort_cols, df.columns[0], "_origin"]
    with_partition_id = df.selectExpr("*", "spark_partition_id() AS _origin")
    repartitioned = (
        with_partition_id.repartitionByRange(files, *range_cols)
        if files
        else with_partition_id.repartitionByRange(*range_cols)
    )
    return database.save(
        table, repartitioned.drop("_origin").sortWithinPartitions(*sort_cols)
    )


def sort_for_lookups(
    documents: DataFrame, shape: Shape, *partition_by: str
) -> DataFrame:
    """Sort typed documents within each partition by the schema's lookup keys, in declaration order.

    This needs no shuffle and enables Parquet page skipping. Lookups into arrays or on missing columns are ignored.
    """

    def is_sortable(
        data_type: DataType, field_name: str = "", *remaining_path: str
    ) -> bool:
        if isinstance(data_type, StructType) and field_name in data_type.names:
            return is_sortable(data_type[field_name].dataType, *remaining_path)
        return not field_name and isinstance(data_type, (NumericType, StringType))

    paths = [
        path for lookup in shape.lookups if not lookup.within for path in lookup.paths
    ]
    paths = [path for path in paths if is_sortable(documents.schema, *path.split("."))]
    return documents.sortWithinPartitions(*partition_by, *paths) if paths else documents


def get_file_spans(clustered_df: DataFrame, key: str) -> DataFrame:
    """Return ``n_rows`` and the first and last file for each value of a clustered table's `key`.

    Files are numbered from 0 in key order, and ``n_stored`` is the table's total row count.
    """
    counts_per_file = (
        clustered_df.selectExpr(key, "_metadata.file_name")
        .groupBy(key, "file_name")
        .count()
    )
    # File names start with the number of the task that wrote them, padded to at least five digits.
    sort_exprs = "int(split_part(file_name, '-', 2))", "file_name"
    file_names = clustered_df.selectExpr(
        "0 AS folder", "_metadata.file_name"
    ).distinct()
    files = add_row_number(file_names, "folder", sort_exprs, "place").selectExpr(
        "file_name", "int(place) AS file_no", f"{clustered_df.count()}L AS n_stored"
    )
    aggregates = (
        "sum(count) AS n_rows",
        "min(file_no) AS first_file",
        "max(file_no) AS last_file",
    )
    return summarize(
        counts_per_file.join(files, "file_name"), [key, "n_stored"], *aggregates
    )
