"""Tests that lookups use the table layout for partition pruning, predicate pushdown and data skipping."""

import datetime
import re

import pyarrow.parquet as pq

from anaquel.operators import lookups
from anaquel.plans import lookups as jobs
from anaquel.sources import layouts
from tests.support.frames import column, get_query_plan, count_scanned_rows


def _get_plan_filters(filter_type, df):
    return " ".join(re.findall(rf"{filter_type}: .*", get_query_plan(df, "formatted")))


def test_status_lookup_prunes_partitions(small):
    result_df = jobs.lookup_orders_by_status(small.spark, str(small.folder))
    assert "IN (2,3)" in _get_plan_filters("PartitionFilters", result_df)


def test_date_lookup_prunes_partitions(small):
    result_df = jobs.lookup_orders_by_date(small.spark, str(small.folder))
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "month=2024-11-01",
        "month=2024-12-01",
    }


def test_nested_name_filter_is_pushed_down(small):
    result_df = jobs.lookup_customers_by_name(small.spark, str(small.folder))
    assert "EqualTo(nombre_cliente.primer_nombre," in _get_plan_filters(
        "PushedFilters", result_df
    )


def test_active_discount_lookup_uses_equi_join(odd):
    plan = get_query_plan(jobs.lookup_active_discounts(odd.spark, str(odd.folder)))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_adjacent_date_ranges_have_no_overlaps_or_gaps(spark, database):
    days_df = spark.range(90).selectExpr("id", "DATE '2024-01-01' + int(id) AS day")
    stored_df = layouts.write_partitioned_by_month(database, "days", days_df, "day")
    boundaries = [
        datetime.date(2024, month, day)
        for month, day in [(1, 1), (1, 31), (2, 1), (2, 29), (4, 1)]
    ]
    ids_per_range = [
        column(layouts.read_date_range(stored_df, "day", start, end), "id")
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert sum(ids_per_range, []) == list(range(90))


def test_high_cardinality_column_is_clustered_instead_of_partitioned(spark, database):
    stored_df = layouts.write_partitioned(
        database, "rows", spark.range(5_000).selectExpr("id", "-id AS code"), "code"
    )
    assert len(stored_df.inputFiles()) < 10
    assert column(lookups.filter_by_values(stored_df, "code", [-2, -3]), "id") == [2, 3]


def test_hot_key_is_split_across_files(spark, database):
    skewed_df = spark.range(6_000).selectExpr(
        "id", "if(id % 2 = 0, 50, id % 100) AS key"
    )
    stored_df = layouts.write_clustered(database, "rows", skewed_df, ["key"], files=6)
    row_counts = [pq.read_metadata(file).num_rows for file in stored_df.inputFiles()]
    assert len(row_counts) == 6 and max(row_counts) < 1_500
    hot_key_span = layouts.get_file_spans(stored_df, "key").filter("key = 50").first()
    assert (
        hot_key_span.n_rows == 3_000
        and hot_key_span.last_file - hot_key_span.first_file >= 2
    )


def test_all_request_conditions_must_match_same_array_element(spark):
    suppliers_df = spark.createDataFrame(
        [
            (1, [("a", "x"), ("b", "y")]),
            (2, [("b", "x"), ("a", "y"), ("a", "y")]),
            (3, []),
        ],
        "id long, homes array<struct<state: string, town: string>>",
    )
    assert column(
        lookups.filter_by_requests(
            suppliers_df, [{"state": "a", "town": "y"}], within="homes"
        ),
        "id",
    ) == [2]


def test_few_keys_or_narrow_range_skip_most_of_clustered_table(spark, database):
    stored_df = layouts.write_clustered(
        database, "rows", spark.range(200_000), ["id"], files=2
    )
    for keys_df in (spark.range(0, 200_000, 199_999), spark.range(50_000, 55_000)):
        pruned_df = lookups.prune_by_keys(stored_df, "id", keys_df)
        assert (
            column(pruned_df, "id") == column(keys_df, "id")
            and count_scanned_rows(pruned_df) <= 50_000
        )
