"""Tests that skew handling distributes hot keys across partitions without changing the results."""

import pytest

from anaquel.operators.references import Reference, resolve_references
from anaquel.operators.skew import (
    find_hot_keys,
    join_children,
    join_lookup,
    add_row_number,
)
from tests.support.datasets import assert_same_rows
from tests.support.frames import largest_partition_ratio, get_query_plan


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast and AQE disabled, so partition sizes reflect only the join's partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _create_skewed_child_df(session, id_col="child"):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return session.range(0, 6_000, numPartitions=2).selectExpr(
        f"id AS {id_col}", key_expr
    )


def _create_parent_df(session):
    return session.range(400).selectExpr("id AS key", "-id AS value")


def test_hot_keys_include_null(session):
    child_df = _create_skewed_child_df(session)
    assert {
        row.key
        for row in child_df.filter(find_hot_keys(child_df, "key").condition).collect()
    } == {7, None}
    assert find_hot_keys(child_df, "child") is None


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    session = spark.newSession()
    df = session.range(100_000).selectExpr("if(id % 200 = 0, -1, id) AS key")
    assert find_hot_keys(df, "key") is None
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    assert df.filter(find_hot_keys(df, "key").condition).count() == 500


def test_chained_references_scan_each_table_at_most_twice(session):
    def track_rows_read(df):
        rows_read = session.sparkContext.accumulator(0)
        return (
            df.mapInArrow(
                lambda batches: (
                    rows_read.add(len(batch)) or batch for batch in batches
                ),
                df.schema,
            ),
            rows_read,
        )

    child_df, child_rows_read = track_rows_read(
        _create_skewed_child_df(session).selectExpr("*", "child % 9 AS kind")
    )
    parent_df, parent_rows_read = track_rows_read(_create_parent_df(session))
    kinds_df = session.range(5).toDF("kind")
    values_df = session.range(-9, 0).toDF("value")
    references = (
        Reference("key", parent_df, "parent"),
        Reference("kind", kinds_df, "type"),
        Reference("value", values_df, "far", via="parent"),
    )
    resolved_rows = resolve_references(child_df, *references).collect()
    assert (child_rows_read.value, parent_rows_read.value) == (2 * 6_000, 400)
    assert len(resolved_rows) == 6_000 and {
        row.key for row in resolved_rows if row.far
    } == set(range(1, 10))


def test_join_lookup_matches_hot_keys_when_key_types_differ(session):
    child_df = _create_skewed_child_df(session)
    parent_df = _create_parent_df(session).selectExpr("int(key) AS key", "value")
    assert (
        join_lookup(child_df, parent_df, "key", "inner").count()
        == child_df.join(parent_df, "key").count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_distributes_hot_keys(session, how):
    child_df = _create_skewed_child_df(session)
    parent_df = _create_parent_df(session)
    joined_df = join_lookup(child_df, parent_df, "key", how)
    baseline_df = child_df.join(parent_df, "key", how)
    assert_same_rows(
        joined_df.collect(), baseline_df.select(joined_df.columns).collect()
    )
    assert (
        largest_partition_ratio(joined_df)
        < 0.2
        < 0.33
        < largest_partition_ratio(baseline_df)
    )


def test_join_lookup_broadcasts_small_lookup_without_shuffle(spark):
    plan = get_query_plan(
        join_lookup(_create_skewed_child_df(spark), _create_parent_df(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_join_lookup_rejects_joins_that_keep_unmatched_lookup_rows(session):
    with pytest.raises(ValueError):
        join_lookup(
            _create_skewed_child_df(session), _create_parent_df(session), "key", "full"
        )


def test_join_children_distributes_hot_keys_from_either_child(session):
    first_child_df = _create_skewed_child_df(session, "first")
    second_child_df = session.range(3_000).selectExpr(
        "id AS second", "if(id < 400, id, 8) AS key"
    )
    joined_df = join_children(
        _create_parent_df(session), [first_child_df, second_child_df], "key"
    )
    assert_same_rows(
        joined_df.collect(),
        _create_parent_df(session)
        .join(first_child_df, "key")
        .join(second_child_df, "key")
        .collect(),
    )
    assert largest_partition_ratio(joined_df) < 0.2


def test_add_row_number_matches_window_function(session):
    df = (
        _create_skewed_child_df(session)
        .dropna()
        .selectExpr("*", "nullif(child % 11, 0) AS rank")
    )
    numbered_df = add_row_number(df, "key", ["rank IS NULL", "rank", "child"], "place")
    window_expr = (
        "row_number() OVER (PARTITION BY key ORDER BY rank NULLS LAST, child) - 1"
    )
    assert_same_rows(numbered_df.collect(), df.selectExpr("*", window_expr).collect())
