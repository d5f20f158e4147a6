"""Tests that the data per task stays bounded regardless of load size. All documents are synthetic."""

from itertools import groupby

import pytest

from anaquel.model.shapes import CATEGORIES, MARGINS
from anaquel.operators import uniqueness
from anaquel.sources import collections
from anaquel.sources import inbox as inbox_module
from anaquel.sources.database import Database
from anaquel.sources.inbox import Inbox
from anaquel.streaming.feed import backfill
from anaquel.streaming.ingestion import start_ingestion
from tests.support.frames import arrivals, column, get_query_plan

SIZE_LIMIT_BYTES = 100_000
PADDING = "x" * 500


@pytest.fixture
def cached_bytes(monkeypatch):
    """Lower the per-task size limit and record the document bytes in each partition that a load caches."""
    partition_sizes = []
    original_held = inbox_module.held

    def record_partition_sizes(df):
        if "documento" in df.columns:
            lengths_df = df.selectExpr(
                "spark_partition_id() AS part", "octet_length(documento) AS n"
            )
            partition_sizes.extend(
                size for _, size in lengths_df.groupBy("part").sum("n").collect()
            )
        return original_held(df)

    monkeypatch.setattr(inbox_module, "BYTES_PER_TASK", SIZE_LIMIT_BYTES)
    monkeypatch.setattr(inbox_module, "held", record_partition_sizes)
    return partition_sizes


@pytest.fixture
def judged_bytes(monkeypatch):
    """Lower the per-task size limit and record the document bytes that each load task checks and writes."""
    partition_sizes = []
    original_append = Database.append

    def record_partition_sizes(database, table, df):
        if "documento" in df.columns:
            lengths_df = df.selectExpr(
                "spark_partition_id() AS part",
                "coalesce(octet_length(documento), 0) AS n",
            )
            partition_sizes.extend(
                size for _, size in lengths_df.groupBy("part").sum("n").collect()
            )
        original_append(database, table, df)

    monkeypatch.setattr(uniqueness, "BYTES_PER_TASK", SIZE_LIMIT_BYTES)
    monkeypatch.setattr(Database, "append", record_partition_sizes)
    return partition_sizes


def _create_single_partition_df(spark, schema, keys):
    """Create a single-partition DataFrame of documents that are valid as both categories and margins."""
    documents = [
        {"nombre_categoria": f"c{n}", "id_margen": n, "porcentaje": 5, "nota": PADDING}
        for n in keys
    ]
    return arrivals(spark, schema.name, documents).coalesce(1)


def _accepted(inbox, condition="true"):
    return column(
        inbox.verdicts().filter(f"status = 'accepted' AND {condition}"), "id_llegada"
    )


def test_stream_repartitions_large_micro_batches(spark, cached_bytes):
    inbox = Inbox(Database.scratch(spark), [CATEGORIES, MARGINS])
    input_df = _create_single_partition_df(
        spark, CATEGORIES, [n % 700 for n in range(1_000)]
    )
    backfill(
        input_df,
        inbox.database,
        "feed",
        lambda stream_df: start_ingestion(stream_df.coalesce(1), inbox, "feed"),
    )
    assert max(cached_bytes) <= SIZE_LIMIT_BYTES
    assert _accepted(inbox) == list(range(1, 701)) and inbox.verdicts().count() == 1_000


def test_repartitioned_load_deduplicates_redelivered_records(
    spark, database, cached_bytes
):
    inbox = Inbox(database, [CATEGORIES])
    input_df = _create_single_partition_df(
        spark, CATEGORIES, [n % 700 for n in range(1_000)]
    )
    inbox.insert(input_df.union(input_df))
    assert max(cached_bytes) <= SIZE_LIMIT_BYTES
    assert _accepted(inbox) == list(range(1, 701)) and inbox.verdicts().count() == 1_000


def test_lookups_find_documents_in_all_partitions_of_repartitioned_load(
    spark, database, cached_bytes
):
    inbox = Inbox(database, [MARGINS])
    inbox.insert(
        _create_single_partition_df(spark, MARGINS, [n % 10 for n in range(600)])
    )
    assert max(cached_bytes) <= SIZE_LIMIT_BYTES
    assert column(
        inbox.collections[0].lookup("id_margen", [(3,)]), "id_llegada"
    ) == list(range(4, 601, 10))


def test_reopened_database_repartitions_second_feed_and_enforces_unique_key(
    spark, database, cached_bytes
):
    Inbox(database, [CATEGORIES]).insert(
        _create_single_partition_df(spark, CATEGORIES, range(50))
    )
    assert len(cached_bytes) == 1
    reopened_inbox = Inbox.open(Database.at(spark, database.location))
    reopened_inbox.insert(
        _create_single_partition_df(spark, CATEGORIES, range(600)), "branches"
    )
    assert max(cached_bytes) <= SIZE_LIMIT_BYTES
    assert _accepted(reopened_inbox, "feed = 'branches'") == list(range(51, 601))


def test_write_partition_size_is_bounded_when_large_documents_are_adjacent(
    spark, database, judged_bytes
):
    documents = [
        {"nombre_categoria": f"c{n % 2_000}", "nota": PADDING * 10 * (n < 200)}
        for n in range(3_000)
    ]
    input_df = arrivals(spark, CATEGORIES.name, documents)
    unlabelled_df = arrivals(spark, None, [None] * 3, ids=[0, -(2**63), 2**63 - 1])
    inbox = Inbox(database, [CATEGORIES], keep_unknown=True)
    inbox.insert(
        input_df.union(input_df.filter("id_llegada % 3 = 0")).union(unlabelled_df)
    )
    assert max(judged_bytes) <= 1.5 * SIZE_LIMIT_BYTES
    assert (
        _accepted(inbox) == list(range(1, 2_001)) and inbox.verdicts().count() == 3_003
    )


def test_lookups_read_bounded_files_with_disjoint_id_ranges(
    spark, database, judged_bytes
):
    inbox = Inbox(database, [MARGINS])
    inbox.insert(
        _create_single_partition_df(spark, MARGINS, [n % 10 for n in range(2_000)])
    )
    assert max(judged_bytes) <= 1.5 * SIZE_LIMIT_BYTES
    files = column(inbox.verdicts(), "input_file_name()", order_by="id_llegada")
    assert len(list(groupby(files))) == len(set(files))
    assert column(
        inbox.collections[0].lookup("id_margen", [(3,)]), "id_llegada"
    ) == list(range(4, 2_001, 10))


def test_reopened_database_writes_second_feed_in_bounded_partitions(
    spark, database, judged_bytes
):
    Inbox(database, [CATEGORIES]).insert(
        _create_single_partition_df(spark, CATEGORIES, range(0, 2_000, 2))
    )
    reopened_inbox = Inbox.open(Database.at(spark, database.location))
    reopened_inbox.insert(
        _create_single_partition_df(spark, CATEGORIES, range(2_000)), "branches"
    )
    assert max(judged_bytes) <= 1.5 * SIZE_LIMIT_BYTES
    assert _accepted(reopened_inbox, "feed = 'branches'") == list(range(2, 2_001, 2))


def _open_margins_collection(spark, database, broadcast_threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    return collections.Collection.open(
        Database.at(session, database.location), MARGINS.name
    )


@pytest.mark.parametrize("method", ["lookup", "matches"])
def test_lookup_with_many_matches_returns_bounded_partitions(
    spark, database, monkeypatch, method
):
    monkeypatch.setattr(collections, "BYTES_PER_TASK", SIZE_LIMIT_BYTES, raising=False)
    Inbox(database, [MARGINS]).insert(
        _create_single_partition_df(spark, MARGINS, [n % 2 for n in range(4_000)])
    )
    result_df = getattr(_open_margins_collection(spark, database, -1), method)(
        "id_margen", [(1,)]
    )
    lengths_df = result_df.selectExpr(
        "spark_partition_id() AS part", "octet_length(documento) AS n"
    )
    assert (
        max(size for _, size in lengths_df.groupBy("part").sum("n").collect())
        <= SIZE_LIMIT_BYTES
    )
    assert (
        "Exchange" not in get_query_plan(result_df).partition("Join")[0]
    ), "these parts must be the join's own"
    assert column(result_df, "id_llegada") == list(range(2, 4_001, 2))


@pytest.mark.parametrize("method", ["lookup", "matches"])
def test_selective_lookup_uses_broadcast_join(spark, database, method):
    Inbox(database, [MARGINS]).insert(
        _create_single_partition_df(spark, MARGINS, [n % 1_000 for n in range(4_000)])
    )
    result_df = getattr(_open_margins_collection(spark, database, 2_000), method)(
        "id_margen", [(3,)]
    )
    assert "BroadcastHashJoin" in get_query_plan(result_df)
    assert column(result_df, "id_llegada") == [4, 1_004, 2_004, 3_004]


def test_reopened_database_repartitions_load_skewed_by_one_redelivered_record(
    spark, database, cached_bytes
):
    Inbox(database, [CATEGORIES]).insert(
        _create_single_partition_df(spark, CATEGORIES, range(50))
    )
    reopened_inbox = Inbox.open(Database.at(spark, database.location))
    input_df = _create_single_partition_df(spark, CATEGORIES, range(300))
    skewed_df = input_df.selectExpr(
        "*", "explode(sequence(1, if(id_llegada = 70, 600, 1))) AS copy"
    ).drop("copy")
    reopened_inbox.insert(skewed_df, "branches")
    assert max(cached_bytes) <= SIZE_LIMIT_BYTES
    assert (
        _accepted(reopened_inbox, "feed = 'branches'") == list(range(51, 301))
        and reopened_inbox.verdicts().count() == 350
    )
