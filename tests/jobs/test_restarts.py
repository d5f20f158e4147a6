"""Check that jobs restarted after a mid-run failure produce the same results as an uninterrupted run."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from anaquel.model import shapes
from anaquel.plans import maintenance, migration
from anaquel.plans.ingestion import recreate_collection
from anaquel.plans.sql import read_reference_sql
from anaquel.scratch import get_shared_folder
from anaquel.sources.collections import Collection
from anaquel.sources.database import Database, ProgressLog
from anaquel.sources.extracts import Extracts, SourceSchemaError
from anaquel.sources.inbox import Inbox
from anaquel.sources.patched import PatchedTable
from anaquel.streaming import aggregates, ingestion, sinks
from anaquel.streaming.feed import backfill, read_feed
from tests.support.datasets import assert_same_rows, group_by
from tests.support.frames import column


class Stop(Exception):
    """Raised to simulate an application crash."""


def _reopen_with_empty_catalog(database: Database, parent_dir: Path) -> Database:
    """Copy the database to simulate a restart without a metastore: all files exist, but the catalog is empty."""
    name = f"{database.name}_again"
    shutil.copytree(
        database.location.removeprefix("file:"), parent_dir / f"{name}.anaquel"
    )
    return Database(database.spark, name, str(parent_dir))


def _get_file_names(df):
    return {file.split(".anaquel/")[1] for file in df.inputFiles()}


def test_migration_reruns_only_unfinished_collections(
    small, database, monkeypatch, tmp_path
):
    original_record = ProgressLog.record
    original_run = migration.Migration.run
    rerun_steps = []

    def crash_before_recording(progress, steps):
        if steps[0] in ("pedidos", "clientes"):
            raise Stop
        original_record(progress, steps)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ProgressLog, "record", crash_before_recording)
        migration.migrate_database(small.spark, str(small.folder), database)

    monkeypatch.setattr(
        migration.Migration,
        "run",
        lambda step, *args: rerun_steps.append(step.name) or original_run(step, *args),
    )
    restarted_db = _reopen_with_empty_catalog(database, tmp_path)
    _, expected = small.query(read_reference_sql(migration.migrate_database))
    for _ in range(2):
        assert_same_rows(
            migration.migrate_database(
                small.spark, str(small.folder), restarted_db
            ).collect(),
            expected,
        )
        assert sorted(rerun_steps) == ["clientes", "pedidos"]


def test_progress_can_be_reset(database):
    progress = ProgressLog(database, "test")
    progress.record(["a", "b"])
    assert ProgressLog(database, "test").finished == {"a", "b"}
    progress.reset()
    assert progress.finished == ProgressLog(database, "test").finished == set()
    progress.record(["b"])
    assert progress.finished == ProgressLog(database, "test").finished == {"b"}


def test_migration_rejects_source_schema_mismatch(empty, database, tmp_path):
    shutil.copytree(empty.folder, tmp_path, dirs_exist_ok=True)
    pq.write_table(
        pq.read_table(tmp_path / "compras.parquet").drop(["id_proveedor"]),
        tmp_path / "compras.parquet",
    )
    with pytest.raises(
        SourceSchemaError, match="compras: id_proveedor should be bigint but is missing"
    ):
        migration.migrate_database(empty.spark, str(tmp_path), database)
    assert not empty.spark.catalog.listTables(database.name)


def test_monthly_load_keeps_completed_months_and_overwrites_partial_month(
    odd, monkeypatch
):
    database = Database.scratch(odd.spark)
    orders_df = Extracts(odd.spark, str(odd.folder)).read("pedidos")
    collection = maintenance.load_orders_by_month(
        orders_df, database, steps=3, stop_after=1
    )
    completed_files = _get_file_names(collection.verdicts())

    def crash(*_):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ProgressLog, "record", crash)
        maintenance.load_orders_by_month(
            orders_df.filter("id_pedido < 700"), database, steps=3
        )
    assert completed_files < _get_file_names(collection.verdicts())

    report_df = maintenance.resume_order_load(odd.spark, str(odd.folder), database)
    assert_same_rows(
        report_df.collect(),
        odd.query(read_reference_sql(maintenance.resume_order_load))[1],
    )
    assert completed_files and completed_files < _get_file_names(collection.verdicts())


def test_failed_merge_leaves_orders_readable_and_upsert_is_idempotent(small, database):
    merged_rows = maintenance.upsert_orders(
        small.spark, str(small.folder), database
    ).collect()
    table = PatchedTable(database, maintenance.CURRENT_ORDERS_VIEW, "id_pedido")
    failing_df = table.read().selectExpr(
        "* EXCEPT (id_cliente)", "bigint(assert_true(action = 'kept')) AS id_cliente"
    )
    for write in (
        table.replace,
        lambda changes_df: table.merge(changes_df.drop("action"), "id_llegada"),
    ):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)

    assert_same_rows(
        database.read(maintenance.CURRENT_ORDERS_VIEW).collect(), merged_rows
    )
    assert_same_rows(
        maintenance.upsert_orders(small.spark, str(small.folder), database).collect(),
        merged_rows,
    )
    invalid_ids = [
        rec.id
        for rec in small.sent("pedidos.v3")
        if rec.violations or rec["id_pedido"] is None
    ]
    assert (
        column(Collection.open(database, "pedidos_changes").quarantine(), "id_llegada")
        == invalid_ids
    )


def test_merge_rewrites_base_files_only_when_patch_is_large(spark, database):
    table = PatchedTable(database, "numbers", "id")
    table.replace(
        spark.range(20).selectExpr("id", "bigint(NULL) AS version", "'kept' AS action")
    )
    base_files, expected = _get_file_names(table.read()), dict.fromkeys(range(20))
    for version, ids in [(2, [1, 20]), (1, [1, 2]), (3, [2, 3, 4, 5]), (4, [20])]:
        table.merge(
            spark.createDataFrame([(n, version) for n in ids], "id long, version long"),
            "version",
        )
        expected |= {n: max(version, expected.get(n) or 0) for n in ids}
        assert_same_rows(
            table.read().select("id", "version").collect(), expected.items()
        )
        assert (base_files <= _get_file_names(table.read())) == (version < 3)


def test_restart_preserves_earlier_merges(small, empty, database, tmp_path):
    merged_rows = maintenance.upsert_orders(
        small.spark, str(small.folder), database
    ).collect()
    rerun_df = maintenance.upsert_orders(
        small.spark, str(empty.folder), _reopen_with_empty_catalog(database, tmp_path)
    )
    assert_same_rows(rerun_df.collect(), merged_rows)
    assert {row.action for row in merged_rows} > {"kept"}


def test_restart_recreates_collection_with_same_rows(small, database, tmp_path):
    initial_rows = recreate_collection(
        small.spark, str(small.folder), database
    ).collect()
    rerun_df = recreate_collection(
        small.spark, str(small.folder), _reopen_with_empty_catalog(database, tmp_path)
    )
    assert_same_rows(rerun_df.collect(), initial_rows)


def _run_stream_with_faults(dataset, input_dir, monkeypatch, start_query):
    """Deliver the feed out of order, crash after writing the first batch, then restart with one file redelivered."""
    files = sorted((dataset.folder / "llegadas.parquet").glob("*.parquet"))
    for file in files:
        shutil.copy(file, input_dir)
    stream_df = read_feed(dataset.spark, str(input_dir), files_per_batch=1)
    original_insert = Database._insert

    def insert_then_crash(*args, **kwargs):
        original_insert(*args, **kwargs)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(Database, "_insert", insert_then_crash)
        start_query(stream_df).awaitTermination()
    shutil.copy(files[0], input_dir / "redelivered.parquet")
    start_query(stream_df).awaitTermination()


def test_ingestion_stream_handles_out_of_order_data_crash_and_redelivery(
    odd, tmp_path, monkeypatch
):
    inbox = Inbox(
        Database.scratch(odd.spark),
        [shapes.CUSTOMERS_V1, shapes.PURCHASE_LINES_V2, shapes.ORDERS],
    )
    _run_stream_with_faults(
        odd,
        tmp_path,
        monkeypatch,
        lambda df: ingestion.start_ingestion(df, inbox, "test"),
    )
    expected = [
        (rec.id, rec.status, rec.text)
        for rec in odd.sent(*(schema.name for schema in inbox.shapes))
    ]
    assert_same_rows(
        inbox.verdicts().select("id_llegada", "status", "documento").collect(), expected
    )


def test_aggregation_stream_handles_out_of_order_data_crash_and_redelivery(
    odd, tmp_path, monkeypatch
):
    database = Database.scratch(odd.spark)
    _run_stream_with_faults(
        odd,
        tmp_path,
        monkeypatch,
        lambda df: aggregates.start_delivery_merging(df, database),
    )
    by_order = group_by(odd.valid("pedidos.v2"), lambda rec: rec["id_pedido"])
    merged_df = database.read(aggregates.MERGED_ORDERS_VIEW).select(
        "id_pedido", "n_arrivals", "last_arrival"
    )
    assert_same_rows(
        merged_df.collect(),
        [(order_id, len(group), group[-1].id) for order_id, group in by_order.items()],
    )


def test_stream_compacts_batches_and_backfill_is_idempotent(
    small, database, monkeypatch
):
    name = aggregates.MERGED_ORDERS_VIEW
    feed_df = Extracts(small.spark, str(small.folder)).read("llegadas")
    monkeypatch.setattr(sinks, "MIN_BATCHES_TO_FOLD", 1)
    for _ in range(2):
        backfill(
            feed_df,
            database,
            name,
            lambda df: aggregates.start_delivery_merging(df, database),
            deliveries=4,
        )
        assert database.read(f"{name}_landing").count() == feed_df.count()
    by_order = group_by(small.valid("pedidos.v2"), lambda rec: rec["id_pedido"])
    merged_df = database.read(name).select("id_pedido", "n_arrivals")
    assert_same_rows(
        merged_df.collect(),
        [(order_id, len(group)) for order_id, group in by_order.items()],
    )
    assert {file.split("/")[-2] for file in merged_df.inputFiles()} == {
        "batch=-3",
        "batch=3",
    }


@pytest.mark.parametrize(
    "job", [ingestion.stream_ingest_customers, ingestion.stream_resolve_returns]
)
def test_micro_batches_leave_no_files_in_shared_folder(small, database, job):
    shared_dir = Path(get_shared_folder(small.spark).removeprefix("file:"))
    files_before = set(shared_dir.glob("*"))
    job(small.spark, str(small.folder), database)
    assert set(shared_dir.glob("*")) == files_before


def test_return_resolution_stream_handles_out_of_order_data_crash_and_redelivery(
    odd, tmp_path, monkeypatch
):
    database = Database.scratch(odd.spark)
    lookup_dfs = [
        Extracts(odd.spark, str(odd.folder)).read(name)
        for name in ("pedidos", "tipos_devolucion")
    ]
    _run_stream_with_faults(
        odd,
        tmp_path,
        monkeypatch,
        lambda df: ingestion.start_return_resolution(df, database, *lookup_dfs),
    )
    results_df = Collection.open(
        database, ingestion.RESOLVED_RETURNS_COLLECTION
    ).verdicts()
    assert column(results_df, "id_llegada") == [
        rec.id for rec in odd.sent("devoluciones.v3")
    ]
