"""Tests for the tables and files that jobs persist in addition to the reports they return."""

import hashlib
import json
from pathlib import Path

from anaquel.model.rules import Shape
from anaquel.plans import (
    categories,
    extraction,
    ingestion,
    maintenance,
    migration,
    proposals,
)
from anaquel.sources.collections import Collection
from tests.support import rules
from tests.support.datasets import assert_same_rows
from tests.support.frames import column


def _run_job(job, dataset, database):
    return job(dataset.spark, str(dataset.folder), database)


def test_exported_supplier_violations_match_migration_report(small, database):
    report_rows = _run_job(migration.migrate_suppliers, small, database).collect()
    files = Path(database.folder("proveedores_json").removeprefix("file:")).glob(
        "*.json"
    )
    exported = [
        rules.read(line)
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    ]

    violations = [
        (doc["id_proveedor"], ",".join(rules.violations(doc, "proveedores.v3")))
        for doc in exported
    ]
    assert_same_rows(
        violations, [(row.object_id, row.violations) for row in report_rows]
    )
    source_keys = (
        row["id_direccion_proveedor"] for row in small.rows("direcciones_proveedores")
    )
    key_by_object_id = {
        hashlib.md5(f"direcciones_proveedores:{n}".encode()).hexdigest()[:24]: n
        for n in source_keys
    }
    address_ids = [
        [key_by_object_id[address["id_direcciones"]] for address in doc["direcciones"]]
        for doc in exported
    ]
    assert all(ids == sorted(set(ids)) for ids in address_ids)


def test_rerunning_migration_creates_no_duplicates(small, database):
    for _ in range(2):
        accepted_df = _run_job(migration.migrate_customers, small, database).filter(
            "status = 'accepted'"
        )
        emails = column(
            Collection.open(database, "clientes").documents(), "contacto.correo"
        )
        assert emails == sorted(set(column(accepted_df, "correo"))) != []
    assert (
        "id_autenticacion"
        not in database.read("clientes").columns
        + database.read("clientes_json").columns
    )


def test_cascade_rejections_preserves_referential_integrity(small, database):
    _run_job(migration.cascade_rejections, small, database)

    def get_key_values(collection, key):
        return {
            row[0] for row in database.read(collection).select(key).dropna().collect()
        }

    for child, key, parent in [
        ("pedidos", "id_cliente", "clientes"),
        ("devoluciones", "id_pedido", "pedidos"),
        ("resenas", "id_producto", "productos"),
        ("productos", "id_categoria", "categorias"),
    ]:
        assert set() < get_key_values(child, key) <= get_key_values(parent, key)


def test_ingest_all_collections_is_idempotent(small, database):
    for _ in range(2):
        _run_job(ingestion.ingest_all_collections, small, database)
    for name in rules.SHAPES:
        stored_df = (
            Collection.open(database, name)
            .documents()
            .select("id_llegada", "documento")
        )
        assert_same_rows(
            stored_df.collect(),
            [(rec.id, rec.text) for rec in small.accepted(name)],
            name,
        )


def test_append_is_idempotent(small, database):
    def run_append():
        rows = _run_job(ingestion.append_against_stored, small, database).collect()
        return sorted(rows), column(
            Collection.open(database, "direcciones_proveedores.v3").documents(),
            "documento",
        )

    assert run_append() == run_append()


def test_recreate_collection_is_idempotent(small, database):
    first, second = (
        sorted(_run_job(ingestion.recreate_collection, small, database).collect())
        for _ in range(2)
    )
    assert first == second
    assert Collection.open(database, "clientes").shape.name == "clientes.v2"


def test_malformed_orders_are_stored_with_raw_text(odd, database):
    ingestion.read_typed_orders(database.spark, str(odd.folder), database)
    malformed_df = (
        database.read("pedidos_typed")
        .filter("NOT readable")
        .select("id_llegada", "unreadable_text")
    )
    expected = [
        (rec.id, rec.text) for rec in odd.sent("pedidos.v3") if rec.document is None
    ]
    assert sorted(malformed_df.collect()) == expected != []


def test_released_customers_keep_original_values(small, database):
    report_df = _run_job(maintenance.replay_quarantined_contacts, small, database)
    released_df = database.read("contacts_released")
    customers = {row["id_cliente"]: row for row in small.rows("clientes")}
    assert (
        column(released_df, "id_cliente")
        == column(report_df.filter("released"), "id_cliente")
        != []
    )
    for row in released_df.collect():
        assert all(
            row[f"original_{name}"] == customers[row.id_cliente][name]
            for name in ("telefono", "correo", "rfc")
        )


def test_extraction_drops_only_purchases_field_from_suppliers(small, database):
    _run_job(extraction.extract_supplier_purchases, small, database)
    stored_json = column(
        database.read("proveedores_without_purchases"), "documento", "id_llegada"
    )
    source_docs = [rec.document for rec in small.valid("proveedores.v2")]
    assert list(map(rules.read, stored_json)) == [
        {key: doc[key] for key in doc.keys() - {"compras"}} for doc in source_docs
    ]


def test_shared_discounts_are_linked_to_purchase_lines(small, database):
    _run_job(extraction.extract_shared_discounts, small, database)
    lines = small.accepted("productos_compras.v2")
    links = {
        (line["id_producto_compra"], discount["id_descuento"])
        for line in lines
        for discount in line["descuentos"]
    }
    assert_same_rows(database.read("descuentos_links").collect(), links)


def test_suggests_categories_only_for_unlabelled_products(small, database):
    unlabelled_df = _run_job(categories.learn_product_category, small, database).filter(
        "split = 'unlabelled'"
    )
    assert_same_rows(
        database.read("productos_suggested_categories").collect(),
        unlabelled_df.drop("split").collect(),
    )


def test_proposed_validators_match_reported_rules(small, database):
    report_rows = _run_job(proposals.learn_collection_rules, small, database).collect()
    validator_rows = database.read("proposed_validators").collect()
    schemas = [
        Shape.from_validator(row.coleccion, json.loads(row.validator))
        for row in validator_rows
    ]
    declared = {
        (schema.name, violation)
        for schema in schemas
        for violation in schema.messages()
        if violation != "$:parse"
    }
    assert {
        (row.coleccion, f"{row.path}:{row.rule}") for row in report_rows
    } == declared
