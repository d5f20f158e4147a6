"""Test the raw document ingestion jobs against Python reference implementations that insert one document at a time."""

from decimal import Decimal
from itertools import batched

import pytest

from anaquel.model.shapes import ALL_SCHEMAS, CUSTOMERS
from anaquel.plans import ingestion, lookups
from tests.support import rules
from tests.support.datasets import group_by


@pytest.mark.parametrize(
    "job, label",
    [
        (ingestion.ingest_customers_v1, "clientes.v1"),
        (ingestion.ingest_suppliers_v1, "proveedores.v1"),
        (ingestion.ingest_customers_v2, "clientes.v2"),
        (ingestion.ingest_logins_v2, "autenticaciones.v2"),
        (ingestion.ingest_orders_v2, "pedidos.v2"),
        (ingestion.ingest_purchase_lines_v2, "productos_compras.v2"),
        (ingestion.ingest_suppliers_v2, "proveedores.v2"),
        (ingestion.ingest_customers_v3, "clientes.v3"),
        (ingestion.ingest_suppliers_v3, "proveedores.v3"),
    ],
)
def test_ingest_one_collection(check_job, job, label):
    check_job(
        job,
        lambda dataset: [
            (doc.id, doc.status, ",".join(doc.violations))
            for doc in dataset.sent(label)
        ],
    )


def test_ingest_all_collections(check_job):
    def expected(dataset):
        return [
            (doc.id, doc.label, doc.status, ",".join(doc.violations))
            for doc in dataset.arrivals
        ]

    check_job(ingestion.ingest_all_collections, expected)


def test_insert_ordered_batches(check_job):
    def expected(dataset):
        for batch in group_by(
            dataset.sent("pedidos.v3"),
            lambda doc: (doc.batch, doc.batch is None and doc.id),
        ).values():
            abort_id = next((doc.id for doc in batch if doc.violations), None)
            for doc in batch:
                status = (
                    "stored"
                    if abort_id is None or doc.id < abort_id
                    else "invalid" if doc.id == abort_id else "skipped"
                )
                yield doc.id, doc.batch, status, abort_id

    check_job(ingestion.insert_ordered_batches, expected)


def test_insert_ordered_unique(check_job):
    def expected(dataset):
        arrival_id_by_key, aborted_batches = {}, set()
        for arrival in dataset.sent("direcciones_proveedores.v3"):
            if arrival.batch is not None and arrival.batch in aborted_batches:
                yield arrival.id, arrival.batch, "skipped", None
            elif arrival.violations:
                aborted_batches.add(arrival.batch)
                yield arrival.id, arrival.batch, "invalid", None
            elif arrival["id_direccion"] in arrival_id_by_key:
                aborted_batches.add(arrival.batch)
                yield arrival.id, arrival.batch, "duplicate", arrival_id_by_key[
                    arrival["id_direccion"]
                ]
            else:
                arrival_id_by_key[arrival["id_direccion"]] = arrival.id
                yield arrival.id, arrival.batch, "stored", None

    check_job(ingestion.insert_ordered_unique, expected)


def test_append_against_stored(check_job):
    def expected(dataset):
        required = ("estado", "municipio", "localidad", "calle", "codigo_postal")
        complete_rows = [
            row
            for row in dataset.rows("direcciones_proveedores")
            if None not in map(row.get, required)
        ]
        stored_keys = {row["id_direccion_proveedor"] for row in complete_rows}
        for arrival in dataset.sent("direcciones_proveedores.v3"):
            key = None if arrival.violations else arrival["id_direccion"]
            yield arrival.id, key, (
                "already_stored" if key in stored_keys else arrival.status
            )

    check_job(ingestion.append_against_stored, expected)


def test_read_collection(check_job):
    def expected(dataset):
        for customer in dataset.accepted("clientes.v3"):
            nested_address_id = customer["direcciones.id_direccion"]
            yield (
                customer.id,
                ",".join(sorted(customer.document)),
                *customer.values(
                    "id_cliente nombre_cliente.primer_nombre contacto.correo"
                ),
                ",".join(customer["contacto.telefono"]),
                *customer.values("autenticaciones.usuario id_direccion"),
                nested_address_id if rules.is_whole(nested_address_id, 64) else None,
            )

    check_job(ingestion.read_collection, expected)


def test_recreate_collection(check_job):
    def expected(dataset):
        fields = "id_cliente nombre apellido_paterno apellido_materno telefono correo rfc nombre_empresa"
        return [
            (customer.id, *customer.values(fields))
            for customer in dataset.valid("clientes.v2")
        ]

    check_job(ingestion.recreate_collection, expected)


def test_read_typed_orders(check_job):
    checks = {
        key.rstrip("!"): check for key, check in rules.SHAPES["pedidos.v3"].items()
    }

    def expected(dataset):
        for order in dataset.sent("pedidos.v3"):
            if order.document is None:
                yield order.id, False, *[None] * 10
                continue
            n_missing = sum(name not in order.document for name in checks)
            n_mistyped = sum(
                name in order.document and bool(check(order[name]))
                for name, check in checks.items()
            )
            values = [
                None if check(order[name]) else order[name]
                for name, check in checks.items()
            ]
            yield order.id, True, *values, n_missing, n_mistyped

    check_job(ingestion.read_typed_orders, expected)


def test_reopen_database(check_job):
    def expected(dataset):
        seen_keys = set()
        remaining_collections = rules.SHAPES.keys() - {"clientes.v1", "proveedores.v1"}
        validated = [
            (feed, doc)
            for feed in ("llegadas", "llegadas_sucursales")
            for doc in dataset.judge(feed, seen_keys)
        ]
        rows = [
            (doc.label, feed, doc.id, doc.text)
            for feed, doc in validated
            if doc.status == "accepted"
        ]
        placeholder_rows = [
            (name, "", -1, None)
            for name in remaining_collections - {row[0] for row in rows}
        ]
        return [
            row for row in rows if row[0] in remaining_collections
        ] + placeholder_rows

    check_job(ingestion.reopen_database, expected)


def test_load_array_files(check_job):
    def expected(dataset):
        for batch in batched(
            enumerate(
                sorted(dataset.rows("compras"), key=lambda row: row["id_compra"])
            ),
            20,
        ):
            status = "stored"
            for row_index, row in batch:
                row["fecha_compra"] = (
                    row["fecha_compra"] and row["fecha_compra"].isoformat()
                )
                non_null = {
                    key: value for key, value in row.items() if value is not None
                }
                document = {
                    key: value if key == "fecha_compra" else Decimal(value)
                    for key, value in non_null.items()
                }
                violations = rules.violations(document, "compras.v3")
                status = (
                    "skipped"
                    if status != "stored"
                    else "invalid" if violations else "stored"
                )
                yield row.pop("id_compra"), *divmod(
                    row_index, 10_000
                ), *row.values(), status, ",".join(violations)

    check_job(ingestion.load_array_files, expected)


def test_explain_rejections(check_job):
    def expected(dataset):
        for arrival in dataset.sent("clientes.v3"):
            for path, rule in (
                violation.split(":") for violation in arrival.violations
            ):
                root_field = path.partition(".")[0]
                title = (
                    f"Validación del objeto {root_field}"
                    if root_field in ("nombre_cliente", "contacto")
                    else None
                )
                yield arrival.id, path, rule, title, (
                    None if path == "$" else CUSTOMERS.field(path).description
                )

    check_job(ingestion.explain_rejections, expected)


def test_lookup_stored_collections(check_job):
    declared_lookups = [
        (schema.name, lookup) for schema in ALL_SCHEMAS for lookup in schema.lookups
    ]

    def get_lookup_keys(doc, lookup):
        elements = doc[lookup.within] if lookup.within else [doc.document]
        keys = {
            tuple(rules.at(element, path) if path else element for path in lookup.paths)
            for element in elements
        }
        return {key for key in keys if None not in key}

    def expected(dataset):
        for name, lookup in declared_lookups:
            keyed = [
                (doc, keys)
                for doc in dataset.accepted(name)
                if (keys := get_lookup_keys(doc, lookup))
            ]
            for request, (_, query_keys) in zip(
                ("first", "last"), keyed[:1] + keyed[-1:]
            ):
                yield from (
                    (name, lookup.name, request, doc.id, doc.text)
                    for doc, keys in keyed
                    if keys & query_keys
                )

    assert len(declared_lookups) == 17
    check_job(lookups.lookup_stored_collections, expected)
