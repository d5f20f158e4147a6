"""Test the jobs that merge, flatten and query valid raw documents against pure-Python reference implementations."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

from anaquel.plans import audits, extraction, lookups, maintenance
from tests.support import rules
from tests.support.datasets import group_by


def test_upsert_orders(check_job):
    def expected(dataset):
        stored = {}
        for order_id, day, *rest in (row.values() for row in dataset.rows("pedidos")):
            stored[order_id] = order_id, day and day.isoformat(), *rest, "kept", None
        merged = dict(stored)
        for order in dataset.valid("pedidos.v3"):
            if order["id_pedido"] is not None:
                values = [order[key.rstrip("!")] for key in rules.SHAPES["pedidos.v3"]]
                merged[order["id_pedido"]] = (
                    *values,
                    "replaced" if order["id_pedido"] in stored else "inserted",
                    order.id,
                )
        return merged.values()

    check_job(maintenance.upsert_orders, expected)


def test_upgrade_customer_shapes(check_job):
    name_paths = {
        "clientes.v1": "nombreCliente.primerNombre nombreCliente.apellidoPaterno nombreCliente.apellidoMaterno",
        "clientes.v2": "nombre apellido_paterno apellido_materno",
        "clientes.v3": "nombre_cliente.primer_nombre nombre_cliente.apellido_paterno nombre_cliente.apellido_materno",
    }

    def expected(dataset):
        seen_emails = set()
        for arrival in dataset.valid(*name_paths):
            contact = (
                arrival["contacto"]
                if arrival.label == "clientes.v3"
                else arrival.document
            )
            phones = (
                [contact["telefono"]]
                if arrival.label == "clientes.v2"
                else contact.get("telefono")
            )
            email = contact.get("correo")
            tax_id = arrival["rfc"]
            if (
                rules.phones(phones)
                or rules.EMAIL(email)
                or (tax_id is not None and rules.RFC(tax_id))
            ):
                status = "invalid"
            else:
                status = "duplicate" if email in seen_emails else "accepted"
                seen_emails.add(email)
            name = arrival.values(name_paths[arrival.label])
            yield arrival.id, arrival.label, arrival[
                "id_cliente"
            ], *name, phones and ",".join(phones), email, tax_id, status

    check_job(maintenance.upgrade_customer_shapes, expected)


def test_reconcile_products(check_job):
    def expected(dataset):
        table = {row["id_producto"]: row for row in dataset.rows("productos")}
        latest = {
            doc["id_producto"]: doc
            for doc in dataset.valid("productos.v3")
            if doc["id_producto"] is not None
        }
        yield from (
            (product_id, "only_table", "", None)
            for product_id in table.keys() - latest.keys()
        )
        for product_id, doc in latest.items():
            diff_columns = sorted(
                name
                for name, value in table.get(product_id, {}).items()
                if value != doc[name]
            )
            outcome = (
                "only_document"
                if product_id not in table
                else "different" if diff_columns else "equal"
            )
            yield product_id, outcome, ",".join(diff_columns), doc.id

    check_job(audits.reconcile_products, expected)


def test_extract_supplier_purchases(check_job):
    def round_to_cents(amount):
        return (
            None
            if amount is None or abs(amount) >= 10**16
            else amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    def expected(dataset):
        for supplier in dataset.valid("proveedores.v2"):
            for pos, purchase in enumerate(supplier["compras"] or []):
                price = purchase["precio_compra"]
                day = purchase["fecha_compra"][:10]
                status = "accepted" if rules.is_whole(price, 32) else "invalid"
                amounts = round_to_cents(price), round_to_cents(
                    purchase.get("margen_ganancia")
                )
                yield supplier.id, pos, supplier["id_proveedor"], purchase[
                    "id_compra"
                ], day, *amounts, status

    check_job(extraction.extract_supplier_purchases, expected)


def test_extract_shared_discounts(check_job):
    def get_version(discount):
        dates = discount["fecha_inicio"][:10], discount["fecha_fin"][:10]
        return discount["descripcion"], float(discount["porcentaje_descuento"]), *dates

    def expected(dataset):
        embedded = [
            (line.id, item)
            for line in dataset.accepted("productos_compras.v2")
            for item in line["descuentos"]
        ]
        for discount_id, group in group_by(
            embedded, lambda pair: pair[1]["id_descuento"]
        ).items():
            line_ids = {line_id for line_id, _ in group}
            versions = [get_version(item) for _, item in group]
            yield discount_id, *versions[-1], len(group), len(line_ids), len(
                set(versions)
            )

    check_job(extraction.extract_shared_discounts, expected)


def test_refresh_embedded_discounts(check_job):
    def expected(dataset):
        master_discounts = dataset.catalog("descuentos")
        for line in dataset.accepted("productos_compras.v2"):
            for pos, embedded in enumerate(line["descuentos"]):
                master = master_discounts.get(embedded["id_descuento"], {})
                old = [embedded["descripcion"], embedded["porcentaje_descuento"]]
                master_values = [master.get("descripcion"), master.get("porcentaje")]
                new = [
                    old_value if value is None else value
                    for old_value, value in zip(old, master_values)
                ]
                outcome = (
                    "unknown"
                    if not master
                    else "current" if new == old else "refreshed"
                )
                yield line["id_producto_compra"], pos, embedded["id_descuento"], new[
                    0
                ], float(new[1]), outcome

    check_job(extraction.refresh_embedded_discounts, expected)


def test_lookup_suppliers_by_phone(check_job):
    def expected(dataset):
        lookup_phones = {
            row["telefono_proveedor"] for row in dataset.rows("proveedores")
        }
        for supplier in dataset.valid("proveedores.v3"):
            for pos, phone in enumerate(supplier["contacto.telefono"]):
                if phone in lookup_phones:
                    yield supplier.id, phone, pos, *supplier.values(
                        "id_proveedor contacto.correo"
                    )

    check_job(lookups.lookup_suppliers_by_phone, expected)


def test_lookup_suppliers_by_address_id(check_job):
    def expected(dataset):
        suppliers = dataset.valid("proveedores.v3")
        address_ids = {
            doc.id: [address.get("id_direcciones") for address in doc["direcciones"]]
            for doc in suppliers
        }
        recent = [
            doc
            for doc in suppliers
            if doc.sent and doc.sent >= datetime.datetime(2024, 12, 15)
        ]
        lookup_ids = {
            address_id for doc in recent for address_id in address_ids[doc.id]
        } - {None}
        for doc in suppliers:
            for address_id in lookup_ids.intersection(address_ids[doc.id]):
                pos = address_ids[doc.id].index(address_id)
                yield doc.id, address_id, pos, doc["direcciones"][pos]["calle"], doc[
                    "id_proveedor"
                ]

    check_job(lookups.lookup_suppliers_by_address_id, expected)


def test_lookup_suppliers_by_place(check_job):
    requests = {
        1: ["Valdemira", "Villa Lumbre", "México"],
        2: ["Valdemira", "Villa Lumbre"],
        3: ["Río Zafiro"],
    }

    def expected(dataset):
        for supplier in dataset.valid("proveedores.v3"):
            places = [
                [address["estado"], address["municipio"], address["pais"]]
                for address in supplier["direcciones"]
            ]
            for request_id, prefix in requests.items():
                if positions := [
                    pos
                    for pos, place in enumerate(places)
                    if place[: len(prefix)] == prefix
                ]:
                    yield request_id, supplier.id, len(positions), positions[
                        0
                    ], supplier["id_proveedor"]

    check_job(lookups.lookup_suppliers_by_place, expected)
