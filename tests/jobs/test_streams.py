"""Check that backfilled streams produce the same tables as a single batch pass over all records."""

from collections import Counter

from anaquel.streaming import aggregates, ingestion
from tests.support import rules
from tests.support.datasets import group_by


def test_stream_ingest_customers(check_job):
    def expected_rows(dataset):
        email_counts = Counter(rec["correo"] for rec in dataset.valid("clientes.v1"))
        for rec in dataset.accepted("clientes.v1"):
            yield rec.id, *rec.values(
                "id_cliente nombreCliente.primerNombre correo"
            ), email_counts[rec["correo"]] - 1

    check_job(ingestion.stream_ingest_customers, expected_rows)


def test_stream_route_collections(check_job):
    def expected_rows(dataset):
        routes = group_by(
            dataset.arrivals,
            lambda rec: (
                rec.label if rec.label in rules.SHAPES else "unknown",
                rec.status,
            ),
        )
        return [
            (*route, len(group), group[0].id, group[-1].id)
            for route, group in routes.items()
        ]

    check_job(ingestion.stream_route_collections, expected_rows)


def test_stream_resolve_returns(check_job):
    def expected_rows(dataset):
        orders = {row["id_pedido"]: row for row in dataset.rows("pedidos")}
        return_types = dataset.catalog("tipos_devolucion")
        for rec in dataset.valid("devoluciones.v3"):
            order = orders.get(rec["id_pedido"], {})
            return_type = return_types.get(rec["id_tipo_devolucion"], {})
            outcome = (
                "unknown_order"
                if not order
                else "unknown_type" if not return_type else "resolved"
            )
            joined_values = (
                order.get("id_cliente"),
                order.get("total_general"),
                return_type.get("descripcion"),
            )
            yield rec.id, rec["id_pedido"], *joined_values, outcome

    check_job(ingestion.stream_resolve_returns, expected_rows)


def test_stream_daily_reject_rates(check_job):
    def expected_rows(dataset):
        timestamped = [rec for rec in dataset.sent(*rules.SHAPES) if rec.sent]
        for key, group in group_by(
            timestamped, lambda rec: (rec.label, rec.sent.date())
        ).items():
            n_malformed = sum(rec.document is None for rec in group)
            n_rejected = sum(bool(rec.violations) for rec in group)
            yield *key, len(
                group
            ), n_malformed, n_rejected - n_malformed, n_rejected / len(group)

    check_job(aggregates.stream_daily_reject_rates, expected_rows)


def test_stream_pair_logins(check_job):
    def expected_rows(dataset):
        customers = group_by(
            dataset.valid("clientes.v2"), lambda rec: rec["id_cliente"]
        )
        logins = group_by(
            dataset.valid("autenticaciones.v2"), lambda rec: rec["id_cliente"]
        )
        for key in customers.keys() | logins.keys():
            customer = next(
                ((rec.id, rec["correo"]) for rec in customers[key]), (None, None)
            )
            login = next(
                ((rec.id, rec["usuario"]) for rec in logins[key]), (None, None)
            )
            outcome = (
                "no_customer"
                if not customers[key]
                else "paired" if logins[key] else "no_login"
            )
            yield key, *customer, *login, len(logins[key]), outcome

    check_job(aggregates.stream_pair_logins, expected_rows)


def test_stream_merge_delivery_dates(check_job):
    def expected_rows(dataset):
        for order_id, group in group_by(
            dataset.valid("pedidos.v2"), lambda rec: rec["id_pedido"]
        ).items():
            dates = sorted(
                {
                    estimate["tiempo_llegada"]
                    for rec in group
                    for estimate in rec["tiempos_entrega"]
                }
            )
            yield order_id, len(group), group[-1].id, float(
                group[-1]["total_pedido"]
            ), ",".join(dates), len(dates)

    check_job(aggregates.stream_merge_delivery_dates, expected_rows)
