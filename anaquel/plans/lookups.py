"""Predefined lookup queries for the store. Search criteria can be overridden with keyword arguments."""

import datetime
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from anaquel.concurrency import map_concurrently
from anaquel.functions.documents import nest_by_path
from anaquel.functions.sql import literal
from anaquel.model import shapes
from anaquel.operators import lookups
from anaquel.operators.lookups import Request
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import estimate_num_partitions, ensure_parallelism
from anaquel.operators.validation import declared_field_exprs, parse_arrivals
from anaquel.plans import documents
from anaquel.scratch import materialize
from anaquel.sources import layouts
from anaquel.sources.collections import (
    KEYS_TABLE,
    Collection,
    RawCollection,
    partition_predicate,
)
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts, deduplicate_source_rows
from anaquel.sources.inbox import MAIN_FEED, Inbox


class KeyLookup(NamedTuple):
    """A semi join on `column` between `table` and the rows of `keys_from` that satisfy `condition`."""

    table: str
    column: str
    keys_from: str
    condition: str


KEY_LOOKUPS = (
    KeyLookup("resenas", "id_producto", "productos", "estado_producto = 'defectuoso'"),
    KeyLookup("resenas", "id_cliente", "clientes", "nombre_empresa IS NOT NULL"),
    KeyLookup(
        "compras", "id_proveedor", "direcciones_proveedores", "estado = 'Río Zafiro'"
    ),
    KeyLookup("devoluciones", "id_pedido", "pedidos", "id_estado_pedido = 5"),
    KeyLookup(
        "devoluciones",
        "id_tipo_devolucion",
        "tipos_devolucion",
        "descripcion = 'Caja golpeada'",
    ),
    KeyLookup(
        "productos",
        "id_categoria",
        "categorias",
        "nombre_categoria = 'Sonido personal'",
    ),
    KeyLookup(
        "pedidos", "id_tiempo_llegada", "tiempos_entrega", "descripcion = 'urgente'"
    ),
    KeyLookup(
        "catalogos",
        "id_entrada",
        "catalogos",
        "lista = 'margenes_ganancia' AND porcentaje > 50",
    ),
)
NAME_REQUESTS = (
    {
        "nombre_cliente.primer_nombre": "Inés",
        "nombre_cliente.apellido_paterno": "Tarvélez",
    },
    {
        "nombre_cliente.primer_nombre": "Tomás",
        "nombre_cliente.apellido_paterno": "Olmiño",
    },
    {"nombre_cliente.primer_nombre": "Úrsula"},
)
ADDRESS_REQUESTS = (
    {"estado": "Valdemira", "municipio": "Villa Lumbre"},
    {"estado": "Río Zafiro"},
)
PLACE_LOOKUP_KEYS = (
    ("Valdemira", "Villa Lumbre", "México"),
    ("Valdemira", "Villa Lumbre"),
    ("Río Zafiro",),
)

_ORDER_SUMMARY_COLUMNS = (
    "id_pedido",
    "fecha_pedido",
    "total_general",
    "id_estado_pedido",
    "id_tiempo_llegada AS id_tiempos_entrega",
    "id_cliente",
)


def lookup_by_key(
    spark: SparkSession, source_dir: str, searches: Sequence[KeyLookup] = KEY_LOOKUPS
) -> DataFrame:
    """Return the ids of the documents that match any key selected by each lookup in `searches`."""
    source = Extracts(spark, source_dir)

    def run_lookup(search: KeyLookup) -> DataFrame:
        df = source.read(search.table)
        keyed_df = df.selectExpr(
            f"{df.columns[0]} AS document_id", f"{search.column} AS key_value"
        )
        lookup_keys_df = (
            source.read(search.keys_from)
            .filter(search.condition)
            .selectExpr(search.column)
        )
        matches_df = deduplicate_source_rows(
            lookups.filter_by_keys(keyed_df, "key_value", lookup_keys_df), search.table
        )
        return matches_df.selectExpr(
            f"'{search.table}.{search.column}' AS lookup_name", "*"
        )

    return union_by_name(map_concurrently(spark, run_lookup, searches))


def lookup_orders_by_status(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    statuses: Sequence[int] = (2, 3),
) -> DataFrame:
    """Write orders partitioned by status, then read those in `statuses` using partition pruning."""
    orders_df = Extracts(spark, source_dir).read("pedidos")
    database = target or Database.scratch(spark)
    stored_df = layouts.write_partitioned(
        database, "pedidos_by_status", orders_df, "id_estado_pedido"
    )
    return lookups.filter_by_values(stored_df, "id_estado_pedido", statuses).selectExpr(
        *_ORDER_SUMMARY_COLUMNS
    )


def lookup_orders_by_date(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    start: datetime.date = datetime.date(2024, 11, 15),
    end: datetime.date = datetime.date(2024, 12, 15),
) -> DataFrame:
    """Write orders partitioned by month, then read those from `start` (inclusive) to `end` (exclusive)."""
    orders_df = Extracts(spark, source_dir).read("pedidos")
    database = target or Database.scratch(spark)
    stored_df = layouts.write_partitioned_by_month(
        database, "pedidos_by_date", orders_df, "fecha_pedido"
    )
    return layouts.read_date_range(stored_df, "fecha_pedido", start, end).selectExpr(
        *_ORDER_SUMMARY_COLUMNS
    )


def lookup_active_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order to all discounts active on its date, with the days remaining on each discount."""
    source = Extracts(spark, source_dir)
    orders_df = source.read("pedidos").selectExpr("id_pedido", "fecha_pedido")
    discounts_df = source.read("descuentos").drop("descripcion")
    return lookups.join_active_periods(
        orders_df, "fecha_pedido", discounts_df, "fecha_inicio", "fecha_fin"
    ).selectExpr(
        "id_pedido",
        "id_descuento",
        "fecha_pedido",
        "porcentaje_descuento",
        "datediff(fecha_fin, fecha_pedido) AS days_left",
    )


def lookup_customers_by_name(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    requests: Sequence[Request] = NAME_REQUESTS,
) -> DataFrame:
    """Write nested customer documents clustered by name, then look them up by first name and optional surname."""
    customers_df = (
        Extracts(spark, source_dir)
        .read("clientes")
        .selectExpr(*nest_by_path(documents.CUSTOMER_MAPPING))
    )
    cluster_columns = [
        "nombre_cliente.primer_nombre",
        "nombre_cliente.apellido_paterno",
    ]
    stored_df = layouts.write_clustered(
        target or Database.scratch(spark),
        "clientes_by_name",
        customers_df,
        cluster_columns,
    )
    matches_df = lookups.match_requests(stored_df, requests)
    return matches_df.selectExpr(
        "request_no", "id_cliente", "nombre_cliente.*", "contacto.correo"
    )


def lookup_addresses_by_place(
    spark: SparkSession, source_dir: str, requests: Sequence[Request] = ADDRESS_REQUESTS
) -> DataFrame:
    """Find distinct supplier addresses by state and optional municipality."""
    addresses_df = documents.supplier_addresses(
        Extracts(spark, source_dir).read("direcciones_proveedores")
    )
    return lookups.match_requests(
        addresses_df.drop("descripcion_adicional"), requests
    ).distinct()


def lookup_suppliers_by_phone(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Find the stored supplier documents whose phone array contains a number from the supplier table."""
    source = Extracts(spark, source_dir)
    matches_df = _get_or_load_suppliers(source, target).matches(
        "phone", source.read("proveedores").select("telefono_proveedor")
    )
    columns = (
        "id_llegada",
        "parts[0] AS telefono",
        "pos",
        "object_id",
        "contacto.correo",
    )
    return _select_supplier_fields(matches_df).selectExpr(*columns)


def lookup_suppliers_by_address_id(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    sent_since: datetime.datetime = datetime.datetime(2024, 12, 15),
) -> DataFrame:
    """Find all stored supplier documents that embed an address id sent at or after `sent_since` (UTC)."""
    suppliers = _get_or_load_suppliers(Extracts(spark, source_dir), target)
    recent_df = suppliers.documents().filter(f"enviado >= TIMESTAMP_NTZ '{sent_since}'")
    lookup_keys_df = (
        suppliers.keys()
        .filter("lookup = 'address_id'")
        .join(recent_df, ["feed", "id_llegada"], "semi")
    )
    matches_df = _select_supplier_fields(
        suppliers.matches("address_id", lookup_keys_df.selectExpr("parts[0] AS id"))
    )
    first_matches_df = matches_df.filter(
        "array_position(direcciones.id_direcciones, parts[0]) = pos + 1"
    )
    street_expr = "direcciones[pos].calle AS calle"
    return first_matches_df.selectExpr(
        "id_llegada", "parts[0] AS id_direcciones", "pos", street_expr, "object_id"
    )


def lookup_suppliers_by_place(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    places: Sequence[Sequence[str]] = PLACE_LOOKUP_KEYS,
) -> DataFrame:
    """Find the stored supplier documents in which a single address matches a (state, municipality, country) prefix."""
    matches_df = _get_or_load_suppliers(Extracts(spark, source_dir), target).matches(
        "place", places
    )
    requests = [
        {f"parts[{i}]": part for i, part in enumerate(place)} for place in places
    ]
    request_matches_df = lookups.match_requests(
        _select_supplier_fields(matches_df).select(
            "id_llegada", "object_id", "parts", "pos"
        ),
        requests,
    )
    counts_df = summarize(
        request_matches_df,
        ["request_no", "id_llegada", "object_id"],
        "int(count(*)) AS n",
        "min(pos) AS pos",
    )
    return counts_df.selectExpr(
        "request_no", "id_llegada", "n AS n_matches", "pos", "object_id"
    )


def lookup_stored_collections(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest the feed once, then query every declared lookup with the keys of its first and last documents."""
    inbox = Inbox(
        target or Database.scratch(spark), shapes.ALL_SCHEMAS, keep_unknown=True
    )
    inbox.insert(ensure_parallelism(Extracts(spark, source_dir).read(MAIN_FEED)))
    collections_by_name = {
        collection.name: collection for collection in inbox.collections
    }

    def run_lookup(request: Row) -> DataFrame:
        matches_df = collections_by_name[request.target].lookup(
            request.lookup, request.wanted
        )
        label_exprs = map(literal, (request.target, request.lookup, request.request))
        return matches_df.selectExpr(*label_exprs, "id_llegada", "documento")

    columns = (
        "'' AS coleccion",
        "'' AS lookup_name",
        "'' AS request",
        "id AS id_llegada",
        "'' AS documento",
    )
    result_dfs = map_concurrently(
        spark, run_lookup, sorted(_get_boundary_keys(inbox).collect())
    )
    return reduce(DataFrame.union, result_dfs, spark.range(0).selectExpr(*columns))


def write_clustered_reviews(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write reviews clustered by customer and, separately, by product, and report which files contain each key.

    Each layout has at most `files` files. The default targets about 256 MB per file.
    """
    reviews_df = Extracts(spark, source_dir).read("resenas")
    database = target or Database.scratch(spark)
    files = files or estimate_num_partitions(reviews_df, 256 * 2**20)

    def write_layout(key: str) -> DataFrame:
        stored_df = layouts.write_clustered(
            database, f"resenas_by_{key}", reviews_df, [key], files
        )
        file_spans_df = layouts.get_file_spans(stored_df, key).filter(
            f"{key} IS NOT NULL"
        )
        return file_spans_df.selectExpr(
            f"'{key}' AS layout",
            f"{key} AS key_value",
            "n_rows AS n_reviews",
            "n_stored",
            "first_file",
            "last_file",
        )

    return union_by_name(
        map_concurrently(spark, write_layout, ["id_cliente", "id_producto"])
    )


def _get_or_load_suppliers(source: Extracts, target: Database | None) -> RawCollection:
    """Return the supplier collection, first ingesting it from the feed if it is missing or empty."""
    database = target or Database.scratch(source.spark)
    existing = Collection.find(database, shapes.SUPPLIERS.name)
    if existing is None or existing.verdicts().isEmpty():
        Inbox(database, [shapes.SUPPLIERS]).insert(source.read(MAIN_FEED))
    return Collection.open(database, shapes.SUPPLIERS.name)


def _select_supplier_fields(matches_df: DataFrame) -> DataFrame:
    """Parse the small set of documents matched by a lookup into typed supplier columns."""
    typed_df = parse_arrivals(matches_df).selectExpr(
        "*", *declared_field_exprs(shapes.SUPPLIERS)
    )
    return typed_df.withColumnRenamed("id_proveedor", "object_id")


def _get_boundary_keys(inbox: Inbox) -> DataFrame:
    """Return two rows per non-empty lookup, with the keys of its first and last stored documents in ``wanted``."""
    group_columns = ["target", "lookup"]
    keys_df = inbox.database.read(KEYS_TABLE).filter(
        f"{partition_predicate(inbox.collections)} AND feed = '{MAIN_FEED}'"
    )
    accepted_keys_df = keys_df.join(
        inbox.verdicts().filter("status = 'accepted'"),
        ["target", "feed", "id_llegada"],
        "semi",
    )
    boundary_ids_df = summarize(
        accepted_keys_df,
        group_columns,
        "min(id_llegada) AS lowest",
        "max(id_llegada) AS highest",
    ).selectExpr(
        *group_columns,
        "stack(2, 'first', lowest, 'last', highest) AS (request, id_llegada)",
    )
    boundary_keys_df = keys_df.join(
        materialize(boundary_ids_df), [*group_columns, "id_llegada"]
    )
    return summarize(
        boundary_keys_df, ["request", *group_columns], "collect_set(parts) AS wanted"
    )
