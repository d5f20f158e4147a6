"""Ingest the feed of raw, untrusted documents into collections and read them back."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions import json_values
from anaquel.functions.sql import literal
from anaquel.model import shapes
from anaquel.model.rules import FieldKind, Shape
from anaquel.operators.ordered_inserts import add_batch_stop_ids
from anaquel.operators.reports import union_by_name, create_literal_table
from anaquel.operators.skew import ensure_parallelism
from anaquel.operators.validation import (
    VIOLATIONS_AS_TEXT,
    filter_arrivals_by_shape,
    declared_field_exprs,
    deduplicate_arrivals,
    parse_arrivals,
    read_with_strict_types,
)
from anaquel.plans import documents
from anaquel.sources import array_loads, collections, json_files
from anaquel.sources.collections import Collection
from anaquel.sources.database import Database, ProgressLog
from anaquel.sources.extracts import BRANCH_FEED, Extracts
from anaquel.sources.inbox import MAIN_FEED, Inbox

PURCHASES_PER_INSERT = 20

_BULK_STATUS_EXPR = "if(status = 'accepted', 'stored', status) AS status"


def ingest_all_collections(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Route the mixed feed to all 20 collections in one pass, each with its own schema and unique key."""
    inbox = Inbox(
        target or Database.scratch(spark), shapes.ALL_SCHEMAS, keep_unknown=True
    )
    inbox.insert(ensure_parallelism(_read_feed(spark, source_dir)))
    return _build_report(inbox, "coleccion")


def ingest_customers_v1(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest v1 customers. The email is optional but unique, so only one document may omit it."""
    return ingest(shapes.CUSTOMERS_V1, spark, source_dir, target)


def ingest_suppliers_v1(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest v1 suppliers. The email is optional but unique, so only one document may omit it."""
    return ingest(shapes.SUPPLIERS_V1, spark, source_dir, target)


def ingest_customers_v2(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest flat customers, whose logins are stored in a separate collection."""
    return ingest(shapes.CUSTOMERS_V2, spark, source_dir, target)


def ingest_logins_v2(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest logins. The foreign key to the customer is not enforced."""
    return ingest(shapes.LOGINS_V2, spark, source_dir, target)


def ingest_orders_v2(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest orders with embedded delivery dates, validating the format of each date."""
    return ingest(shapes.ORDERS_V2, spark, source_dir, target)


def ingest_purchase_lines_v2(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest purchase lines with embedded discounts, enforcing a unique line id."""
    return ingest(shapes.PURCHASE_LINES_V2, spark, source_dir, target)


def ingest_suppliers_v2(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest suppliers with embedded addresses and purchases, validating every element of both arrays."""
    return ingest(shapes.SUPPLIERS_V2, spark, source_dir, target)


def ingest_customers_v3(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest nested customers, enforcing a unique contact email."""
    return ingest(shapes.CUSTOMERS, spark, source_dir, target)


def ingest_suppliers_v3(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest nested suppliers, which have object ids and addresses that include a country."""
    return ingest(shapes.SUPPLIERS, spark, source_dir, target)


def ingest(
    shape: Shape, spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest the feed records for one schema and return the status and violations of each."""
    inbox = Inbox(target or Database.scratch(spark), [shape])
    inbox.insert(_read_feed(spark, source_dir))
    return _build_report(inbox)


def insert_ordered_batches(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Bulk-insert orders, stopping each batch at its first invalid document and keeping the earlier ones."""
    inbox = Inbox(target or Database.scratch(spark), [shapes.ORDERS])
    inbox.insert_ordered(_read_feed(spark, source_dir))
    results_df = add_batch_stop_ids(
        _filter_main_feed(inbox.verdicts()).selectExpr(
            "id_llegada", "id_lote", "status"
        )
    )
    return results_df.selectExpr(
        "id_llegada", "id_lote", _BULK_STATUS_EXPR, "stopped_at"
    )


def insert_ordered_unique(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Bulk-insert supplier addresses with a unique id. Ids a stopped batch skips stay available to other batches."""
    inbox = Inbox(target or Database.scratch(spark), [shapes.SUPPLIER_ADDRESSES])
    inbox.insert_ordered(_read_feed(spark, source_dir))
    return _filter_main_feed(inbox.verdicts_with_holders()).selectExpr(
        "id_llegada", "id_lote", _BULK_STATUS_EXPR, "held_by"
    )


def append_against_stored(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Seed supplier addresses from the source table, then append incoming ones whose id is not already stored."""
    source = Extracts(spark, source_dir)
    schema = shapes.SUPPLIER_ADDRESSES
    inbox = Inbox(target or Database.scratch(spark), [schema])
    inbox.fill(
        schema, documents.supplier_addresses(source.read("direcciones_proveedores"))
    )
    inbox.insert(source.read("llegadas"))
    return _filter_main_feed(inbox.verdicts_with_holders()).selectExpr(
        "id_llegada",
        "bigint(unique_key) AS id_direccion",
        "if(status = 'duplicate' AND held_by IS NULL, 'already_stored', status) AS status",
    )


def read_collection(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest nested customers, then read the collection by name, including fields not declared in the schema."""
    database = target or Database.scratch(spark)
    Inbox(database, [shapes.CUSTOMERS]).insert(_read_feed(spark, source_dir))
    undeclared_id_expr = json_values.get_at_path("document", "direcciones.id_direccion")
    return _read_typed_collection(database, shapes.CUSTOMERS.name).selectExpr(
        "id_llegada",
        f"array_join(sort_array({json_values.keys('document')}), ',') AS top_keys",
        "id_cliente",
        "nombre_cliente.primer_nombre",
        "contacto.correo",
        "array_join(contacto.telefono, ',') AS phones",
        "autenticaciones.usuario",
        "id_direccion",
        f"{json_values.cast_if_kind(undeclared_id_expr, FieldKind.LONG, 'bigint')} AS nested_id_direccion",
    )


def recreate_collection(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Load the ``clientes`` collection with the v1 schema, then drop, recreate and reload it with the v2 schema."""
    database = target or Database.scratch(spark)
    schema_versions = (shapes.CUSTOMERS_V1, shapes.CUSTOMERS_V2)
    if (
        existing := Collection.find(database, "clientes")
    ) and existing.shape not in schema_versions:
        raise ValueError(
            f"clientes holds {existing.shape.name} documents, which this job would not load again"
        )
    for schema in schema_versions:
        collections.drop(database, "clientes")
        Inbox(database, [schema], names={schema.name: "clientes"}).insert(
            _read_feed(spark, source_dir)
        )
    return _read_typed_collection(database, "clientes").drop("document")


def reopen_database(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest both feeds, drop the v1 collections and read the rest, in four independent steps.

    Each step reopens the database from its location alone, as a separate application would. An empty collection
    is listed with an empty feed name and the id -1.
    """
    source = Extracts(spark, source_dir)
    location = (target or Database.scratch(spark)).location
    Inbox(Database.at(spark, location), shapes.ALL_SCHEMAS, keep_unknown=True).insert(
        ensure_parallelism(source.read(MAIN_FEED))
    )

    Inbox.open(Database.at(spark, location)).insert(
        ensure_parallelism(source.read(BRANCH_FEED)), BRANCH_FEED
    )

    database = Database.at(spark, location)
    for schema in (shapes.CUSTOMERS_V1, shapes.SUPPLIERS_V1):
        collections.drop(database, schema.name)

    remaining = collections.list_collections(Database.at(spark, location))
    remaining = [
        collection
        for collection in remaining
        if isinstance(collection, collections.RawCollection)
    ]
    if target:
        target.refresh()
    stored_df = union_by_name(
        collection.documents().selectExpr(
            f"{literal(collection.name)} AS coleccion",
            "feed",
            "id_llegada",
            "documento",
        )
        for collection in remaining
    )
    names_df = create_literal_table(
        spark, ["coleccion"], [[collection.name] for collection in remaining]
    )
    empty_collections_df = names_df.join(
        stored_df.select("coleccion").distinct(), "coleccion", "anti"
    )
    return union_by_name(
        [
            stored_df,
            empty_collections_df.selectExpr(
                "coleccion", "'' AS feed", "-1L AS id_llegada"
            ),
        ]
    )


def load_array_files(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export purchases as JSON array files, bulk-insert them in batches of 20, and report each element's status.

    The job is idempotent: the files are written once per database, so a rerun loads the same ones and adds nothing.
    """
    database = target or Database.scratch(spark)
    schema = shapes.PURCHASES
    Inbox(database, [schema], names={schema.name: schema.collection})
    export_log = ProgressLog(database, "compras_arrays")
    if not export_log.finished:
        export_name = f"compras_arrays_{uuid.uuid4().hex}"
        purchases_df = Extracts(spark, source_dir).read("compras")
        json_files.write_full_arrays(
            documents.flat(purchases_df),
            f"{database.location}/{export_name}",
            "id_compra",
        )
        export_log.record([export_name])
    export_dir = f"{database.location}/{min(export_log.finished)}"
    collection = array_loads.load_array_folder(
        database, schema.collection, export_dir, PURCHASES_PER_INSERT
    )

    column_types = {
        "fecha_compra": "string",
        "precio_compra": "decimal(18,2)",
        "id_proveedor": "bigint",
    }
    return parse_arrivals(
        collection.verdicts().filter(
            f"contains(origin.file, '{min(export_log.finished)}')"
        )
    ).selectExpr(
        f"{json_values.get_at_path('document', 'id_compra', 'bigint')} AS id_compra",
        "int(regexp_extract(origin.file, 'file_no=([0-9]+)/[^/]*$')) AS file_no",
        "origin.pos",
        *(
            f"{json_values.get_at_path('document', name, sql_type)} AS {name}"
            for name, sql_type in column_types.items()
        ),
        _BULK_STATUS_EXPR,
        VIOLATIONS_AS_TEXT,
    )


def explain_rejections(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Ingest nested customers and return each violation with its title and description from the stored schema."""
    database = target or Database.scratch(spark)
    Inbox(database, [shapes.CUSTOMERS]).insert(_read_feed(spark, source_dir))
    quarantine_df = Collection.open(database, shapes.CUSTOMERS.name).quarantine()
    return _filter_main_feed(quarantine_df).selectExpr(
        "id_llegada", "inline(explanations)"
    )


def read_typed_orders(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Parse untrusted orders into typed columns. Values of the wrong type are read as null and counted.

    Unparseable records are stored unchanged in the table's ``readable=false`` partition.
    """
    typed_df = read_with_strict_types(
        filter_arrivals_by_shape(_read_feed(spark, source_dir), [shapes.ORDERS]),
        shapes.ORDERS,
    )
    stored_df = (target or Database.scratch(spark)).save(
        "pedidos_typed", deduplicate_arrivals(typed_df), partition_by=["readable"]
    )
    return stored_df.selectExpr(*typed_df.columns).drop("unreadable_text")


def _read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir).read("llegadas")


def _filter_main_feed(df: DataFrame) -> DataFrame:
    return df.filter(f"feed = '{MAIN_FEED}' AND id_llegada IS NOT NULL")


def _build_report(inbox: Inbox, *columns: str) -> DataFrame:
    return _filter_main_feed(inbox.verdicts()).selectExpr(
        "id_llegada", *columns, "status", VIOLATIONS_AS_TEXT
    )


def _read_typed_collection(database: Database, name: str) -> DataFrame:
    """Read a stored collection's main-feed documents into columns typed by its schema."""
    collection = Collection.open(database, name)
    parsed_df = parse_arrivals(
        _filter_main_feed(collection.documents()).drop("document")
    )
    return parsed_df.selectExpr(
        "id_llegada", "document", *declared_field_exprs(collection.shape)
    )
