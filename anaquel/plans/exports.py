"""Jobs that export the relational tables as JSON files. Each returns the data read back from its output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from anaquel.plans import documents
from anaquel.sources import json_files
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts

_TOP_KEYS_EXPR = "array_join(top_keys, ',') AS top_keys"
_CONTACT_EXPRS = (
    "size(contacto.telefono) AS n_phones",
    "get(contacto.telefono, 0) AS telefono",
    "contacto.correo",
)


def export_json_lines(database: Database, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the JSON Lines directory ``<name>_json`` in `database` with `df`, and read it back with the same schema."""
    return database.save(f"{name}_json", df, file_format="json")


def export_customers(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export customers, joined with their addresses and logins, as nested documents."""
    tables = map(
        Extracts(spark, source_dir).read, ("clientes", "direcciones", "autenticaciones")
    )
    exported = _export_nested(
        documents.customers(*tables).drop("id_autenticacion"), "clientes_joined", target
    )
    return exported.selectExpr(
        "id_cliente",
        "direcciones.id_direccion",
        _TOP_KEYS_EXPR,
        "nombre_cliente.*",
        *_CONTACT_EXPRS,
        *documents.BUSINESS_MAPPING,
        "autenticaciones.*",
    )


def export_suppliers_embedded(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export suppliers as nested documents that each embed one full address."""
    tables = map(
        Extracts(spark, source_dir).read, ("proveedores", "direcciones_proveedores")
    )
    return _export_nested(
        documents.build_suppliers_embedded(*tables), "proveedores_embedded", target
    ).selectExpr(
        "id_proveedor",
        "direcciones_proveedores.id_direccion",
        _TOP_KEYS_EXPR,
        "nombre_proveedor.*",
        *_CONTACT_EXPRS,
        *(f"direcciones_proveedores.{field}" for field in documents.ADDRESS_FIELDS),
    )


def export_suppliers_referenced(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export suppliers as nested documents that each reference one address by id."""
    tables = map(
        Extracts(spark, source_dir).read, ("proveedores", "direcciones_proveedores")
    )
    return _export_nested(
        documents.build_suppliers_referenced(*tables), "proveedores_referenced", target
    ).selectExpr(
        "id_proveedor",
        "id_direccion",
        _TOP_KEYS_EXPR,
        "nombre_proveedor.*",
        *_CONTACT_EXPRS,
        *documents.BUSINESS_MAPPING,
    )


def export_categories(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export product categories with their id and name."""
    df = documents.flat(Extracts(spark, source_dir).read("categorias"))
    return export_json_lines(target or Database.scratch(spark), "categorias", df)


def export_customer_addresses(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export customer addresses without the customer foreign key."""
    df = documents.customer_addresses(Extracts(spark, source_dir).read("direcciones"))
    return export_json_lines(
        target or Database.scratch(spark), "direcciones_cliente", df
    )


def export_supplier_addresses(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export supplier addresses without the supplier foreign key, renaming the id column to match other addresses."""
    df = documents.supplier_addresses(
        Extracts(spark, source_dir).read("direcciones_proveedores")
    )
    return export_json_lines(
        target or Database.scratch(spark), "direcciones_proveedores", df
    )


def export_products(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export products with all their columns."""
    df = documents.flat(Extracts(spark, source_dir).read("productos"))
    return export_json_lines(target or Database.scratch(spark), "productos", df)


def export_purchases(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export purchases with their date, price and supplier."""
    df = documents.flat(Extracts(spark, source_dir).read("compras"))
    return export_json_lines(target or Database.scratch(spark), "compras", df)


def export_orders(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export orders, renaming the delivery estimate column to match the collection schema."""
    df = documents.orders(Extracts(spark, source_dir).read("pedidos"))
    return export_json_lines(target or Database.scratch(spark), "pedidos", df)


def export_returns(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export returns with their date, quantity, type and order."""
    df = documents.flat(Extracts(spark, source_dir).read("devoluciones"))
    return export_json_lines(target or Database.scratch(spark), "devoluciones", df)


def export_return_types(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export return types with their id and description."""
    df = documents.flat(Extracts(spark, source_dir).read("tipos_devolucion"))
    return export_json_lines(target or Database.scratch(spark), "tipos_devolucion", df)


def export_reviews(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export reviews, preserving quotes, line breaks and emoji in their text."""
    df = documents.flat(Extracts(spark, source_dir).read("resenas"))
    return export_json_lines(target or Database.scratch(spark), "resenas", df)


def export_discounts(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export discounts with their percentage and validity period."""
    df = documents.flat(Extracts(spark, source_dir).read("descuentos"))
    return export_json_lines(target or Database.scratch(spark), "descuentos", df)


def export_margins(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export profit margins with their id and percentage."""
    df = documents.flat(Extracts(spark, source_dir).read("margenes_ganancia"))
    return export_json_lines(target or Database.scratch(spark), "margen_ganancia", df)


def export_order_array_files(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Export orders as JSON array files, one file per bulk insert.

    Each run writes to a new directory under the database location.
    """
    orders = documents.orders(Extracts(spark, source_dir).read("pedidos"))
    output_dir = f"{(target or Database.scratch(spark)).location}/pedidos_arrays_{uuid.uuid4().hex}"
    json_files.write_arrays(orders, output_dir, order_by="id_pedido")
    exported = json_files.read_arrays(spark, output_dir, orders.schema)
    return exported.selectExpr("id_pedido", "file_name", "pos", *orders.columns[1:])


def _export_nested(df: DataFrame, name: str, target: Database | None) -> DataFrame:
    database = target or Database.scratch(df.sparkSession)
    export_json_lines(database, name, df)
    return json_files.read_lines(
        database.spark, database.folder(f"{name}_json"), df.schema
    )
