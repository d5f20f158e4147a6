"""Maintenance jobs for loaded data: resumable loads, upserts, repairs and schema upgrades."""

import math

from pyspark.sql import DataFrame, SparkSession

from anaquel.concurrency import run_concurrently
from anaquel.functions import text
from anaquel.functions.documents import format_month, nest_by_path, object_id
from anaquel.functions.sql import literal_list
from anaquel.model import shapes
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import join_lookup
from anaquel.operators.uniqueness import deduplicate_by_key, judge
from anaquel.operators.validation import (
    filter_arrivals_by_shape,
    declared_field_exprs,
    deduplicate_arrivals,
    split,
    validate,
    validate_arrivals,
)
from anaquel.plans import documents
from anaquel.scratch import checkpoint, materialize
from anaquel.sources.collections import Collection, publish_collection
from anaquel.sources.database import Database, ProgressLog
from anaquel.sources.extracts import Extracts
from anaquel.sources.patched import PatchedTable

CURRENT_ORDERS_VIEW = "pedidos_current"

# Validation pattern and cleanup expression for each contact column, in alphabetical order.
_CONTACT_REPAIRS = {
    "correo": (shapes.EMAIL_PATTERN, text.strip_whitespace("correo")),
    "rfc": (
        shapes.TAX_ID_PATTERN,
        text.ascii_upper(text.remove_chars("rfc", text.WHITESPACE + "-"), also="ñ"),
    ),
    "telefono": (
        shapes.PHONE_PATTERN,
        text.remove_chars("telefono", text.WHITESPACE + "-()"),
    ),
}

# For each customer schema version, maps the current schema's field paths to their source in that version.
_CUSTOMER_UPGRADES = {
    shapes.CUSTOMERS: {field.name: field.name for field in shapes.CUSTOMERS.fields},
    shapes.CUSTOMERS_V2: documents.CUSTOMER_MAPPING,
    shapes.CUSTOMERS_V1: {
        **documents.CUSTOMER_MAPPING,
        "nombre_cliente.primer_nombre": "nombreCliente.primerNombre",
        "nombre_cliente.apellido_paterno": "nombreCliente.apellidoPaterno",
        "nombre_cliente.apellido_materno": "nombreCliente.apellidoMaterno",
        "contacto.telefono": "telefono",
    },
}


def load_orders_by_month(
    orders_df: DataFrame,
    database: Database,
    steps: int = 8,
    stop_after: int | None = None,
) -> Collection:
    """Load the months not yet marked as finished in the progress log, and return the collection.

    The months are split across `steps` scans of the source; more steps mean less work is lost on failure. Each step
    overwrites its month partitions before recording them, so a partially written month is simply reloaded.
    `stop_after` ends the run after that many steps, for loads that must fit a maintenance window.
    """
    with_month_df = orders_df.selectExpr("*", f"{format_month('fecha_pedido')} AS mes")
    collection = Collection.create(
        database,
        "pedidos_monthly",
        shapes.ORDERS,
        documents.orders(with_month_df).schema,
        ["mes"],
    )
    progress = ProgressLog(database, collection.name)

    date_ranges_df = summarize(
        with_month_df, ["mes"], "string(min(fecha_pedido))", "string(max(fecha_pedido))"
    )
    date_ranges = {
        month: (min_date, max_date)
        for month, min_date, max_date in date_ranges_df.collect()
    }
    pending_months = sorted(set(date_ranges) - progress.finished)
    months_per_step = max(1, math.ceil(len(date_ranges) / steps))
    for start in range(0, len(pending_months), months_per_step)[:stop_after]:
        months = pending_months[start : start + months_per_step]
        # Also filter on the date column: unlike the derived month, it supports Parquet predicate pushdown.
        bounds = (
            ", ".join(
                f"DATE '{day}'" for month in months for day in date_ranges[month] if day
            )
            or "NULL, NULL"
        )
        date_predicate = f"fecha_pedido IS NULL OR fecha_pedido >= least({bounds}) AND fecha_pedido <= greatest({bounds})"
        batch_df = documents.orders(
            with_month_df.filter(date_predicate).filter(
                f"mes IN ({literal_list(months)})"
            )
        )
        results_df = judge(validate(batch_df, shapes.ORDERS), shapes.ORDERS)
        database.overwrite(
            collection.table, results_df.hint("rebalance", "mes", "status")
        )
        progress.record(months)
    return collection


def resume_order_load(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Load orders by month in two runs, the second resuming the first, and return the totals for each month."""
    orders_df = Extracts(spark, source_dir).read("pedidos")
    database = target or Database.scratch(spark)
    load_orders_by_month(orders_df, database, steps=2, stop_after=1)
    return summarize(
        load_orders_by_month(orders_df, database, steps=2).verdicts(),
        ["mes"],
        "count_if(status = 'accepted') AS n_stored",
        "count(DISTINCT if(status = 'accepted', id_pedido, NULL)) AS n_ids",
        "count_if(status != 'accepted') AS n_rejected",
        "coalesce(sum(if(status = 'accepted', total_general, NULL)), 0) AS net_total",
    )


def upsert_orders(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Upsert incoming orders into the stored table, using the latest valid document for each order id.

    The table is initialized from the source orders. Changes that are invalid or have no id are quarantined. The
    merge writes only the changed orders, and readers see the previous version until it completes.
    """
    source = Extracts(spark, source_dir)
    database = target or Database.scratch(spark)
    orders_table = PatchedTable(database, CURRENT_ORDERS_VIEW, "id_pedido")

    def initialize_table() -> None:
        if not orders_table.exists():
            orders_df = documents.orders(source.read("pedidos"))
            widened_exprs = (
                f"bigint({name}) AS {name}" if dtype == "int" else name
                for name, dtype in orders_df.dtypes
            )
            orders_table.replace(
                orders_df.selectExpr(
                    *widened_exprs, "'kept' AS action", "bigint(NULL) AS id_llegada"
                )
            )

    def load_accepted_changes() -> DataFrame:
        validated_df = validate_arrivals(
            filter_arrivals_by_shape(source.read("llegadas"), [shapes.ORDERS]),
            [shapes.ORDERS],
        )
        typed_df = deduplicate_arrivals(
            validated_df.selectExpr(
                "id_llegada",
                *declared_field_exprs(shapes.ORDERS),
                "documento",
                "violations",
            )
        )
        status_expr = "CASE WHEN size(violations) > 0 THEN 'invalid' WHEN id_pedido IS NULL THEN 'no_id' ELSE 'accepted' END"
        collection = publish_collection(
            database,
            "pedidos_changes",
            shapes.ORDERS,
            typed_df.selectExpr("*", f"{status_expr} AS status"),
        )
        return collection.documents().drop("documento")

    _, changes_df = run_concurrently(spark, initialize_table, load_accepted_changes)
    orders_table.merge(
        materialize(
            deduplicate_by_key(changes_df, "id_pedido", "id_llegada", latest=True)
        ),
        "id_llegada",
    )
    return orders_table.read()


def replay_quarantined_contacts(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Quarantine customers with a malformed phone, email or tax id, clean the values, and release rows that now pass.

    Released customers are written to a separate table with both the original and the cleaned values.
    """
    database = target or Database.scratch(spark)
    invalid_predicates = {
        name: f"NOT {text.matches(name, pattern)}"
        for name, (pattern, _) in _CONTACT_REPAIRS.items()
    }
    invalid_df = (
        Extracts(spark, source_dir)
        .read("clientes")
        .filter(" OR ".join(invalid_predicates.values()))
    )

    cleaned_df = database.save("contacts_quarantine", invalid_df).selectExpr(
        f"* EXCEPT ({', '.join(invalid_predicates)})",
        *(
            f"if({invalid_predicates[name]}, {repair_expr}, {name}) AS {name}"
            for name, (_, repair_expr) in _CONTACT_REPAIRS.items()
        ),
        *(f"{name} AS original_{name}" for name in invalid_predicates),
    )
    invalid_columns_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in invalid_predicates.items()
    )
    revalidated_df = cleaned_df.selectExpr(
        "*", f"concat_ws(',', {invalid_columns_sql}) AS still_failing"
    ).selectExpr(
        "*",
        "still_failing = '' AND telefono IS NOT NULL AND correo IS NOT NULL AS released",
    )
    database.save(
        "contacts_released",
        revalidated_df.filter("released").drop("still_failing", "released"),
    )
    return revalidated_df.selectExpr(
        "id_cliente", "telefono", "correo", "rfc", "still_failing", "released"
    )


def upgrade_customer_shapes(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Convert valid customers from all three versions to the current schema, then union and revalidate them.

    Each document retains its source version and raw JSON, which preserves fields that no schema declares.
    """
    schema_versions = list(_CUSTOMER_UPGRADES)
    valid_df, _ = split(
        validate_arrivals(
            filter_arrivals_by_shape(
                Extracts(spark, source_dir).read("llegadas"), schema_versions
            ),
            schema_versions,
        )
    )
    valid_df = checkpoint(deduplicate_arrivals(valid_df))
    upgraded_df = union_by_name(
        filter_arrivals_by_shape(valid_df, [schema])
        .selectExpr("*", *declared_field_exprs(schema))
        .selectExpr(
            "id_llegada", "coleccion", *nest_by_path(field_mapping), "documento"
        )
        for schema, field_mapping in _CUSTOMER_UPGRADES.items()
    )
    results_df = judge(
        validate(upgraded_df, shapes.CUSTOMERS), shapes.CUSTOMERS, ["id_llegada"]
    )
    collection = publish_collection(
        target or Database.scratch(spark),
        "clientes_upgraded",
        shapes.CUSTOMERS,
        results_df,
    )
    return collection.verdicts().selectExpr(
        "id_llegada",
        "coleccion",
        "id_cliente",
        "nombre_cliente.*",
        "array_join(contacto.telefono, ',') AS phones",
        "contacto.correo",
        "rfc",
        "status",
    )


def assign_object_ids(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Write the mapping from the integer keys of suppliers and their addresses to stable object ids."""
    source = Extracts(spark, source_dir)

    def build_id_mapping(entity: str, df: DataFrame, parent_id_expr: str) -> DataFrame:
        key_column = df.columns[0]
        return df.selectExpr(
            f"'{entity}' AS entity",
            f"{key_column} AS source_id",
            f"{object_id(entity, key_column)} AS object_id",
            parent_id_expr,
        )

    supplier_ids_df = build_id_mapping(
        "proveedores", source.read("proveedores"), "string(NULL) AS parent_object_id"
    )
    parent_ids_df = supplier_ids_df.selectExpr(
        "source_id AS id_proveedor", "object_id AS parent_object_id"
    )
    addresses_df = (
        source.read("direcciones_proveedores")
        .select("id_direccion_proveedor", "id_proveedor")
        .distinct()
    )
    address_ids_df = build_id_mapping(
        "direcciones_proveedores",
        join_lookup(addresses_df, parent_ids_df, "id_proveedor"),
        "parent_object_id",
    )
    return (target or Database.scratch(spark)).save(
        "object_ids", supplier_ids_df.union(address_ids_df)
    )
