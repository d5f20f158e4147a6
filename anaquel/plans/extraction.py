"""Jobs that extract or refresh child records embedded in incoming parent documents."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.concurrency import run_concurrently
from anaquel.functions import json_values
from anaquel.functions.text import instant_to_date
from anaquel.model import shapes
from anaquel.operators.embedding import explode_children
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup
from anaquel.operators.uniqueness import deduplicate_by_key, judge
from anaquel.operators.validation import (
    declared_field_exprs,
    parse_arrivals,
    get_valid_documents,
    validate,
)
from anaquel.scratch import checkpoint
from anaquel.sources.collections import publish_collection
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts

_DISCOUNT_VALUE_COLUMNS = "descripcion, porcentaje_descuento, fecha_inicio, fecha_fin"


def extract_supplier_purchases(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Extract the purchases embedded in suppliers into a separate collection that references the supplier.

    Prices are validated as received, before rounding to cents. Suppliers are saved without the purchases array.
    """
    database = target or Database.scratch(spark)
    valid_documents = get_valid_documents(
        Extracts(spark, source_dir).read("llegadas"),
        shapes.SUPPLIERS_V2,
        numbers="variant",
    )
    supplier_json_expr = (
        f"to_json({json_values.without_members('document', ['compras'])}) AS documento"
    )
    suppliers = checkpoint(
        valid_documents.selectExpr(
            "id_llegada", "id_proveedor", "compras", supplier_json_expr
        )
    )

    id_columns = ("id_llegada", "pos", "id_proveedor", "id_compra")
    amount_columns = ("precio_compra", "margen_ganancia")
    purchases = explode_children(
        suppliers, "compras", "id_llegada", "id_proveedor"
    ).selectExpr(
        *id_columns,
        f"{instant_to_date('fecha_compra')} AS fecha_compra",
        *amount_columns,
    )
    rounded_exprs = (
        f"try_cast({column} AS decimal(18,2)) AS {column}" for column in amount_columns
    )
    validated = validate(purchases, shapes.PURCHASES).selectExpr(
        *id_columns, "fecha_compra", *rounded_exprs, "violations"
    )

    collection, _ = run_concurrently(
        spark,
        lambda: publish_collection(
            database,
            "compras_extracted",
            shapes.PURCHASES,
            judge(validated, shapes.PURCHASES),
        ),
        lambda: database.save(
            "proveedores_without_purchases", suppliers.drop("compras")
        ),
    )
    return collection.verdicts().drop("violations")


def extract_shared_discounts(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Normalize the discounts embedded in purchase lines into a discount table and a link table.

    Each discount takes its values from its latest copy. Distinct versions are counted to expose conflicting copies.
    """
    database = target or Database.scratch(spark)
    lines = _read_accepted_purchase_lines(spark, source_dir, "descuentos")
    copies = checkpoint(
        explode_children(
            lines, "descuentos", "id_producto_compra", "id_llegada"
        ).selectExpr(
            "* EXCEPT (fecha_inicio, fecha_fin)",
            *(
                f"{instant_to_date(column)} AS {column}"
                for column in ("fecha_inicio", "fecha_fin")
            ),
        )
    )
    discounts = summarize(
        copies,
        ["id_descuento"],
        f"max_by(struct({_DISCOUNT_VALUE_COLUMNS}), struct(id_llegada, pos)) AS latest",
        "count(*) AS n_copies",
        "count(DISTINCT id_producto_compra) AS n_lines",
        f"count(DISTINCT {_DISCOUNT_VALUE_COLUMNS}) AS n_versions",
    ).selectExpr("id_descuento", "latest.*", "n_copies", "n_lines", "n_versions")

    saved, _ = run_concurrently(
        spark,
        lambda: database.save("descuentos_shared", discounts),
        lambda: database.save(
            "descuentos_links",
            copies.select("id_producto_compra", "id_descuento").distinct(),
        ),
    )
    return saved


def refresh_embedded_discounts(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Refresh the discounts embedded in purchase lines from the discount table, and report each copy's outcome."""
    lines = _read_accepted_purchase_lines(spark, source_dir, "document")
    refreshed = refresh_discount_copies(
        lines, Extracts(spark, source_dir).read("descuentos")
    )
    saved = (target or Database.scratch(spark)).save(
        "productos_compras_refreshed", refreshed
    )
    parsed = parse_arrivals(saved).selectExpr(
        *declared_field_exprs(shapes.PURCHASE_LINES_V2), "outcomes"
    )
    return explode_children(
        parsed, "arrays_zip(descuentos, outcomes)", "id_producto_compra"
    ).selectExpr(
        "id_producto_compra",
        "pos",
        "descuentos.id_descuento",
        "descuentos.descripcion",
        "descuentos.porcentaje_descuento",
        "outcomes AS outcome",
    )


def refresh_discount_copies(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Refresh the discounts in each line's variant ``document``; return JSON ``documento`` and per-copy ``outcomes``.

    Documents are updated as JSON, which preserves undeclared fields, array order and duplicate elements.
    """
    discounts_expr = json_values.get_at_path("document", "descuentos", "array<variant>")
    exploded = lines.selectExpr(
        "id_producto_compra",
        "document",
        f"posexplode_outer({discounts_expr}) AS (pos, copy)",
    )
    copies = exploded.selectExpr(
        "* EXCEPT (document)",
        "if(pos > 0, NULL, document) AS document",
        f"{json_values.get_at_path('copy', 'id_descuento', 'bigint')} AS id_descuento",
    )
    master_discounts = discounts.selectExpr(
        "id_descuento", "descripcion", "porcentaje_descuento", "true AS has_master"
    )

    comparison_types = {
        "descripcion": "string",
        "porcentaje_descuento": "decimal(38, 34)",
    }
    update_exprs = {
        name: f"coalesce({name}::variant, {json_values.get_at_path('copy', name)})"
        for name in comparison_types
    }
    changed_expr = " OR ".join(
        f"{name} IS NOT NULL AND NOT {name} <=> {json_values.get_at_path('copy', name, sql_type)}"
        for name, sql_type in comparison_types.items()
    )
    outcome_expr = f"CASE WHEN has_master IS NULL THEN 'unknown' WHEN {changed_expr} THEN 'refreshed' ELSE 'current' END"
    updated_copy_expr = f"struct(pos, to_json({json_values.with_members('copy', update_exprs)}) AS copy, {outcome_expr} AS outcome)"
    regrouped = summarize(
        join_lookup(copies, master_discounts, "id_descuento"),
        ["id_producto_compra"],
        "any_value(document, true) AS document",
        f"sort_array(collect_list({updated_copy_expr}) FILTER (WHERE pos IS NOT NULL)) AS edited",
    )
    updated_array_expr = "parse_json(concat('[', array_join(edited.copy, ','), ']'))"
    return regrouped.selectExpr(
        "id_producto_compra",
        f"to_json({json_values.with_members('document', {'descuentos': updated_array_expr})}) AS documento",
        "edited.outcome AS outcomes",
    )


def _read_accepted_purchase_lines(
    spark: SparkSession, source_dir: str, column: str
) -> DataFrame:
    """Read `column` and the ids of the accepted purchase lines, keeping the first valid arrival per line id."""
    valid_documents = get_valid_documents(
        Extracts(spark, source_dir).read("llegadas"),
        shapes.PURCHASE_LINES_V2,
        distinct=False,
    )
    return deduplicate_by_key(
        valid_documents.select("id_producto_compra", "id_llegada", column),
        "id_producto_compra",
        "id_llegada",
    )
