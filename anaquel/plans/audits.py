"""Read-only data quality checks for source problems that the collections' validation rules don't cover."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from anaquel.concurrency import map_concurrently
from anaquel.functions import text
from anaquel.functions.sql import literal_list
from anaquel.functions.violations import typed_violations
from anaquel.model import shapes
from anaquel.model.references import FOREIGN_KEYS, ForeignKey
from anaquel.model.rules import Shape
from anaquel.operators.references import find_orphans
from anaquel.operators.reports import union_by_name, summarize, create_literal_table
from anaquel.operators.skew import find_hot_keys, join_lookup, find_keys_to_salt
from anaquel.operators.spelling import build_accent_dictionary
from anaquel.operators.uniqueness import deduplicate_by_key
from anaquel.operators.validation import get_valid_documents
from anaquel.scratch import materialize
from anaquel.sources.extracts import (
    SCHEMAS,
    TABLES_WITH_DUPLICATES,
    Extracts,
    deduplicate_source_rows,
)

# Limits memory use: a task that checks ids holds one entry per row in memory.
ROWS_PER_TASK = 250_000

# The source columns that become unique keys.
_UNIQUE_COLUMNS = {
    "clientes": "correo",
    "proveedores": "correo_proveedor",
    "direcciones_proveedores": "id_direccion_proveedor",
    "categorias": "nombre_categoria",
    "tipos_devolucion": "descripcion",
}

# Customer columns whose rules differ between schema v1 and the current schema, mapped to (v1 path, current path).
_CHANGED_CUSTOMER_FIELDS = {
    "apellido_materno": (
        "nombreCliente.apellidoMaterno",
        "nombre_cliente.apellido_materno",
    ),
    "telefono": ("telefono", "contacto.telefono"),
    "correo": ("correo", "contacto.correo"),
    "nombre_empresa": ("nombre_empresa", "nombre_empresa"),
}

_TEXT_TABLES = (
    "clientes",
    "proveedores",
    "direcciones",
    "direcciones_proveedores",
    "productos",
)

# Columns with names of people and places, which repeat often enough for intact values to correct damaged ones.
_NAME_COLUMNS = {
    "clientes": ("nombre", "apellido_paterno", "apellido_materno"),
    "proveedores": ("nombre_proveedor", "apellido_paterno", "apellido_materno"),
    "direcciones": ("estado", "municipio", "localidad"),
    "direcciones_proveedores": ("estado", "municipio", "localidad"),
}


def check_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every source table has its declared columns and a valid primary key, as the other jobs assume.

    ``n_copies`` counts exact duplicate rows, which only some tables allow. ``n_conflicts`` counts additional
    distinct rows with the same id, which no table allows.
    """
    source = Extracts(spark, source_dir)
    source.check(SCHEMAS)

    def hash_rows(table: str) -> DataFrame:
        df = source.read(table)
        hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in df.columns)
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"{df.columns[0]} AS id",
            f"xxhash64({hash_inputs}) AS content",
        )

    counts_df = summarize(
        _count_rows_per_id(union_by_name(map(hash_rows, SCHEMAS))),
        ["table_name"],
        "sum(n) AS n_rows",
        "sum(if(id IS NULL, n, 0)) AS n_without_id",
        "sum(if(id IS NULL, 0, n - n_different)) AS n_copies",
        "sum(if(id IS NULL, 0, n_different - 1)) AS n_conflicts",
    )
    tables_df = create_literal_table(
        spark, ["table_name"], [[table] for table in SCHEMAS]
    )
    allows_duplicates = (
        f"table_name IN ({literal_list(sorted(TABLES_WITH_DUPLICATES))})"
    )
    is_valid = f"n_without_id = 0 AND n_conflicts = 0 AND (n_copies = 0 OR {allows_duplicates})"
    return (
        tables_df.join(counts_df, "table_name", "left")
        .fillna(0)
        .selectExpr("*", f"{is_valid} AS sound")
    )


def _count_rows_per_id(df: DataFrame) -> DataFrame:
    """Count rows (``n``) and distinct ``content`` values (``n_different``) per ``table_name`` and ``id``.

    Most ids occur once, so map-side aggregation would only waste memory. Rows are instead repartitioned into as
    many tasks as the row count requires. Only hot ids, which would overload a task, are aggregated before the shuffle.
    """

    def count_by_id(subset_df: DataFrame) -> DataFrame:
        content_counts_df = summarize(
            subset_df, ["table_name", "id", "content"], "count(*) AS n"
        )
        return summarize(
            content_counts_df,
            ["table_name", "id"],
            "sum(n) AS n",
            "count(*) AS n_different",
        )

    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1
    )
    hot_keys = find_hot_keys(df, "id")
    non_hot_counts_df = count_by_id(
        (df.filter(f"NOT {hot_keys.condition}") if hot_keys else df).repartition(
            n_tasks, "table_name", "id"
        )
    )
    return (
        non_hot_counts_df.union(count_by_id(df.filter(hot_keys.condition)))
        if hot_keys
        else non_hot_counts_df
    )


def check_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose net total is not the gross total minus the discount, or where any of the three is null."""
    orders_df = Extracts(spark, source_dir).read("pedidos")
    amounts_df = orders_df.selectExpr(
        "id_pedido",
        "cast(total_pedido - descuento_total AS decimal(28,2)) AS expected_total",
        "cast(total_general - (total_pedido - descuento_total) AS decimal(28,2)) AS difference",
    )
    return amounts_df.filter("NOT difference <=> 0").selectExpr(
        "id_pedido",
        "if(difference IS NULL, 'incomplete', 'mismatch') AS finding",
        "expected_total",
        "difference",
    )


def check_return_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find returns that are dated before their order."""
    source = Extracts(spark, source_dir)
    returns_df = source.read("devoluciones").selectExpr(
        "id_devolucion", "id_pedido", "fecha_devolucion"
    )
    orders_df = source.read("pedidos").selectExpr(
        "id_pedido", "id_cliente", "fecha_pedido"
    )
    early_returns_df = join_lookup(returns_df, orders_df, "id_pedido", "inner").filter(
        "fecha_devolucion < fecha_pedido"
    )
    return early_returns_df.selectExpr(
        "id_devolucion",
        "id_pedido",
        "id_cliente",
        "fecha_devolucion",
        "fecha_pedido",
        "datediff(fecha_pedido, fecha_devolucion) AS days_early",
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the rows that have no matching parent row, for every foreign key in the model."""
    source = Extracts(spark, source_dir)

    def check_table(table: str) -> DataFrame:
        child_df = source.read(table)
        foreign_keys = [fk for fk in FOREIGN_KEYS if fk.table == table]
        parent_dfs = {
            fk.column: source.read(fk.target).select(fk.column) for fk in foreign_keys
        }
        hot_keys = find_keys_to_salt(child_df, parent_dfs)

        def check_foreign_key(fk: ForeignKey) -> DataFrame:
            join_key = fk.column
            child_keys_df = child_df.selectExpr(
                f"{child_df.columns[0]} AS child_id", join_key
            )
            orphans_df = deduplicate_source_rows(
                find_orphans(
                    child_keys_df, join_key, parent_dfs[join_key], hot_keys[join_key]
                ),
                table,
            )
            return orphans_df.selectExpr(
                f"'{fk.name}' AS reference_name",
                "child_id",
                f"{join_key} AS missing_id",
            )

        return union_by_name(map(check_foreign_key, foreign_keys))

    return union_by_name(
        map_concurrently(
            spark, check_table, dict.fromkeys(fk.table for fk in FOREIGN_KEYS)
        )
    )


def unique_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate values in the source columns that become unique keys. Nulls count as a single value."""
    source = Extracts(spark, source_dir)

    def select_keys(table: str, column: str) -> DataFrame:
        df = source.read(table)
        return df.selectExpr(
            f"'{table}' AS coleccion",
            f"string({column}) AS key_value",
            f"{df.columns[0]} AS id",
        )

    keys_df = union_by_name(
        select_keys(table, column) for table, column in _UNIQUE_COLUMNS.items()
    )
    aggregates = ("count(*) AS n_rows", "min(id) AS first_id", "max(id) AS last_id")
    return summarize(keys_df, ["coleccion", "key_value"], *aggregates).filter(
        "n_rows > 1"
    )


def export_join_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the customers and suppliers that the export joins drop or duplicate."""
    source = Extracts(spark, source_dir)

    def count_children(entity: str, key: str, **child_tables: str) -> DataFrame:
        tables = {"n_own": entity, **child_tables}
        keys_df = union_by_name(
            source.read(table).selectExpr(key, f"1 AS {name}")
            for name, table in tables.items()
        )
        counts_df = summarize(
            keys_df, [key], *(f"count({name}) AS {name}" for name in tables)
        ).filter("n_own > 0")
        return counts_df.selectExpr(
            f"'{entity}' AS entity",
            f"{key} AS source_id",
            *child_tables,
            f"{' * '.join(child_tables)} AS n_documents",
        )

    customers_df = count_children(
        "clientes", "id_cliente", n_addresses="direcciones", n_logins="autenticaciones"
    )
    suppliers_df = count_children(
        "proveedores", "id_proveedor", n_addresses="direcciones_proveedores"
    )
    affected_df = union_by_name([customers_df, suppliers_df]).filter("n_documents != 1")
    return affected_df.selectExpr(
        "*", "if(n_documents = 0, 'dropped', 'multiplied') AS effect"
    )


def rule_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the customer field values whose validation result differs between schema v1 and the current schema."""
    customers_df = Extracts(spark, source_dir).read("clientes")

    def is_valid_expr(column: str, schema: Shape, path: str) -> str:
        field = schema.field(path)
        column_field = replace(
            field.items or field, name=column, required=field.required
        )
        return f"size({typed_violations(Shape(schema.name, (column_field,)), customers_df.schema)}) = 0"

    stack_args = ", ".join(
        f"'{column}', {column}, {is_valid_expr(column, shapes.CUSTOMERS_V1, old_path)}, {is_valid_expr(column, shapes.CUSTOMERS, new_path)}"
        for column, (old_path, new_path) in _CHANGED_CUSTOMER_FIELDS.items()
    )
    results_df = customers_df.selectExpr(
        "id_cliente",
        f"stack({len(_CHANGED_CUSTOMER_FIELDS)}, {stack_args}) AS (field, field_value, passed, passes)",
    )
    return results_df.filter("passed != passes").selectExpr(
        "id_cliente",
        "field",
        "if(passes, 'newly_accepted', 'newly_rejected') AS effect",
        "field_value",
    )


def reconcile_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the product table with the latest valid document of each product, field by field."""
    source = Extracts(spark, source_dir)
    products_df = source.read("productos")
    documents_df = get_valid_documents(
        source.read("llegadas"), shapes.PRODUCTS, distinct=False
    ).filter("id_producto IS NOT NULL")
    latest_df = deduplicate_by_key(
        documents_df.selectExpr(*products_df.columns, "id_llegada"),
        "id_producto",
        "id_llegada",
        latest=True,
    )

    joined_df = products_df.selectExpr("id_producto", "struct(*) AS row").join(
        latest_df, "id_producto", "full"
    )
    diff_exprs = ", ".join(
        f"if(row.{name} <=> {name}, NULL, '{name}')"
        for name in sorted(products_df.columns[1:])
    )
    compared_df = joined_df.selectExpr(
        "*",
        f"if(row IS NULL OR id_llegada IS NULL, '', concat_ws(',', {diff_exprs})) AS differing",
    )
    outcome_expr = """CASE WHEN id_llegada IS NULL THEN 'only_table' WHEN row IS NULL THEN 'only_document'
                      WHEN differing = '' THEN 'equal' ELSE 'different' END"""
    return compared_df.selectExpr(
        "id_producto", f"{outcome_expr} AS outcome", "differing", "id_llegada"
    )


def profile_damaged_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per text column, the defects that pass validation: padding, lost accents, short postal codes."""
    source = Extracts(spark, source_dir)

    def column_metrics_expr(column: str) -> str:
        conditions = {
            "n_null": f"{column} IS NULL",
            "n_empty": f"{column} = ''",
            "n_padded": f"{column} != {text.strip_whitespace(column)}",
            "n_lost_accent": f"contains({column}, '?') AND {text.matches(column, text.LOST_ACCENT_PATTERN)}",
            "n_short_code": (
                text.matches(column, r"\A\d{4}\z")
                if column == "codigo_postal"
                else "false"
            ),
        }
        count_exprs = ", ".join(
            f"count_if({condition}) AS {name}" for name, condition in conditions.items()
        )
        return f"struct('{column}' AS column_name, {count_exprs})"

    def profile_table(table: str) -> DataFrame:
        df = source.read(table)
        metric_exprs = ", ".join(
            column_metrics_expr(name) for name, dtype in df.dtypes if dtype == "string"
        )
        metrics_df = df.selectExpr(f"array({metric_exprs}) AS columns")
        return metrics_df.selectExpr(f"'{table}' AS table_name", "inline(columns)")

    return union_by_name(map(profile_table, _TEXT_TABLES))


def suggest_accent_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest the most frequent intact spelling for each name whose accented letters became question marks.

    ``confidence`` is that spelling's share of the matching intact values. Both are null if there is no match.
    The source data is not modified.
    """
    source = Extracts(spark, source_dir)

    def unpivot_names(table: str, columns: tuple[str, ...]) -> DataFrame:
        df = source.read_distinct(table)
        selected_df = df.selectExpr(
            f"'{table}' AS table_name", f"{df.columns[0]} AS source_id", *columns
        )
        return selected_df.unpivot(
            ["table_name", "source_id"], list(columns), "column_name", "value"
        )

    names_df = union_by_name(
        unpivot_names(table, columns) for table, columns in _NAME_COLUMNS.items()
    )
    damaged_df = names_df.filter(
        f"contains(value, '?') AND {text.matches('value', text.LOST_ACCENT_PATTERN)}"
    )
    keyed_df = damaged_df.selectExpr(
        "*", f"{text.strip_whitespace('value')} AS damaged"
    )
    suggestions_df = join_lookup(
        keyed_df, materialize(build_accent_dictionary(names_df)), "damaged"
    ).drop("damaged")
    return suggestions_df.withColumnsRenamed(
        {"value": "damaged_value", "intact": "suggestion", "share": "confidence"}
    )
