"""Profiling jobs that inform data modelling: embedding versus referencing, and storage layout."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.model.references import FOREIGN_KEYS, ForeignKey
from anaquel.operators.reports import union_by_name, summarize, create_literal_table
from anaquel.sources.extracts import CATALOG_LISTS, Extracts

# Document lookup keys, as (table, *columns).
_LOOKUP_KEYS = (
    ("clientes", "correo"),
    ("clientes", "nombre", "apellido_paterno"),
    ("compras", "id_proveedor"),
    ("devoluciones", "id_pedido"),
    ("devoluciones", "id_tipo_devolucion"),
    ("direcciones_proveedores", "estado", "municipio"),
    ("pedidos", "id_estado_pedido"),
    ("pedidos", "id_tiempo_llegada"),
    ("productos", "id_categoria"),
    ("resenas", "id_cliente"),
    ("resenas", "id_producto"),
)

# Foreign keys whose number of children per parent grows without bound.
_UNBOUNDED_REFERENCES = (
    ("pedidos", "id_cliente"),
    ("resenas", "id_cliente"),
    ("resenas", "id_producto"),
    ("compras", "id_proveedor"),
)

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Tracking 10,000 values bounds the count error at 0.03% of the rows. A 0.75% threshold therefore catches every
# parent with 1% of the rows, and only slightly more than 133 parents can qualify.
_MAX_TRACKED_VALUES = 10_000
_HOT_KEY_RATIO = 0.0075
_MAX_HOT_KEY_CANDIDATES = 200


def relationship_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the parents with zero, one and many children per foreign key, to choose embedding or referencing."""
    source = Extracts(spark, source_dir)

    def union_parent_and_child_keys(fk: ForeignKey) -> DataFrame:
        key_exprs = (f"'{fk.name}' AS reference_name", f"{fk.column} AS parent_id")
        parents_df = source.read(fk.target).selectExpr(*key_exprs, "true AS is_parent")
        return parents_df.union(
            source.read_distinct(fk.table).selectExpr(*key_exprs, "false AS is_parent")
        )

    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.target not in CATALOG_LISTS]
    # A placeholder row, neither parent nor child, keeps a foreign key in the report when both its tables are empty.
    placeholders_df = create_literal_table(
        spark, ["reference_name"], [[fk.name] for fk in foreign_keys]
    )
    child_counts_df = summarize(
        union_by_name(
            [*map(union_parent_and_child_keys, foreign_keys), placeholders_df]
        ),
        ["reference_name", "parent_id"],
        "bool_or(is_parent) AS found",
        "count_if(NOT is_parent) AS n_children",
    )
    return summarize(
        child_counts_df,
        ["reference_name"],
        "count_if(found AND n_children = 0) AS n_none",
        "count_if(found AND n_children = 1) AS n_one",
        "count_if(found AND n_children > 1) AS n_many",
        "max(if(found, n_children, 0)) AS max_children",
        "sum(if(found, 0, n_children)) AS n_unattached",
    ).selectExpr("*", "if(max_children > 1, '1:N', '1:1') AS kind")


def approx_index_selectivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of each lookup key. Low cardinality suits partitioning; high suits clustering."""
    source = Extracts(spark, source_dir)

    def cardinality_expr(table: str, *columns: str) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        sketch_expr = f"hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_HLL_PRECISION})"
        return (
            f"struct('{table}.{'+'.join(columns)}' AS key_name, count_if({all_not_null}) AS n_rows,"
            f" hll_sketch_estimate({sketch_expr}) AS approx_distinct)"
        )

    def estimate_in_single_scan(table: str) -> DataFrame:
        estimate_exprs = ", ".join(
            cardinality_expr(*key) for key in _LOOKUP_KEYS if key[0] == table
        )
        return (
            source.read(table)
            .selectExpr(f"array({estimate_exprs}) AS estimates")
            .selectExpr("inline(estimates)")
        )

    return union_by_name(
        map(estimate_in_single_scan, dict.fromkeys(key[0] for key in _LOOKUP_KEYS))
    )


def approx_hot_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the parents that have about 1% or more of all children, using a top-k sketch instead of a shuffle."""
    source = Extracts(spark, source_dir)

    def find_top_keys(table: str, column: str) -> DataFrame:
        sketch_expr = (
            f"approx_top_k({column}, {_MAX_HOT_KEY_CANDIDATES}, {_MAX_TRACKED_VALUES})"
        )
        top_k_df = (
            source.read(table)
            .filter(f"{column} IS NOT NULL")
            .selectExpr(f"{sketch_expr} AS top", "count(*) AS n_rows")
        )
        return top_k_df.selectExpr(
            f"'{table}.{column}' AS reference_name",
            "inline(top) AS (parent_id, approx_children)",
            "n_rows",
        )

    candidates_df = union_by_name(
        find_top_keys(*reference) for reference in _UNBOUNDED_REFERENCES
    )
    return candidates_df.filter(f"approx_children >= {_HOT_KEY_RATIO} * n_rows")
