"""Jobs that build nested documents from related tables. Each returns a report built from the saved documents."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions.documents import format_date
from anaquel.operators.embedding import (
    PAGE_SIZE,
    ChildTable,
    paginate_children,
    embed_many,
    embed_one,
    embed_top_n,
    explode_children_outer,
)
from anaquel.operators.lookups import join_active_periods
from anaquel.operators.references import Reference, resolve_references
from anaquel.operators.reports import union_by_name, summarize
from anaquel.operators.skew import join_lookup
from anaquel.scratch import materialize
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts
from anaquel.sources.long_lists import PagedDocuments

OVERSIZED_ARRAY_THRESHOLD = 1_000
MAX_EMBEDDED_REVIEWS = 3
ORDERS_PER_BUCKET = 200


def embed_customer_login(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Embed each customer's first login as a struct, and flag customers with multiple logins."""
    source = Extracts(spark, source_dir)
    logins = ChildTable(
        "autenticaciones", source.read("autenticaciones"), ["id_autenticacion"]
    )
    saved = _save_documents(
        embed_one(source.read("clientes"), "id_cliente", logins),
        "clientes_with_login",
        target,
    )
    return saved.selectExpr(
        "id_cliente",
        "correo",
        "autenticaciones.*",
        "n_autenticaciones AS n_logins",
        "n_autenticaciones > 1 AS ambiguous",
    )


def embed_delivery_dates(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Replace each order's delivery estimate reference with an array of estimated delivery dates."""
    source = Extracts(spark, source_dir)
    dates_expr = (
        "sort_array(array_distinct(array_compact(array(fecha_inicio, fecha_fin))))"
    )
    estimates = source.read("tiempos_entrega").selectExpr(
        "id_tiempo_llegada",
        f"transform({dates_expr}, day -> struct({format_date('day')} AS tiempo_llegada)) AS days",
    )
    orders = join_lookup(
        source.read("pedidos"), estimates, "id_tiempo_llegada"
    ).selectExpr(
        "* EXCEPT (id_tiempo_llegada, days)",
        "coalesce(days, array()) AS tiempos_entrega",
    )
    saved = _save_documents(orders, "pedidos_with_deliveries", target)
    exploded = explode_children_outer(
        saved,
        "tiempos_entrega",
        "id_pedido",
        "fecha_pedido",
        "size(tiempos_entrega) AS n_dates",
    )
    return exploded.selectExpr(
        "id_pedido", "pos", "fecha_pedido", "tiempo_llegada", "n_dates"
    )


def embed_purchase_discounts(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Embed full copies of the discounts active on each purchase's date.

    The array depends only on the date, so it is built once per date, which avoids a group-by on purchases.
    """
    source = Extracts(spark, source_dir)
    purchases = source.read("compras")
    purchase_dates = purchases.select("fecha_compra").distinct()
    active_discounts = join_active_periods(
        purchase_dates,
        "fecha_compra",
        source.read("descuentos"),
        "fecha_inicio",
        "fecha_fin",
    )
    discounts_expr = ChildTable(
        "descuentos", active_discounts, ["id_descuento"]
    ).ordered_list("fecha_compra")
    discounts_by_date = materialize(
        summarize(active_discounts, ["fecha_compra"], f"{discounts_expr} AS in_force")
    )

    embedded = join_lookup(purchases, discounts_by_date, "fecha_compra").selectExpr(
        *purchases.columns, "coalesce(in_force, array()) AS descuentos"
    )
    saved = _save_documents(embedded, "compras_with_discounts", target)
    exploded = explode_children_outer(
        saved, "descuentos", "id_compra", "size(descuentos) AS n_discounts"
    )
    return exploded.selectExpr("* EXCEPT (n_discounts)", "n_discounts")


def embed_supplier_children(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Embed each supplier's addresses and purchases as two arrays, and flag oversized arrays."""
    source = Extracts(spark, source_dir)
    child_tables = [
        ChildTable(
            "direcciones",
            source.read_distinct("direcciones_proveedores"),
            ["id_direccion_proveedor"],
        ),
        ChildTable("compras", source.read("compras"), ["id_compra"]),
    ]
    paged_documents = PagedDocuments(
        target or Database.scratch(spark),
        "proveedores_with_children",
        "id_proveedor",
        page_size,
    )
    paged_documents.store(source.read("proveedores"), child_tables)

    def build_child_report(child_table: ChildTable, detail_column: str) -> DataFrame:
        columns = (
            f"'{child_table.name}' AS list_name",
            f"{child_table.order_by[0]} AS child_id",
            detail_column,
        )
        return paged_documents.elements(child_table.name).selectExpr(
            "id_proveedor", "pos", "list_length", *columns
        )

    return union_by_name(
        map(build_child_report, child_tables, ["calle", "precio_compra"])
    ).selectExpr(
        "id_proveedor",
        "list_name",
        "int(pos) AS pos",
        "child_id",
        "calle",
        "precio_compra",
        "int(list_length) AS list_length",
        f"list_length > {OVERSIZED_ARRAY_THRESHOLD} AS oversized",
    )


def customer_profile_documents(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Build one document per customer with its addresses and its order, return and review totals.

    Each child table is aggregated to one row per join key before joining, so fan-out cannot inflate the totals.
    """
    source = Extracts(spark, source_dir)
    return_counts = summarize(
        source.read("devoluciones"), ["id_pedido"], "count(*) AS n_returns"
    )
    order_stats = summarize(
        source.read("pedidos").join(return_counts, "id_pedido", "left"),
        ["id_cliente"],
        "count(*) AS n_orders",
        "sum(total_general) AS net_total",
        "max_by(id_pedido, if(fecha_pedido IS NULL, NULL, struct(fecha_pedido, id_pedido))) AS last_order_id",
        "sum(n_returns) AS n_returns",
    )
    review_counts = summarize(
        source.read_distinct("resenas"), ["id_cliente"], "count(*) AS n_reviews"
    )
    customers = source.read("clientes")
    activity_expr = """struct(coalesce(n_orders, 0) AS n_orders, coalesce(net_total, 0) AS net_total, last_order_id,
                         coalesce(n_returns, 0) AS n_returns, coalesce(n_reviews, 0) AS n_reviews) AS activity"""
    customer_stats = customers.join(order_stats, "id_cliente", "left").join(
        review_counts, "id_cliente", "left"
    )

    addresses = ChildTable("direcciones", source.read("direcciones"), ["id_direccion"])
    profiles = embed_many(
        customer_stats.selectExpr(*customers.columns, activity_expr),
        "id_cliente",
        [addresses],
    )
    saved = _save_documents(profiles, "clientes_profiles", target)
    return saved.selectExpr(
        "id_cliente",
        "bigint(size(direcciones.id_direccion)) AS n_addresses",
        "activity.*",
    )


def product_review_documents(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Embed each product's category name and three latest complete reviews; other reviews remain referenced."""
    source = Extracts(spark, source_dir)
    complete_reviews = source.read("resenas").dropna().dropDuplicates(["id_resena"])
    products = join_lookup(
        source.read("productos"), source.read("categorias"), "id_categoria"
    )
    reviews = ChildTable("resenas", complete_reviews, ["fecha_resena", "id_resena"])
    saved = _save_documents(
        embed_top_n(products, "id_producto", reviews, MAX_EMBEDDED_REVIEWS),
        "productos_with_reviews",
        target,
    )
    return explode_children_outer(
        saved, "resenas", "id_producto", "nombre_categoria", "n_resenas"
    ).selectExpr(
        "id_producto",
        "pos",
        "nombre_categoria",
        "n_resenas AS n_reviews",
        "id_resena",
        "fecha_resena",
        "comentario",
    )


def bucket_customer_orders(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Bucket each customer's orders, sorted by date, into documents of up to 200 orders to bound document size."""
    sort_keys = ["fecha_pedido IS NULL", "fecha_pedido", "id_pedido"]
    orders = ChildTable(
        "pedidos", Extracts(spark, source_dir).read("pedidos"), sort_keys
    )
    money_type = "decimal(28,2)"
    sum_lambda = f"(total, amount) -> cast(total + coalesce(amount, 0) AS {money_type})"
    return _save_documents(
        paginate_children(orders, "id_cliente", ORDERS_PER_BUCKET),
        "pedidos_buckets",
        target,
    ).selectExpr(
        "id_cliente",
        "page AS bucket_no",
        "size(pedidos.id_pedido) AS n_orders",
        "pedidos.id_pedido[0] AS first_order_id",
        "element_at(pedidos.id_pedido, -1) AS last_order_id",
        "array_min(pedidos.fecha_pedido) AS first_date",
        "array_max(pedidos.fecha_pedido) AS last_date",
        f"aggregate(pedidos.total_general, cast(0 AS {money_type}), {sum_lambda}) AS net_total",
    )


def resolve_return_references(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Resolve each return's references to its type, its order and that order's customer."""
    source = Extracts(spark, source_dir)
    returns = resolve_references(
        source.read("devoluciones"),
        Reference("id_pedido", source.read("pedidos"), "pedido"),
        Reference(
            "id_tipo_devolucion", source.read("tipos_devolucion"), "tipo_devolucion"
        ),
        Reference("id_cliente", source.read("clientes"), "cliente", via="pedido"),
    )
    return _save_documents(returns, "devoluciones_resolved", target).selectExpr(
        "id_devolucion",
        "tipo_devolucion.descripcion AS tipo",
        "id_pedido",
        "pedido.fecha_pedido",
        "pedido.total_general",
        "pedido.id_cliente",
        "cliente.nombre",
        "cliente.correo",
        "tipo_devolucion IS NOT NULL AS type_found",
        "pedido IS NOT NULL AS order_found",
        "cliente IS NOT NULL AS customer_found",
    )


def resolve_review_references(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Resolve each distinct review's references to its customer, its product and that product's category."""
    source = Extracts(spark, source_dir)
    reviews = resolve_references(
        source.read_distinct("resenas"),
        Reference("id_cliente", source.read("clientes"), "cliente"),
        Reference("id_producto", source.read("productos"), "producto"),
        Reference(
            "id_categoria", source.read("categorias"), "categoria", via="producto"
        ),
    )
    return _save_documents(reviews, "resenas_resolved", target).selectExpr(
        "id_resena",
        "id_cliente",
        "cliente.nombre",
        "cliente.apellido_paterno",
        "id_producto",
        "producto.nombre_producto",
        "producto.id_categoria",
        "categoria.nombre_categoria",
        "cliente IS NOT NULL AS customer_found",
        "producto IS NOT NULL AS product_found",
        "categoria IS NOT NULL AS category_found",
    )


def _save_documents(
    documents: DataFrame, table: str, target: Database | None
) -> DataFrame:
    return (target or Database.scratch(documents.sparkSession)).save(table, documents)
