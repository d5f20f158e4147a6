"""Streaming aggregations that maintain one merged document, or one row of metrics, per key.

The ``start_*`` functions accept any stream of arrivals. The ``stream_*`` jobs backfill them from the archived
feed and report on the final tables.

All aggregates are commutative, so results do not depend on stream order or micro-batch boundaries. Late data is
always included, so no watermark could bound the state. The queries are stateless instead: each micro-batch writes
a partial aggregate, and a view merges them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from anaquel.functions import json_values
from anaquel.model import shapes
from anaquel.model.rules import PARSE_VIOLATION, Shape
from anaquel.operators.reports import summarize
from anaquel.operators.validation import (
    filter_arrivals_by_shape,
    declared_field_exprs,
    split,
    get_valid_documents,
    validate_arrivals,
)
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts
from anaquel.streaming.feed import AVAILABLE_NOW_TRIGGER, Trigger, backfill
from anaquel.streaming.sinks import RunningAggregate

REJECT_RATES_VIEW = "daily_reject_rates"
PAIRED_CUSTOMERS_VIEW = "clientes_paired"
MERGED_ORDERS_VIEW = "pedidos_merged"

_PAIRED_SHAPES = (shapes.CUSTOMERS_V2, shapes.LOGINS_V2)


def start_reject_rates(
    feed: DataFrame, database: Database, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the rate of unparseable and invalid documents per collection and send date."""
    validated = validate_arrivals(
        filter_arrivals_by_shape(feed, shapes.ALL_SCHEMAS).filter(
            "enviado IS NOT NULL"
        ),
        shapes.ALL_SCHEMAS,
    )
    flagged = validated.selectExpr(
        "id_llegada",
        "coleccion",
        "date(enviado) AS sent_day",
        "size(violations) > 0 AS rejected",
        f"array_contains(violations, '{PARSE_VIOLATION}') AS unreadable",
    )
    group_cols = ["coleccion", "sent_day"]
    count_conditions = {
        "n_documents": "true",
        "n_unreadable": "unreadable",
        "n_invalid": "rejected AND NOT unreadable",
    }
    aggregate = RunningAggregate(
        REJECT_RATES_VIEW,
        group_cols,
        lambda batch: summarize(
            batch,
            group_cols,
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in count_conditions.items()
            ),
        ),
        merges={name: f"sum({name})" for name in count_conditions},
        shown=["*", "(n_unreadable + n_invalid) / n_documents AS reject_rate"],
    )
    return aggregate.start(flagged, database, trigger)


def stream_daily_reject_rates(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Report the reject rate per collection and send date, including late arrivals."""
    return _backfill_and_read(
        REJECT_RATES_VIEW,
        start_reject_rates,
        shapes.ALL_SCHEMAS,
        Extracts(spark, source_dir),
        target,
    )


def start_login_pairing(
    feed: DataFrame, database: Database, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain one document per customer id, containing the first customer record and the first login sent for it.

    Grouping both record types by id pairs them regardless of arrival order. Unlike a stream-stream join, this keeps
    one row per id, which holds an unmatched customer or login until its counterpart arrives.
    """
    valid_df, _ = split(
        validate_arrivals(
            filter_arrivals_by_shape(feed, _PAIRED_SHAPES), _PAIRED_SHAPES
        )
    )

    def build_struct_expr(shape: Shape) -> str:
        return f"if(coleccion = '{shape.name}', struct(id_llegada, {', '.join(declared_field_exprs(shape))}), NULL)"

    customers_and_logins = valid_df.selectExpr(
        "id_llegada",
        f"{json_values.get_at_path('document', 'id_cliente', 'bigint')} AS id_cliente",
        f"{build_struct_expr(shapes.CUSTOMERS_V2)} AS customer",
        f"{build_struct_expr(shapes.LOGINS_V2)} AS login",
    )
    agg_exprs = (
        "min(customer) AS customer",
        "min(login) AS login",
        "count(login) AS n_logins",
    )
    outcome_expr = "CASE WHEN customer IS NULL THEN 'no_customer' WHEN n_logins = 0 THEN 'no_login' ELSE 'paired' END"
    aggregate = RunningAggregate(
        PAIRED_CUSTOMERS_VIEW,
        ["id_cliente"],
        lambda batch: summarize(batch, ["id_cliente"], *agg_exprs),
        merges={
            "customer": "min(customer)",
            "login": "min(login)",
            "n_logins": "sum(n_logins)",
        },
        shown=[
            "id_cliente",
            "customer.id_llegada",
            *(
                f"customer.{field.name}"
                for field in shapes.CUSTOMERS_V2.fields
                if field.name != "id_cliente"
            ),
            "login AS autenticaciones",
            "n_logins",
            f"{outcome_expr} AS outcome",
        ],
    )
    return aggregate.start(customers_and_logins, database, trigger)


def stream_pair_logins(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Pair customers and logins that arrive separately, and report which ids are still unmatched."""
    paired = _backfill_and_read(
        PAIRED_CUSTOMERS_VIEW,
        start_login_pairing,
        _PAIRED_SHAPES,
        Extracts(spark, source_dir),
        target,
    )
    return paired.selectExpr(
        "id_cliente",
        "id_llegada AS customer_arrival",
        "correo",
        "autenticaciones.id_llegada AS login_arrival",
        "autenticaciones.usuario",
        "n_logins",
        "outcome",
    )


def start_delivery_merging(
    feed: DataFrame, database: Database, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain one document per order, with its latest values and all distinct delivery dates received so far.

    Dates are deduplicated, so the array grows with the number of distinct days, not with how often an order is resent.
    """
    value_cols = ("fecha_pedido", "total_pedido", "total_descuento")
    order_updates = get_valid_documents(
        feed, shapes.ORDERS_V2, distinct=False
    ).selectExpr(
        "id_llegada",
        "id_pedido",
        f"struct(id_llegada, {', '.join(value_cols)}) AS latest",
        "tiempos_entrega",
    )

    def summarize_batch(batch: DataFrame) -> DataFrame:
        return summarize(
            batch.selectExpr(
                "*", "posexplode_outer(tiempos_entrega) AS (pos, estimate)"
            ),
            ["id_pedido"],
            "max(latest) AS latest",
            "collect_set(estimate) AS tiempos_entrega",
            "count_if(pos IS NULL OR pos = 0) AS n_arrivals",
        )

    merge_dates_expr = (
        "sort_array(array_distinct(flatten(collect_list(tiempos_entrega))))"
    )
    aggregate = RunningAggregate(
        MERGED_ORDERS_VIEW,
        ["id_pedido"],
        summarize_batch,
        merges={
            "latest": "max(latest)",
            "tiempos_entrega": merge_dates_expr,
            "n_arrivals": "sum(n_arrivals)",
        },
        shown=[
            "id_pedido",
            *(f"latest.{column}" for column in value_cols),
            "tiempos_entrega",
            "n_arrivals",
            "latest.id_llegada AS last_arrival",
        ],
    )
    return aggregate.start(order_updates, database, trigger)


def stream_merge_delivery_dates(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Merge new delivery estimates into each order's array of delivery dates as they arrive."""
    merged = _backfill_and_read(
        MERGED_ORDERS_VIEW,
        start_delivery_merging,
        [shapes.ORDERS_V2],
        Extracts(spark, source_dir),
        target,
    )
    return merged.selectExpr(
        "id_pedido",
        "n_arrivals",
        "last_arrival",
        "total_pedido",
        "array_join(tiempos_entrega.tiempo_llegada, ',') AS dates",
        "size(tiempos_entrega) AS n_dates",
    )


def _backfill_and_read(
    name: str,
    start_stream: Callable[[DataFrame, Database], StreamingQuery],
    input_shapes: Sequence[Shape],
    source: Extracts,
    target: Database | None,
) -> DataFrame:
    database = target or Database.scratch(source.spark)
    backfill(
        filter_arrivals_by_shape(source.read("llegadas"), input_shapes),
        database,
        name,
        lambda feed: start_stream(feed, database),
    )
    return database.read(name)
