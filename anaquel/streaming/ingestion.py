"""Streaming queries that ingest documents as they arrive.

The ``start_*`` functions accept any stream of arrivals. The ``stream_*`` jobs backfill them from the archived
feed and report on the final tables.

Unique keys never expire, so no watermark could bound the deduplication state. The collections serve as the state
instead: each micro-batch is a regular load, which skips processed arrivals and deduplicates against stored keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from anaquel.model import shapes
from anaquel.operators.lookups import filter_by_keys, prune_by_keys
from anaquel.operators.references import Reference, resolve_references
from anaquel.operators.reports import summarize
from anaquel.operators.validation import (
    filter_arrivals_by_shape,
    declared_field_exprs,
    parse_arrivals,
    validate_arrivals,
)
from anaquel.scratch import held
from anaquel.sources.collections import Collection
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts
from anaquel.sources.inbox import Inbox
from anaquel.sources.layouts import write_clustered
from anaquel.streaming.feed import AVAILABLE_NOW_TRIGGER, Trigger, backfill, start
from anaquel.streaming.sinks import start_deduplicated_stream

RESOLVED_RETURNS_COLLECTION = "devoluciones_streamed"
ORDERS_BY_ID_TABLE = "pedidos_by_id"


def start_ingestion(
    feed: DataFrame, inbox: Inbox, name: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Load every micro-batch of `feed` into the inbox's collections."""
    return start(
        feed, inbox.database, name, lambda batch, _: inbox.insert(batch), trigger
    )


def stream_ingest_customers(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Validate single customer inserts as they arrive, and count the rejected duplicates of each stored email."""
    inbox = Inbox(target or Database.scratch(spark), [shapes.CUSTOMERS_V1])
    _backfill_inbox(
        filter_arrivals_by_shape(
            Extracts(spark, source_dir).read("llegadas"), inbox.shapes
        ),
        inbox,
        "customer_inserts",
    )

    verdicts = inbox.verdicts()
    duplicate_counts = summarize(
        verdicts.filter("status = 'duplicate'"), ["unique_key"], "count(*) AS n_refused"
    )
    accepted_df = parse_arrivals(verdicts.filter("status = 'accepted'")).selectExpr(
        "id_llegada", "unique_key", *declared_field_exprs(shapes.CUSTOMERS_V1)
    )
    return accepted_df.join(duplicate_counts, "unique_key", "left").selectExpr(
        "id_llegada",
        "id_cliente",
        "nombreCliente.primerNombre AS primer_nombre",
        "correo",
        "coalesce(n_refused, 0) AS n_refused",
    )


def stream_route_collections(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Route the mixed stream into all 20 collections and their quarantine, and count documents by target and status."""
    inbox = Inbox(
        target or Database.scratch(spark), shapes.ALL_SCHEMAS, keep_unknown=True
    )
    _backfill_inbox(Extracts(spark, source_dir).read("llegadas"), inbox, "routing")
    return summarize(
        inbox.verdicts().filter("id_llegada IS NOT NULL"),
        ["target", "status"],
        "count(*) AS n_documents",
        "min(id_llegada) AS first_arrival",
        "max(id_llegada) AS last_arrival",
    )


def start_return_resolution(
    feed: DataFrame,
    database: Database,
    orders: DataFrame,
    return_types: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Store valid returns enriched with their order and return type; quarantine invalid and unresolved returns.

    Each micro-batch overwrites its own partitions of the collection, so retries are idempotent. If `orders` is
    clustered by order id, a micro-batch reads only the files and pages that its returns reference.
    """
    validated = validate_arrivals(
        filter_arrivals_by_shape(feed, [shapes.RETURNS]), [shapes.RETURNS]
    )
    returns = validated.selectExpr(
        "id_llegada", *declared_field_exprs(shapes.RETURNS), "documento", "violations"
    )
    schema = StructType([*returns.drop("violations").schema])
    schema = (
        schema.add("pedido", orders.schema)
        .add("tipo_devolucion", return_types.schema)
        .add("batch", "long")
    )
    collection = Collection.create(
        database, RESOLVED_RETURNS_COLLECTION, shapes.RETURNS, schema, ["batch"]
    )

    status_expr = """CASE WHEN size(violations) > 0 THEN 'invalid' WHEN pedido IS NULL THEN 'unknown_order'
                     WHEN tipo_devolucion IS NULL THEN 'unknown_type' ELSE 'accepted' END AS status"""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        order_ids = batch.select("id_pedido")
        with held(
            filter_by_keys(
                prune_by_keys(orders, "id_pedido", order_ids), "id_pedido", order_ids
            )
        ) as batch_orders:
            references = Reference("id_pedido", batch_orders, "pedido"), Reference(
                "id_tipo_devolucion", return_types, "tipo_devolucion"
            )
            resolved = resolve_references(batch, *references).selectExpr(
                "*", f"{batch_id}L AS batch", status_expr
            )
            database.overwrite(collection.table, resolved)

    return start_deduplicated_stream(
        returns, database, RESOLVED_RETURNS_COLLECTION, write_batch, trigger
    )


def stream_resolve_returns(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Validate returns as they arrive, enrich them with their stored order and type, and report each valid return."""
    source = Extracts(spark, source_dir)
    database = target or Database.scratch(spark)
    orders = write_clustered(
        database, ORDERS_BY_ID_TABLE, source.read("pedidos"), ["id_pedido"]
    )
    return_types = source.read("tipos_devolucion")
    backfill(
        filter_arrivals_by_shape(source.read("llegadas"), [shapes.RETURNS]),
        database,
        RESOLVED_RETURNS_COLLECTION,
        lambda feed: start_return_resolution(feed, database, orders, return_types),
    )
    valid_df = (
        Collection.open(database, RESOLVED_RETURNS_COLLECTION)
        .verdicts()
        .filter("status != 'invalid'")
    )
    return valid_df.selectExpr(
        "id_llegada",
        "id_pedido",
        "pedido.id_cliente",
        "pedido.total_general",
        "tipo_devolucion.descripcion AS tipo",
        "if(status = 'accepted', 'resolved', status) AS outcome",
    )


def _backfill_inbox(arrivals: DataFrame, inbox: Inbox, name: str) -> None:
    backfill(
        arrivals,
        inbox.database,
        name,
        lambda feed: start_ingestion(feed, inbox, name),
        deliveries=3,
    )
