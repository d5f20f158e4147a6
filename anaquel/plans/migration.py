"""Migrate the relational tables to the 13 validated collections.

Every collection follows the same steps: build its documents, export them as JSON, validate the schema and the unique
key, publish the accepted documents and quarantine the rest. A rerun overwrites the collection. The
single-collection jobs report every document's status and violations.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from anaquel.concurrency import map_concurrently
from anaquel.model import shapes
from anaquel.model.references import FOREIGN_KEYS
from anaquel.model.rules import Shape
from anaquel.operators.references import flag_broken_references
from anaquel.operators.reports import union_by_name
from anaquel.operators.uniqueness import judge
from anaquel.operators.validation import VIOLATIONS_AS_TEXT, count_violations, validate
from anaquel.plans import documents
from anaquel.plans.exports import export_json_lines
from anaquel.sources.collections import Collection, publish_collection
from anaquel.sources.database import Database, ProgressLog
from anaquel.sources.extracts import Extracts, deduplicate_source_rows


@dataclass(frozen=True)
class Migration:
    """Migration of one collection: `build` transforms `tables` into documents validated against the schema `shape`.

    `order_by` determines which document is kept when several share a unique key. `hidden` lists lineage columns,
    which are stored with the validation results but are neither exported nor published.
    """

    shape: Shape
    tables: tuple[str, ...]
    build: Callable[..., DataFrame] = documents.flat
    order_by: tuple[str, ...] = ()
    hidden: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.shape.collection

    def read(self, source: Extracts) -> DataFrame:
        return self.build(*map(source.read, self.tables))

    def judge(self, df: DataFrame) -> DataFrame:
        return judge(validate(df, self.shape), self.shape, self.order_by)

    def run(self, source: Extracts, database: Database) -> Collection:
        df = self.read(source)
        if not self.hidden:
            return publish_collection(
                database,
                self.name,
                self.shape,
                self.judge(export_json_lines(database, self.name, df)),
            )
        collection = publish_collection(
            database, self.name, self.shape, self.judge(df), self.hidden
        )
        export_json_lines(
            database,
            self.name,
            collection.verdicts().drop("violations", "status", *self.hidden),
        )
        return collection


MIGRATIONS = {
    migration.name: migration
    for migration in (
        Migration(shapes.ORDERS, ("pedidos",), documents.orders),
        Migration(
            shapes.CUSTOMERS,
            ("clientes", "direcciones", "autenticaciones"),
            documents.customers,
            order_by=("direcciones.id_direccion", "id_autenticacion"),
            hidden=("id_autenticacion",),
        ),
        Migration(
            shapes.SUPPLIERS,
            ("proveedores", "direcciones_proveedores"),
            documents.suppliers,
            hidden=("source_id",),
        ),
        Migration(
            shapes.SUPPLIER_ADDRESSES,
            ("direcciones_proveedores",),
            documents.supplier_addresses,
        ),
        Migration(shapes.CATEGORIES, ("categorias",), order_by=("id_categoria",)),
        Migration(
            shapes.RETURN_TYPES, ("tipos_devolucion",), order_by=("id_tipo_devolucion",)
        ),
        Migration(shapes.REVIEWS, ("resenas",)),
        Migration(
            shapes.CUSTOMER_ADDRESSES, ("direcciones",), documents.customer_addresses
        ),
        Migration(shapes.PRODUCTS, ("productos",)),
        Migration(shapes.PURCHASES, ("compras",)),
        Migration(shapes.RETURNS, ("devoluciones",)),
        Migration(shapes.DISCOUNTS, ("descuentos",)),
        Migration(shapes.MARGINS, ("margenes_ganancia",)),
    )
}

# Collections in dependency order for referential integrity checks: each references only earlier tiers.
_REFERENCE_TIERS = (
    ("clientes", "categorias", "tipos_devolucion"),
    ("pedidos", "productos"),
    ("devoluciones", "resenas"),
)


def migrate_database(
    spark: SparkSession,
    source_dir: str,
    target: Database | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Migrate all collections and count each one's documents by status.

    Finished collections are recorded in the progress log and skipped on restart. `refresh` forces a full reload.
    """
    source = Extracts(spark, source_dir)
    database = target or Database.scratch(spark)
    source.check(
        table for migration in MIGRATIONS.values() for table in migration.tables
    )
    progress = ProgressLog(database, "migration")
    if refresh:
        progress.reset()

    def migrate_and_count(migration: Migration) -> DataFrame:
        if migration.name in progress.finished:
            collection = Collection.open(database, migration.name)
        else:
            collection = migration.run(source, database)
            progress.record([migration.name])
        return collection.verdicts().selectExpr(
            f"'{migration.name}' AS coleccion",
            "count(*) AS n_documents",
            *(
                f"count_if(status = '{status}') AS n_{status}"
                for status in ("accepted", "invalid", "duplicate")
            ),
        )

    return union_by_name(
        map_concurrently(spark, migrate_and_count, MIGRATIONS.values())
    )


def migrate_customers(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate customers with their address id and login. Only the first valid document per email is loaded."""
    columns = (
        "id_cliente",
        "direcciones.id_direccion",
        "id_autenticacion",
        "contacto.correo",
    )
    return _build_report(
        _run_migration("clientes", spark, source_dir, target), *columns
    )


def migrate_suppliers(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate suppliers to their collection's schema, with object ids and an array of addresses."""
    columns = (
        "source_id AS id_proveedor",
        "id_proveedor AS object_id",
        "size(direcciones.pais) AS n_addresses",
    )
    return _build_report(
        _run_migration("proveedores", spark, source_dir, target), *columns
    )


def migrate_orders(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate orders. Amounts that are fractional or overflow 32 bits are quarantined, never rounded."""
    return _build_report(_run_migration("pedidos", spark, source_dir, target))


def migrate_products(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate products, validating their prices and statuses."""
    return _build_report(_run_migration("productos", spark, source_dir, target))


def migrate_reviews(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate reviews with their text unchanged. The collection has no unique key, so duplicate rows are kept."""
    return _build_report(_run_migration("resenas", spark, source_dir, target))


def migrate_returns(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate returns, which require a date, a type and an order."""
    return _build_report(_run_migration("devoluciones", spark, source_dir, target))


def migrate_purchases(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate purchases, which require a date, an integer price and a supplier."""
    return _build_report(_run_migration("compras", spark, source_dir, target))


def migrate_customer_addresses(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate customer addresses, dropping the customer foreign key."""
    return _build_report(
        _run_migration("direcciones_cliente", spark, source_dir, target)
    )


def migrate_supplier_addresses(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate supplier addresses, deduplicating on their unique id."""
    return _build_report(
        _run_migration("direcciones_proveedores", spark, source_dir, target)
    )


def migrate_discounts(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate discounts, whose percentage must be an integer from 0 to 100."""
    return _build_report(_run_migration("descuentos", spark, source_dir, target))


def migrate_categories(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate product categories, deduplicating by name and keeping the lowest id."""
    return _build_report(_run_migration("categorias", spark, source_dir, target))


def migrate_return_types(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate return types, deduplicating by description and keeping the lowest id."""
    return _build_report(_run_migration("tipos_devolucion", spark, source_dir, target))


def migrate_margins(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Migrate profit margins, whose percentage must be an integer from 0 to 100."""
    return _build_report(_run_migration("margen_ganancia", spark, source_dir, target))


def load_suppliers_as_exported(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Validate the reference-based supplier export against the supplier schema and count the violations.

    Results go to a separate collection so that they cannot overwrite correctly migrated suppliers.
    """
    source_dfs = map(
        Extracts(spark, source_dir).read, ("proveedores", "direcciones_proveedores")
    )
    results_df = judge(
        validate(documents.build_suppliers_referenced(*source_dfs), shapes.SUPPLIERS),
        shapes.SUPPLIERS,
    )
    collection = publish_collection(
        target or Database.scratch(spark),
        "proveedores_as_exported",
        shapes.SUPPLIERS,
        results_df,
    )
    return count_violations(collection.verdicts())


def cascade_rejections(
    spark: SparkSession, source_dir: str, target: Database | None = None
) -> DataFrame:
    """Publish only documents that pass referential integrity checks, and list the otherwise valid ones held back.

    Rejections cascade: an order from a rejected customer is held back, and so are its returns.
    """
    source = Extracts(spark, source_dir)
    database = target or Database.scratch(spark)
    published: dict[str, Collection] = {}

    def validate_and_publish(name: str) -> Collection:
        migration = MIGRATIONS[name]
        results_df = migration.judge(migration.read(source))
        parent_dfs = {
            foreign_key.column: published[foreign_key.target].documents()
            for foreign_key in FOREIGN_KEYS
            if foreign_key.table == name and foreign_key.target in published
        }
        results_df = (
            _hold_back_orphans(results_df, parent_dfs) if parent_dfs else results_df
        )
        return publish_collection(
            database, name, migration.shape, results_df, migration.hidden
        )

    for tier in _REFERENCE_TIERS:
        published.update(zip(tier, map_concurrently(spark, validate_and_publish, tier)))

    def get_orphans(name: str) -> DataFrame:
        orphans_df = published[name].verdicts().filter("status = 'held_back'")
        return deduplicate_source_rows(orphans_df, name).selectExpr(
            f"'{name}' AS coleccion",
            f"{orphans_df.columns[0]} AS document_id",
            "replace(array_join(violations, ','), ':reference') AS broken",
        )

    return union_by_name(
        get_orphans(name) for tier in _REFERENCE_TIERS[1:] for name in tier
    )


def _hold_back_orphans(
    results_df: DataFrame, parent_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Mark accepted documents with a foreign key missing from `parent_dfs` as held_back, listing the failing columns."""
    orphan_predicate = "status = 'accepted' AND size(broken) > 0"
    return flag_broken_references(results_df, parent_dfs).selectExpr(
        "* EXCEPT (violations, status, broken)",
        f"if({orphan_predicate}, transform(broken, name -> concat(name, ':reference')), violations) AS violations",
        f"if({orphan_predicate}, 'held_back', status) AS status",
    )


def _run_migration(
    name: str, spark: SparkSession, source_dir: str, target: Database | None
) -> DataFrame:
    return (
        MIGRATIONS[name]
        .run(Extracts(spark, source_dir), target or Database.scratch(spark))
        .verdicts()
    )


def _build_report(results_df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (all document columns by default) along with the status and violations."""
    return results_df.selectExpr(
        *(columns or ["* EXCEPT (violations, status)"]), "status", VIOLATIONS_AS_TEXT
    )
