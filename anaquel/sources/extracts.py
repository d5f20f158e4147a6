"""The store's relational extracts and raw document feed, stored as one Parquet table each in a single directory."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from anaquel.concurrency import map_concurrently

_MONEY_TYPE = "decimal(18,2)"
_SURNAMES_DDL = "apellido_paterno string, apellido_materno string"
_ADDRESS_DDL = (
    "estado string, municipio string, localidad string, calle string, codigo_postal string,"
    " descripcion_adicional string"
)

# The first column of every table is its id, and is never null.
SCHEMAS = {
    "catalogos": (
        "id_entrada bigint, lista string, descripcion string, porcentaje decimal(5,2), fecha_inicio date,"
        " fecha_fin date"
    ),
    "clientes": (
        f"id_cliente bigint, nombre string, {_SURNAMES_DDL}, telefono string, correo string, rfc string,"
        " nombre_empresa string"
    ),
    "direcciones": f"id_direccion bigint, id_cliente bigint, {_ADDRESS_DDL}",
    "autenticaciones": "id_autenticacion bigint, id_cliente bigint, usuario string, contrasena string",
    "proveedores": (
        f"id_proveedor bigint, nombre_proveedor string, {_SURNAMES_DDL}, telefono_proveedor string,"
        " correo_proveedor string, rfc string, nombre_empresa string"
    ),
    "direcciones_proveedores": f"id_direccion_proveedor bigint, id_proveedor bigint, {_ADDRESS_DDL}",
    "productos": (
        f"id_producto bigint, nombre_producto string, modelo string, precio {_MONEY_TYPE}, stock int,"
        " descripcion string, estado_producto string, id_categoria bigint"
    ),
    "compras": f"id_compra bigint, fecha_compra date, precio_compra {_MONEY_TYPE}, id_proveedor bigint",
    "pedidos": (
        f"id_pedido bigint, fecha_pedido date, total_pedido {_MONEY_TYPE}, descuento_total {_MONEY_TYPE},"
        f" total_general {_MONEY_TYPE}, id_estado_pedido int, id_tiempo_llegada bigint, id_cliente bigint"
    ),
    "devoluciones": (
        "id_devolucion bigint, fecha_devolucion date, cantidad int, id_tipo_devolucion bigint, id_pedido bigint"
    ),
    "resenas": "id_resena bigint, fecha_resena date, comentario string, id_cliente bigint, id_producto bigint",
    "llegadas": "id_llegada bigint, id_lote bigint, coleccion string, enviado timestamp_ntz, documento string",
}

# Optional tables: sign-ups that are not yet customers, and a second feed with its own id space.
BRANCH_FEED = "llegadas_sucursales"
ADDITIONAL_SCHEMAS = {
    "altas": (
        f"id_alta bigint, nombre string, {_SURNAMES_DDL}, telefono string, correo string, rfc string, calle string,"
        " codigo_postal string"
    ),
    BRANCH_FEED: SCHEMAS["llegadas"],
}

# Overlapping extracts and redelivery produce exact duplicate rows in these tables. In all others the id is unique.
TABLES_WITH_DUPLICATES = frozenset({"direcciones_proveedores", "resenas", "llegadas"})

# The five lookup lists stored in `catalogos`, each with the projection that exposes it as a separate table.
CATALOG_LISTS = {
    "categorias": ("id_entrada AS id_categoria", "descripcion AS nombre_categoria"),
    "tipos_devolucion": ("id_entrada AS id_tipo_devolucion", "descripcion"),
    "margenes_ganancia": ("id_entrada AS id_margen", "porcentaje"),
    "descuentos": (
        "id_entrada AS id_descuento",
        "descripcion",
        "porcentaje AS porcentaje_descuento",
        "fecha_inicio",
        "fecha_fin",
    ),
    "tiempos_entrega": (
        "id_entrada AS id_tiempo_llegada",
        "descripcion",
        "fecha_inicio",
        "fecha_fin",
    ),
}


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has a different type."""


@dataclass(frozen=True)
class Extracts:
    """Reads the source tables in `folder` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a source table, or one of the lookup lists in `catalogos`."""
        if name in CATALOG_LISTS:
            return (
                self.read("catalogos")
                .filter(f"lista = '{name}'")
                .selectExpr(*CATALOG_LISTS[name])
            )
        return self.spark.read.schema((SCHEMAS | ADDITIONAL_SCHEMAS)[name]).parquet(
            self._path(name)
        )

    def read_distinct(self, name: str) -> DataFrame:
        """Like `read`, but with duplicate rows removed."""
        return deduplicate_source_rows(self.read(name), name)

    def check(self, names: Iterable[str]) -> None:
        """Raise if the files do not match the declared schemas. A missing column would otherwise be read as nulls."""
        map_concurrently(
            self.spark,
            self._check,
            sorted({"catalogos" if name in CATALOG_LISTS else name for name in names}),
        )

    def _check(self, table: str) -> None:
        actual_types = dict(self.spark.read.parquet(self._path(table)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.read(table).dtypes
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SourceSchemaError(f"{table}: {'; '.join(mismatches)}")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def deduplicate_source_rows(df: DataFrame, table: str) -> DataFrame:
    """Deduplicate `df` on its first column, the id. Skips the shuffle if `table` cannot contain duplicates."""
    return df.dropDuplicates(df.columns[:1]) if table in TABLES_WITH_DUPLICATES else df
