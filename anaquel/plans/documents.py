"""Transform relational tables into documents. Dates become strings; nothing is trimmed, rounded or validated."""

from pyspark.sql import DataFrame

from anaquel.functions.documents import (
    format_date,
    array_or_empty,
    nest_by_path,
    object_id,
)
from anaquel.operators.embedding import PAGE_SIZE, ChildTable, embed_many
from anaquel.operators.skew import join_children, join_lookup

ADDRESS_FIELDS = (
    "estado",
    "municipio",
    "localidad",
    "calle",
    "codigo_postal",
    "descripcion_adicional",
)

# Supplier documents require a country, but the address table has no such column.
DEFAULT_COUNTRY = "México"


def _build_person_mapping(
    name_field: str, first_name_column: str, phone_column: str, email_column: str
) -> dict[str, str]:
    """Map the nested paths of the `name_field` and contact objects to their flat source columns."""
    return {
        f"{name_field}.primer_nombre": first_name_column,
        f"{name_field}.apellido_paterno": "apellido_paterno",
        f"{name_field}.apellido_materno": "apellido_materno",
        "contacto.telefono": array_or_empty(phone_column),
        "contacto.correo": email_column,
    }


BUSINESS_MAPPING = {"rfc": "rfc", "nombre_empresa": "nombre_empresa"}
CUSTOMER_MAPPING = {
    "id_cliente": "id_cliente",
    **_build_person_mapping("nombre_cliente", "nombre", "telefono", "correo"),
    **BUSINESS_MAPPING,
}
_SUPPLIER_MAPPING = {
    "id_proveedor": "id_proveedor",
    **_build_person_mapping(
        "nombre_proveedor", "nombre_proveedor", "telefono_proveedor", "correo_proveedor"
    ),
}


def flat(rows: DataFrame) -> DataFrame:
    """Build one flat document per row, keeping the table's columns."""
    return rows.selectExpr(
        *(
            f"{format_date(name)} AS {name}" if dtype == "date" else name
            for name, dtype in rows.dtypes
        )
    )


def orders(rows: DataFrame) -> DataFrame:
    return flat(rows).withColumnRenamed("id_tiempo_llegada", "id_tiempos_entrega")


def customer_addresses(addresses: DataFrame) -> DataFrame:
    """Drop the customer id from addresses, because the customer document holds the reference instead."""
    return addresses.drop("id_cliente")


def supplier_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.selectExpr(
        "id_direccion_proveedor AS id_direccion", *ADDRESS_FIELDS
    )


def customers(rows: DataFrame, addresses: DataFrame, logins: DataFrame) -> DataFrame:
    """Build one document per combination of a customer's addresses and logins. Customers missing either are dropped.

    The last column, ``id_autenticacion``, distinguishes the documents of a customer with several logins.
    """
    joined_df = join_children(
        rows, [addresses.select("id_direccion", "id_cliente"), logins], "id_cliente"
    )
    child_mapping = {
        "direcciones.id_direccion": "id_direccion",
        "autenticaciones.usuario": "usuario",
        "autenticaciones.contrasena": "contrasena",
    }
    return joined_df.selectExpr(
        *nest_by_path({**CUSTOMER_MAPPING, **child_mapping}), "id_autenticacion"
    )


def build_suppliers_embedded(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build one document per supplier address row, embedding the full address as a nested object."""
    address_columns = {
        "id_direccion": "id_direccion_proveedor",
        **{field: field for field in ADDRESS_FIELDS},
    }
    address_mapping = {
        f"direcciones_proveedores.{field}": column
        for field, column in address_columns.items()
    }
    return join_lookup(addresses, rows, "id_proveedor", "inner").selectExpr(
        *nest_by_path({**_SUPPLIER_MAPPING, **address_mapping})
    )


def build_suppliers_referenced(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build one document per supplier address row, referencing the address by id."""
    joined_df = join_lookup(
        addresses.select("id_direccion_proveedor", "id_proveedor"),
        rows,
        "id_proveedor",
        "inner",
    )
    return joined_df.selectExpr(
        *nest_by_path(
            {
                **_SUPPLIER_MAPPING,
                **BUSINESS_MAPPING,
                "id_direccion": "id_direccion_proveedor",
            }
        )
    )


def suppliers(
    rows: DataFrame, addresses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build supplier documents that match the collection schema, with object ids and all addresses in one array.

    The last column, ``source_id``, keeps the integer source key alongside the document.
    """
    address_elements_df = addresses.dropDuplicates(
        ["id_direccion_proveedor"]
    ).selectExpr(
        "id_proveedor",
        f"{object_id('direcciones_proveedores', 'id_direccion_proveedor')} AS id_direcciones",
        f"'{DEFAULT_COUNTRY}' AS pais",
        *ADDRESS_FIELDS,
        "id_direccion_proveedor AS source_id",
    )
    child_table = ChildTable(
        "direcciones", address_elements_df, ["source_id"], hidden=["source_id"]
    )
    embedded_df = embed_many(rows, "id_proveedor", [child_table], page_size)
    field_exprs = nest_by_path(
        {
            **_SUPPLIER_MAPPING,
            "id_proveedor": object_id("proveedores", "id_proveedor"),
            **BUSINESS_MAPPING,
        }
    )
    return embedded_df.selectExpr(
        *field_exprs, "direcciones", "id_proveedor AS source_id"
    )
