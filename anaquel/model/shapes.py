"""The store's 20 collection schemas, across three versions.

Version 1 validates contact records, version 2 embeds children in their parents, and version 3 is the full
model that the relational tables migrate to. IDs are 64-bit; amounts and quantities in version 3 are 32-bit.
"""

from anaquel.model.rules import (
    Field,
    FieldKind,
    Lookup,
    Shape,
    single_field_lookups,
    object_items,
    optional,
    required,
)

# Regex patterns for contact details and dates. The tax ID is a Mexican RFC.
PHONE_PATTERN = r"^(\+\d{1,3}[- ]?)?\d{10}$"
EMAIL_PATTERN = r"^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}$"
LOOSE_EMAIL_PATTERN = r"^[A-Za-z\d.-]+@[A-Za-z\d.-]+[.][A-Za-z\d.-]+$"
TAX_ID_PATTERN = r"^[A-ZÑ&]{3,4}\d{6}[A-Z0-9]{3}$"
COMPANY_PATTERN = r"^[a-zA-Z0-9\s]+$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Allowed values for a product's status.
PRODUCT_STATES = ("vendido", "devuelto", "defectuoso", "disponible")

_PHONE_LIST_RULES = {
    "kind": FieldKind.LIST,
    "items": Field(pattern=PHONE_PATTERN),
    "min_items": 1,
    "max_items": 3,
    "distinct_items": True,
}
_PERCENTAGE_RULES = {"kind": FieldKind.INT, "minimum": 0, "maximum": 100}
_NAME_FIELDS_V1 = (
    required("primerNombre"),
    required("apellidoPaterno"),
    required("apellidoMaterno"),
)
_NAME_FIELDS_V3 = (
    required("primer_nombre"),
    required("apellido_paterno"),
    required("apellido_materno"),
)
_CONTACT_FIELDS = (
    required("telefono", **_PHONE_LIST_RULES),
    required("correo", pattern=EMAIL_PATTERN),
)
_SUPPLIER_ADDRESS_FIELDS = (
    required("estado"),
    required("municipio"),
    required("localidad"),
    required("calle"),
    required("codigo_postal"),
    optional("descripcion_adicional"),
)

CUSTOMERS_V1 = Shape(
    "clientes.v1",
    (
        optional("id_cliente", FieldKind.LONG),
        required("nombreCliente", FieldKind.OBJECT, fields=_NAME_FIELDS_V1),
        optional("telefono", **_PHONE_LIST_RULES),
        optional("correo", pattern=LOOSE_EMAIL_PATTERN),
        optional("rfc", pattern=TAX_ID_PATTERN),
        optional("nombre_empresa", pattern=COMPANY_PATTERN),
    ),
    unique_key="correo",
)

SUPPLIERS_V1 = Shape(
    "proveedores.v1",
    (
        optional("id_proveedor", FieldKind.LONG),
        required("nombreProveedor", FieldKind.OBJECT, fields=_NAME_FIELDS_V1),
        optional("telefono_proveedor", **_PHONE_LIST_RULES),
        optional("correo_proveedor", pattern=LOOSE_EMAIL_PATTERN),
        optional("rfc", pattern=TAX_ID_PATTERN),
        optional("nombre_empresa", pattern=COMPANY_PATTERN),
    ),
    unique_key="correo_proveedor",
)

CUSTOMERS_V2 = Shape(
    "clientes.v2",
    (
        required("id_cliente", FieldKind.LONG),
        required("nombre"),
        required("apellido_paterno"),
        required("apellido_materno"),
        required("telefono"),
        required("correo"),
        optional("rfc"),
        optional("nombre_empresa"),
    ),
)

LOGINS_V2 = Shape(
    "autenticaciones.v2",
    (
        optional("id_autenticacion", FieldKind.LONG),
        required("usuario"),
        required("contrasena"),
        required("id_cliente", FieldKind.LONG),
    ),
)

ORDERS_V2 = Shape(
    "pedidos.v2",
    (
        required("id_pedido", FieldKind.LONG),
        required("fecha_pedido", FieldKind.INSTANT),
        required("total_pedido", FieldKind.NUMBER),
        optional("total_descuento", FieldKind.NUMBER),
        required(
            "tiempos_entrega",
            FieldKind.LIST,
            items=object_items(required("tiempo_llegada", pattern=DATE_PATTERN)),
        ),
    ),
    lookups=single_field_lookups("fecha_pedido"),
)

PURCHASE_LINES_V2 = Shape(
    "productos_compras.v2",
    (
        required("id_producto_compra", FieldKind.LONG),
        required("cantidad", FieldKind.INT),
        required(
            "descuentos",
            FieldKind.LIST,
            items=object_items(
                required("id_descuento", FieldKind.LONG),
                required("descripcion"),
                required("porcentaje_descuento", FieldKind.NUMBER),
                required("fecha_inicio", FieldKind.INSTANT),
                required("fecha_fin", FieldKind.INSTANT),
            ),
        ),
    ),
    unique_key="id_producto_compra",
)

SUPPLIERS_V2 = Shape(
    "proveedores.v2",
    (
        required("id_proveedor", FieldKind.LONG),
        required("nombre_proveedor"),
        required("telefono_proveedor"),
        required("correo_proveedor"),
        optional("rfc"),
        optional("nombre_empresa"),
        optional(
            "direcciones",
            FieldKind.LIST,
            items=object_items(
                optional("id_direccion", FieldKind.LONG), *_SUPPLIER_ADDRESS_FIELDS
            ),
        ),
        optional(
            "compras",
            FieldKind.LIST,
            items=object_items(
                required("id_compra", FieldKind.LONG),
                required("fecha_compra", FieldKind.INSTANT),
                required("precio_compra", FieldKind.NUMBER),
                optional("margen_ganancia", FieldKind.NUMBER),
            ),
        ),
    ),
)

CATEGORIES = Shape(
    "categorias.v3",
    (optional("id_categoria", FieldKind.LONG), required("nombre_categoria")),
    unique_key="nombre_categoria",
)

# The titles and descriptions are the store's own wording for its customer fields.
CUSTOMERS = Shape(
    "clientes.v3",
    (
        optional("id_cliente", FieldKind.LONG, description="ID único del cliente"),
        required(
            "nombre_cliente",
            FieldKind.OBJECT,
            title="Validación del objeto nombre_cliente",
            fields=(
                required("primer_nombre", description="Nombre del cliente"),
                required(
                    "apellido_paterno", description="Apellido paterno del cliente"
                ),
                optional(
                    "apellido_materno", description="Apellido materno del cliente"
                ),
            ),
        ),
        required(
            "contacto",
            FieldKind.OBJECT,
            title="Validación del objeto contacto",
            fields=(
                required(
                    "telefono",
                    **_PHONE_LIST_RULES,
                    description="Teléfono de contacto del cliente"
                ),
                required(
                    "correo",
                    pattern=EMAIL_PATTERN,
                    description="Correo electrónico del cliente",
                ),
            ),
        ),
        optional("rfc", pattern=TAX_ID_PATTERN, description="RFC del cliente"),
        optional("nombre_empresa", description="Nombre de la empresa del cliente"),
        optional(
            "id_direccion",
            FieldKind.LONG,
            description="Referencia al ID de la dirección del cliente",
        ),
        optional(
            "autenticaciones",
            FieldKind.OBJECT,
            fields=(
                required("usuario", description="Nombre de usuario"),
                required("contrasena", description="Contraseña encriptada"),
            ),
        ),
    ),
    unique_key="contacto.correo",
    lookups=(
        Lookup(
            "name", ("nombre_cliente.primer_nombre", "nombre_cliente.apellido_paterno")
        ),
    ),
)

PURCHASES = Shape(
    "compras.v3",
    (
        optional("id_compra", FieldKind.LONG),
        required("fecha_compra"),
        required("precio_compra", FieldKind.INT),
        required("id_proveedor", FieldKind.LONG),
    ),
    lookups=single_field_lookups("id_proveedor"),
)

DISCOUNTS = Shape(
    "descuentos.v3",
    (
        optional("id_descuento", FieldKind.LONG),
        required("descripcion"),
        required("porcentaje_descuento", **_PERCENTAGE_RULES),
        required("fecha_inicio"),
        required("fecha_fin"),
    ),
    lookups=single_field_lookups("fecha_inicio", "fecha_fin"),
)

RETURNS = Shape(
    "devoluciones.v3",
    (
        optional("id_devolucion", FieldKind.LONG),
        required("fecha_devolucion"),
        optional("cantidad", FieldKind.INT),
        required("id_tipo_devolucion", FieldKind.LONG),
        required("id_pedido", FieldKind.LONG),
    ),
    lookups=single_field_lookups("id_pedido", "id_tipo_devolucion"),
)

CUSTOMER_ADDRESSES = Shape(
    "direcciones_cliente.v3",
    (
        required("id_direccion", FieldKind.LONG),
        required("estado"),
        required("municipio"),
        optional("localidad"),
        required("calle"),
        optional("codigo_postal"),
        optional("descripcion_adicional"),
    ),
)

SUPPLIER_ADDRESSES = Shape(
    "direcciones_proveedores.v3",
    (required("id_direccion", FieldKind.LONG), *_SUPPLIER_ADDRESS_FIELDS),
    unique_key="id_direccion",
    lookups=(Lookup("place", ("estado", "municipio")),),
)

MARGINS = Shape(
    "margen_ganancia.v3",
    (
        optional("id_margen", FieldKind.LONG),
        required("porcentaje", **_PERCENTAGE_RULES),
    ),
    lookups=single_field_lookups("id_margen"),
)

ORDERS = Shape(
    "pedidos.v3",
    (
        optional("id_pedido", FieldKind.LONG),
        required("fecha_pedido"),
        optional("total_pedido", FieldKind.INT),
        required("descuento_total", FieldKind.INT),
        optional("total_general", FieldKind.INT),
        required("id_estado_pedido", FieldKind.LONG),
        required("id_tiempos_entrega", FieldKind.LONG),
        optional("id_cliente", FieldKind.LONG),
    ),
    lookups=single_field_lookups("id_estado_pedido", "id_tiempos_entrega"),
)

PRODUCTS = Shape(
    "productos.v3",
    (
        optional("id_producto", FieldKind.LONG),
        required("nombre_producto"),
        required("modelo"),
        required("precio", FieldKind.INT),
        required("stock", FieldKind.INT),
        optional("descripcion"),
        optional("estado_producto", enum=PRODUCT_STATES),
        required("id_categoria", FieldKind.LONG),
    ),
    lookups=single_field_lookups("id_categoria"),
)

SUPPLIERS = Shape(
    "proveedores.v3",
    (
        optional("id_proveedor", FieldKind.OBJECT_ID),
        required("nombre_proveedor", FieldKind.OBJECT, fields=_NAME_FIELDS_V3),
        required("contacto", FieldKind.OBJECT, fields=_CONTACT_FIELDS),
        required(
            "direcciones",
            FieldKind.LIST,
            items=object_items(
                optional("id_direcciones", FieldKind.OBJECT_ID),
                required("pais"),
                *_SUPPLIER_ADDRESS_FIELDS
            ),
        ),
    ),
    lookups=(
        Lookup("phone", ("",), within="contacto.telefono"),
        Lookup("address_id", ("id_direcciones",), within="direcciones"),
        Lookup("place", ("estado", "municipio", "pais"), within="direcciones"),
    ),
)

REVIEWS = Shape(
    "resenas.v3",
    (
        optional("id_resena", FieldKind.LONG),
        required("fecha_resena"),
        required("comentario"),
        required("id_cliente", FieldKind.LONG),
        required("id_producto", FieldKind.LONG),
    ),
    lookups=single_field_lookups("id_cliente", "id_producto"),
)

RETURN_TYPES = Shape(
    "tipos_devolucion.v3",
    (optional("id_tipo_devolucion", FieldKind.LONG), required("descripcion")),
    unique_key="descripcion",
)

ALL_SCHEMAS = (
    CUSTOMERS_V1,
    SUPPLIERS_V1,
    CUSTOMERS_V2,
    LOGINS_V2,
    ORDERS_V2,
    PURCHASE_LINES_V2,
    SUPPLIERS_V2,
    CATEGORIES,
    CUSTOMERS,
    PURCHASES,
    DISCOUNTS,
    RETURNS,
    CUSTOMER_ADDRESSES,
    SUPPLIER_ADDRESSES,
    MARGINS,
    ORDERS,
    PRODUCTS,
    SUPPLIERS,
    REVIEWS,
    RETURN_TYPES,
)
