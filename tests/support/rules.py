"""Plain Python reference implementation of the store's validation rules, sharing no code with the library.

A schema is a dict of fields whose required keys end in ``!``, a single-element list describing an array of that
element schema, or a validator function that returns the rules a value violates.
"""

import datetime
import json
import re
from decimal import Decimal


def read(text):
    """Parse `text` as a JSON object with numbers as Decimal. Return None if it is malformed or not an object."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def is_whole(value, bits):
    return (
        isinstance(value, Decimal)
        and value == int(value)
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )


def _is_instant(value):
    try:
        datetime.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
    except (TypeError, ValueError):
        return False
    return bool(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value, re.ASCII))


def _type_rule(predicate):
    return lambda value: set() if predicate(value) else {"type"}


def _text_rule(rule_name, predicate):
    return lambda value: TEXT(value) or (set() if predicate(value) else {rule_name})


def _pattern_rule(pattern):
    return _text_rule("pattern", re.compile(pattern, re.ASCII).search)


TEXT = _type_rule(lambda value: isinstance(value, str))
NUMBER = _type_rule(lambda value: isinstance(value, Decimal))
INT = _type_rule(lambda value: is_whole(value, 32))
ID = _type_rule(lambda value: is_whole(value, 64))
INSTANT = _type_rule(_is_instant)
OBJECT_ID = _type_rule(
    lambda value: isinstance(value, str) and re.fullmatch("[0-9a-fA-F]{24}", value)
)
PHONE = _pattern_rule(r"^(\+\d{1,3}[- ]?)?\d{10}$")
EMAIL = _pattern_rule(r"^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}$")
LOOSE_EMAIL = _pattern_rule(r"^[A-Za-z\d.-]+@[A-Za-z\d.-]+[.][A-Za-z\d.-]+$")
RFC = _pattern_rule(r"^[A-ZÑ&]{3,4}\d{6}[A-Z0-9]{3}$")
COMPANY = _pattern_rule(r"^[a-zA-Z0-9\s]+$")
DAY = _pattern_rule(r"^\d{4}-\d{2}-\d{2}$")
STOCK_STATUS = _text_rule(
    "enum", lambda value: value in ("vendido", "devuelto", "defectuoso", "disponible")
)


def percent(value):
    return INT(value) | (
        {"range"} if isinstance(value, Decimal) and not 0 <= value <= 100 else set()
    )


def phones(value):
    if not isinstance(value, list):
        return {"type"}
    typed_items = [(type(item), item) for item in value]
    is_violated = {
        "size": not 1 <= len(value) <= 3,
        "repeat": any(typed_items.count(item) > 1 for item in typed_items),
    }
    return {rule for rule in is_violated if is_violated[rule]}.union(*map(PHONE, value))


def text_fields(names):
    return dict.fromkeys(names.split(), TEXT)


def ids(names):
    return dict.fromkeys(names.split(), ID)


_NAME_FIELDS_V1 = text_fields("primerNombre! apellidoPaterno! apellidoMaterno!")
_BUSINESS_FIELDS_V1 = {"rfc": RFC, "nombre_empresa": COMPANY}
_CONTACT_FIELDS = {"contacto!": {"telefono!": phones, "correo!": EMAIL}}
_ADDRESS_FIELDS = text_fields(
    "estado! municipio! localidad! calle! codigo_postal! descripcion_adicional"
)
_PERIOD_FIELDS = {"fecha_inicio!": INSTANT, "fecha_fin!": INSTANT}

SHAPES = {
    "clientes.v1": {
        "id_cliente": ID,
        "nombreCliente!": _NAME_FIELDS_V1,
        "telefono": phones,
        "correo": LOOSE_EMAIL,
        **_BUSINESS_FIELDS_V1,
    },
    "proveedores.v1": {
        "id_proveedor": ID,
        "nombreProveedor!": _NAME_FIELDS_V1,
        "telefono_proveedor": phones,
        "correo_proveedor": LOOSE_EMAIL,
        **_BUSINESS_FIELDS_V1,
    },
    "clientes.v2": {
        "id_cliente!": ID,
        **text_fields(
            "nombre! apellido_paterno! apellido_materno! telefono! correo! rfc nombre_empresa"
        ),
    },
    "autenticaciones.v2": ids("id_autenticacion id_cliente!")
    | text_fields("usuario! contrasena!"),
    "pedidos.v2": {
        "id_pedido!": ID,
        "fecha_pedido!": INSTANT,
        "total_pedido!": NUMBER,
        "total_descuento": NUMBER,
        "tiempos_entrega!": [{"tiempo_llegada!": DAY}],
    },
    "productos_compras.v2": {
        "id_producto_compra!": ID,
        "cantidad!": INT,
        "descuentos!": [
            {
                "id_descuento!": ID,
                "descripcion!": TEXT,
                "porcentaje_descuento!": NUMBER,
                **_PERIOD_FIELDS,
            }
        ],
    },
    "proveedores.v2": {
        "id_proveedor!": ID,
        **text_fields(
            "nombre_proveedor! telefono_proveedor! correo_proveedor! rfc nombre_empresa"
        ),
        "direcciones": [{"id_direccion": ID, **_ADDRESS_FIELDS}],
        "compras": [
            {
                "id_compra!": ID,
                "fecha_compra!": INSTANT,
                "precio_compra!": NUMBER,
                "margen_ganancia": NUMBER,
            }
        ],
    },
    "categorias.v3": {"id_categoria": ID, "nombre_categoria!": TEXT},
    "clientes.v3": {
        **ids("id_cliente id_direccion"),
        "nombre_cliente!": text_fields(
            "primer_nombre! apellido_paterno! apellido_materno"
        ),
        **_CONTACT_FIELDS,
        "rfc": RFC,
        "nombre_empresa": TEXT,
        "autenticaciones": text_fields("usuario! contrasena!"),
    },
    "compras.v3": {
        **ids("id_compra id_proveedor!"),
        "fecha_compra!": TEXT,
        "precio_compra!": INT,
    },
    "descuentos.v3": {
        "id_descuento": ID,
        "porcentaje_descuento!": percent,
        **text_fields("descripcion! fecha_inicio! fecha_fin!"),
    },
    "devoluciones.v3": {
        **ids("id_devolucion id_tipo_devolucion! id_pedido!"),
        "fecha_devolucion!": TEXT,
        "cantidad": INT,
    },
    "direcciones_cliente.v3": {
        "id_direccion!": ID,
        **text_fields(
            "estado! municipio! localidad calle! codigo_postal descripcion_adicional"
        ),
    },
    "direcciones_proveedores.v3": {"id_direccion!": ID, **_ADDRESS_FIELDS},
    "margen_ganancia.v3": {"id_margen": ID, "porcentaje!": percent},
    "pedidos.v3": {
        "id_pedido": ID,
        "fecha_pedido!": TEXT,
        **dict.fromkeys(["total_pedido", "descuento_total!", "total_general"], INT),
        **ids("id_estado_pedido! id_tiempos_entrega! id_cliente"),
    },
    "productos.v3": {
        **ids("id_producto id_categoria!"),
        **text_fields("nombre_producto! modelo! descripcion"),
        "precio!": INT,
        "stock!": INT,
        "estado_producto": STOCK_STATUS,
    },
    "proveedores.v3": {
        "id_proveedor": OBJECT_ID,
        "nombre_proveedor!": text_fields(
            "primer_nombre! apellido_paterno! apellido_materno!"
        ),
        **_CONTACT_FIELDS,
        "direcciones!": [
            {"id_direcciones": OBJECT_ID, "pais!": TEXT, **_ADDRESS_FIELDS}
        ],
    },
    "resenas.v3": ids("id_resena id_cliente! id_producto!")
    | text_fields("fecha_resena! comentario!"),
    "tipos_devolucion.v3": {"id_tipo_devolucion": ID, "descripcion!": TEXT},
}

UNIQUE_KEYS = {
    "clientes.v1": "correo",
    "proveedores.v1": "correo_proveedor",
    "productos_compras.v2": "id_producto_compra",
    "categorias.v3": "nombre_categoria",
    "clientes.v3": "contacto.correo",
    "direcciones_proveedores.v3": "id_direccion",
    "tipos_devolucion.v3": "descripcion",
}


def violations(document, label):
    return (
        ["$:parse"]
        if document is None
        else sorted(set(_check(document, SHAPES[label], "")))
    )


def _check(value, schema, path):
    if callable(schema):
        yield from (f"{path}:{rule}" for rule in schema(value))
    elif not isinstance(value, type(schema)):
        yield f"{path}:type"
    elif isinstance(schema, list):
        for item in value:
            yield from _check(item, schema[0], path)
    else:
        for key, field_schema in schema.items():
            name = key.rstrip("!")
            if name in value:
                yield from _check(
                    value[name], field_schema, f"{path}.{name}".lstrip(".")
                )
            elif name != key:
                yield f"{path}.{name}:required".lstrip(".")


def find_undeclared_fields(value, schema, prefix=""):
    if isinstance(schema, list) and isinstance(value, list):
        for item in value:
            yield from find_undeclared_fields(item, schema[0], prefix)
    elif isinstance(schema, dict) and isinstance(value, dict):
        for name, field_value in value.items():
            field_schema = schema.get(name) or schema.get(name + "!")
            yield from (
                find_undeclared_fields(field_value, field_schema, f"{prefix}{name}.")
                if field_schema
                else [prefix + name]
            )


def at(document, path):
    """Return the value at a dot-separated path, or None if it is missing."""
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document
