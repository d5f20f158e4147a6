"""Foreign keys between the store's tables. Schemas don't enforce them, so jobs check referential integrity."""

from typing import NamedTuple


class ForeignKey(NamedTuple):
    """A foreign key from `column` of `table` to the id column of `target`."""

    table: str
    column: str
    target: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("direcciones", "id_cliente", "clientes"),
    ForeignKey("autenticaciones", "id_cliente", "clientes"),
    ForeignKey("pedidos", "id_cliente", "clientes"),
    ForeignKey("resenas", "id_cliente", "clientes"),
    ForeignKey("direcciones_proveedores", "id_proveedor", "proveedores"),
    ForeignKey("compras", "id_proveedor", "proveedores"),
    ForeignKey("resenas", "id_producto", "productos"),
    ForeignKey("devoluciones", "id_pedido", "pedidos"),
    ForeignKey("productos", "id_categoria", "categorias"),
    ForeignKey("devoluciones", "id_tipo_devolucion", "tipos_devolucion"),
    ForeignKey("pedidos", "id_tiempo_llegada", "tiempos_entrega"),
)
