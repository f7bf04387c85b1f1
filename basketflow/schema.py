"""Standard table names, column names and schemas for the order data."""

from __future__ import annotations

from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col

T = TypeVar("T")

MONEY = "decimal(18,4)"
QUANTITY = "decimal(12,3)"
REVENUE = "decimal(31,7)"

# Maps each standard column name to its export header aliases, in priority order.
HEADER_ALIASES = {
    "customer_id": ("id_cliente",),
    "customer_name": ("nome",),
    "state": ("estado", "uf"),
    "registered_at": ("data_cadastro",),
    "order_id": ("id_pedido",),
    "ordered_at": ("data_pedido", "data_compra"),
    "order_total": ("valor_total",),
    "status": ("status", "status_pedido", "situacao", "estado_pedido"),
    "product_id": ("id_produto",),
    "product_name": ("nome_produto", "produto", "descricao"),
    "category": ("categoria", "segmento"),
    "list_price": ("preco",),
    "quantity": ("quantidade",),
    "unit_price": ("preco_unitario",),
    "line_revenue": ("receita_linha",),
    "message_id": ("id_envio",),
    "changed_at": ("alterado_em",),
    "received_at": ("recebido_em",),
    "cart_id": ("id_carrinho",),
    "added_at": ("adicionado_em",),
    "filter_id": ("id_filtro",),
    "statuses": ("situacoes",),
    "states": ("estados",),
    "categories": ("categorias",),
}

# Maps the headers of the archive tables (an export folder stored as tables) to standard column names.
ARCHIVE_HEADERS = {
    "caminho": "path",
    "cabecalho": "header",
    "fim_linha": "line_end",
    "id_linha": "line_id",
    "texto": "line",
}


class Layer(NamedTuple, Generic[T]):
    """Container holding one value, usually a DataFrame, for each of the four core tables."""

    customers: T
    orders: T
    products: T
    items: T


RAW_TABLES = Layer("clientes", "pedidos", "produtos", "itens_pedido")
SILVER_TABLES = Layer(
    "clientes_silver", "pedidos_silver", "produtos_silver", "itens_pedido_silver"
)
REPORT_LABELS = Layer("clientes", "pedidos", "produtos", "itens")

ORDER_FEED = "pedidos_reenvio"
CART_ADDITIONS = "itens_carrinho"
LEGACY_SALES = "vendas_legado"
SAVED_SELECTIONS = "filtros"
ARCHIVE_FILES = "arquivos"
ARCHIVE_LINES = "arquivo_linhas"

_RAW_ORDER_SCHEMA = "id_pedido bigint, id_cliente bigint, data_pedido string, valor_total string, status string"

# Schemas of the raw tables that can be read as streams.
STREAM_SCHEMAS = {
    RAW_TABLES.orders: _RAW_ORDER_SCHEMA,
    RAW_TABLES.items: "id_pedido bigint, id_produto bigint, quantidade string, preco_unitario string",
    ORDER_FEED: f"id_envio bigint, {_RAW_ORDER_SCHEMA}, alterado_em timestamp_ntz, recebido_em timestamp_ntz",
    CART_ADDITIONS: "id_carrinho bigint, id_cliente bigint, id_produto bigint, adicionado_em timestamp_ntz",
    ARCHIVE_LINES: "id_linha bigint, caminho string, texto string",
}

SILVER_SCHEMAS = Layer(
    "customer_id bigint, customer_name string, state string, registered_at timestamp_ntz",
    f"order_id bigint, customer_id bigint, ordered_at timestamp_ntz, order_total {MONEY}, status string",
    f"product_id bigint, product_name string, category string, list_price {MONEY}",
    f"order_id bigint, product_id bigint, quantity string, unit_price {MONEY}",
)


class ForeignKey(NamedTuple):
    """A foreign key between two tables of a layer. The source does not enforce it."""

    parent: str
    child: str
    key: str


FOREIGN_KEYS = (
    ForeignKey("products", "items", "product_id"),
    ForeignKey("orders", "items", "order_id"),
    ForeignKey("customers", "orders", "customer_id"),
)


def resolve_header(standard_name: str, headers: list[str]) -> str | None:
    """Return the standard name or its highest-priority alias present in `headers`, or None if there is no match."""
    for header in (standard_name, *HEADER_ALIASES[standard_name]):
        if header in headers:
            return header
    return None


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that export headers may contain."""
    return col("`" + name.replace("`", "``") + "`")
