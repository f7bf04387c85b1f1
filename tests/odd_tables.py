"""A small retail dataset of edge cases: nulls, duplicate rows, conflicting keys, hot keys and malformed text.

All names and values, including the deliberately corrupted ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from basketflow.schema import STREAM_SCHEMAS
from tests.support import arrow_table

SCHEMAS = {
    **STREAM_SCHEMAS,
    "clientes": "id_cliente bigint, nome string, estado string, data_cadastro string",
    "produtos": "id_produto bigint, nome_produto string, categoria string, preco string",
    "vendas_legado": (
        "id_pedido bigint, id_cliente bigint, data_compra string, estado_pedido string, situacao string, uf string, "
        "descricao string, produto string, segmento string, valor_total string, receita_linha double"
    ),
    "arquivos": "caminho string, cabecalho string, fim_linha string",
    "filtros": "id_filtro bigint, situacoes array<string>, estados array<string>, categorias array<string>",
}

NAMES = [
    "Sacola",
    "CafÃ©",
    "Café",
    "café",
    "Cafe\u0301",
    "ChÃ¡ verde",
    "RaÃ§Ã£o",
    "PÃO",
    "PÃ£o",
    "RobÃ´ 😀",
    "",
    " ",
    None,
    'Cabo 10"',
    "a\\b",
    "duas\nlinhas",
    "ｚ",
    "😀",
    "Zebra",
    "zebra",
    "Arroz agulhinha tipo 1 pacote 5kg",
    "Arroz agulhinha tipo 1 pacote 5kg.",
    "ARROZ  agulhinha tipo 1 pacote 5kg ",
    "longo " * 300,
]
CATEGORIES = [
    "Bebidas",
    "Bebidas",
    "Pet",
    "EletrÃ´nicos",
    "Eletrônicos",
    "pet",
    "Pet ",
    "",
    None,
]
STATES = ["SP", "SP", "RJ", "MG", "sp", " SP", None]
STATUSES = ["Entregue"] * 6 + [
    "Cancelado",
    "CANCELADO ",
    "\tEntregue",
    "Entregue\xa0",
    "entregue",
    "",
    " ",
    None,
]
BAD_NUMBERS = ["12,50", "R$ 5", "3d", "NaN", "9e30", "", None]
NUMBERS = [
    "1",
    "2",
    "0.5",
    " 12.90 ",
    "3.14159",
    "125E-2",
    "1e3",
    "-1",
    "0",
    *BAD_NUMBERS,
]
BAD_DATES = [
    "4/31/2023",
    "1/7/21",
    "3 de maio de 2023",
    "0000-00-00",
    "1/2/2023 24:00",
    "ontem",
    "",
    None,
]
DATE_FORMS = ["{0.month}/{0.day}/{0.year}"] * 4 + [
    "{:%Y-%m-%dT%H:%M:%S}",
    "{:%d/%m/%Y}",
    " {:%Y/%m/%d %H:%M} ",
]

FIRST_ORDER_ID = 5_000_000_000

FILES = {
    ("Produtos.csv", "\ufeffid_produto,nome_produto,categoria,preco", "\r\n"): [
        '1,"a,b",Pet,1.5',
        "",
        '2,"a""b",NA,',
        "   ",
        "3,curta",
        '4,"aberta,Pet,2',
        '5,10",x\\,"NaN"',
        '6,"a"b,"", 7 ',
        "3,curta",
        "id_produto,nome_produto,categoria,preco",
        "\t",
    ],
    ("Clientes.csv", "id_cliente,nome,estado,data_cadastro", "\n"): [
        "1,Ana,SP,1/5/2022",
        "1,Ana",
        ",Lia,RJ,x",
    ],
    ("Pedidos.csv", "id_pedido,id_cliente,data_pedido,valor_total,status", "\n"): [
        "1,1,1/2/2024,3,Entregue",
        '2,NA,25/2/2024,"1,5", ',
        "3,8,ontem,,Cancelado",
        "4,1,1/2/2024,3",
        ",1,,,Entregue",
    ],
    ("Itens_Pedido.csv", "id_pedido,id_produto,quantidade,preco_unitario", "\n"): [
        "1,1,2,1.5",
        "1,3,1,2e1",
        "1,3,1,2e1",
        " 2 ,1,dois,1",
        "2,3,-1,0.00005",
        "3,1,1",
        "3,2,1,4",
        "4,77,1,1",
        "9,,1",
    ],
    ("Tipos [1].csv", 'inteiro,"real",enorme,lógico,vazio,a.b', "\n"): [
        " 1 ,1,9223372036854775807,TRUE,,x",
        "+2,1e400,9223372036854775808,false,NA,1",
        "NA,.5,1,null",
    ],
    ("Longa.csv", "a,b", "\r\n"): ["1,2", "", "1,2,3", '"1,2",3', "1,2,", "1,2,3"],
    ("Cabecalho.csv", "a,b", "\n"): [],
    ("Vazio.csv", None, "\n"): ["1,2"],
    ("OUTRO.CSV", "a", "\n"): ["1"],
    ("notas.txt", "a", "\n"): ["1,2"],
    ("pasta.csv/Dentro.csv", "a", "\n"): ["1,2"],
}

SELECTIONS = [
    (1, None, None, None),
    (2, [], [], []),
    (3, ["Entregue", "Entregue", None], None, []),
    (4, None, ["SP", "DC", "SP"], ["Bebidas", "Eletrônicos"]),
    (5, [], None, ["Bebidas", "Eletrônicos"]),
    (6, [" Entregue"], [], []),
    (7, [None], [], []),
    (
        8,
        ["", "Cancelado", "CANCELADO", "Entregue", "entregue", "Outro"],
        [],
        ["Pet", None, ""],
    ),
    (9, None, ["ZZ"], []),
]


def rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(days: int = 1095) -> datetime:
        return datetime(2025, 1, 1) - timedelta(
            minutes=30 * rng.randrange(1, days * 48)
        )

    def random_date_string() -> str | None:
        return (
            choice(BAD_DATES)
            if rng.random() < 0.1
            else choice(DATE_FORMS).format(random_timestamp())
        )

    def random_key(first_id: int, count: int, hot_rate: float = 0.0) -> int | None:
        """Return a random ID, which may be null, the hot key, or an ID with no matching row."""
        draw = rng.random()
        return (
            None
            if draw < 0.04
            else (
                first_id
                if draw < 0.04 + hot_rate
                else first_id + rng.randrange(count + 2)
            )
        )

    def generate_keyed_rows(first_id: int, count: int, generate_values) -> list[tuple]:
        ids = [
            *range(first_id, first_id + count),
            *(random_key(first_id, count - 2) for _ in range(count // 8)),
            None,
        ]
        return add_duplicates([(row_id, *generate_values()) for row_id in ids])

    def add_duplicates(records: list[tuple]) -> list[tuple]:
        return rng.sample(
            records + rng.sample(records, len(records) // 10),
            len(records) + len(records) // 10,
        )

    def random_order() -> tuple:
        return (
            random_key(1, 40, hot_rate=0.3),
            random_date_string(),
            choice(NUMBERS),
            choice(STATUSES),
        )

    def random_basket() -> list[int | None]:
        bundle_start = 1 + 5 * rng.randrange(4)
        products = [bundle_start + offset for offset in range(5) if rng.random() < 0.7]
        return [*products, random_key(1, 48, hot_rate=0.3)][: rng.randint(1, 9)]

    product_names = iter(NAMES + [f"Produto {number}" for number in range(40)])
    order_items = [
        (row_id, product)
        for row_id in [None, *range(FIRST_ORDER_ID, FIRST_ORDER_ID + 395)]
        for product in random_basket()
    ]
    order_items += [(FIRST_ORDER_ID + 1, random_key(1, 48)) for _ in range(600)] + [
        (17, 1),
        (17, 2),
    ]
    legacy_sales = [
        (
            random_key(FIRST_ORDER_ID + 380, 60),
            random_key(1, 40),
            random_date_string(),
            "aberto",
            choice(STATUSES),
            choice(STATES),
            "nota",
        )
        + (
            choice(NAMES),
            choice(CATEGORIES),
            choice(NUMBERS),
            choice([1.25, 20.1, -3.0, float("nan"), None]),
        )
        for _ in range(120)
    ]
    order_events = [
        (
            number,
            random_key(FIRST_ORDER_ID + 370, 50, hot_rate=0.3),
            *random_order(),
            choice([None, *[random_timestamp(3)] * 9]),
            random_timestamp(3),
        )
        for number in range(200)
    ]
    file_lines = [
        (path, line) for (path, _, _), content in FILES.items() for line in content
    ] + [("solto.csv", "1")]
    return {
        "clientes": generate_keyed_rows(
            1,
            40,
            lambda: (
                choice(["Ana", "JoÃ£o", 'Lia, "a"', None]),
                choice(STATES),
                random_date_string(),
            ),
        ),
        "produtos": generate_keyed_rows(
            1, 48, lambda: (next(product_names), choice(CATEGORIES), choice(NUMBERS))
        ),
        "pedidos": generate_keyed_rows(FIRST_ORDER_ID, 400, random_order),
        "itens_pedido": add_duplicates(
            [(*item, choice(NUMBERS), choice(NUMBERS)) for item in order_items]
        ),
        "pedidos_reenvio": add_duplicates(order_events),
        "itens_carrinho": add_duplicates(
            [
                (
                    max(cart_id, 20),
                    random_key(1, 40),
                    product,
                    choice([None, *[random_timestamp(2)] * 9]),
                )
                for cart_id in range(60)
                for product in random_basket()
            ]
            + [(99, None, None, None)]
        ),
        "vendas_legado": add_duplicates(legacy_sales),
        "arquivos": list(FILES),
        "arquivo_linhas": [
            (3 * number - 10, *line) for number, line in enumerate(file_lines)
        ][::-1],
        "filtros": SELECTIONS,
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a single Parquet file and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], records), folder / f"{name}.parquet")
    return str(folder)


def write_part_file(folder: Path, name: str, records: list[tuple]) -> None:
    """Atomically add a Parquet part file to a table's directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[name], records), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
