"""End-to-end tests from CSV exports to the report. The customers and corrupted strings are synthetic."""

from datetime import date

import pytest

from basketflow.command_line import main
from basketflow.operators.model import build_sales_model, build_sales_summary
from basketflow.operators.selections import FACETS
from basketflow.plans.end_to_end import run_pipeline
from basketflow.queries.ingestion import csv_to_report
from basketflow.sources.store import MissingTableError
from tests import odd_tables
from tests.support import assert_same_rows

RUN_DATE = date(2025, 1, 1)

EXPORTS = {
    "Clientes.csv": """id_cliente,nome,estado,data_cadastro
1,Cliente Um,SP,1/5/2022
2,Cliente Dois,RJ,9/30/2024
3,Cliente Três,MG,31/02/2023
4,Cliente Quatro,,31/04/2023""",
    "produtos.csv": """id_produto,nome_produto,categoria,preco
10,CafÃ©,Bebidas,8.50
11,ChÃ¡,Bebidas,6.00
12,RaÃ§Ã£o,Pet,abc
13,Café,Mercearia,9.00
14,RobÃ´,EletrÃ´nicos,120.00""",
    "pedidos.csv": """id_pedido,id_cliente,data_pedido,valor_total,status
100,1,1/10/2024,23.00,Entregue
101,2,1/20/2024,34.50, Entregue
102,3,2024-03-05,x,Cancelado
103,99,3/15/2024,17.50,Entregue
104,,3/16/2024,128.50,Entregue
105,1,sem data,26.00,
106,2,4/1/2024,0,Entregue""",
    "itens_pedido.csv": """id_pedido,id_produto,quantidade,preco_unitario
100,10,2,8.50
100,11,1,6.00
101,10,1,8.50
101,11,1,6.00
101,12,1,20.00
102,10,1,8.50
102,12,dois,20.00
103,10,1,8.50
103,13,1,9.00
104,10,1,8.50
104,14,1,120.00
105,11,1,6.00
105,77,1,20.00
105,77,1,?
900,10,1,8.50""",
}

EXPECTED_FIGURES = [
    *(
        ("orphans", relation, None, 1.0)
        for relation in ("products", "orders", "customers")
    ),
    ("kpi", "order_count", None, 5.0),
    ("kpi", "revenue", None, 212.0),
    ("kpi", "average_ticket", None, 42.4),
    ("kpi", "items_per_basket", None, 2.2),
    ("trend", "2024-01", None, 57.5),
    ("trend", "2024-03", None, 154.5),
    ("rule", "Chá", "Café", 100.0),
    ("rule", "Ração", "Café", 100.0),
    ("rule", "Café", "Chá", 50.0),
    ("rule", "Café", "Ração", 50.0),
    ("completeness", "clientes", None, 2100 / 24),
    ("completeness", "pedidos", None, 3100 / 35),
    ("completeness", "produtos", None, 1900 / 20),
    ("completeness", "itens", None, 5900 / 60),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("exports")
    for name, content in EXPORTS.items():
        (folder / name).write_text(
            content,
            encoding="utf-8",
            newline="\r\n" if name == "Clientes.csv" else "\n",
        )
    return str(folder)


def test_pipeline_error_lists_missing_exports(tmp_path, store):
    (tmp_path / "Clientes.csv").write_text(EXPORTS["Clientes.csv"], encoding="utf-8")
    with pytest.raises(MissingTableError, match="pedidos, produtos, itens_pedido"):
        run_pipeline(str(tmp_path), store, RUN_DATE)


def test_report_from_archive_matches_expected_figures(spark, tmp_path):
    files = [(name, content.splitlines()[0], "\n") for name, content in EXPORTS.items()]
    lines = [
        (name, line)
        for name, content in EXPORTS.items()
        for line in content.splitlines()[1:]
    ]
    numbered_lines = [(line_number, *line) for line_number, line in enumerate(lines)]
    folder = odd_tables.write(
        tmp_path, {"arquivos": files, "arquivo_linhas": numbered_lines}
    )
    assert_same_rows(csv_to_report(spark, folder), EXPECTED_FIGURES)


def test_cli_runs_pipeline_stages(exports, store, capsys):
    assert main(["report", store.root]) == 1
    assert main(["ingest", exports, store.root]) == 0
    assert main(["clean", store.root, "--run-date", "2025-01-01"]) == 0
    assert main(["report", store.root, "--statuses", "Entregue"]) == 0
    assert main(["analyse", "orphan_keys", store.root, store.root]) == 0
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "R$ 203,50" in stdout and "association_rules: " in stdout
    assert store.read("orphan_keys_result").count() == 4
