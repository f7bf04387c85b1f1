"""Tests that large sales tables are not sorted for lookup joins and are aggregated in fixed-size partitions."""

import re

import pytest
from basketflow.operators import sizing
from basketflow.operators.model import SalesJoinInputs
from basketflow.queries.index import get_analyses
from basketflow.queries.inputs import Inputs
from tests.support import Stopped, assert_same_rows


@pytest.fixture(scope="module")
def even_folder(spark, tmp_path_factory) -> str:
    """Write synthetic tables without key skew and return their folder."""
    folder = tmp_path_factory.mktemp("even")
    tables = {
        "clientes": "id id_cliente, string(id) nome, 'SP' estado, '1/1/2022' data_cadastro FROM range(200)",
        "produtos": "id id_produto, string(id) nome_produto, string(id % 7) categoria, '2' preco FROM range(101)",
        "pedidos": "id id_pedido, id % 200 id_cliente, '1/1/2024' data_pedido, 'Entregue' status FROM range(400)",
        "itens_pedido": "id DIV 4 id_pedido, id % 101 id_produto, '1' quantidade, '2' preco_unitario FROM range(1600)",
        "filtros": "1L id_filtro, array('Entregue') situacoes, array('SP') estados, array('1', '2') categorias",
    }
    for name, select_body in tables.items():
        spark.sql(f"SELECT {select_body}").coalesce(1).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture
def large_folder(even_folder, many_partitions, monkeypatch) -> str:
    """Return `even_folder` with `ROWS_PER_TASK` lowered so its tables are treated as large."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    return even_folder


@pytest.fixture
def sorted_columns(capsys):
    """Return a function that extracts the input column names of all Sort nodes in a DataFrame's physical plan."""

    def get_sorted_columns(df) -> set[str]:
        df.explain("formatted")
        sort_inputs = re.findall(r"\) Sort\b.*\nInput (.*)", capsys.readouterr().out)
        return set(re.findall(r"(\w+)#", " ".join(sort_inputs)))

    return get_sorted_columns


def test_customer_lookup_does_not_sort_orders(spark, large_folder, sorted_columns):
    orders_df = SalesJoinInputs.of(
        Inputs(spark, large_folder).for_reports, "state"
    ).orders
    assert "order_id" not in sorted_columns(orders_df)
    assert_same_rows(orders_df, [(order_id, "SP", 1) for order_id in range(400)])


@pytest.mark.parametrize(
    "name",
    [
        "sales_kpis",
        "monthly_trend",
        "monthly_growth",
        "filter_funnel",
        "filter_options",
        "product_revenue_ranking",
    ],
)
def test_sales_join_does_not_sort_lines_or_orders(
    spark, large_folder, sorted_columns, monkeypatch, name
):
    original_joined = SalesJoinInputs.joined

    def stop_at_join(self, *args):
        raise Stopped(original_joined(self, *args))

    monkeypatch.setattr(SalesJoinInputs, "joined", stop_at_join)
    # Broadcast the saved selections, which stay small regardless of sales volume.
    monkeypatch.setattr(
        Inputs, "selections", Inputs(spark, large_folder).selections.hint("broadcast")
    )
    with pytest.raises(Stopped) as exc_info:
        get_analyses()[name](spark, large_folder)
    assert "order_id" not in sorted_columns(exc_info.value.args[0])


@pytest.mark.parametrize("name", ["approx_distinct_rollup", "approx_ticket_quantiles"])
def test_approximate_queries_sort_sales_only_in_final_join(
    spark, large_folder, sorted_columns, monkeypatch, name
):
    original_joined = SalesJoinInputs.joined

    def stop_at_join(self, *args):
        raise Stopped(self.lines, self.orders, original_joined(self, *args))

    monkeypatch.setattr(SalesJoinInputs, "joined", stop_at_join)
    with pytest.raises(Stopped) as exc_info:
        get_analyses()[name](spark, large_folder)
    assert ["order_id" in sorted_columns(df) for df in exc_info.value.args] == [
        False,
        False,
        True,
    ]
