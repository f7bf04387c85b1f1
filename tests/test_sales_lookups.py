"""Tests that skewed join keys and large catalogues increase the partition count rather than the partition size."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from basketflow.operators import sizing
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.model import SalesJoinInputs
from basketflow.queries.index import get_analyses
from basketflow.queries.inputs import Inputs
from tests.support import assert_same_rows, run_sql_definition

ROWS_PER_TASK = 200


@pytest.fixture(scope="module")
def skewed_folder(spark, odd_folder, tmp_path_factory) -> str:
    """Write synthetic tables with skewed join keys and return their folder.

    A third of the order lines share one product ID and another third have a null one. The orders' customer IDs
    follow the same distribution.
    """
    folder = tmp_path_factory.mktemp("skewed")
    skewed_key = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END"
    tables = {
        "clientes": "nullif(id % 2000, 0) id_cliente, string(id % 3) estado, '1/1/2022' data_cadastro FROM range(2100)",
        "produtos": "nullif(id % 3000, 0) id_produto, hex(id) nome_produto, hex(id % 7) categoria FROM range(3100)",
        "pedidos": f"id id_pedido, {skewed_key} id_cliente, '1/1/2024' data_pedido, 'Entregue' status FROM range(2400)",
        "itens_pedido": f"id DIV 2 id_pedido, {skewed_key} id_produto, '1' quantidade, '2' preco_unitario FROM range(3600)",
        "filtros": "1L id_filtro, array('Entregue') situacoes, array('1', 'DC') estados, array('1', '2') categorias",
    }
    extra_columns = {"clientes": "nome", "produtos": "preco", "pedidos": "valor_total"}
    for name, select_body in tables.items():
        select_body = (
            f"'2' {extra_columns[name]}, {select_body}"
            if name in extra_columns
            else select_body
        )
        spark.sql(f"SELECT {select_body}").coalesce(1).write.parquet(
            str(folder / f"{name}.parquet")
        )
    for path in Path(odd_folder).glob("*.parquet"):
        if path.stem not in tables:
            shutil.copy(path, folder)
    return str(folder)


@pytest.fixture
def inputs(spark, skewed_folder, configure, monkeypatch) -> Inputs:
    """Return the skewed tables with auto-broadcast off and `ROWS_PER_TASK` lowered so they are treated as large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    return Inputs(spark, skewed_folder)


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_matches_sql_definition(inputs, name) -> None:
    expected = run_sql_definition(inputs.store.root, name)
    assert_same_rows(
        get_analyses()[name](inputs.store.spark, inputs.store.root).select(
            *expected.column_names
        ),
        expected,
    )


def test_lines_with_hot_or_null_product_key_are_spread_across_partitions(inputs):
    assert (
        max_partition_size(SalesJoinInputs.of(inputs.silver, "category").lines)
        <= 4 * ROWS_PER_TASK
    )
    assert_matches_sql_definition(inputs, "monthly_growth")


def test_join_with_small_catalogue_avoids_sort(inputs, capsys):
    silver = inputs.silver._replace(products=inputs.products.where("product_id < 20"))
    SalesJoinInputs.of(silver, "category").lines.explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "kinds",
    [("long", "long"), ("string", "string"), ("double", "double"), ("double", "int")],
)
def test_partitioned_lookup_join_matches_left_join(inputs, kinds):
    lines_df, products_df = (
        df.withColumn("product_id", col("product_id").cast(key_type))
        for df, key_type in zip((inputs.items, inputs.products), kinds)
    )
    expected_df = skew_aware_join(lines_df, products_df, "product_id", "left")
    actual_df = sizing.partitioned_lookup_join(
        lines_df, products_df, products_df.count(), "product_id", "order_id"
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_orders_with_hot_or_null_customer_key_are_spread_across_partitions(
    inputs, monkeypatch
):
    silver = inputs.for_reports
    with monkeypatch.context() as patch:
        patch.setattr(sizing.KeyPartitioning, "combined", lambda self, df, combine: df)
        assert (
            max_partition_size(SalesJoinInputs.of(silver, "state").orders)
            < 4 * ROWS_PER_TASK
        )
    assert_matches_sql_definition(inputs, "filter_funnel")


def test_partitioned_lookup_join_supports_null_safe_matching(inputs):
    orders_df = inputs.orders
    customers_df = inputs.for_reports.customers
    actual_df = sizing.partitioned_lookup_join(
        orders_df,
        customers_df,
        customers_df.count(),
        "customer_id",
        "order_id",
        match_nulls=True,
    )
    assert_same_rows(
        actual_df,
        skew_aware_join(
            orders_df, customers_df, "customer_id", "left", match_nulls=True
        ),
    )


def test_unknown_customer_detection_avoids_sort_and_scales_partition_count(
    spark, inputs, capsys
):
    unknown_customers_df = inputs.for_reports.customers.where("state = 'DC'")
    unknown_customers_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert (
        unknown_customers_df.select(spark_partition_id()).distinct().count()
        > spark.sparkContext.defaultParallelism
    )
    assert_same_rows(
        unknown_customers_df,
        [(customer_id, "DC") for customer_id in (None, *range(2002, 2400, 3))],
    )
    assert_matches_sql_definition(inputs, "filter_options")


def test_sales_by_product_avoids_sort(inputs, capsys):
    inputs.sales("product_name").explain()
    assert "Sort" not in capsys.readouterr().out
    assert_matches_sql_definition(inputs, "product_revenue_ranking")
