"""Tests that jobs which modify stored tables are idempotent and can resume after a failure."""

from datetime import date

import pytest
from basketflow.plans import gold, rule_refresh
from basketflow.queries.inputs import Inputs
from basketflow.queries.rules import incremental_rule_refresh
from basketflow.schema import SILVER_TABLES
from basketflow.sources.layers import replace_tables
from tests.odd_tables import SCHEMAS
from tests.support import (
    Stopped,
    assert_same_rows,
    run_sql_definition,
    inject_write_failure,
)

RUN_DATE = date(2025, 1, 1)


@pytest.fixture
def inputs(spark, odd_folder) -> Inputs:
    return Inputs(spark, odd_folder)


def test_rule_refresh_resumes_from_first_incomplete_load(
    spark, store, odd_folder, monkeypatch
):
    inject_write_failure(monkeypatch, rule_refresh.RULES_TABLE, occurrence=2)
    with pytest.raises(Stopped):
        incremental_rule_refresh(spark, odd_folder, store.root)
    resumed_df = incremental_rule_refresh(spark, odd_folder, store.root)
    assert_same_rows(
        resumed_df, run_sql_definition(odd_folder, "incremental_rule_refresh")
    )
    assert_same_rows(
        store.read(rule_refresh.RULES_TABLE),
        run_sql_definition(odd_folder, "association_rules"),
    )


def test_stored_counts_remain_valid_after_catalogue_change(store, frame):
    loads = {
        "first": [(1, "milk"), (2, "tea")],
        "second": [(0, "apple"), (1, "milk"), (2, "tea")],
    }
    for order_id, (load_name, products) in enumerate(loads.items()):
        count_store = rule_refresh.RuleCountStore(
            store, frame("product_id bigint, product_name string", products)
        )
        lines_df = frame(
            "order_id bigint, product_id bigint",
            [(order_id, product_id) for product_id, _ in products],
        )
        count_store.add(load_name, count_store.catalogue.items_of(lines_df))
    expected_rules = [
        ("milk", "tea", 2, 100.0, 100.0),
        ("tea", "milk", 2, 100.0, 100.0),
    ]
    assert_same_rows(store.read(rule_refresh.RULES_TABLE), expected_rules)


def test_gold_layer_is_published_only_when_complete_and_valid(
    store, frame, monkeypatch
):
    silver_dfs = [
        frame(
            "customer_id bigint, state string",
            [(1, None), (1, "SP"), (1, "RJ"), (None, "DC")],
        ),
        frame("order_id bigint, customer_id bigint", [(7, 1), (7, 1), (8, None)]),
        frame("product_id bigint", [(5,)]),
        frame(
            "order_id bigint, product_id bigint, line_revenue double",
            [(7, 5, 2.0), (8, 6, 3.0), (9, 5, 4.0)],
        ),
    ]
    replace_tables(store, dict(zip(SILVER_TABLES, silver_dfs)))
    gold.build_gold(store)
    store.replace(SILVER_TABLES.items, silver_dfs[3].limit(1))
    with monkeypatch.context() as patch, pytest.raises(
        gold.InvalidLayerError, match="unique order_id"
    ):
        patch.setattr(gold, "most_complete_rows", lambda df, key: df)
        gold.build_gold(store)
    inject_write_failure(monkeypatch, gold.GOLD_TABLES.orders)
    with pytest.raises(Stopped):
        gold.build_gold(store)

    assert_same_rows(
        gold.load_gold_sales(store).select("state", "line_revenue"),
        [("RJ", 2.0), ("DC", 3.0)],
    )
    assert_same_rows(
        gold.get_published_store(store).read(gold.QUARANTINE),
        [
            ("clientes_silver", "repeated id", '{"customer_id":1,"state":null}'),
            ("clientes_silver", "repeated id", '{"customer_id":1,"state":"SP"}'),
            ("clientes_silver", "no id", '{"customer_id":null,"state":"DC"}'),
            ("pedidos_silver", "repeated id", '{"order_id":7,"customer_id":1}'),
            (
                "itens_pedido_silver",
                "no order",
                '{"order_id":9,"product_id":5,"line_revenue":4.0}',
            ),
        ],
    )
