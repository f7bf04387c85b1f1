"""Test analytics queries against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime
from fractions import Fraction

import pytest

from basketflow.mining.baskets import Baskets
from basketflow.mining.rules import significant_rules
from basketflow.queries import patterns, quality, rules, sales
from tests import odd_tables
from tests.support import assert_same_rows, collect_rows

# Order ID -> (customer ID, date, status, products). A and B are drinks priced at 1 and 2; C is a pet product at 10.
ORDERS = {
    1: (1, "7/1/2024", "Entregue", "ABC"),
    2: (2, "7/2/2024", "Entregue", "ABC"),
    3: (1, "8/1/2024", "Cancelado", "AB"),
    4: (2, "10/1/2024", "Entregue", "AC"),
    5: (1, "10/2/2024", "Entregue", "AC"),
}
PRICES = {"A": "1", "B": "2", "C": "10"}
Q4_START = date(2024, 10, 1)

CASES = {
    "kpi_cube": (
        lambda spark, data_dir: sales.kpi_cube(spark, data_dir)
        .where("NOT by_status")
        .drop("by_status", "status"),
        [
            (False, False, None, None, 5, 12, 51.0, 10.2, 2.4),
            (True, False, "SP", None, 3, 7, 27.0, 9.0, 7 / 3),
            (True, False, "RJ", None, 2, 5, 24.0, 12.0, 2.5),
            (False, True, None, "Bebidas", 5, 8, 11.0, 2.2, 1.6),
            (False, True, None, "Pet", 4, 4, 40.0, 10.0, 1.0),
            (True, True, "SP", "Bebidas", 3, 5, 7.0, 7 / 3, 5 / 3),
            (True, True, "SP", "Pet", 2, 2, 20.0, 10.0, 1.0),
            (True, True, "RJ", "Bebidas", 2, 3, 4.0, 2.0, 1.5),
            (True, True, "RJ", "Pet", 2, 2, 20.0, 10.0, 1.0),
        ],
    ),
    "rule_drift": (
        rules.rule_drift,
        [
            (Q4_START, "A", "C", 2, 100.0, 2, 200 / 3, "kept"),
            (Q4_START, "C", "A", 2, 100.0, 2, 100.0, "kept"),
            (Q4_START, "A", "B", None, None, 3, 100.0, "lost"),
            (Q4_START, "B", "A", None, None, 3, 100.0, "lost"),
            (Q4_START, "B", "C", None, None, 2, 200 / 3, "lost"),
            (Q4_START, "C", "B", None, None, 2, 100.0, "lost"),
        ],
    ),
    "rule_backtest": (
        rules.rule_backtest,
        [
            ("A", "B", 3, 100.0, 2, 0, 0.0),
            ("A", "C", 2, 200 / 3, 2, 2, 100.0),
            ("B", "A", 3, 100.0, 0, 0, None),
            ("B", "C", 2, 200 / 3, 0, 0, None),
            ("C", "A", 2, 100.0, 2, 2, 100.0),
            ("C", "B", 2, 100.0, 2, 0, 0.0),
        ],
    ),
    # The transitions are ABC to AB, AB to AC, and ABC to AC.
    "next_order_rules": (
        patterns.next_order_rules,
        [
            (*"AA", 3, 100.0),
            (*"BA", 3, 100.0),
            (*"CA", 2, 100.0),
            (*"AC", 2, 200 / 3),
            (*"BC", 2, 200 / 3),
        ],
    ),
    "purchase_sequences": (
        lambda spark, data_dir: patterns.purchase_sequences(
            spark, data_dir, min_customers=2
        ),
        [([first, second], 2, 100.0) for first in "ABC" for second in "AC"],
    ),
    "frequent_itemsets": (
        lambda spark, data_dir: patterns.frequent_itemsets(
            spark, data_dir, min_baskets=3
        ).where("itemset_size > 1"),
        [(["A", "B"], 2, 3, 60.0, True), (["A", "C"], 2, 4, 80.0, True)],
    ),
    "multi_item_rules": (
        lambda spark, data_dir: patterns.multi_item_rules(
            spark, data_dir, min_baskets=2, min_confidence=Fraction(3, 5)
        ),
        [
            (["A", "B"], "C", 2, 40.0, 200 / 3, False),
            (["B", "C"], "A", 2, 40.0, 100.0, False),
        ],
    ),
    # B is added to the cart before C. The recommendations for B are A then C at a minimum support of 2, but only A
    # at 3. C is a best seller.
    "support_tuning": (
        lambda spark, data_dir: rules.support_tuning(
            spark, data_dir, thresholds=[2, 3, 9]
        ),
        [(2, 6, 1, 1, 1, 0.5, 1), (3, 4, 1, 1, 0, 0.0, 1), (9, 0, 1, 0, 0, 0.0, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    tables = {
        "clientes": [(1, "Ana", "SP", None), (2, "Lia", "RJ", None)],
        "produtos": [
            (ord(name), name, "Pet" if name == "C" else "Bebidas", None)
            for name in PRICES
        ],
        "pedidos": [
            (order, customer, day, None, status)
            for order, (customer, day, status, _) in ORDERS.items()
        ],
        "itens_pedido": [
            (order, ord(name), "1", PRICES[name])
            for order, row in ORDERS.items()
            for name in row[-1]
        ],
        "itens_carrinho": [
            (1, None, ord("C"), datetime(2024, 12, 1)),
            (1, None, ord("B"), None),
            (2, 1, 65, None),
        ],
    }
    data_dir = odd_tables.write(tmp_path_factory.mktemp("worked"), tables)
    return {
        name: pool.submit(lambda run=run: collect_rows(run(spark, data_dir)))
        for name, (run, _) in CASES.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])


def test_price_outliers_flags_fivefold_deviation_from_modal_price(spark, tmp_path):
    lines = [("1", "2.50")] * 3 + [
        ("2", "25"),
        ("1", "25"),
        ("4", "0.5"),
        ("1", "12.49"),
        ("1", "0"),
        ("1", "?"),
    ]
    data_dir = odd_tables.write(
        tmp_path, {"itens_pedido": [(1, 7, *line) for line in lines]}
    )
    actual_df = quality.price_outliers(spark, data_dir).selectExpr(
        "double(unit_price)", "line_count", "excess_revenue"
    )
    assert_same_rows(actual_df, [(25.0, 2, 67.5), (0.5, 1, -8.0)])


def test_significant_rules_excludes_chance_cooccurrence(frame):
    # In 100 baskets, items 1 and 2 co-occur in all 10 of theirs (p ~ 1e-13); items 3 and 4 in 2 of 10 (p ~ 0.25).
    item_orders = {
        1: range(10),
        2: range(10),
        3: range(20, 30),
        4: range(28, 38),
        5: range(100),
    }
    lines = frame(
        "order_id bigint, item bigint",
        [(order, item) for item in item_orders for order in item_orders[item]],
    )
    actual_df = significant_rules(Baskets.of(lines)).select(
        "antecedent", "consequent", "pair_count", "lift"
    )
    assert_same_rows(actual_df, [(1, 2, 10, 10.0), (2, 1, 10, 10.0)])
