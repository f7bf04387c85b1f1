"""Tests that ML results generalize to held-out data, keep their shape on edge cases, and avoid data leakage."""

import math
import random

import numpy as np
import pytest
from basketflow.learning.categories import predict_categories
from basketflow.learning.segments import segment_customers
from tests.support import collect_rows

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "odd"])


def make_synthetic_shop() -> dict[str, list[tuple]]:
    """Generate sales data for three shopping occasions with six products each.

    Each order also contains one of its occasion's two substitute drinks, and about half of the orders contain a bag.
    """
    rng = random.Random(3)
    products = [
        (
            10 * occasion + offset,
            f"{occasion}-{offset}",
            "Bebidas" if offset > 5 else "Mercearia",
            None,
        )
        for occasion in range(3)
        for offset in range(8)
    ]
    order_lines = []
    for order_id in range(600):
        product_ids = [
            10 * (order_id % 3) + offset
            for offset in [*rng.sample(range(6), 4), rng.choice([6, 7])]
        ]
        order_lines += [
            (order_id, product_id, None, None)
            for product_id in [*product_ids, rng.choice([99, None])]
        ]
    return {
        "produtos": [
            *products,
            (99, "Sacola", None, None),
            (98, "Sozinho", "Bebidas", None),
            (97, None, None, None),
        ],
        "pedidos": [
            (order_id, None, None, None, "Entregue")
            for order_id in [*range(602), 0, None]
        ],
        "itens_pedido": [
            *order_lines,
            *order_lines[:40],
            (600, 98, None, None),
            (601, 97, None, None),
            (None, 1, None, None),
        ],
    }


def test_segmentation_separates_disjoint_groups_with_high_category_cardinality(frame):
    # The groups' dominant categories are 256 positions apart, whether sorted by name or by frequency.
    counts = [
        (customer_id, f"{256 * (customer_id % 8):04d}", 10**6 - 256 * (customer_id % 8))
        for customer_id in range(800)
    ]
    counts += [
        (800, f"{category_id:04d}", 100 * (10**6 - category_id))
        for category_id in range(2048)
        if category_id % 256
    ]
    segments_df = segment_customers(
        frame("customer_id bigint, category string, line_count bigint", counts), k=9
    )
    assert (
        len(
            {
                segment
                for customer_id, _, segment in collect_rows(segments_df)
                if customer_id < 800
            }
        )
        == 8
    )


def test_category_prediction_does_not_leak_own_label(frame):
    schema = "product_name string, category string"
    other_products = [
        ("Suco uva", "Bebidas"),
        ("Suco caju", "Bebidas"),
        ("Bala uva", "Doces"),
    ]
    variant_dfs = [
        frame(schema, [*other_products, ("Suco de uva", label)])
        for label in ("Doces", "Only here", None)
    ]
    predictions = {
        predict_categories(df).where("product_name = 'Suco de uva'").first()[2:]
        for df in variant_dfs
    }
    assert [category for category, _ in predictions] == ["Bebidas"]
    assert collect_rows(predict_categories(frame(schema, other_products[:1]))) == [
        ("Suco uva", "Bebidas", None, None)
    ]
