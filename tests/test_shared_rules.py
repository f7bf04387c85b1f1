"""Tests that overlapping selections share baskets and pairs until the final shuffle, yet get their own rules."""

from collections import Counter
from itertools import permutations

from basketflow.mining import baskets
from basketflow.mining.rules import mine_rules
from basketflow.mining.shared_baskets import GroupBitmasks, SharedBaskets
from basketflow.operators import sizing
from basketflow.queries.rules import top_rules
from tests.support import assert_same_rows


def test_baskets_and_pairs_are_materialized_once_for_all_selections(
    spark, tmp_path, monkeypatch
):
    tables = {
        "clientes": "1L id_cliente, 'SP' estado",
        "produtos": "id id_produto, string(id) nome_produto, 'Pet' categoria FROM range(2)",
        "pedidos": "id id_pedido, 1L id_cliente, 'Pago' status FROM range(3)",
        "itens_pedido": "id DIV 2 id_pedido, id % 2 id_produto FROM range(6)",
        "filtros": "id id_filtro, array('Pago') situacoes, array('SP') estados, array('Pet') categorias FROM range(5)",
    }
    for name, select_body in tables.items():
        spark.sql(f"SELECT {select_body}").coalesce(1).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    written_dfs = []
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    rules_df = top_rules(spark, str(tmp_path)).select(
        "filter_id", "antecedent", "consequent", "confidence_pct"
    )
    assert_same_rows(
        rules_df,
        [
            (filter_id, *rule, 100.0)
            for filter_id in range(5)
            for rule in permutations("01")
        ],
    )
    assert len([df for df in written_dfs if {"block", "mask"} & set(df.columns)]) == 1
    assert [df.count() for df in written_dfs if "item_a" in df.columns] == [1]


def test_counts_are_exact_when_hot_item_is_split_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(baskets, "_FEW_ITEMS", 0)
    basket_items = {
        order_id: (0, 1 + order_id % 40, 50 + order_id % 23) for order_id in range(300)
    }
    memberships = [
        (order_id, group)
        for order_id in basket_items
        for group in (1, 2, 3)
        if order_id % group == 0
    ]
    lines_df = frame(
        "order_id bigint, item bigint",
        [
            (order_id, item)
            for order_id, items in basket_items.items()
            for item in items
        ],
    )
    memberships_df = frame("order_id bigint, part bigint", memberships)
    masks = GroupBitmasks.of(
        "part", memberships_df.select("part").distinct(), memberships_df, "order_id", []
    )
    rules_df = mine_rules(SharedBaskets.of(baskets.Baskets.of(lines_df), masks))

    pair_counts = Counter(
        (group, *pair)
        for order_id, group in memberships
        for pair in permutations(basket_items[order_id], 2)
    )
    item_counts = Counter(
        (group, item)
        for order_id, group in memberships
        for item in basket_items[order_id]
    )
    expected = [
        (*rule, count, item_counts[rule[:2]], 300 // rule[0])
        for rule, count in pair_counts.items()
        if count >= 2
    ]
    assert_same_rows(rules_df.drop("support_pct", "confidence_pct"), expected)


def test_only_hot_keys_are_split(spark):
    df = spark.range(1000).selectExpr("if(id < 900, 0, 1 + id % 5) AS key", "id")
    partitioned_df = (
        sizing.KeyPartitioning("key", 10, (0,))
        .split(df, "id")
        .selectExpr("key", "spark_partition_id()")
    )
    partitions_per_key = Counter(key for key, _ in set(partitioned_df.collect()))
    assert partitions_per_key.pop(0) > 3
    assert partitions_per_key == dict.fromkeys(range(1, 6), 1)
