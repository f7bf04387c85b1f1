"""Scalability tests: hot keys are split, scans are pruned, and rows stay in the JVM."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from basketflow.mining import shared_baskets
from basketflow.mining.baskets import BLOCK_SIZE, Baskets
from basketflow.mining.purchases import Catalogue
from basketflow.operators.joins import skew_aware_join
from basketflow.operators.model import build_sales_summary
from basketflow.operators.ordering import RangePartitionedRows, top_k
from basketflow.operators.selections import Selection
from basketflow.queries.index import get_analyses
from basketflow.queries.inputs import Inputs
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_window_functions_split_hot_key_across_range_partitions(frame, many_partitions):
    rng = random.Random(1)
    sizes = {"a": 3, "hot": 300, None: 90, "z": 1}
    groups = {
        group: [rng.choice([None, 1, 2, 7]) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, position, value)
        for group, values in groups.items()
        for position, value in enumerate(values)
    ]
    partitioned = RangePartitionedRows.of(
        frame("key string, place int, value int", rng.sample(rows, len(rows))),
        ["key"],
        ["place"],
    )
    assert partitioned.runs.where("key = 'hot'").select("_run").distinct().count() > 3
    actual = partitioned.with_running_sums(total=zeroifnull("value"))
    actual = actual.with_previous("value", "before").with_next("value", "after")
    expected = []
    for group, values in groups.items():
        running_totals = accumulate(value or 0 for value in values)
        window_rows = zip(values, running_totals, [None, *values], [*values[1:], None])
        expected += [
            (group, position, *row) for position, row in enumerate(window_rows)
        ]
    assert_same_rows(actual.rows, expected)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, many_partitions, plan_of
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        skew_aware_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_top_rules_handles_more_selections_than_mask_bits(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(shared_baskets, "MAX_MASK_BITS", 2)
    assert_same_rows(
        get_analyses()["top_rules"](spark, odd_folder),
        run_sql_definition(odd_folder, "top_rules"),
    )


def test_block_size_is_bounded_for_hot_order_and_product_id_with_many_names(spark):
    products_df = spark.range(6000).selectExpr(
        "least(id, 3000) AS product_id", "string(id) AS product_name"
    )
    hot_order_df = spark.range(90_000).selectExpr(
        "1L AS order_id", "id % 3000 AS product_id"
    )
    single_line_orders_df = spark.range(2999, 3001).selectExpr(
        "id AS order_id", "id AS product_id"
    )
    lines_df = Catalogue.of(products_df).items_of(
        hot_order_df.union(single_line_orders_df)
    )
    assert lines_df.count() == 6001
    baskets = Baskets.of(lines_df)
    assert baskets.blocks.agg(F.max(F.size("items"))).first()[0] <= 2 * BLOCK_SIZE
    assert_same_rows(baskets.size_counts().drop("pair_count"), [(3000, 2), (1, 1)])


def test_top_k_applies_partial_group_limit_before_shuffle(spark, plan_of):
    top_k_df = top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in plan_of(top_k_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder, plan_of):
    inputs = Inputs(spark, odd_folder)
    purchases_plan = plan_of(inputs.purchases.select("order_id", "item"))
    assert "ReadSchema: struct<id_pedido:bigint,id_produto:bigint>" in purchases_plan
    assert "ReadSchema: struct<id_pedido:bigint,status:string>" in purchases_plan
    assert "IsNotNull(status)" in purchases_plan
    assert "EqualTo(estado,SP)" in plan_of(
        Selection(states=["SP"]).apply(inputs.sales("state"))
    )
