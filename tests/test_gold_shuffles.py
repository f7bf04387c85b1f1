"""Tests that validating order items for the gold layer does not shuffle them."""

from basketflow.plans import gold
from basketflow.schema import Layer


def test_filters_items_without_shuffle_when_orders_exceed_broadcast_threshold(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    silver = Layer(
        spark.range(1).selectExpr("id AS customer_id", "'SP' AS state"),
        spark.range(20_000).selectExpr("xxhash64(id) AS order_id", "0L AS customer_id"),
        spark.range(1).selectExpr("id AS product_id", "'Pet' AS category"),
        spark.range(20_002).selectExpr(
            "if(id = 0, NULL, xxhash64(id)) AS order_id", "0L AS product_id"
        ),
    )
    valid_layer, quarantined_df = gold._split_valid_and_quarantined(silver)
    valid_layer.items.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (valid_layer.items.count(), quarantined_df.count()) == (19_999, 3)
