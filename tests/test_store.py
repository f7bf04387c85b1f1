"""Tests for the table store and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import length, raise_error

from basketflow.schema import SILVER_TABLES
from basketflow.sources import store as store_module
from basketflow.sources.layers import load_raw, load_silver
from basketflow.sources.scratch import (
    scratch_table,
    get_shared_folder,
    short_lived_tables,
)
from basketflow.sources.store import MissingStoreError, MissingTableError, Store
from tests.support import assert_same_rows

PEOPLE_SCHEMA = "id bigint, name string"


def test_replace_can_read_from_target_table(store, frame):
    store.replace("people", frame(PEOPLE_SCHEMA, [(1, "a"), (2, "bb")]))
    store.replace(
        "people", store.read("people").select(length("name").alias("letters"))
    )
    reloaded_df = Store(store.spark, store.root).read("people")
    assert reloaded_df.columns == ["letters"]
    assert_same_rows(reloaded_df, [(1,), (2,)])


def test_failed_write_leaves_table_unchanged(store, frame):
    store.replace("people", frame(PEOPLE_SCHEMA, [(1, "a")]))
    failing_df = store.read("people").withColumn(
        "name", raise_error("stopped midway").cast("string")
    )
    with pytest.raises(Exception, match="stopped midway"):
        store.replace("people", failing_df, "load")
    assert_same_rows(store.read("people"), [(1, "a")])
    assert not store.applied("people", "load")


def test_uncommitted_files_are_ignored(store, frame):
    store.replace("people", frame(PEOPLE_SCHEMA, [(1, "a")]))
    uncommitted_writer = frame(PEOPLE_SCHEMA, [(2, "b")]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{store.location('people')}/00000002-replace")
    store.append("people", frame(PEOPLE_SCHEMA, [(3, "c")]))
    assert_same_rows(store.read("people"), [(1, "a"), (3, "c")])


def test_append_matches_columns_by_name(store, frame):
    store.append("people", frame(PEOPLE_SCHEMA, [(1, "a")]))
    store.append("people", frame("name string, id int", [("b", 2)]))
    store.append("people", frame("id bigint", [(3,)]))
    assert_same_rows(store.read("people"), [(1, "a"), (2, "b"), (3, None)])
    with pytest.raises(ValueError, match="no column age"):
        store.append("people", frame("age int", [(30,)]))


def test_labelled_writes_are_idempotent_and_support_time_travel(store, frame):
    for label, row in [
        ("first/load", (1, "a")),
        ("second", (2, "b")),
        ("first/load", (3, "c")),
    ]:
        store.append("people", frame(PEOPLE_SCHEMA, [row]), label)
    assert_same_rows(store.read("people"), [(1, "a"), (2, "b")])
    assert_same_rows(store.read("people", as_of="first/load"), [(1, "a")])
    with pytest.raises(MissingTableError, match="no write labelled third"):
        store.read("people", as_of="third")


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_WRITES", 3)
    expected = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (4, "d")]
    store.replace("people", frame(PEOPLE_SCHEMA, expected))
    for updates in [
        [(1, "e")],
        [(None, "f"), (3, "g"), (3, "h")],
        [(3, "i")],
        [(1, "j"), (None, "k")],
    ]:
        store.upsert("people", frame(PEOPLE_SCHEMA, updates), "id")
        expected = [row for row in expected if row[0] not in dict(updates)] + updates
        assert_same_rows(store.read("people"), expected)


def test_missing_store_is_distinguished_from_missing_table(store, frame):
    with pytest.raises(MissingStoreError):
        load_silver(store)
    store.replace(SILVER_TABLES.orders, frame("order_id bigint", [(1,)]))
    silver = load_silver(store)
    assert [df.count() for df in silver] == [0, 1, 0, 0]
    assert silver.products.columns == [
        "product_id",
        "product_name",
        "category",
        "list_price",
    ]
    with pytest.raises(
        MissingTableError, match="clientes, pedidos, produtos, itens_pedido"
    ):
        load_raw(store)


def test_table_location_prevents_path_traversal(store):
    assert Path(store.location("../other")).parent == Path(store.root)
    with pytest.raises(ValueError):
        store.location("..")


def test_context_exit_deletes_only_scratch_tables_created_inside_it(spark):
    outer_df = scratch_table(spark.range(3))
    with short_lived_tables(spark):
        inner_path = Path(urlparse(scratch_table(spark.range(3)).inputFiles()[0]).path)
        assert (
            inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_append_compaction_preserves_rows_and_labels_and_lists_superseded_writes(
    store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_WRITES", 2)
    store.create("people", PEOPLE_SCHEMA)
    assert store.read("people").columns == ["id", "name"]
    for i in range(5):
        store.append("people", frame(PEOPLE_SCHEMA, [(i, "a")]), str(i))
    reopened_store = Store(store.spark, store.root)
    assert_same_rows(
        reopened_store.read("people", as_of="2"), [(i, "a") for i in range(3)]
    )
    assert len(reopened_store.superseded("people")) == 4 and reopened_store.applied(
        "people", "0"
    )
    reopened_store.append("people", frame(PEOPLE_SCHEMA, [(5, "a")]))
    assert_same_rows(store.read("people"), [(i, "a") for i in range(6)])
