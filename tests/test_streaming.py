"""Streams give their batch result however they are cut up, and wherever they are stopped."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from basketflow.plans import rule_refresh
from basketflow.queries import streams
from basketflow.schema import SILVER_TABLES
from basketflow.sources import store as store_module
from basketflow.sources.files import FileSystem
from basketflow.sources.store import Store
from basketflow.streaming import baskets, csv_lines, order_feed, runner, sales
from tests import odd_tables
from tests.support import Stopped, assert_same_rows, run_sql_definition, collect_rows

# Each job with the tables that it streams, and the table before whose second write it is stopped.
JOBS = {
    "stream_association_rules": (["itens_pedido"], rule_refresh.RULES_TABLE),
    "stream_cart_suggestions": (["itens_carrinho"], baskets.CART_CONTENTS),
    "stream_trending_pairs": (["itens_carrinho"], baskets.TRENDING_PAIRS),
    "stream_monthly_trend": (["itens_pedido"], sales.COUNTED_ORDERS),
    "stream_order_line_join": (["pedidos", "itens_pedido"], sales.ARRIVED_LINES),
    "stream_csv_ingest": (["arquivo_linhas"], csv_lines.LOAD_COUNTS),
    "stream_silver_customers": (["pedidos"], SILVER_TABLES.customers),
    "stream_clean_order_feed": (["pedidos_reenvio"], order_feed.MESSAGES),
    "stream_orders_upsert": (["pedidos_reenvio"], order_feed.CURRENT_ORDERS),
    "stream_feed_quality": (["pedidos_reenvio"], order_feed.DAILY_QUALITY),
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def outcomes(request, spark, pool, tmp_path_factory):
    """Runs the selected jobs side by side, each once per delivery and once more after its stop."""
    tables = odd_tables.rows()
    write = Store._write
    writes = Counter()
    root = tmp_path_factory.mktemp("streams")

    def stopping_write(store, name, rows, mode, label):
        job = store.root.split("/")[-2]
        writes[job, name] += mode != "create"
        if job in JOBS and name == JOBS[job][1] and writes[job, name] == 2:
            raise Stopped(name)
        write(store, name, rows, mode, label)

    def run(job):
        folder = root / job
        streamed = JOBS[job][0]
        stops = 0
        odd_tables.write(
            folder,
            {name: rows for name, rows in tables.items() if name not in streamed},
        )
        for delivery in range(NUM_BATCHES):
            for name in streamed:
                odd_tables.write_part_file(
                    folder, name, tables[name][delivery::NUM_BATCHES]
                )
            try:
                result = getattr(streams, job)(
                    spark, str(folder), str(folder / "store")
                )
            except StreamingQueryException as error:
                assert Stopped.__name__ in str(error)
                stops += 1
        return result.toArrow(), run_sql_definition(folder, job), stops

    selected = [
        test.callspec.params["job"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patches:
        patches.setattr(Store, "_write", stopping_write)
        yield {job: pool.submit(run, job) for job in selected}


@pytest.mark.parametrize("job", JOBS)
def test_a_stream_resumes_without_losing_or_repeating_rows(outcomes, job):
    actual, expected, stops = outcomes[job].result()
    assert stops == 1
    assert_same_rows(actual, expected)


def test_a_running_stream_takes_in_new_files(spark, store, tmp_path):
    feed = odd_tables.rows()["pedidos_reenvio"]
    odd_tables.write_part_file(tmp_path, "pedidos_reenvio", feed[:50])
    messages = runner.read_stream(
        spark,
        f"{tmp_path}/pedidos_reenvio.parquet",
        odd_tables.SCHEMAS["pedidos_reenvio"],
    )
    query = order_feed.start_message_dedup_stream(
        messages, store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert store.read(order_feed.MESSAGES).count() == len(
            {message[0] for message in feed[:50]}
        )
        odd_tables.write_part_file(tmp_path, "pedidos_reenvio", feed)
        query.processAllAvailable()
        assert store.read(order_feed.MESSAGES).count() == len(
            {message[0] for message in feed}
        )
    finally:
        query.stop()


def test_a_stream_whose_folder_is_still_empty_gives_its_columns_and_no_rows(
    spark, pool, tmp_path
):
    tables = odd_tables.rows()
    full_folder = odd_tables.write(tmp_path / "full", tables)

    def run(job):
        folder, streamed = tmp_path / job, JOBS[job][0]
        odd_tables.write(
            folder,
            {name: rows for name, rows in tables.items() if name not in streamed},
        )
        for name in streamed:
            (folder / f"{name}.parquet").mkdir()
        result = getattr(streams, job)(spark, str(folder))
        assert result.columns == run_sql_definition(full_folder, job).column_names
        assert result.isEmpty() or job in (
            "stream_csv_ingest",
            "stream_silver_customers",
        )

    list(pool.map(run, JOBS))


def test_a_batch_with_one_very_late_row_costs_no_more_as_the_history_grows(
    spark, store, frame, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_WRITES", 3)
    calls = Counter()
    for name in ("exists", "entries", "has_entry_starting"):
        method = getattr(FileSystem, name)
        monkeypatch.setattr(
            FileSystem,
            name,
            lambda *given, call=method: calls.update([number]) or call(*given),
        )
    files = []
    for number in range(28):
        runner.append_history(
            store,
            "history",
            spark.range(100 * number, 100 * number + 100, 1, 1),
            "id",
            str(number),
        )
        files.append(len(store.read("history").inputFiles()))
    assert max(files) <= 6 and files[27] == files[3] and calls[27] == calls[3]

    batch = frame("id bigint", zip([5, *range(2750, 2850), None]))
    history = store.read("history")
    assert history.where(runner.build_key_range_filter(batch, "id")).count() == 51
    assert sorted(
        collect_rows(runner.filter_by_batch_keys(batch, history, "id"))
    ) == list(zip([5, *range(2750, 2800)]))
