"""Tests that large tables increase the task count rather than the task size, without changing results."""

import pytest

from basketflow.mining import baskets, shared_baskets
from basketflow.operators import sizing
from basketflow.queries.inputs import Inputs
from tests.support import assert_same_rows


@pytest.fixture
def shrink_tasks(spark, odd_folder, monkeypatch):
    """Return a function that lowers the sizing thresholds so the test tables are treated as large.

    The function returns a list that records every task count computed after the call.
    """

    def patch_sizing() -> list[int]:
        task_counts = []
        original_tasks_for = sizing._tasks_for

        def record_task_count(df, row_count):
            num_tasks = original_tasks_for(df, row_count)
            task_counts.append(num_tasks)
            return num_tasks

        monkeypatch.setattr(
            sizing, "ROWS_PER_TASK", Inputs(spark, odd_folder).items.count() // 24
        )
        monkeypatch.setattr(
            sizing,
            "_tasks_for",
            lambda df, row_count: min(record_task_count(df, row_count), 11),
        )
        monkeypatch.setattr(baskets, "_FEW_ITEMS", 0)
        return task_counts

    return patch_sizing


def test_oversized_basket_increments_only_pairs_of_its_own_items_and_groups(
    frame, monkeypatch
):
    basket_items = [range(200), [1, 2, 500], [1, 500], [3, 4], [600, 601]]
    lines_df = frame(
        "order_id bigint, item bigint",
        [
            (order_id, item)
            for order_id, items in enumerate(basket_items)
            for item in items
        ],
    )
    memberships_df = frame(
        "order_id bigint, part bigint", [(0, 1), (1, 1), (2, 1), (1, 2), (3, 2), (4, 1)]
    )
    masks = shared_baskets.GroupBitmasks.of(
        "part", memberships_df.select("part").distinct(), memberships_df, "order_id", []
    )
    shared = shared_baskets.SharedBaskets.of(
        baskets.Baskets.of(lines_df, block_size=8), masks
    )
    candidate_dfs = []
    original_added_to = baskets.OversizedBaskets.added_to
    monkeypatch.setattr(
        baskets.OversizedBaskets,
        "added_to",
        lambda self, df, **_: candidate_dfs.append(df) or original_added_to(self, df),
    )
    assert_same_rows(shared.pair_counts(2), [(1, 1, 2, 2), (1, 1, 500, 2)])
    assert candidate_dfs[0].count() == 3
