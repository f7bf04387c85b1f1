"""Tests that approximate queries stay within their stated error bounds."""

import math

import pytest

from basketflow.queries import rules, sales
from tests import odd_tables
from tests.support import (
    query_duckdb,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder) -> str:
    return (
        odd_folder
        if request.param == "odd"
        else str(request.getfixturevalue("sample_tables") / "sf0.01")
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    rollup_sql = """-- Uses: dated_sales
        SELECT CASE grouping(month, state, category)
                   WHEN 0 THEN 'cell' WHEN 3 THEN 'month' WHEN 5 THEN 'state' WHEN 6 THEN 'category' ELSE 'total' END,
               month, state, category, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM dated_sales GROUP BY GROUPING SETS ((month, state, category), month, state, category, ())"""
    exact_rows = collect_rows(query_duckdb(folder, rollup_sql))
    approx_rows = collect_rows(sales.approx_distinct_rollup(spark, folder))
    assert_same_rows([row[:5] for row in approx_rows], [row[:5] for row in exact_rows])
    exact_counts = {row[:4]: row[5:] for row in exact_rows}
    errors = [
        (abs(estimate - count), count)
        for row in approx_rows
        for estimate, count in zip(row[5:], exact_counts[row[:4]])
    ]
    assert all(error <= max(3, 0.15 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.99 * len(
        errors
    )


def test_approx_ticket_quantiles_are_observed_values_within_rank_error(spark, folder):
    order_totals_sql = """-- Uses: sales_model
        SELECT state, list(ticket ORDER BY ticket)
        FROM (
            SELECT state, order_id, sum(line_revenue)::DOUBLE AS ticket
            FROM sales_model WHERE status NOT NULL GROUP BY ALL
        )
        GROUP BY state"""
    totals_by_state = dict(collect_rows(query_duckdb(folder, order_totals_sql)))
    approx_rows = collect_rows(sales.approx_ticket_quantiles(spark, folder))
    assert_same_rows(
        [row[:2] for row in approx_rows],
        [(state, len(values)) for state, values in totals_by_state.items()],
    )
    for state, count, *quantiles in approx_rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, total in enumerate(totals_by_state[state], 1)
                if math.isclose(total, value)
            ]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_sampled_rule_counts_are_about_ten_percent_of_full_counts(spark, folder):
    def is_about_ten_percent(sampled_count, full_count):
        return abs(sampled_count - full_count / 10) <= 1.5 * math.sqrt(full_count) + 1

    pair_counts = {
        row[:2]: row[2]
        for row in collect_rows(run_sql_definition(folder, "association_rules"))
    }
    item_counts = {
        name: (count, total)
        for name, count, total, _ in collect_rows(
            run_sql_definition(folder, "item_frequency")
        )
    }
    sampled_metrics = {
        row[:2]: row[2:] for row in collect_rows(rules.sampled_rules(spark, folder))
    }
    assert sampled_metrics
    for (antecedent, consequent), (
        pair_count,
        antecedent_count,
        basket_count,
        confidence,
    ) in sampled_metrics.items():
        assert (
            2
            <= pair_count
            == sampled_metrics[consequent, antecedent][0]
            <= pair_counts[antecedent, consequent]
        )
        assert is_about_ten_percent(
            antecedent_count, item_counts[antecedent][0]
        ) and is_about_ten_percent(basket_count, item_counts[antecedent][1])
        assert confidence == pytest.approx(pair_count / antecedent_count * 100)
    assert all(
        is_about_ten_percent(sampled_metrics[rule][0], count)
        for rule, count in pair_counts.items()
        if count >= 200
    )


def test_sampling_is_independent_of_row_order(spark, odd_folder, tmp_path):
    reversed_folder = odd_tables.write(
        tmp_path, {name: rows[::-1] for name, rows in odd_tables.rows().items()}
    )
    assert_same_rows(
        rules.sampled_rules(spark, reversed_folder),
        rules.sampled_rules(spark, odd_folder),
    )
