"""Reassemble multiline CSV records while still reading large files in parallel.

A task cannot know whether its split starts inside a quoted field, so it numbers its records for both initial states.
One summary row per split then determines the actual state.

Each line is a transition on the quote state (inside or outside a quoted field): it preserves the state, toggles it,
or sets it to a constant. These transitions are closed under composition, so any sequence of lines, such as a split,
is also one of the three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from basketflow.functions import csv
from basketflow.operators.joins import skew_aware_join
from basketflow.sources.scratch import materialize_with_metrics, scratch_table

_QUOTE_STATES = {"if_outside": False, "if_inside": True}


def assemble_multiline_records(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Return the records (`value` and the sort key `serial`) and whether the input ends inside a quoted field.

    `lines` must have each line's `value` without its line feed, its `split`, and a `serial` that increases within
    the split.
    """
    split_window = Window.partitionBy("split").orderBy("serial")
    lines = lines.withColumns(
        {
            state: csv.ends_in_quote(col("value"), inside)
            for state, inside in _QUOTE_STATES.items()
        }
    )
    lines = _compose_transitions(lines, split_window)
    cumulative = split_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumns(
        {
            f"ended_{state}": count_if(~col(state)).over(cumulative)
            for state in _QUOTE_STATES
        }
    )
    start_states = {
        f"continues_{state}": lag(state, 1, inside).over(split_window)
        for state, inside in _QUOTE_STATES.items()
    }
    lines = scratch_table(lines.withColumns(start_states))

    last_values = (
        max_by(name, "serial").alias(name)
        for state in _QUOTE_STATES
        for name in (state, f"ended_{state}")
    )
    file_window = Window.orderBy("split")
    splits = _compose_transitions(lines.groupBy("split").agg(*last_values), file_window)
    splits = splits.withColumn(
        "starts_inside", lag("if_outside", 1, False).over(file_window)
    )
    splits = splits.withColumn(
        "earlier",
        F.sum(_select_by_quote_state("ended_")).over(file_window)
        - _select_by_quote_state("ended_"),
    )
    splits, metrics = materialize_with_metrics(
        splits, ends_inside=max_by("if_outside", "split")
    )

    ends_in_quote = _select_by_quote_state("")
    fragments = skew_aware_join(
        lines, splits.select("split", "starts_inside", "earlier"), "split"
    ).select(
        struct("split", "serial", "value").alias("piece"),
        (
            col("earlier")
            + _select_by_quote_state("ended_")
            + ends_in_quote.cast("int")
        ).alias("serial"),
        (ends_in_quote | _select_by_quote_state("continues_")).alias("is_torn"),
    )
    assembled_value = array_join(
        sort_array(collect_list("piece"))["value"], "\n"
    ).alias("value")
    single_line_df = fragments.where("NOT is_torn").select("serial", "piece.value")
    return single_line_df.union(
        fragments.where("is_torn").groupBy("serial").agg(assembled_value)
    ), bool(metrics["ends_inside"])


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row transitions over `window`, giving the quote state after each row for both initial states."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside, inside = map(col, _QUOTE_STATES)
    transitions = transitions.withColumn(
        "flipped", count_if(outside & ~inside).over(cumulative) % 2 == 1
    )
    last_reset = last(
        when(outside == inside, outside != col("flipped")), ignorenulls=True
    ).over(cumulative)
    end_states = {
        state: coalesce(last_reset, lit(initial)) != col("flipped")
        for state, initial in _QUOTE_STATES.items()
    }
    return transitions.withColumns(end_states).drop("flipped")


def _select_by_quote_state(prefix: str) -> Column:
    """Select `<prefix>if_inside` or `<prefix>if_outside`, according to the initial quote state of the row's split."""
    return when(col("starts_inside"), col(f"{prefix}if_inside")).otherwise(
        col(f"{prefix}if_outside")
    )
