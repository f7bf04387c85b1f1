"""Filter sales by status, state and category.

A selection holds three lists. A null `statuses` keeps every line with a non-null status, while an
empty list also keeps null statuses. `states` and `categories` apply no filter when null or empty.
Statuses are trimmed before comparison; other values must match exactly. Filters on missing columns are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from basketflow.functions.text import strip
from basketflow.operators.joins import union_all, join_group_totals
from basketflow.operators.model import SalesJoinInputs
from basketflow.operators.ordering import RangePartitionedRows
from basketflow.schema import Layer
from basketflow.sources.scratch import scratch_table, create_small_df

# Maps each facet column to its selection field, in the order the filters cascade.
FACETS = {"status": "statuses", "state": "states", "category": "categories"}

ALL_STATUSES_CAPTION = "Todos os status"

_SELECTION_SCHEMA = "filter_id bigint, statuses array<string>, states array<string>, categories array<string>"
_OPTION_SCHEMA = "filter_id bigint, facet string, value string"


@dataclass(frozen=True)
class Selection:
    """A set of status, state and category filters."""

    statuses: Sequence[str] | None = None
    states: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        """Filter `sales` using simple predicates that Spark can push down to the scans."""
        for facet in _available_facets(sales):
            selected_values = getattr(self, FACETS[facet])
            if selected_values:
                sales = sales.where(facet_value(facet).isin(list(selected_values)))
            elif selected_values is None and facet == "status":
                sales = sales.where(col(facet).isNotNull())
        return sales


def selections_to_df(
    spark: SparkSession, selections: Mapping[int, Selection]
) -> DataFrame:
    """Convert selections keyed by ID to a DataFrame with the saved selections schema."""
    rows = (
        {"filter_id": filter_id, **asdict(selection)}
        for filter_id, selection in selections.items()
    )
    return create_small_df(spark, rows, _SELECTION_SCHEMA)


def facet_value(facet: str) -> Column:
    """Normalize a facet column for display and comparison."""
    string_col = col(facet).cast("string")
    return strip(string_col) if facet == "status" else string_col


def apply_selections(
    df: DataFrame, selections: DataFrame, facets: Sequence[str], on: Sequence[str] = ()
) -> DataFrame:
    """Return each row once per selection it matches on `facets`, tagged with that selection's `filter_id`.

    Each selection is keyed by the values of its first non-empty list, and each row by its own facet
    values, so any number of selections needs only one equi-join and one pass over `df`. The `on`
    columns are additional join keys.
    """
    wildcard_keys = array(lit("*"))
    row_keys = array(
        lit("*"), *(concat(lit(f"{facet}="), col(facet)) for facet in facets)
    )
    selection_keys = array_distinct(
        coalesce(*map(_facet_join_keys, facets), wildcard_keys)
    )
    keyed_df = df.withColumns(
        {facet: facet_value(facet) for facet in facets}
    ).withColumn("_key", explode(row_keys))
    matched_df = keyed_df.join(
        selections.withColumn("_key", explode(selection_keys)), ["_key", *on]
    )
    for facet in facets:
        selected_values = _selected_values(facet)
        is_selected = (size(selected_values) == 0) | array_contains(
            selected_values, col(facet)
        )
        matched_df = matched_df.where(
            when(selected_values.isNull(), col(facet).isNotNull()).otherwise(
                is_selected
            )
        )
    return matched_df.drop("_key", *FACETS.values())


@dataclass(frozen=True)
class SelectedSales:
    """Evaluates many selections against the sales data at once.

    Most selections filter whole orders. Selections with the same line-level filters, or with none,
    share a `scope`. Orders are aggregated into cells once per scope, and only those cells are
    replicated for each matching selection.
    """

    sides: SalesJoinInputs
    selections: DataFrame

    @classmethod
    def of(
        cls, silver: Layer[DataFrame], selections: DataFrame, *attributes: str
    ) -> SelectedSales:
        """Build the sales join inputs with the given `attributes` and add `scope` to the lines."""
        return cls.over(SalesJoinInputs.of(silver, *FACETS, *attributes), selections)

    @classmethod
    def over(cls, inputs: SalesJoinInputs, selections: DataFrame) -> SelectedSales:
        """Add `scope` to the lines of join inputs that already include the facet columns."""
        facets = [
            facet
            for facet in _available_facets(inputs.lines)
            if facet not in inputs.orders.columns
        ]
        filter_cols = [_selected_values(facet).alias(FACETS[facet]) for facet in facets]
        scope = xxhash64(to_json(struct(*filter_cols))).alias("scope")
        selections = selections.select("filter_id", *FACETS.values(), scope)
        lines = apply_selections(
            inputs.lines,
            selections.select(col("scope").alias("filter_id"), *filter_cols).distinct(),
            facets,
        )
        return cls(
            replace(
                inputs,
                lines=lines.drop(*facets).withColumnRenamed("filter_id", "scope"),
            ),
            selections,
        )

    def sales(self) -> DataFrame:
        """Return the `SalesJoinInputs.cells` of every selection, keyed by `filter_id`."""
        return apply_selections(
            self.sides.cells("scope"),
            self.selections,
            _available_facets(self.sides.orders),
            on=["scope"],
        )

    def chosen_orders(self) -> DataFrame:
        """Return the `order_id` values matched by each `filter_id`, with its `scope`. May contain duplicates."""
        orders = (
            self.sides.layout.dealt(self.sides.orders)
            if self.sides.layout
            else self.sides.orders
        )
        return apply_selections(orders, self.selections, _available_facets(orders))


def build_facet_cells(sales: DataFrame) -> DataFrame:
    """Aggregate a sales summary to a `line_count` per combination of status, state and category."""
    grouped = sales.groupBy(
        *(facet_value(facet).alias(facet) for facet in _available_facets(sales))
    )
    return scratch_table(
        grouped.agg(F.sum("line_count").alias("line_count")).where("line_count > 0")
    )


def filter_options(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the values available in the facet cells per selection and facet, after applying the preceding filters."""
    facets = _available_facets(cells)
    option_dfs = [
        apply_selections(cells, selections, facets[:position]).select(
            "filter_id", lit(facet).alias("facet"), col(facet).alias("value")
        )
        for position, facet in enumerate(facets)
    ]
    options = union_all(
        option_dfs or [create_small_df(cells.sparkSession, [], _OPTION_SCHEMA)]
    )
    partitioned = RangePartitionedRows.of(
        options.where("value IS NOT NULL").distinct(), ["filter_id", "facet"], ["value"]
    )
    return partitioned.with_running_sums(position=lit(1)).rows.withColumn(
        "position", col("position").cast("int")
    )


def filter_funnel(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Count the lines in the facet cells per selection, in total and after each successive filter."""
    facets = _available_facets(cells)
    funnel = join_group_totals(
        selections.select("filter_id"),
        cells.agg(F.sum("line_count").alias("all_lines")),
    )
    for position, facet in enumerate(facets, 1):
        grouped = apply_selections(cells, selections, facets[:position]).groupBy(
            "filter_id"
        )
        funnel = funnel.join(
            grouped.agg(F.sum("line_count").alias(f"after_{facet}")),
            "filter_id",
            "left",
        )
    return funnel.fillna(0, funnel.columns[1:])


def status_captions(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Return a `caption` per selection: its statuses, or `ALL_STATUSES_CAPTION` if it covers all those in `cells`."""
    if "status" not in cells.columns:
        return selections.select(
            "filter_id", lit(ALL_STATUSES_CAPTION).alias("caption")
        )
    available_statuses = cells.select("status").dropna().distinct()
    selected_statuses = selections.select(
        "filter_id", explode(array_distinct("statuses")).alias("status")
    )
    match_counts = (
        selected_statuses.join(available_statuses, "status")
        .groupBy("filter_id")
        .agg(count("*").alias("covered"))
    )
    covers_all = (
        coalesce("covered", lit(0)) == available_statuses.agg(count("*")).scalar()
    )
    caption = when((size("statuses") > 0) & ~covers_all, array_join("statuses", ", "))
    return selections.join(match_counts, "filter_id", "left").select(
        "filter_id", caption.otherwise(ALL_STATUSES_CAPTION).alias("caption")
    )


def _available_facets(df: DataFrame) -> list[str]:
    return [facet for facet in FACETS if facet in df.columns]


def _selected_values(facet: str) -> Column:
    """Return a selection's values for a facet. Null is treated as an empty list, except for statuses."""
    return col(FACETS[facet]) if facet == "status" else coalesce(FACETS[facet], array())


def _facet_join_keys(facet: str) -> Column:
    selected_values = col(FACETS[facet])
    return when(
        size(selected_values) > 0,
        transform(selected_values, lambda value: concat(lit(f"{facet}="), value)),
    )
