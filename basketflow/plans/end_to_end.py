"""End-to-end pipeline from CSV exports to the report. Each stage reads the tables written by the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from basketflow.operators.joins import union_all
from basketflow.plans import report
from basketflow.plans.ingestion import ingest_folder
from basketflow.plans.silver import ORPHAN_AUDIT, build_silver
from basketflow.sources.store import Store

_KPIS = ["order_count", "revenue", "average_ticket", "items_per_basket"]


def run_pipeline(
    folder: str,
    store: Store,
    run_date: date,
    multiline: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Run ingestion, cleaning and reporting with the default selection, and return `load_report_figures`.

    Every stage overwrites whole tables, so an interrupted run can be completed by rerunning it.
    """
    ingest_folder(folder, store, multiline)
    build_silver(store, run_date, date_forms=date_formats)
    report.report_on(store)
    return load_report_figures(store)


def load_report_figures(store: Store) -> DataFrame:
    """Load the orphan audit and single-selection report in long format: `section`, `label`, `partner` and `value`."""

    def build_section(
        name: str,
        df: DataFrame,
        label_expr: str,
        value_expr: str,
        partner_expr: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS section",
            f"{label_expr} AS label",
            f"string({partner_expr}) AS partner",
            f"double({value_expr}) AS value",
        )

    return union_all(
        [
            build_section(
                "orphans", store.read(ORPHAN_AUDIT), "relation", "orphan_count"
            ),
            build_section(
                "kpi",
                store.read(report.KPIS).unpivot([], _KPIS, "kpi", "figure"),
                "kpi",
                "figure",
            ),
            build_section(
                "trend", store.read(report.TREND), "left(string(month), 7)", "revenue"
            ),
            build_section(
                "rule",
                store.read(report.MATRIX),
                "antecedent",
                "confidence_pct",
                partner_expr="consequent",
            ),
            build_section(
                "completeness",
                store.read(report.COMPLETENESS),
                "table_name",
                "fill_pct",
            ),
        ]
    )
