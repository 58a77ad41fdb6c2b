"""Migrate a warehouse from another system, and refresh it incrementally from the staged feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.cleansing import ECOMMERCE, POS
from tillhouse.plans.build import STAR_TABLES, define_quarantine_view, replace_tables
from tillhouse.plans.customer_updates import add_unknown_customer, merge_customers
from tillhouse.plans.fact_updates import (
    FactMergeResult,
    start_daily_sales,
    summary_kept_current,
)
from tillhouse.plans.intake import cleanse_rows, build_intake_steps, merge_new_sales
from tillhouse.plans.runs import Run, run_steps, run_in_parallel
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import DIM_CUSTOMERS, FACT


def adopt(warehouse: Warehouse, facts: DataFrame, dim_customers: DataFrame) -> None:
    """Import an existing fact table and customer dimension as is, including data quality issues."""
    with summary_kept_current(warehouse):
        replace_tables(warehouse, (FACT, facts), (DIM_CUSTOMERS, dim_customers))


def refresh_from_staging(warehouse: Warehouse, run: Run) -> None:
    """Process the rows staged by ingestion or replayed from quarantine since the last refresh."""
    warehouse.create(*STAR_TABLES)
    run_steps(warehouse, run, build_intake_steps(warehouse, run))
    add_unknown_customer(warehouse)
    run_steps(warehouse, run, {"update-fact": partial(merge_new_sales, warehouse)})
    run_steps(warehouse, run, {"summarize": partial(start_daily_sales, warehouse)})
    define_quarantine_view(warehouse)


def refresh_warehouse(
    warehouse: Warehouse,
    pos: DataFrame,
    orders: DataFrame,
    customer_exports: DataFrame,
    run: Run,
) -> FactMergeResult:
    """Merge externally staged customers, then sales, using customer keys from the updated history.

    New rows are appended to the clean and quarantine tables. The refresh is idempotent for the
    same input, so a retry can safely start from the beginning.
    """

    def update_customers() -> None:
        merge_customers(warehouse, customer_exports)
        add_unknown_customer(warehouse)

    warehouse.create(*STAR_TABLES)
    run_in_parallel(
        warehouse.spark,
        [
            partial(cleanse_rows, warehouse, POS, pos, run),
            partial(cleanse_rows, warehouse, ECOMMERCE, orders, run),
            update_customers,
        ],
    )
    return merge_new_sales(warehouse)
