"""Load new staging batches into the star schema, processing each exactly once.

Every step is incremental and never rebuilds its target from staging. Purged staging rows therefore
remain in the fact and quarantine tables, and released rows are not quarantined again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse import tables
from tillhouse.operators.cleansing import (
    ECOMMERCE,
    POS,
    Channel,
    filter_valid_rows,
    rejected_rows,
)
from tillhouse.operators.customers import find_invalid_exports
from tillhouse.operators.products import build_product_dimension
from tillhouse.operators.sales import conform_sales
from tillhouse.plans.build import read_customer_versions
from tillhouse.plans.customer_updates import history_may_overlap, update_history
from tillhouse.plans.fact_updates import FactMergeResult, upsert_sales
from tillhouse.plans.ingest import list_completed_batches
from tillhouse.plans.runs import Run, new_batches, run_in_parallel
from tillhouse.sources.frames import (
    compute_content_hash,
    in_partitions,
    get_partition_values,
)
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse


def build_intake_steps(warehouse: Warehouse, run: Run) -> dict[str, Callable[[], None]]:
    """Return the independent steps that must run between ingestion and ``merge_new_sales``."""
    return {
        "update-customers": partial(_update_customers, warehouse),
        "update-products": partial(_update_products, warehouse, run),
        "cleanse-pos": partial(_cleanse_staging, warehouse, POS, run),
        "cleanse-ecommerce": partial(_cleanse_staging, warehouse, ECOMMERCE, run),
    }


def cleanse_rows(
    warehouse: Warehouse, channel: Channel, staged: DataFrame, run: Run
) -> None:
    """Split staged rows from any source into the clean and quarantine tables.

    Input without a batch column is treated as a single batch, identified by its content hash.
    """
    if BATCH_COLUMN in staged.columns:
        batch_ids = get_partition_values(staged, BATCH_COLUMN)
    else:
        batch_ids = [compute_content_hash(staged)]
        staged = staged.withColumn(BATCH_COLUMN, lit(*batch_ids))
    with new_batches(warehouse, channel.staging_table, batch_ids) as pending_batches:
        if pending_batches:
            _write_cleansed_batch(
                warehouse,
                channel,
                staged.filter(in_partitions(BATCH_COLUMN, pending_batches)),
                run,
            )


def merge_new_sales(warehouse: Warehouse) -> FactMergeResult:
    """Merge pending clean batches into the fact table, saving sales with a null id separately."""
    pos_table = POS.clean_table
    orders_table = ECOMMERCE.clean_table
    with (
        new_batches(warehouse, pos_table, warehouse.batches(pos_table)) as pos_batches,
        new_batches(
            warehouse, orders_table, warehouse.batches(orders_table)
        ) as order_batches,
    ):
        clean_dfs = (
            warehouse.read(pos_table, pos_batches),
            warehouse.read(orders_table, order_batches),
        )
        sales = conform_sales(*clean_dfs, BATCH_COLUMN)
        if not pos_batches and not order_batches:
            return FactMergeResult(sales.select("transaction_id"), [])
        versions = read_customer_versions(warehouse)
        may_overlap = history_may_overlap(warehouse)
        sales_without_id = sales.filter("transaction_id IS NULL")
        merge_result, _ = run_in_parallel(
            warehouse.spark,
            [
                partial(
                    upsert_sales, warehouse, sales, versions, may_overlap=may_overlap
                ),
                partial(
                    warehouse.write_batch, tables.SALES_WITHOUT_ID, sales_without_id
                ),
            ],
        )
    return merge_result


def _cleanse_staging(warehouse: Warehouse, channel: Channel, run: Run) -> None:
    staging = channel.staging_table
    with new_batches(
        warehouse, staging, list_completed_batches(warehouse, staging)
    ) as pending_batches:
        if pending_batches:
            _write_cleansed_batch(
                warehouse, channel, warehouse.read(staging, pending_batches), run
            )


def _write_cleansed_batch(
    warehouse: Warehouse, channel: Channel, staged: DataFrame, run: Run
) -> None:
    outputs = [
        (channel.clean_table, filter_valid_rows(staged, channel, run.started_at)),
        (channel.quarantine_table, rejected_rows(staged, channel, run.started_at)),
    ]
    run_in_parallel(
        warehouse.spark, [partial(warehouse.write_batch, *output) for output in outputs]
    )


def _update_customers(warehouse: Warehouse) -> None:
    staging = tables.STG_CUSTOMERS
    with new_batches(
        warehouse, staging, list_completed_batches(warehouse, staging)
    ) as pending_batches:
        if pending_batches or not warehouse.is_written(tables.DIM_CUSTOMERS):
            new_exports = warehouse.read_for_update(staging, pending_batches)
            all_exports = warehouse.read(staging)
            invalid_exports = find_invalid_exports(new_exports)
            run_in_parallel(
                warehouse.spark,
                [
                    partial(
                        warehouse.write_batch,
                        tables.UNUSABLE_CUSTOMER_ROWS,
                        invalid_exports,
                    ),
                    partial(
                        update_history,
                        warehouse,
                        all_exports,
                        new_exports,
                        staging.name,
                    ),
                ],
            )


def _update_products(warehouse: Warehouse, run: Run) -> None:
    staging = tables.STG_INVENTORY
    with new_batches(
        warehouse, staging, list_completed_batches(warehouse, staging)
    ) as pending_batches:
        if pending_batches:
            existing = warehouse.read_for_update(tables.DIM_PRODUCTS)
            products = build_product_dimension(
                warehouse.read(staging, pending_batches), run.started_at, existing
            )
            warehouse.replace(tables.DIM_PRODUCTS, products)
