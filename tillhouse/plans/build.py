"""Run a full refresh of the star schema from the staged feeds."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.operators.cleansing import (
    CHANNELS,
    ECOMMERCE,
    POS,
    Channel,
    filter_valid_rows,
    rejected_rows,
)
from tillhouse.operators.customers import (
    build_customer_dimension,
    exclude_unknown_customer,
    find_invalid_exports,
)
from tillhouse.operators.products import build_product_dimension, enrich_with_products
from tillhouse.operators.sales import clean_sales, conform_sales, fact_rows
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.fact_updates import summary_kept_current
from tillhouse.plans.ingest import list_completed_batches
from tillhouse.plans.runs import (
    Run,
    get_completed_steps,
    new_batches,
    run_steps,
    run_in_parallel,
)
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse

QUARANTINE_VIEW = "quarantine_summary"
QUARANTINE_SUMMARY = """
SELECT source, rejection_reason, count(*) AS record_count, max(quarantined_at) AS latest_occurrence
FROM (SELECT 'POS' AS source, rejection_reason, quarantined_at FROM {quarantine_pos}
      UNION ALL
      SELECT 'ECOMMERCE', rejection_reason, quarantined_at FROM {quarantine_ecommerce})
GROUP BY ALL ORDER BY record_count DESC"""

STAR_TABLES = (
    tables.DIM_CUSTOMERS,
    tables.DIM_PRODUCTS,
    tables.CLEAN_POS,
    tables.QUARANTINE_POS,
    tables.CLEAN_ORDERS,
    tables.QUARANTINE_ORDERS,
    tables.FACT,
)
STAGING_TABLES = (
    tables.STG_POS,
    tables.STG_ORDERS,
    tables.STG_CUSTOMERS,
    tables.STG_INVENTORY,
)

_EXTERNAL_EXPORTS = "exports from elsewhere"


class WouldLoseRows(RuntimeError):
    """Raised when a rebuild would drop rows that cannot be recreated from the staged feeds."""


@dataclass(frozen=True)
class Staged:
    """The four feeds, typed but not cleansed, and the ``root`` of their source warehouse."""

    pos: DataFrame
    orders: DataFrame
    customers: DataFrame
    inventory: DataFrame
    root: str | None = None

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Staged:
        """Read the feeds from the warehouse's staging tables."""
        return cls(*map(warehouse.read, STAGING_TABLES), warehouse.root)


def build_warehouse(
    warehouse: Warehouse, staged: Staged, run: Run, allow_data_loss: bool = False
) -> None:
    """Write both dimensions, the clean and quarantine tables, and then the fact table.

    Raises ``StepFailed`` if a step fails permanently. Retrying with the same run keeps the output
    of completed steps. Unless ``allow_data_loss`` is set, raises ``WouldLoseRows`` before writing
    if the rebuild would overwrite adopted, streamed, released or purged rows.
    """
    if not allow_data_loss and (
        at_risk_tables := _find_tables_with_unstaged_rows(warehouse, staged, run)
    ):
        raise WouldLoseRows(
            f"the staged feeds do not account for all rows of {', '.join(at_risk_tables)}"
        )
    is_same_warehouse = staged.root == warehouse.root
    source = tables.STG_CUSTOMERS.name if is_same_warehouse else _EXTERNAL_EXPORTS

    def cleanse_channel(df: DataFrame, channel: Channel) -> None:
        replace_tables(
            warehouse,
            (channel.clean_table, filter_valid_rows(df, channel, run.started_at)),
            (channel.quarantine_table, rejected_rows(df, channel, run.started_at)),
        )

    def build_fact() -> None:
        clean_dfs = (warehouse.read(channel.clean_table) for channel in CHANNELS)
        # Mark these batches as processed so later runs skip them; they may be purged by then.
        with ExitStack() as stack:
            for table in STAGING_TABLES if is_same_warehouse else ():
                stack.enter_context(
                    new_batches(
                        warehouse, table, list_completed_batches(warehouse, table)
                    )
                )
            write_fact_table(warehouse, conform_sales(*clean_dfs, BATCH_COLUMN))

    warehouse.create(*STAR_TABLES, tables.AUDIT)
    run_steps(
        warehouse,
        run,
        {
            "build-customers": partial(
                store_customers, warehouse, staged.customers, source
            ),
            "build-products": partial(store_products, warehouse, staged.inventory, run),
            "build-pos": partial(cleanse_channel, staged.pos, POS),
            "build-ecommerce": partial(cleanse_channel, staged.orders, ECOMMERCE),
            "build-audit": partial(warehouse.keep_readable, tables.AUDIT),
        },
    )
    define_quarantine_view(warehouse)
    run_steps(warehouse, run, {"build-fact": build_fact})


def replace_tables(warehouse: Warehouse, *outputs: tuple[Table, DataFrame]) -> None:
    """Overwrite several tables in parallel."""
    run_in_parallel(
        warehouse.spark, [partial(warehouse.replace, *output) for output in outputs]
    )


def write_quarantine_tables(
    warehouse: Warehouse, pos: DataFrame, orders: DataFrame, run: Run
) -> None:
    """Overwrite the quarantine tables of both channels."""
    replace_tables(
        warehouse,
        (POS.quarantine_table, rejected_rows(pos, POS, run.started_at)),
        (ECOMMERCE.quarantine_table, rejected_rows(orders, ECOMMERCE, run.started_at)),
    )


def store_customers(
    warehouse: Warehouse, exports: DataFrame, source: str = _EXTERNAL_EXPORTS
) -> None:
    """Overwrite the customer dimension and write invalid export rows to a separate table."""
    dim_customers = build_customer_dimension(exports)
    run_in_parallel(
        warehouse.spark,
        [
            partial(
                warehouse.replace, tables.DIM_CUSTOMERS, dim_customers, origin=source
            ),
            partial(
                warehouse.replace,
                tables.UNUSABLE_CUSTOMER_ROWS,
                find_invalid_exports(exports),
            ),
        ],
    )


def store_products(warehouse: Warehouse, inventory: DataFrame, run: Run) -> None:
    """Overwrite the product dimension."""
    warehouse.replace(
        tables.DIM_PRODUCTS, build_product_dimension(inventory, run.started_at)
    )


def write_fact_table(warehouse: Warehouse, sales: DataFrame) -> None:
    """Rebuild the fact table from clean sales and stored customer versions.

    Sales with a null transaction ID are written to a separate table.
    """
    with summary_kept_current(warehouse):
        replace_tables(
            warehouse,
            (tables.FACT, fact_rows(sales, read_customer_versions(warehouse))),
            (tables.SALES_WITHOUT_ID, sales.filter("transaction_id IS NULL")),
        )


def read_customer_versions(warehouse: Warehouse) -> DataFrame:
    """Read the stored customer versions, excluding the unknown customer."""
    return exclude_unknown_customer(warehouse.read(tables.DIM_CUSTOMERS))


def define_quarantine_view(warehouse: Warehouse, name: str = QUARANTINE_VIEW) -> None:
    """Define a view that counts quarantined rows by rejection reason at query time.

    An unqualified ``name`` creates a temporary view; ``database.name`` is stored in the catalog.
    The warehouse also saves the view, so later sessions can use ``read_view`` without a catalog.
    """
    quarantine_tables = [channel.quarantine_table for channel in CHANNELS]
    warehouse.define_view(QUARANTINE_VIEW, QUARANTINE_SUMMARY)
    query = QUARANTINE_SUMMARY.format_map(
        {t.name: warehouse.sql_source(t) for t in quarantine_tables}
    )
    view_type = "VIEW" if "." in name else "TEMPORARY VIEW"
    warehouse.spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")


def read_star(warehouse: Warehouse) -> DataFrame:
    """Read all sales with product attributes and the customer's point-in-time tier and country."""
    facts = warehouse.read(tables.FACT).select(*tables.FACT_COLUMNS)
    versions = warehouse.read(tables.DIM_CUSTOMERS).select(
        "customer_sk", "customer_id", "loyalty_status", "country"
    )
    with_customer = lookup_join(facts, versions, ["customer_sk"])
    enriched = enrich_with_products(
        with_customer, warehouse.read(tables.DIM_PRODUCTS), key_source=facts
    )
    return enriched.drop("customer_sk", "product_known")


def _find_tables_with_unstaged_rows(
    warehouse: Warehouse, staged: Staged, run: Run
) -> list[str]:
    """List the tables that ``run`` has yet to overwrite and that hold rows missing from staging."""
    if not any(map(warehouse.is_written, STAR_TABLES)):
        return []
    ingestion_col = "ingestion_timestamp"
    sales = clean_sales(staged.pos, staged.orders).select(
        "transaction_id", ingestion_col
    )
    versions = staged.customers.selectExpr("customer_id", "updated_at AS valid_from")
    sources = [
        ("build-fact", tables.FACT, sales),
        ("build-pos", tables.CLEAN_POS, sales),
        ("build-ecommerce", tables.CLEAN_ORDERS, sales.toDF("order_id", ingestion_col)),
        ("build-pos", tables.QUARANTINE_POS, staged.pos.select(ingestion_col)),
        (
            "build-ecommerce",
            tables.QUARANTINE_ORDERS,
            staged.orders.select(ingestion_col),
        ),
        ("build-products", tables.DIM_PRODUCTS, staged.inventory.select("product_id")),
        ("build-customers", tables.DIM_CUSTOMERS, versions),
    ]
    completed_steps = get_completed_steps(warehouse, run)

    def has_unstaged_rows(table: Table, source: DataFrame) -> bool:
        is_customer_dim = table is tables.DIM_CUSTOMERS
        existing = (
            read_customer_versions(warehouse)
            if is_customer_dim
            else warehouse.read_for_update(table)
        )
        return (
            not existing.select(source.columns)
            .distinct()
            .subtract(source.distinct())
            .isEmpty()
        )

    return [
        table.name
        for step, table, source in sources
        if step not in completed_steps
        and warehouse.has_finished_write(table)
        and has_unstaged_rows(table, source)
    ]
