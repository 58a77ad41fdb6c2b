"""Repair duplicate sales, orphaned foreign keys and invalid SCD2 history left by earlier loads.

Removed rows are archived first, then the fact table is rewritten, then the dimension. Each step
reads from tables not yet rewritten, so a retry after a failure at any point gives the same result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse import tables
from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.operators.customers import repair_versions
from tillhouse.operators.intervals import join_valid_versions
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.build import read_customer_versions
from tillhouse.plans.customer_updates import add_unknown_customer
from tillhouse.plans.fact_updates import summary_kept_current
from tillhouse.plans.runs import Run, run_in_parallel
from tillhouse.plans.validate import validate_warehouse
from tillhouse.sources.frames import compute_content_hash
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Table, Warehouse

KEPT = "KEPT"

# Deduplication order: for each transaction id, keep the complete row that sorts highest.
_SALE_ORDER_COLUMNS = (
    "created_at",
    "source_system",
    "total_amount",
    "quantity",
    "unit_price",
    "transaction_date",
    "product_id",
    "customer_sk",
)


def repair_warehouse(warehouse: Warehouse, run: Run) -> DataFrame:
    """Repair the fact table and customer dimension, then validate them and audit the results.

    Returns every original sale with its ``outcome``: KEPT, DUPLICATE or CRITICAL_NULL. Kept sales
    also have the surrogate key and validity interval of the repaired customer version in effect
    at the time of sale. The key is -1 if no version matches.
    """
    facts = warehouse.read_for_update(tables.FACT)
    history = read_customer_versions(warehouse)
    versions = materialize(repair_versions(history))
    sales = materialize(_classify_sales(facts, history, versions))

    removed_sales = sales.filter(col("outcome") != KEPT).withColumnRenamed(
        "outcome", "reason"
    )
    removed_versions = history.exceptAll(versions.select("_stored.*"))
    archives = [
        (tables.REMOVED_SALES, removed_sales),
        (
            tables.REMOVED_VERSIONS,
            removed_versions.withColumn("reason", lit("SAME_START")),
        ),
    ]
    run_in_parallel(
        warehouse.spark,
        [partial(_archive_removed_rows, warehouse, *archive) for archive in archives],
    )

    key_columns = {"customer_sk": "new_customer_sk", "customer_id": "owner"}
    repaired_facts = sales.filter(col("outcome") == KEPT).withColumns(
        {k: col(v) for k, v in key_columns.items()}
    )
    with summary_kept_current(warehouse):
        warehouse.replace(tables.FACT, repaired_facts)
    warehouse.replace(
        tables.DIM_CUSTOMERS, versions, origin=warehouse.origin(tables.DIM_CUSTOMERS)
    )
    add_unknown_customer(warehouse)
    validate_warehouse(warehouse, run)
    version_columns = ("new_customer_sk", "customer_valid_from", "customer_valid_to")
    return sales.select(*tables.FACT_COLUMNS, "outcome", *version_columns)


def _classify_sales(
    facts: DataFrame, history: DataFrame, versions: DataFrame
) -> DataFrame:
    facts = facts.drop("customer_valid_from")
    is_complete = expr("total_amount IS NOT NULL AND created_at IS NOT NULL")
    deduplicated = materialize(
        latest_per_key(
            facts.filter(is_complete), ["transaction_id"], _SALE_ORDER_COLUMNS
        )
    )
    removed_sales = facts.exceptAll(deduplicated).withColumn(
        "outcome", when(is_complete, "DUPLICATE").otherwise("CRITICAL_NULL")
    )
    # Sales written by this library have a customer_id. Legacy rows have only the surrogate key.
    customer_lookup = history.groupBy("customer_sk").agg(
        F.min("customer_id").alias("owner")
    )
    with_customer = lookup_join(deduplicated, customer_lookup, ["customer_sk"])
    with_customer = with_customer.withColumn("owner", coalesce("customer_id", "owner"))
    intervals = versions.selectExpr(
        "customer_id AS owner", "customer_sk AS found", "valid_from", "valid_to"
    )
    kept_sales = join_valid_versions(
        with_customer, intervals, "owner", "created_at"
    ).selectExpr(
        *facts.columns,
        "owner",
        f"'{KEPT}' AS outcome",
        f"coalesce(found, {UNKNOWN_KEY}) AS new_customer_sk",
        "valid_from AS customer_valid_from",
        "valid_to AS customer_valid_to",
    )
    return kept_sales.unionByName(removed_sales, allowMissingColumns=True)


def _archive_removed_rows(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Archive rows in a batch named by their content hash, so a retry overwrites the same batch."""
    warehouse.write_batch(table, rows, compute_content_hash(rows))
