"""Queries that build, update and read the customer and product dimensions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import tables
from tillhouse.operators import customers
from tillhouse.operators.sales import clean_sales
from tillhouse.plans.build import (
    store_customers,
    write_fact_table,
    store_products,
    read_customer_versions,
)
from tillhouse.plans.customer_updates import (
    merge_customers,
    repair_history,
    warn_on_key_collisions,
)
from tillhouse.plans.runs import Run
from tillhouse.sources.datasets import read_table, read_tables, read_staged_sales
from tillhouse.sources.warehouse import Warehouse

LATE_EXPORTS_FROM = datetime(2026, 2, 28, tzinfo=UTC)
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the SCD2 customer dimension from all daily exports."""
    warehouse = Warehouse.temporary(spark)
    store_customers(warehouse, read_table(spark, data_dir, "crm_customers"))
    warn_on_key_collisions(warehouse)
    return read_customer_versions(warehouse)


def changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and changed customers by comparing their latest export to the prior dimension."""
    exports, dimension = read_tables(
        spark, data_dir, "crm_customers", "prior_customers"
    )
    return customers.find_changed_customers(exports, dimension)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into a stored copy of the prior dimension."""
    exports, dimension = read_tables(
        spark, data_dir, "crm_customers", "prior_customers"
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(tables.DIM_CUSTOMERS, dimension)
    return merge_customers(warehouse, exports)


def scd2_late_repair(
    spark: SparkSession, data_dir: str, cutoff: datetime = LATE_EXPORTS_FROM
) -> DataFrame:
    """Build from exports loaded before ``cutoff``, apply late arrivals and return re-keyed sales."""
    exports = read_table(spark, data_dir, "crm_customers")
    warehouse = Warehouse.temporary(spark)
    is_late = col("ingestion_timestamp") >= cutoff
    store_customers(warehouse, exports.filter(~is_late))
    write_fact_table(warehouse, clean_sales(*read_staged_sales(spark, data_dir)))
    return repair_history(warehouse, exports, exports.filter(is_late))


def dim_product_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD1 product dimension with each product's current name and price."""
    warehouse = Warehouse.temporary(spark)
    store_products(warehouse, read_table(spark, data_dir, "erp_inventory"), Run())
    return warehouse.read(tables.DIM_PRODUCTS).select(*tables.PRODUCT_COLUMNS)


def customer_history(
    spark: SparkSession, data_dir: str, customer_id: str | None = None
) -> DataFrame:
    """Return the prior dimension's versions in chronological order, for one customer or all."""
    return customers.customer_history(
        read_table(spark, data_dir, "prior_customers"), customer_id
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of all customers at ``as_of``."""
    return customers.get_customers_as_of(
        read_table(spark, data_dir, "prior_customers"), as_of
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who moved from one loyalty tier to another in each quarter."""
    return customers.count_tier_transitions(
        read_table(spark, data_dir, "prior_customers")
    )


def vanished_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have been missing from the full exports for three days or more."""
    return customers.find_missing_customers(
        read_table(spark, data_dir, "crm_customers")
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate accounts into connected components by shared email address."""
    return customers.find_linked_accounts(read_table(spark, data_dir, "crm_customers"))
