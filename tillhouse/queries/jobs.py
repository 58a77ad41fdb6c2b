"""Queries that run a job end to end on a new warehouse and return its output."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.plans import audit
from tillhouse.plans.build import Staged, build_warehouse, read_star
from tillhouse.plans.daily import run_daily
from tillhouse.plans.ingest import ingest_lines
from tillhouse.plans.refresh import adopt, refresh_warehouse
from tillhouse.plans.repair import repair_warehouse
from tillhouse.plans.runs import Run
from tillhouse.plans.validate import UNIQUE_CUSTOMER_KEY
from tillhouse.sources.datasets import read_table, read_tables
from tillhouse.sources.landing import filter_landed_before
from tillhouse.sources.warehouse import Warehouse

FIRST_RUN_AT = datetime(2026, 3, 4, tzinfo=UTC)
AUDITED_RUNS_AT = tuple(datetime(2026, 3, day, tzinfo=UTC) for day in (2, 3, 4))


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from landed files to a validated star schema and return the fact table."""
    warehouse = Warehouse.temporary(spark)
    run_daily(warehouse, read_table(spark, data_dir, "landing_lines"), Run())
    return warehouse.read(tables.FACT).select(
        *tables.FACT_COLUMNS, *tables.FACT_CUSTOMER_COLUMNS
    )


def daily_run_incremental(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Run the daily job at ``first_run_at`` and again later, merging in only the newer files."""
    warehouse = Warehouse.temporary(spark)
    lines = read_table(spark, data_dir, "landing_lines")
    for input_lines in (filter_landed_before(lines, first_run_at), lines):
        run_daily(warehouse, input_lines, Run())
    return warehouse.read(tables.FACT).select(
        *tables.FACT_COLUMNS, *tables.FACT_CUSTOMER_COLUMNS
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the staged feeds, and return each sale with its dimensions."""
    warehouse = Warehouse.temporary(spark)
    build_warehouse(warehouse, read_staged_feeds(spark, data_dir), Run())
    return read_star(warehouse)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the prior tables, merge staged customers and sales, and return the full fact table."""
    warehouse = Warehouse.temporary(spark)
    staged = read_staged_feeds(spark, data_dir)
    adopt(warehouse, *read_tables(spark, data_dir, "prior_facts", "prior_customers"))
    merge_result = refresh_warehouse(
        warehouse, staged.pos, staged.orders, staged.customers, Run()
    )
    facts = merge_result.with_action(warehouse.read(tables.FACT))
    return facts.select(*tables.FACT_COLUMNS, "customer_valid_from", "action")


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the prior tables, repair them to pass validation, and report each sale's outcome."""
    warehouse = Warehouse.temporary(spark)
    adopt(warehouse, *read_tables(spark, data_dir, "prior_facts", "prior_customers"))
    return repair_warehouse(warehouse, Run())


def audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for four days and report the trend of each load, cleansing and sales check.

    On the third day, ingestion and downstream processing use separate run IDs.
    """
    warehouse = Warehouse.temporary(spark)
    lines = read_table(spark, data_dir, "landing_lines")
    day1_lines, day2_lines, day3_lines = (
        filter_landed_before(lines, cutoff) for cutoff in AUDITED_RUNS_AT
    )
    run_daily(warehouse, day1_lines, Run())
    run_daily(warehouse, day2_lines, Run())
    ingest_lines(warehouse, day3_lines, Run())
    run_daily(warehouse, day3_lines, Run())
    run_daily(warehouse, lines, Run())
    audit_log = warehouse.read(tables.AUDIT)
    return audit.audit_trend(
        audit_log.filter(audit_log.check_name != UNIQUE_CUSTOMER_KEY)
    )


def read_staged_feeds(spark: SparkSession, data_dir: str) -> Staged:
    """Read the four staged feeds from ``data_dir``."""
    table_names = ("pos_events", "ecommerce_orders", "crm_customers", "erp_inventory")
    return Staged(*read_tables(spark, data_dir, *table_names))
