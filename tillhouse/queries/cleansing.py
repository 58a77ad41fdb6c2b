"""Queries that split staged sales into clean and quarantined rows and maintain the tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.operators import monitoring
from tillhouse.operators.cleansing import (
    ECOMMERCE,
    POS,
    filter_valid_rows,
    rejected_rows,
)
from tillhouse.plans.build import (
    QUARANTINE_VIEW,
    define_quarantine_view,
    replace_tables,
    write_quarantine_tables,
)
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.retention import (
    QUARANTINE_RETENTION_DAYS,
    STAGING_RETENTION_DAYS,
    purge,
)
from tillhouse.plans.runs import Run
from tillhouse.sources.datasets import (
    INPUT_COLUMNS,
    read_table,
    read_tables,
    read_staged_sales,
)
from tillhouse.sources.frames import union_all
from tillhouse.sources.warehouse import Table, Warehouse

CLEANUP_DAYS = (date(2026, 3, 1), date(2026, 5, 15))


def clean_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged POS events that pass validation to the clean table."""
    staged = read_table(spark, data_dir, "pos_events")
    return _stored(POS.clean_table, filter_valid_rows(staged, POS, Run().started_at))


def quarantine_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid POS events with their rejection reason, so that none are lost."""
    staged = read_table(spark, data_dir, "pos_events")
    return _stored(POS.quarantine_table, rejected_rows(staged, POS, Run().started_at))


def clean_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged e-commerce orders that pass validation to the clean table."""
    staged = read_table(spark, data_dir, "ecommerce_orders")
    return _stored(
        ECOMMERCE.clean_table, filter_valid_rows(staged, ECOMMERCE, Run().started_at)
    )


def quarantine_ecommerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid e-commerce orders with their rejection reason, so that none are lost."""
    staged = read_table(spark, data_dir, "ecommerce_orders")
    return _stored(
        ECOMMERCE.quarantine_table, rejected_rows(staged, ECOMMERCE, Run().started_at)
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both quarantine tables and return the view of row counts by rejection reason."""
    warehouse = Warehouse.temporary(spark)
    write_quarantine_tables(warehouse, *read_staged_sales(spark, data_dir), Run())
    define_quarantine_view(warehouse)
    return spark.table(QUARANTINE_VIEW)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staff corrections to the quarantine tables and release the rows that are now valid."""
    warehouse, run = Warehouse.temporary(spark), Run()
    write_quarantine_tables(warehouse, *read_staged_sales(spark, data_dir), run)
    return replay_quarantine(
        warehouse, read_table(spark, data_dir, "quarantine_fixes"), run
    )


def quarantine_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's POS quarantine rate and most common rejection reason."""
    return monitoring.quarantine_by_store(read_table(spark, data_dir, "pos_events"))


def retention_cleanup(
    spark: SparkSession, data_dir: str, purge_dates: Sequence[date] = CLEANUP_DAYS
) -> DataFrame:
    """Write copies of three staged feeds and both quarantine tables, then purge as of each date."""
    warehouse = Warehouse.temporary(spark)
    now = Run().started_at
    names = ("pos_events", "ecommerce_orders", "erp_inventory")
    staging_tables = [tables.batched_table(name, INPUT_COLUMNS[name]) for name in names]
    pos, orders, inventory = read_tables(spark, data_dir, *names)
    replace_tables(
        warehouse,
        *zip(staging_tables, (pos, orders, inventory)),
        (tables.QUARANTINE_POS, rejected_rows(pos, POS, now)),
        (tables.QUARANTINE_ORDERS, rejected_rows(orders, ECOMMERCE, now)),
    )
    policies = [
        *((table, STAGING_RETENTION_DAYS) for table in staging_tables),
        (tables.QUARANTINE_POS, QUARANTINE_RETENTION_DAYS),
        (tables.QUARANTINE_ORDERS, QUARANTINE_RETENTION_DAYS),
    ]
    return union_all([purge(warehouse, as_of, policies) for as_of in purge_dates])


def _stored(table: Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table).select(*table.columns)
