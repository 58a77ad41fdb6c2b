"""Queries that build, update, partition and export the sales fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.operators import star_reports
from tillhouse.operators.sales import clean_sales, fact_rows
from tillhouse.plans import fact_updates
from tillhouse.plans.build import replace_tables, store_customers, write_fact_table
from tillhouse.plans.publish import append_complete_loads, export_facts
from tillhouse.sources.datasets import read_table, read_staged_sales
from tillhouse.sources.frames import create_empty_df, in_partitions
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.warehouse import FIRST_BATCH, Warehouse

RUN_DATE = date(2026, 2, 16)
DECLARED_SALES = tables.batched_table(
    "sales", tables.SALE_COLUMNS, required=["transaction_id"]
)


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleansed POS events and e-commerce orders in a common schema, tagged by channel."""
    return clean_sales(*read_staged_sales(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact row per transaction, keyed to the customer version valid at sale time."""
    warehouse = Warehouse.temporary(spark)
    store_customers(warehouse, read_table(spark, data_dir, "crm_customers"))
    write_fact_table(warehouse, conform_sales(spark, data_dir))
    return warehouse.read(tables.FACT).select(
        *tables.FACT_COLUMNS, *tables.FACT_CUSTOMER_COLUMNS
    )


def fact_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged sales into a copy of the prior fact table."""
    warehouse = _create_warehouse_with_prior_facts(spark, data_dir)
    sales = conform_sales(spark, data_dir)
    dim_customers = read_table(spark, data_dir, "prior_customers")
    merge_result = fact_updates.merge_sales(
        warehouse, sales, dim_customers, may_overlap=True
    )
    return merge_result.with_action(warehouse.read(tables.FACT)).select(
        *tables.FACT_COLUMNS, "action"
    )


def fact_incremental_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append only sales from the day before ``run_date`` to a copy of the prior fact table."""
    dim_customers = read_table(spark, data_dir, "prior_customers")
    sales = fact_updates.get_previous_day_candidates(
        conform_sales(spark, data_dir), run_date
    )
    batch = fact_rows(sales, dim_customers, may_overlap=True)
    inserted = fact_updates.append_previous_day(
        _create_warehouse_with_prior_facts(spark, data_dir), batch, run_date
    )
    return inserted.select(*tables.FACT_COLUMNS)


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty fact table from all staged load dates and report the changes per date."""
    sales = conform_sales(spark, data_dir)
    return fact_updates.backfill(
        Warehouse.temporary(spark), sales, _empty_customer_dimension(spark)
    )


def fact_partitioned_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the prior fact table and return per-partition statistics.

    The table is partitioned by date and clustered by customer and product.
    """
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        tables.FACT, read_table(spark, data_dir, "prior_facts"), by_range=True
    )
    return star_reports.partition_ranges(warehouse.read(tables.FACT))


def fact_export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prior facts as Snappy-compressed Parquet, with control totals for the consumer."""
    return export_facts(
        read_table(spark, data_dir, "prior_facts"), scratch_path(spark, "export")
    )


def declared_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each sales load to a typed table, rejecting any load with a null transaction ID."""
    load_report = append_complete_loads(
        Warehouse.temporary(spark),
        DECLARED_SALES,
        conform_sales(spark, data_dir),
        ["source_system", "ingestion_timestamp"],
        FIRST_BATCH,
    )
    return load_report.withColumnRenamed("incomplete_rows", "null_ids")


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily revenue and transaction counts from the prior fact table for dashboards."""
    warehouse = Warehouse.temporary(spark)
    facts = read_table(spark, data_dir, "prior_facts")
    warehouse.replace(tables.DAILY_SALES, star_reports.daily_sales(facts))
    return warehouse.read(tables.DAILY_SALES)


def daily_sales_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged sales into the fact table and refresh the summary for affected dates only."""
    warehouse = Warehouse.temporary(spark)
    facts = read_table(spark, data_dir, "prior_facts")
    summary = star_reports.daily_sales(facts)
    replace_tables(warehouse, (tables.FACT, facts), (tables.DAILY_SALES, summary))
    sales = conform_sales(spark, data_dir)
    affected_dates = fact_updates.merge_sales(
        warehouse, sales, _empty_customer_dimension(spark)
    ).days
    is_refreshed = in_partitions("transaction_date", affected_dates)
    return warehouse.read(tables.DAILY_SALES).withColumn("refreshed", is_refreshed)


def _create_warehouse_with_prior_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(tables.FACT, read_table(spark, data_dir, "prior_facts"))
    return warehouse


def _empty_customer_dimension(spark: SparkSession) -> DataFrame:
    return create_empty_df(spark, tables.DIM_CUSTOMERS.columns)
