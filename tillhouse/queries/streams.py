"""Queries that run a stream over all available input and read its output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse import tables
from tillhouse.operators.sales import clean_sales
from tillhouse.plans.build import (
    store_customers,
    write_fact_table,
    read_customer_versions,
)
from tillhouse.plans.fact_updates import refresh_daily_sales
from tillhouse.sources.datasets import read_table, read_staged_sales, stream_table
from tillhouse.sources.sizes import estimate_state_partition_count
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse
from tillhouse.streaming import dashboards, live, tills
from tillhouse.streaming.customers import start_customer_history


def stream_pos_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse POS messages into typed events, quarantining invalid messages."""
    return (
        _run_stream_to_completion(spark, data_dir, tills.start_event_log)
        .read(tills.POS_EVENTS)
        .drop(BATCH_COLUMN)
    )


def stream_pos_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route POS messages to the clean and quarantine tables, and return their union."""
    warehouse = _run_stream_to_completion(spark, data_dir, tills.start_routing)
    clean_events = warehouse.read(tills.CLEAN_EVENTS).drop("cleansed_at", BATCH_COLUMN)
    rejected_events = warehouse.read(tills.REJECTED_EVENTS).select(
        *clean_events.columns, "rejection_reason"
    )
    return rejected_events.unionByName(clean_events, allowMissingColumns=True)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate POS events, accepting events that arrive up to 48 hours late."""
    warehouse = _run_stream_to_completion(spark, data_dir, tills.start_dedup)
    return warehouse.read(tills.DISTINCT_EVENTS).select(*tables.POS_FIELDS)


def stream_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly revenue and transaction counts."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, dashboards.start_hourly_sales
    )
    return warehouse.read(dashboards.HOURLY_SALES).drop(*dashboards.INTERNAL_COLUMNS)


def stream_live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales with watermarked state, for trigger intervals of a few seconds."""
    messages = read_table(spark, data_dir, "pos_messages")
    stream_session = spark.newSession()
    stream_session.conf.set(
        "spark.sql.shuffle.partitions", estimate_state_partition_count(messages)
    )
    warehouse = Warehouse.temporary(spark)
    stream = stream_table(stream_session, data_dir, "pos_messages")
    live.start_live_sales(warehouse, stream).awaitTermination()
    return warehouse.read(live.LIVE_SALES).drop(*dashboards.INTERNAL_COLUMNS)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the POS stream into the fact table; corrections overwrite earlier records."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, tills.start_fact_upsert, with_customers=True
    )
    return warehouse.read(tables.FACT).select(
        *tables.FACT_COLUMNS, *tables.FACT_CUSTOMER_COLUMNS
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily summary as POS messages are upserted into a batch-built fact table."""
    warehouse = Warehouse.temporary(spark)
    messages = stream_table(spark, data_dir, "pos_messages")
    warehouse.create(tables.DIM_CUSTOMERS)
    write_fact_table(warehouse, clean_sales(*read_staged_sales(spark, data_dir)))
    refresh_daily_sales(warehouse)
    tills.start_fact_upsert(warehouse, messages).awaitTermination()
    return warehouse.read(tables.DAILY_SALES)


def stream_sales_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily revenue by customer tier and country at the time of sale."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, dashboards.start_tier_sales, with_customers=True
    )
    return warehouse.read(dashboards.TIER_SALES).drop(*dashboards.INTERNAL_COLUMNS)


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly rate of invalid and rejected messages, flagging hours at 1% or more."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, dashboards.start_fault_alerts
    )
    return warehouse.read(dashboards.HOURLY_MESSAGE_ERRORS).drop(
        *dashboards.INTERNAL_COLUMNS
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD2 customer history from CRM snapshots, including late or out-of-order ones."""
    warehouse = Warehouse.temporary(spark)
    snapshots = stream_table(spark, data_dir, "crm_customers")
    start_customer_history(warehouse, snapshots).awaitTermination()
    return read_customer_versions(warehouse)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
    with_customers: bool = False,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    if with_customers:
        store_customers(warehouse, read_table(spark, data_dir, "crm_customers"))
    start_query(
        warehouse, stream_table(spark, data_dir, "pos_messages")
    ).awaitTermination()
    return warehouse
