"""Input table schemas and readers. Each table is a ``<data_dir>/<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.sources.frames import parse_columns, to_ddl

INPUT_COLUMNS = {
    "pos_events": tables.POS_FIELDS | tables.INGESTION_COLUMNS,
    "ecommerce_orders": tables.ORDER_FIELDS | tables.INGESTION_COLUMNS,
    "crm_customers": tables.CUSTOMER_FIELDS
    | {"membership_tier": "string"}
    | tables.INGESTION_COLUMNS,
    "erp_inventory": tables.INVENTORY_FIELDS | tables.INGESTION_COLUMNS,
    "quarantine_fixes": parse_columns(
        """fix_id bigint, source_system string, record_id string, store_id string,
        customer_id string, product_id string, transaction_date date, quantity bigint,
        unit_price double, amount double, event_type string, event_timestamp timestamp,
        fixed_at timestamp"""
    ),
    "landing_lines": parse_columns(
        "file_path string, line_no bigint, line_text string, landed_at timestamp"
    ),
    "pos_messages": tables.MESSAGE_ENVELOPE | {"payload": "string"},
    "prior_customers": tables.DIM_CUSTOMERS.columns,
    "prior_facts": tables.FACT_COLUMNS,
    "sale_transactions": parse_columns(
        """transaction_id string, customer_id string, product_id string, sale_date date,
        quantity bigint, sale_amount double, is_return boolean, ingestion_timestamp timestamp"""
    ),
    "customer_profiles": parse_columns(
        "customer_id string, country string, loyalty_tier string, is_active boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, avoiding a job to infer it from file footers."""
    return spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[name]))
    # Without recursiveFileLookup, the file source rejects single-file tables.
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the order given by ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_staged_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the staged POS events and e-commerce orders."""
    return read_tables(spark, data_dir, "pos_events", "ecommerce_orders")
