"""Warehouse table definitions: staging, clean, quarantine, star schema and log tables."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.sources.frames import Columns, parse_columns
from tillhouse.sources.warehouse import BATCH_COLUMN, Table

# Schemas of the four source feeds.
POS_FIELDS = parse_columns(
    """transaction_id string, store_id string, customer_id string, product_id string,
    transaction_date date, quantity bigint, unit_price double, amount double,
    event_type string, currency string, event_timestamp timestamp"""
)
ORDER_FIELDS = parse_columns(
    """order_id string, customer_id string, product_id string, order_date date,
    quantity bigint, unit_price double, store_id string, total_amount double,
    payment_type string, event_timestamp timestamp"""
)
CUSTOMER_FIELDS = parse_columns(
    """customer_id string, first_name string, last_name string, email string,
    loyalty_status string, city string, country string, updated_at timestamp"""
)
INVENTORY_FIELDS = parse_columns(
    """product_id string, store_id string, product_name string, quantity bigint,
    price double, last_updated timestamp"""
)

SOURCE_LINE_COLUMNS = parse_columns("file_path string, line_no bigint")
INGESTION_COLUMNS = parse_columns("ingestion_timestamp timestamp")
MESSAGE_ENVELOPE = parse_columns("message_id bigint, published_at timestamp")
CLEANSING_COLUMNS = parse_columns("cleansed_at timestamp")
QUARANTINE_COLUMNS = parse_columns("rejection_reason string, quarantined_at timestamp")

# Common schema for both sales channels.
SALE_COLUMNS = parse_columns(
    """transaction_id string, customer_id string, product_id string, transaction_date date,
    quantity bigint, unit_price double, total_amount double, source_system string,
    created_at timestamp, ingestion_timestamp timestamp"""
)
# Fact table columns exposed in reports and exports.
FACT_COLUMNS = parse_columns(
    """transaction_id string, customer_sk bigint, product_id string, transaction_date date,
    quantity bigint, unit_price double, total_amount double, source_system string,
    created_at timestamp"""
)
FACT_CUSTOMER_COLUMNS = parse_columns(
    "customer_id string, customer_valid_from timestamp"
)


def batched_table(name: str, columns: Columns, required: Iterable[str] = ()) -> Table:
    """Define a table partitioned by batch."""
    return Table(name, columns, required=tuple(required), partition_by=(BATCH_COLUMN,))


def dashboard_table(name: str, columns: Columns) -> Table:
    """Define a small aggregate table that stays readable during frequent updates."""
    return Table(name, columns, copies=8)


def drop_column(columns: Columns, column_name: str) -> dict[str, str]:
    """Return a copy of ``columns`` without ``column_name``."""
    return {
        name: data_type for name, data_type in columns.items() if name != column_name
    }


STG_POS = batched_table(
    "stg_pos_transactions", SOURCE_LINE_COLUMNS | POS_FIELDS | INGESTION_COLUMNS
)
STG_ORDERS = batched_table(
    "stg_ecommerce_orders", SOURCE_LINE_COLUMNS | ORDER_FIELDS | INGESTION_COLUMNS
)
STG_CUSTOMERS = batched_table(
    "stg_crm_customers",
    SOURCE_LINE_COLUMNS | CUSTOMER_FIELDS | INGESTION_COLUMNS,
    required=CUSTOMER_FIELDS,
)
STG_INVENTORY = batched_table(
    "stg_erp_inventory",
    SOURCE_LINE_COLUMNS | INVENTORY_FIELDS | INGESTION_COLUMNS,
    required=INVENTORY_FIELDS,
)

CLEAN_POS = batched_table(
    "clean_pos",
    drop_column(POS_FIELDS, "currency") | INGESTION_COLUMNS | CLEANSING_COLUMNS,
)
CLEAN_ORDERS = batched_table(
    "clean_ecommerce",
    drop_column(ORDER_FIELDS, "store_id") | INGESTION_COLUMNS | CLEANSING_COLUMNS,
)
QUARANTINE_POS = batched_table(
    "quarantine_pos", POS_FIELDS | INGESTION_COLUMNS | QUARANTINE_COLUMNS
)
QUARANTINE_ORDERS = batched_table(
    "quarantine_ecommerce", ORDER_FIELDS | INGESTION_COLUMNS | QUARANTINE_COLUMNS
)
SALES_WITHOUT_ID = batched_table("sales_without_id", SALE_COLUMNS)
UNUSABLE_CUSTOMER_ROWS = batched_table(
    "unusable_customer_rows", CUSTOMER_FIELDS | INGESTION_COLUMNS
)

DIM_CUSTOMERS = Table(
    "dim_customers_scd2",
    parse_columns(
        """customer_sk bigint, customer_id string, first_name string, last_name string,
        email string, loyalty_status string, city string, country string,
        valid_from timestamp, valid_to timestamp, is_current boolean"""
    ),
    required=("customer_sk", "customer_id", "valid_from", "is_current"),
    cluster_by=("customer_id",),
    copies=3,
    buckets=8,
)
PRODUCT_COLUMNS = parse_columns(
    """product_id string, product_name string, current_price double, latest_update timestamp,
    loaded_at timestamp"""
)
# Keep the selected row's store ID and ingestion timestamp to rank later snapshots against it.
DIM_PRODUCTS = Table(
    "dim_product_scd1", PRODUCT_COLUMNS | {"store_id": "string"} | INGESTION_COLUMNS
)
# Keep the customer ID and ingestion timestamp to re-key a sale or rank it against a correction.
FACT = Table(
    "fact_transactions",
    FACT_COLUMNS | FACT_CUSTOMER_COLUMNS | INGESTION_COLUMNS,
    required=("transaction_id",),
    partition_by=("transaction_date",),
    cluster_by=("customer_sk", "product_id"),
)
# Index of the fact table's date partitions that may contain each transaction ID.
# Lets small merges prune partitions without scanning the fact table.
FACT_IDS = Table(
    "fact_transaction_ids",
    parse_columns("transaction_id string, transaction_date date"),
    partition_by=(BATCH_COLUMN,),
    cluster_by=("transaction_id",),
)
_REMOVAL_COLUMNS = parse_columns("reason string")
REMOVED_SALES = batched_table("removed_sales", FACT.columns | _REMOVAL_COLUMNS)
REMOVED_VERSIONS = batched_table(
    "removed_customer_versions", DIM_CUSTOMERS.columns | _REMOVAL_COLUMNS
)
DAILY_SALES = dashboard_table(
    "daily_sales_summary",
    parse_columns(
        "transaction_date date, daily_revenue double, transaction_count bigint"
    ),
)

LOAD_LOG = Table(
    "load_log",
    parse_columns(
        """file_path string, target_table string, status string, rows_loaded bigint,
        bad_lines bigint, good_lines bigint, landed_at timestamp, last_landed_at timestamp,
        run_id string"""
    ),
    partition_by=("target_table", BATCH_COLUMN),
)
BAD_LINES = Table(
    "bad_lines",
    SOURCE_LINE_COLUMNS
    | parse_columns("line_text string, error string, target_table string")
    | INGESTION_COLUMNS,
    partition_by=("target_table", BATCH_COLUMN),
)
BACKFILL_LOG = Table(
    "backfill_log",
    parse_columns(
        """load_date date, delivered bigint, inserted bigint, updated bigint, fact_rows bigint,
        fact_revenue double"""
    ),
)
AUDIT = Table(
    "data_quality_audit",
    parse_columns(
        """audit_id string, run_id string, check_timestamp timestamp, check_name string,
        check_category string, status string, records_total bigint, records_passed bigint,
        records_failed bigint, error_details string, table_name string"""
    ),
    partition_by=("check_category", BATCH_COLUMN),
)
