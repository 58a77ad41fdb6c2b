"""Purge rows that are older than their table's retention period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros

from tillhouse import tables
from tillhouse.functions.utc import start_of_utc_day
from tillhouse.plans.ingest import list_completed_batches
from tillhouse.plans.runs import run_in_parallel, get_pending_batches
from tillhouse.sources.frames import parse_columns, in_partitions, create_literal_df
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse

STAGING_RETENTION_DAYS = 7
QUARANTINE_RETENTION_DAYS = 90

# Customer exports are exempt because repairing SCD2 history requires all of them.
RETENTION_POLICIES = (
    (tables.STG_POS, STAGING_RETENTION_DAYS),
    (tables.STG_ORDERS, STAGING_RETENTION_DAYS),
    (tables.STG_INVENTORY, STAGING_RETENTION_DAYS),
    (tables.QUARANTINE_POS, QUARANTINE_RETENTION_DAYS),
    (tables.QUARANTINE_ORDERS, QUARANTINE_RETENTION_DAYS),
)

_PURGE_RESULT_COLUMNS = parse_columns(
    "as_of date, table_name string, rows_removed bigint, rows_kept bigint, oldest_kept bigint"
)


def purge(
    warehouse: Warehouse,
    as_of: date,
    policies: Sequence[tuple[Table, int]] = RETENTION_POLICIES,
) -> DataFrame:
    """Delete rows ingested before the start of ``as_of`` (UTC) minus the table's retention period.

    Only batches containing expired rows are rewritten. Pending batches are retained until a run
    has processed them, since their rows exist nowhere else yet. Returns one summary row per table.
    """
    tasks = [
        partial(_purge_table, warehouse, table, as_of, days) for table, days in policies
    ]
    summary = create_literal_df(
        warehouse.spark, run_in_parallel(warehouse.spark, tasks), _PURGE_RESULT_COLUMNS
    )
    return summary.withColumn("oldest_kept", timestamp_micros("oldest_kept"))


def _purge_table(warehouse: Warehouse, table: Table, as_of: date, days: int) -> tuple:
    pending_batches = get_pending_batches(
        warehouse, table, list_completed_batches(warehouse, table)
    )
    is_recent = col("ingestion_timestamp") >= start_of_utc_day(as_of - timedelta(days))
    is_retained = is_recent | in_partitions(BATCH_COLUMN, pending_batches)
    flagged = warehouse.read_for_update(table).withColumn("_stays", is_retained)
    affected_batches, removed_count, kept_count, oldest_kept = flagged.selectExpr(
        f"collect_set(IF(_stays, NULL, {BATCH_COLUMN}))",
        "count_if(NOT _stays)",
        "count_if(_stays)",
        "unix_micros(min(IF(_stays, ingestion_timestamp, NULL)))",
    ).first()
    remaining = flagged.filter(
        is_retained & in_partitions(BATCH_COLUMN, affected_batches)
    )
    warehouse.replace_where(table, BATCH_COLUMN, affected_batches, remaining)
    return as_of, table.name, removed_count, kept_count, oldest_kept
