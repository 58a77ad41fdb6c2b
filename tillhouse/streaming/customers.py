"""Maintain the customer history from a stream of customer exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse import tables
from tillhouse.operators.customers import deduplicate_snapshots, find_invalid_exports
from tillhouse.plans.customer_updates import update_history
from tillhouse.sources.rotation import BUCKET
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse
from tillhouse.streaming.sinks import MicroBatch, start_stream

# Bucketed like the dimension, so that a micro-batch reads only its own customers' buckets.
SNAPSHOTS = Table(
    "customer_snapshots",
    tables.CUSTOMER_FIELDS | tables.INGESTION_COLUMNS | {BUCKET: "int"},
    partition_by=(BUCKET, BATCH_COLUMN),
    cluster_by=("customer_id",),
)


def start_customer_history(
    warehouse: Warehouse, exports: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the customer dimension to match a full build, in any arrival order.

    Unchanged snapshots are retained because a late-arriving change between two of them turns the
    second into a new version. A dimension built outside this stream is extended, never rebuilt.
    """
    warehouse.create(tables.DIM_CUSTOMERS, tables.UNUSABLE_CUSTOMER_ROWS, SNAPSHOTS)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            (
                SNAPSHOTS,
                deduplicate_snapshots(batch.rows).withColumn(
                    BUCKET, tables.DIM_CUSTOMERS.bucket
                ),
            ),
            (tables.UNUSABLE_CUSTOMER_ROWS, find_invalid_exports(batch.rows)),
        )
        update_history(warehouse, warehouse.read(SNAPSHOTS), batch.rows, SNAPSHOTS.name)

    return start_stream(warehouse, "customer-history", exports, process_batch, interval)
