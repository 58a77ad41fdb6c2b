"""Low-latency hourly sales aggregation, for trigger intervals of a few seconds.

The streams in ``dashboards`` deduplicate each event against the stored events for its date. This
stream keeps the last few days of events in Spark's state store instead, so recent messages need no
table lookup. The watermark is based on arrival time, so it only evicts state and never drops a
message. Events old enough to have been evicted fall back to the table lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.utc import to_utc_date
from tillhouse.operators.cleansing import POS, is_clean
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dashboards import HOURLY_SALES, add_hourly_sales
from tillhouse.streaming.sinks import (
    EVENT_DATE_COLUMN,
    MicroBatch,
    daily_table,
    start_stream,
)
from tillhouse.streaming.tills import IS_ON_TIME, decode_messages, filter_valid_events
from tillhouse.tables import POS_FIELDS, dashboard_table

LIVE_SALES = dashboard_table("live_hourly_sales", HOURLY_SALES.columns)
LIVE_EVENTS = daily_table("live_hourly_sales_events", POS_FIELDS)


def start_live_sales(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = None,
    horizon: str = "7 days",
) -> StreamingQuery:
    """Maintain revenue and distinct clean event counts per UTC hour in ``LIVE_SALES``."""
    warehouse.create(LIVE_SALES)
    deduplicated_df = (
        filter_valid_events(decode_messages(messages))
        .filter(expr(IS_ON_TIME) & is_clean(POS))
        .withColumn("arrived_at", current_timestamp())
        .withWatermark("arrived_at", horizon)
        # Deduplicate per input partition first to avoid skew from a heavily duplicated event.
        .withColumn("task", spark_partition_id())
        .dropDuplicatesWithinWatermark([*POS_FIELDS, "task"])
        .dropDuplicatesWithinWatermark([*POS_FIELDS])
        .withColumn(EVENT_DATE_COLUMN, to_utc_date("event_timestamp"))
    )
    # Reserve half the horizon as a margin for POS terminals whose clocks run ahead.
    is_recent = f"""event_timestamp <= arrived_at
        AND least(event_timestamp, published_at) > arrived_at - INTERVAL {horizon} / 2"""

    def process_batch(batch: MicroBatch) -> None:
        add_hourly_sales(
            batch, LIVE_SALES, batch.append_unseen(LIVE_EVENTS, batch.rows, is_recent)
        )

    return start_stream(
        warehouse, "live-sales", deduplicated_df, process_batch, interval
    )
