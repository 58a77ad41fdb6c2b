"""Streaming jobs that load point-of-sale (POS) messages into event tables and the fact table.

``messages`` is a streaming DataFrame with ``message_id``, ``published_at`` and a JSON ``payload``.
Results are independent of message order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse import tables
from tillhouse.functions.utc import MICROS_PER_HOUR, to_utc_date
from tillhouse.operators.cleansing import (
    POS,
    filter_valid_rows,
    is_clean,
    rejected_rows,
)
from tillhouse.operators.sales import to_sales_schema
from tillhouse.plans.build import read_customer_versions
from tillhouse.plans.customer_updates import history_may_overlap
from tillhouse.plans.fact_ids import maintain_fact_id_index
from tillhouse.plans.fact_updates import upsert_sales
from tillhouse.plans.runs import run_in_parallel
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.frames import parse_columns
from tillhouse.sources.json_lines import decode_json
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.sinks import (
    EVENT_DATE_COLUMN,
    MicroBatch,
    daily_table,
    start_stream,
)

ALLOWED_LATENESS_HOURS = 48

_EVENT_COLUMNS = tables.MESSAGE_ENVELOPE | tables.POS_FIELDS
POS_EVENTS = tables.batched_table("till_events", _EVENT_COLUMNS)
LATE_EVENTS = tables.batched_table("late_till_events", _EVENT_COLUMNS)
INVALID_MESSAGES = tables.batched_table(
    "invalid_messages",
    tables.MESSAGE_ENVELOPE | parse_columns("payload string, error string"),
)
CLEAN_EVENTS = tables.batched_table(
    "clean_till_events",
    tables.drop_column(_EVENT_COLUMNS, "currency") | tables.CLEANSING_COLUMNS,
)
REJECTED_EVENTS = tables.batched_table(
    "quarantine_till_events", _EVENT_COLUMNS | tables.QUARANTINE_COLUMNS
)
DISTINCT_EVENTS = daily_table("distinct_till_events", tables.POS_FIELDS)

# Lateness compares publish time with event time, so it does not depend on processing time.
IS_ON_TIME = f"""(unix_micros(published_at) - unix_micros(event_timestamp)
                  <= {ALLOWED_LATENESS_HOURS * MICROS_PER_HOUR}) IS TRUE"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads into typed fields. Invalid messages get an ``error`` and keep their payload."""
    feed = FEEDS["pos"]
    decoded_df = decode_json(messages, "payload", feed.fields, feed.delivered_as)
    return decoded_df.withColumn("payload", expr("IF(error IS NULL, NULL, payload)"))


def filter_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded messages with a valid payload."""
    return decoded_df.filter("error IS NULL")


def filter_on_time_events(decoded_df: DataFrame) -> DataFrame:
    """Return the POS fields and UTC ``event_date`` of valid events within the allowed lateness."""
    on_time_df = filter_valid_events(decoded_df).filter(IS_ON_TIME)
    return on_time_df.select(
        *tables.POS_FIELDS, to_utc_date("event_timestamp").alias(EVENT_DATE_COLUMN)
    )


def start_event_log(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append every valid message to ``POS_EVENTS`` and the rest to ``INVALID_MESSAGES``."""
    warehouse.create(POS_EVENTS, INVALID_MESSAGES)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            (POS_EVENTS, filter_valid_events(batch.rows)),
            _route_invalid_messages(batch),
        )

    return start_stream(
        warehouse,
        "event-log",
        messages,
        process_batch,
        interval,
        decode=decode_messages,
    )


def start_routing(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Route events, including late ones, to ``CLEAN_EVENTS`` or ``REJECTED_EVENTS`` by POS rules."""
    warehouse.create(CLEAN_EVENTS, REJECTED_EVENTS, INVALID_MESSAGES)

    def process_batch(batch: MicroBatch) -> None:
        clean_df = filter_valid_rows(
            filter_valid_events(batch.rows), POS, datetime.now(UTC)
        )
        batch.append(
            (CLEAN_EVENTS, clean_df),
            _route_rejected_events(batch),
            _route_invalid_messages(batch),
        )

    return start_stream(
        warehouse, "routing", messages, process_batch, interval, decode=decode_messages
    )


def start_dedup(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid, on-time events into ``DISTINCT_EVENTS``. Corrections count as new events.

    Events that are late or missing a timestamp go to ``LATE_EVENTS``.
    """
    warehouse.create(DISTINCT_EVENTS, LATE_EVENTS, INVALID_MESSAGES)

    def process_batch(batch: MicroBatch) -> None:
        late_df = filter_valid_events(batch.rows).filter(f"NOT ({IS_ON_TIME})")
        run_in_parallel(
            warehouse.spark,
            [
                partial(
                    batch.append_unseen,
                    DISTINCT_EVENTS,
                    filter_on_time_events(batch.rows),
                ),
                partial(
                    batch.append, (LATE_EVENTS, late_df), _route_invalid_messages(batch)
                ),
            ],
        )

    return start_stream(
        warehouse, "dedup", messages, process_batch, interval, decode=decode_messages
    )


def start_fact_upsert(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert clean events into the fact table, keeping the latest published version of each sale.

    Customer keys come from the stored dimension. Each micro-batch reads and writes only the
    affected dates, and refreshes them in the daily summary if one exists.
    """
    warehouse.create(tables.FACT, tables.DIM_CUSTOMERS)
    warehouse.create(tables.SALES_WITHOUT_ID, REJECTED_EVENTS, INVALID_MESSAGES)

    def upsert_batch(sales: DataFrame) -> None:
        if warehouse.is_written(tables.FACT):
            maintain_fact_id_index(warehouse)
        may_overlap = history_may_overlap(warehouse)
        upsert_sales(
            warehouse, sales, read_customer_versions(warehouse), may_overlap=may_overlap
        )

    def process_batch(batch: MicroBatch) -> None:
        clean_df = filter_valid_events(batch.rows).filter(is_clean(POS))
        sales = to_sales_schema(
            clean_df.withColumnRenamed("published_at", "ingestion_timestamp"), POS
        )
        missing_id_output = (
            tables.SALES_WITHOUT_ID,
            sales.filter("transaction_id IS NULL"),
        )
        run_in_parallel(
            warehouse.spark,
            [
                partial(
                    batch.append,
                    missing_id_output,
                    _route_rejected_events(batch),
                    _route_invalid_messages(batch),
                ),
                partial(upsert_batch, sales),
            ],
        )

    return start_stream(
        warehouse,
        "fact-upsert",
        messages,
        process_batch,
        interval,
        decode=decode_messages,
    )


def _route_invalid_messages(batch: MicroBatch) -> tuple[Table, DataFrame]:
    return INVALID_MESSAGES, batch.rows.filter("error IS NOT NULL")


def _route_rejected_events(batch: MicroBatch) -> tuple[Table, DataFrame]:
    return REJECTED_EVENTS, rejected_rows(
        filter_valid_events(batch.rows), POS, datetime.now(UTC)
    )
