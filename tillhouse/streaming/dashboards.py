"""Streaming jobs that aggregate POS messages into dashboard tables.

Each job stores the distinct rows it has counted and aggregates only a micro-batch's new rows.
Each aggregate row records the last batch applied to it, so a replay cannot double-count.
The tables can be read at any time while a stream is running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse import tables
from tillhouse.functions.money import sum_cents, cents_to_amount
from tillhouse.functions.utc import to_utc_date
from tillhouse.operators.cleansing import POS, is_clean
from tillhouse.operators.customers import UNKNOWN
from tillhouse.operators.intervals import join_valid_versions
from tillhouse.operators.monitoring import exceeds_quarantine_limit_sql
from tillhouse.plans.build import read_customer_versions
from tillhouse.sources.frames import parse_columns
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.sinks import (
    EVENT_DATE_COLUMN,
    LAST_BATCH_COLUMN,
    MicroBatch,
    daily_table,
    start_stream,
)
from tillhouse.streaming.tills import filter_on_time_events, decode_messages

# Bookkeeping columns that dashboards do not need.
INTERNAL_COLUMNS = ("cents", LAST_BATCH_COLUMN)

_WINDOW_COLUMNS = parse_columns("window_start timestamp, window_end timestamp")
_TIER_COLUMNS = parse_columns("loyalty_status string, country string")
_SALES_METRIC_COLUMNS = parse_columns(
    f"revenue double, transaction_count bigint, cents double, {LAST_BATCH_COLUMN} string"
)

HOURLY_SALES = tables.dashboard_table(
    "hourly_sales", _WINDOW_COLUMNS | _SALES_METRIC_COLUMNS
)
TIER_SALES = tables.dashboard_table(
    "daily_sales_by_tier",
    {EVENT_DATE_COLUMN: "date"} | _TIER_COLUMNS | _SALES_METRIC_COLUMNS,
)
HOURLY_MESSAGE_ERRORS = tables.dashboard_table(
    "hourly_message_faults",
    parse_columns(
        f"""window_start timestamp, messages bigint, invalid_messages bigint,
        rejected_messages bigint, fault_rate double, alert boolean, {LAST_BATCH_COLUMN} string"""
    ),
)
HOURLY_EVENTS = daily_table("hourly_sales_events", tables.POS_FIELDS)
_TIER_EVENTS = daily_table("daily_sales_by_tier_events", tables.POS_FIELDS)
_VALIDATION_RESULTS = daily_table(
    "message_verdicts", tables.MESSAGE_ENVELOPE | {"verdict": "string"}
)


def start_hourly_sales(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain revenue and distinct clean event counts per UTC hour in ``HOURLY_SALES``."""
    warehouse.create(HOURLY_SALES)

    def process_batch(batch: MicroBatch) -> None:
        add_hourly_sales(
            batch, HOURLY_SALES, batch.append_unseen(HOURLY_EVENTS, batch.rows)
        )

    return start_stream(
        warehouse,
        "hourly-sales",
        messages,
        process_batch,
        interval,
        decode=_get_clean_sales,
    )


def start_tier_sales(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily revenue in ``TIER_SALES`` by customer tier and country as of the sale."""
    warehouse.create(TIER_SALES)

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = join_valid_versions(
            batch.append_unseen(_TIER_EVENTS, batch.rows),
            read_customer_versions(warehouse).select(
                "customer_id", "valid_from", "valid_to", *_TIER_COLUMNS
            ),
            "customer_id",
            "event_timestamp",
        ).withColumns(
            {
                name: expr(f"nvl2(valid_from, {name}, '{UNKNOWN}')")
                for name in _TIER_COLUMNS
            }
        )
        _update_sales_totals(
            batch, TIER_SALES, [EVENT_DATE_COLUMN, *_TIER_COLUMNS], enriched_df
        )

    return start_stream(
        warehouse,
        "tier-sales",
        messages,
        process_batch,
        interval,
        decode=_get_clean_sales,
    )


def start_fault_alerts(
    warehouse: Warehouse, messages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the invalid and rejected message rate per UTC hour in ``HOURLY_MESSAGE_ERRORS``."""
    warehouse.create(HOURLY_MESSAGE_ERRORS)

    def process_batch(batch: MicroBatch) -> None:
        new_df = _with_hourly_window(
            batch.append_unseen(_VALIDATION_RESULTS, batch.rows), "published_at"
        )
        counts = new_df.groupBy("window_start").agg(
            expr("count(*) AS messages"),
            expr("count_if(verdict = 'invalid') AS invalid_messages"),
            expr("count_if(verdict = 'rejected') AS rejected_messages"),
        )
        error_count_sql = "invalid_messages + rejected_messages"
        rates = batch.added_to(
            HOURLY_MESSAGE_ERRORS, ["window_start"], counts
        ).selectExpr(
            "*",
            f"({error_count_sql}) / messages AS fault_rate",
            f"{exceeds_quarantine_limit_sql(error_count_sql, 'messages')} AS alert",
        )
        warehouse.replace(HOURLY_MESSAGE_ERRORS, rates)

    return start_stream(
        warehouse,
        "fault-alerts",
        messages,
        process_batch,
        interval,
        decode=_classify_messages,
    )


def add_hourly_sales(batch: MicroBatch, table: Table, events: DataFrame) -> None:
    """Add new events to the hourly totals in a table with the ``HOURLY_SALES`` schema."""
    _update_sales_totals(
        batch,
        table,
        list(_WINDOW_COLUMNS),
        _with_hourly_window(events, "event_timestamp"),
    )


def _get_clean_sales(messages: DataFrame) -> DataFrame:
    """Return the clean, on-time events, including duplicates."""
    return filter_on_time_events(decode_messages(messages)).filter(is_clean(POS))


def _classify_messages(messages: DataFrame) -> DataFrame:
    """Label each message with a ``verdict``: invalid, rejected, or null if it is clean."""
    verdict = when(expr("error IS NOT NULL"), "invalid").when(
        ~is_clean(POS), "rejected"
    )
    return decode_messages(messages).select(
        *tables.MESSAGE_ENVELOPE,
        verdict.alias("verdict"),
        to_utc_date("published_at").alias(EVENT_DATE_COLUMN),
    )


def _with_hourly_window(df: DataFrame, timestamp_column: str) -> DataFrame:
    windowed_df = df.withColumn("hour", window(timestamp_column, "1 hour"))
    return windowed_df.selectExpr(
        "*", "hour.start AS window_start", "hour.end AS window_end"
    )


def _update_sales_totals(
    batch: MicroBatch, table: Table, keys: Sequence[str], sales: DataFrame
) -> None:
    batch_totals = sales.groupBy(*keys).agg(
        sum_cents("amount").alias("cents"), expr("count(*) AS transaction_count")
    )
    totals = batch.added_to(table, keys, batch_totals)
    batch.warehouse.replace(
        table, totals.withColumn("revenue", cents_to_amount(col("cents")))
    )
