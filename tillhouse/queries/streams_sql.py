"""DuckDB reference SQL for the streaming output tables after all input is processed."""

from __future__ import annotations

from tillhouse.queries.ingestion_sql import json_records_sql
from tillhouse.queries.shared_sql import (
    CLEAN_SALES,
    clean,
    utc_date,
    validate_pos,
    build_fact_rows,
    money_sum,
    is_valid_at,
    versions,
    deduplicate_sales,
)
from tillhouse.tables import POS_FIELDS

_FIELDS = ", ".join(POS_FIELDS)
_DECODED = json_records_sql("pos_messages", POS_FIELDS, "payload")


def _hour_boundary_sql(timestamp: str, offset_hours: int = 0) -> str:
    return f"to_timestamp((floor(epoch_us({timestamp}) / 3600000000) + {offset_hours}) * 3600)"


STREAM_POS_EVENTS = (
    f"SELECT message_id, published_at, {_FIELDS} FROM {_DECODED} WHERE NOT is_bad"
)

STREAM_POS_TO_TABLES = (
    f"SELECT * EXCLUDE (currency) FROM {validate_pos(f'({STREAM_POS_EVENTS})')}"
)

STREAM_DEDUP = f"""
SELECT DISTINCT {_FIELDS} FROM ({STREAM_POS_EVENTS})
WHERE published_at <= event_timestamp + INTERVAL 48 HOUR"""

_CLEAN_DEDUPLICATED_EVENTS = clean(validate_pos(f"({STREAM_DEDUP})"))

STREAM_SALES_METRICS = f"""
SELECT {_hour_boundary_sql("event_timestamp")} AS window_start, {_hour_boundary_sql("event_timestamp", 1)} AS window_end,
    {money_sum("amount")} AS revenue, count(*) AS transaction_count
FROM {_CLEAN_DEDUPLICATED_EVENTS} GROUP BY ALL"""

STREAM_LIVE_SALES = STREAM_SALES_METRICS

_STREAMED_SALES = f"""(
    SELECT *, amount AS total_amount, 'pos' AS source_system, event_timestamp AS created_at,
        published_at AS ingestion_timestamp
    FROM ({STREAM_POS_TO_TABLES}) WHERE rejection_reason IS NULL)"""

STREAM_FACT_UPSERT = (
    f"SELECT * FROM {build_fact_rows(deduplicate_sales(_STREAMED_SALES), versions())}"
)

STREAM_DAILY_SUMMARY = f"""
SELECT transaction_date, {money_sum("total_amount")} AS daily_revenue, count(*) AS transaction_count
FROM {deduplicate_sales(f"(FROM {CLEAN_SALES} UNION ALL BY NAME FROM {_STREAMED_SALES})")} GROUP BY ALL"""

STREAM_SALES_BY_TIER = f"""
SELECT {utc_date("event_timestamp")} AS event_date,
    if(customer_sk IS NULL, 'UNKNOWN', loyalty_status) AS loyalty_status,
    if(customer_sk IS NULL, 'UNKNOWN', country) AS country,
    {money_sum("amount")} AS revenue, count(*) AS transaction_count
FROM {_CLEAN_DEDUPLICATED_EVENTS} s
LEFT JOIN {versions()} v ON v.customer_id = s.customer_id AND {is_valid_at("v", "event_timestamp")}
GROUP BY 1, 2, 3"""

STREAM_QUARANTINE_ALERTS = f"""
WITH hourly AS (
    SELECT {_hour_boundary_sql("published_at")} AS window_start, count(DISTINCT message_id) AS messages,
        count(DISTINCT message_id) FILTER (is_bad) AS invalid_messages,
        count(DISTINCT message_id) FILTER (NOT is_bad AND rejection_reason IS NOT NULL)
            AS rejected_messages
    FROM {validate_pos(_DECODED)} GROUP BY ALL)
SELECT *, (invalid_messages + rejected_messages) / messages AS fault_rate,
    100 * (invalid_messages + rejected_messages) >= messages AS alert
FROM hourly"""

STREAM_CUSTOMER_HISTORY = f"SELECT * FROM {versions()}"
