"""DuckDB SQL equivalents of the cleansing queries, excluding run timestamp columns."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    IS_BLANK_STORE,
    clean,
    top_row_per_key,
    validate_orders,
    validate_pos,
    validate_sales,
)

CLEAN_POS = f"SELECT * EXCLUDE (currency) FROM {clean(validate_pos())}"

QUARANTINE_POS = f"SELECT * FROM {validate_pos()} WHERE rejection_reason IS NOT NULL"

CLEAN_ECOMMERCE = f"SELECT * EXCLUDE (store_id) FROM {clean(validate_orders())}"

QUARANTINE_ECOMMERCE = (
    f"SELECT * FROM {validate_orders()} WHERE rejection_reason IS NOT NULL"
)

QUARANTINE_SUMMARY = f"""
SELECT upper(source_system) AS source, rejection_reason, count(*) AS record_count
FROM {validate_sales()} WHERE rejection_reason IS NOT NULL GROUP BY ALL"""

_SHARED_FIX_COLUMNS = ", ".join(
    f"coalesce(f.{name}, q.{name}) AS {name}"
    for name in "store_id customer_id product_id quantity unit_price event_timestamp".split()
)

QUARANTINE_REPLAY = f"""
WITH fixes AS {top_row_per_key("quarantine_fixes", "source_system, record_id", "fixed_at, fix_id")},
tills AS (
    SELECT q.transaction_id, f.fix_id, q.rejection_reason AS old_reason, {_SHARED_FIX_COLUMNS},
        coalesce(f.transaction_date, q.transaction_date) AS transaction_date,
        coalesce(f.amount, q.amount) AS amount, coalesce(f.event_type, q.event_type) AS event_type
    FROM ({QUARANTINE_POS}) q
    LEFT JOIN fixes f ON f.source_system = 'pos' AND f.record_id = q.transaction_id),
web AS (
    SELECT q.order_id, f.fix_id, q.rejection_reason AS old_reason, {_SHARED_FIX_COLUMNS},
        coalesce(f.transaction_date, q.order_date) AS order_date,
        coalesce(f.amount, q.total_amount) AS total_amount
    FROM ({QUARANTINE_ECOMMERCE}) q
    LEFT JOIN fixes f ON f.source_system = 'ecommerce' AND f.record_id = q.order_id)
SELECT 'pos' AS source_system, transaction_id AS record_id, fix_id, old_reason,
    rejection_reason AS new_reason, store_id, customer_id, product_id, transaction_date,
    quantity, unit_price, amount, event_timestamp
FROM {validate_pos("tills")}
UNION ALL
SELECT 'ecommerce', order_id, fix_id, old_reason, rejection_reason, store_id, customer_id,
    product_id, order_date, quantity, unit_price, total_amount, event_timestamp
FROM {validate_orders("web")}"""

QUARANTINE_BY_STORE = f"""
WITH reasons AS (
    SELECT if({IS_BLANK_STORE}, NULL, store_id) AS store, rejection_reason, count(*) AS n
    FROM {validate_pos()} GROUP BY ALL),
stores AS (
    SELECT store AS store_id, sum(n)::BIGINT AS staged_rows,
        sum(if(rejection_reason IS NULL, 0, n))::BIGINT AS rejected_rows,
        first(rejection_reason ORDER BY n DESC, rejection_reason)
            FILTER (rejection_reason IS NOT NULL) AS top_reason
    FROM reasons GROUP BY store)
SELECT store_id, staged_rows, rejected_rows, rejected_rows / staged_rows AS quarantine_rate,
    100 * rejected_rows >= staged_rows AS over_limit, top_reason
FROM stores"""


def _purge_summary_sql(table_name: str, source: str, retention_days: int) -> str:
    first_filter, second_filter = (
        f"ingestion_timestamp >= TIMESTAMPTZ '{as_of} 00:00:00+00' - INTERVAL {24 * retention_days} HOUR"
        for as_of in ("2026-03-01", "2026-05-15")
    )
    return f"""
    SELECT DATE '2026-03-01' AS as_of, '{table_name}' AS table_name,
        count(*) FILTER (NOT {first_filter}) AS rows_removed, count(*) FILTER ({first_filter}) AS rows_kept,
        min(ingestion_timestamp) FILTER ({first_filter}) AS oldest_kept
    FROM {source}
    UNION ALL
    SELECT DATE '2026-05-15', '{table_name}', count(*) FILTER (NOT {second_filter}), count(*) FILTER ({second_filter}),
        min(ingestion_timestamp) FILTER ({second_filter})
    FROM {source} WHERE {first_filter}"""


RETENTION_CLEANUP = " UNION ALL ".join(
    [
        _purge_summary_sql("pos_events", "pos_events", 7),
        _purge_summary_sql("ecommerce_orders", "ecommerce_orders", 7),
        _purge_summary_sql("erp_inventory", "erp_inventory", 7),
        _purge_summary_sql("quarantine_pos", f"({QUARANTINE_POS})", 90),
        _purge_summary_sql("quarantine_ecommerce", f"({QUARANTINE_ECOMMERCE})", 90),
    ]
)
