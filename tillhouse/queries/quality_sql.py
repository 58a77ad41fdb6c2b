"""DuckDB reference SQL for the data quality queries, excluding run IDs, run times and messages."""

from __future__ import annotations

from tillhouse.queries.ingestion_sql import FILES, TARGETS
from tillhouse.queries.shared_sql import (
    DEDUP_ORDER,
    CLEAN_SALES,
    DEDUPLICATED_SALES,
    utc_date,
    desc_nulls_last,
    validate_orders,
    validate_pos,
    validate_sales,
    money_sum,
)

DUPLICATE_FACT_IDS = """
SELECT transaction_id, count(*) AS row_count FROM prior_facts GROUP BY ALL HAVING row_count > 1"""

ORPHAN_FACTS = "SELECT * FROM prior_facts ANTI JOIN prior_customers USING (customer_sk)"

QUALITY_CHECKS = f"""
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM (
    SELECT 'unique_transaction_id' AS check_name, 'prior_facts' AS table_name,
        count(*) AS violations
    FROM ({DUPLICATE_FACT_IDS})
    UNION ALL
    SELECT 'customer_foreign_key', 'prior_facts', count(*) FROM ({ORPHAN_FACTS})
    UNION ALL
    SELECT 'critical_nulls', 'prior_facts', count(*) - count(total_amount + epoch(created_at))
    FROM prior_facts
    UNION ALL
    SELECT 'scd_interval', 'prior_customers', count(*) FILTER (valid_from > valid_to)
    FROM prior_customers)"""

AUDIT_LOG = f"""
WITH findings(check_category, check_name, table_name, total, failed, is_fatal) AS (
    SELECT 'INGESTION', 'load', target_table, coalesce(sum(good_lines + bad_lines), 0),
        coalesce(sum(good_lines + bad_lines - rows_loaded), 0), bool_or(status = 'FAILED')
    FROM {TARGETS} LEFT JOIN {FILES} USING (target_table) GROUP BY target_table
    UNION ALL
    SELECT 'TRANSFORMATION', 'cleanse', 'pos_events', count(*), count(rejection_reason), false
    FROM {validate_pos()}
    UNION ALL
    SELECT 'TRANSFORMATION', 'cleanse', 'ecommerce_orders', count(*), count(rejection_reason), false
    FROM {validate_orders()}
    UNION ALL
    SELECT 'VALIDATION', check_name, table_name,
        if(table_name = 'prior_facts',
           (SELECT count(*) FROM prior_facts), (SELECT count(*) FROM prior_customers)),
        violations, status = 'FAIL'
    FROM ({QUALITY_CHECKS})
    UNION ALL
    SELECT 'VALIDATION', 'unknown_customer', 'prior_facts', count(*),
        count(*) FILTER (customer_sk = -1), false
    FROM prior_facts)
SELECT check_name, check_category,
    CASE WHEN is_fatal THEN 'FAIL' WHEN failed > 0 THEN 'WARNING' ELSE 'PASS' END AS status,
    total::BIGINT AS records_total, (total - failed)::BIGINT AS records_passed,
    failed::BIGINT AS records_failed, table_name
FROM findings"""

CRITICAL_NULL_RATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, null_rows / nullif(row_count, 0) AS null_rate,
        if(null_rows = 0, 'PASS', 'FAIL') AS status
    FROM {table}"""
    for table, columns in {
        "pos_events": "transaction_id amount event_timestamp",
        "ecommerce_orders": "order_id total_amount event_timestamp",
        "prior_facts": "transaction_id total_amount created_at",
    }.items()
    for column in columns.split()
)

_FRESHNESS = " UNION ALL ".join(
    f"""SELECT 'freshness_hours', '{table}',
        (epoch_us(TIMESTAMPTZ '2026-03-01 01:00:00+00') - epoch_us(max(ingestion_timestamp)))
            / 3600000000
    FROM {table}"""
    for table in ("pos_events", "ecommerce_orders", "crm_customers", "erp_inventory")
)

QUALITY_METRICS = f"""
WITH measured(metric, table_name, metric_value) AS (
    SELECT 'quarantine_rate', 'pos_events', count(rejection_reason) / nullif(count(*), 0)
    FROM {validate_pos()}
    UNION ALL
    SELECT 'quarantine_rate', 'ecommerce_orders', count(rejection_reason) / nullif(count(*), 0)
    FROM {validate_orders()}
    UNION ALL
    SELECT 'duplicate_rate', 'prior_facts',
        (count(*) - count(DISTINCT transaction_id)) / nullif(count(*), 0)
    FROM prior_facts
    UNION ALL {_FRESHNESS})
SELECT *, if(CASE metric WHEN 'quarantine_rate' THEN metric_value < 0.01
                         WHEN 'duplicate_rate' THEN metric_value = 0
                         ELSE metric_value < 2 END, 'PASS', 'FAIL') AS status
FROM measured"""

SCD_INTERVAL_VIOLATIONS = """
WITH spans AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, coalesce(valid_to, 'infinity') AS ends
    FROM prior_customers),
flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM spans b WHERE b.customer_id = a.customer_id AND b.row_id <> a.row_id
            AND greatest(a.valid_from, b.valid_from) < least(a.ends, b.ends)) AS is_shared
    FROM spans a)
SELECT customer_id, count(*) FILTER (valid_to < valid_from) AS reversed_rows,
    count(*) FILTER (is_shared) AS overlapping_rows,
    count(*) FILTER (is_current = (valid_to IS NOT NULL)) AS wrong_flag_rows,
    count(*) FILTER (is_current) AS current_rows
FROM flagged GROUP BY customer_id
HAVING reversed_rows > 0 OR overlapping_rows > 0 OR wrong_flag_rows > 0 OR current_rows <> 1"""

FEED_GAPS = " UNION ALL ".join(
    f"""(WITH missed AS (
        SELECT t, t - {interval_seconds} * row_number() OVER (ORDER BY t) AS run
        FROM generate_series(epoch(TIMESTAMP '2026-02-01')::BIGINT,
            epoch(TIMESTAMP '2026-03-01 01:00:00')::BIGINT - {interval_seconds}, {interval_seconds}) AS due(t)
        WHERE t NOT IN (
            SELECT epoch(date_trunc('{unit}', make_timestamp(epoch_us(ingestion_timestamp))))
            FROM {table}))
    SELECT '{table}' AS table_name, to_timestamp(min(t)) AS gap_start,
        to_timestamp(max(t) + {interval_seconds}) AS gap_end, count(*) AS missed_loads
    FROM missed GROUP BY run)"""
    for table, unit, interval_seconds in [
        ("pos_events", "hour", 3600),
        ("ecommerce_orders", "hour", 3600),
        ("crm_customers", "day", 86400),
        ("erp_inventory", "day", 86400),
    ]
)

QUALITY_TREND = f"""
WITH load_days AS (
    SELECT source_system, {utc_date("ingestion_timestamp")} AS load_date, count(*) AS staged_rows,
        count(rejection_reason) AS rejected_rows,
        count(rejection_reason) / count(*) AS quarantine_rate
    FROM {validate_sales()} GROUP BY ALL)
SELECT *,
    lag(quarantine_rate) OVER (PARTITION BY source_system ORDER BY load_date) AS previous_rate,
    if(100 * rejected_rows < staged_rows, 'PASS', 'FAIL') AS status
FROM load_days"""

LAYER_ROW_COUNTS = f"""
SELECT 'CRM Raw' AS table_name, count(*) AS row_count FROM crm_customers
UNION ALL
SELECT unnest(['POS Raw', 'POS Clean', 'POS Quarantine']),
    unnest([count(*), count(*) FILTER (rejection_reason IS NULL), count(rejection_reason)])
FROM {validate_pos()}
UNION ALL
SELECT 'Fact Table', count(*) FROM {DEDUPLICATED_SALES}"""

REVENUE_RECONCILIATION = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, rejection_reason
                                 ORDER BY {desc_nulls_last(DEDUP_ORDER)}) AS place
    FROM {validate_sales()})
SELECT source_system,
    CASE WHEN rejection_reason IS NOT NULL THEN 'QUARANTINED'
         WHEN transaction_id IS NULL THEN 'NO_ID'
         WHEN place = 1 THEN 'LOADED' ELSE 'SUPERSEDED' END AS outcome,
    count(*) AS row_count, {money_sum("total_amount")} AS total_amount
FROM ranked GROUP BY 1, 2"""

DUPLICATE_SALES = f"""
SELECT transaction_id, count(*) AS deliveries,
    count(DISTINCT (customer_id, product_id, transaction_date, quantity, unit_price, total_amount,
                    source_system, created_at)) AS variants,
    CASE WHEN count(DISTINCT source_system) > 1 THEN 'CROSS_CHANNEL'
         WHEN variants > 1 THEN 'CORRECTION' ELSE 'REDELIVERY' END AS repeat_kind,
    min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM {CLEAN_SALES} WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING deliveries > 1"""

LATE_ARRIVALS_BY_STORE = f"""
WITH delays AS (
    SELECT store_id, event_timestamp,
        epoch_us(min(ingestion_timestamp)) - epoch_us(event_timestamp) AS micros
    FROM pos_events WHERE transaction_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY store_id, transaction_id, event_timestamp)
SELECT store_id, {utc_date("event_timestamp")} AS event_date, count(*) AS event_count,
    count(*) FILTER (micros > 86400000000) AS late_events,
    max(micros) / 3600000000 AS max_delay_hours
FROM delays GROUP BY ALL HAVING late_events > 0"""

MISSING_MASTER_RECORDS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {entity}_id AS missing_id, count(*) AS sale_rows,
        min(created_at) AS first_seen, max(created_at) AS last_seen
    FROM {CLEAN_SALES} ANTI JOIN {master_table} USING ({entity}_id)
    WHERE {entity}_id IS NOT NULL GROUP BY ALL"""
    for entity, master_table in {
        "customer": "crm_customers",
        "product": "erp_inventory",
    }.items()
)
