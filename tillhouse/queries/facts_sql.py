"""DuckDB reference SQL for the fact queries."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    DEDUP_ORDER,
    FACT_COLUMNS,
    CLEAN_SALES,
    DEDUPLICATED_SALES,
    utc_date,
    top_row_per_key,
    build_fact_rows,
    merge_fact,
    money_sum,
    versions,
)

CONFORM_SALES = f"SELECT * FROM {CLEAN_SALES}"

FACT_TRANSACTIONS = f"SELECT * FROM {build_fact_rows(DEDUPLICATED_SALES, versions())}"

FACT_MERGE_UPSERT = (
    f"SELECT {FACT_COLUMNS}, action FROM {merge_fact('prior_customers')}"
)

FACT_INCREMENTAL_DAY = f"""
SELECT {FACT_COLUMNS} FROM ({FACT_MERGE_UPSERT})
WHERE action = 'INSERTED' AND transaction_date = DATE '2026-02-15'"""

FACT_BACKFILL = f"""
WITH deliveries AS MATERIALIZED (
    SELECT *, {utc_date("ingestion_timestamp")} AS load_date,
        min({utc_date("ingestion_timestamp")}) OVER (PARTITION BY transaction_id) AS first_date
    FROM {CLEAN_SALES} WHERE transaction_id IS NOT NULL),
batches AS (
    SELECT load_date, count(*) AS delivered,
        count(DISTINCT transaction_id) FILTER (first_date = load_date) AS inserted,
        count(DISTINCT transaction_id) FILTER (first_date < load_date) AS updated
    FROM deliveries GROUP BY ALL),
so_far AS (
    SELECT b.load_date, d.* EXCLUDE (load_date)
    FROM batches b JOIN deliveries d ON d.load_date <= b.load_date),
states AS (
    SELECT load_date, count(*) AS fact_rows, {money_sum("total_amount")} AS fact_revenue
    FROM {top_row_per_key("so_far", "load_date, transaction_id", DEDUP_ORDER)} GROUP BY ALL)
SELECT * FROM batches JOIN states USING (load_date)"""

FACT_PARTITIONED_REWRITE = """
SELECT transaction_date, count(*) AS row_count,
    min(customer_sk) AS min_customer_sk, max(customer_sk) AS max_customer_sk,
    min(product_id) AS min_product_id, max(product_id) AS max_product_id
FROM prior_facts GROUP BY ALL"""

FACT_EXPORT_PARQUET = f"""
SELECT source_system, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
    sum(quantity)::BIGINT AS total_quantity, {money_sum("total_amount")} AS total_amount,
    min(created_at) AS first_sale, max(created_at) AS last_sale
FROM prior_facts GROUP BY source_system"""

DECLARED_TABLE_LOAD = f"""
WITH loads AS (
    SELECT source_system, ingestion_timestamp, count(*) AS rows_offered,
        count(*) - count(transaction_id) AS null_ids
    FROM {CLEAN_SALES} GROUP BY ALL)
SELECT source_system, ingestion_timestamp, if(null_ids > 0, 'REFUSED', 'ACCEPTED') AS status,
    rows_offered, null_ids, if(null_ids > 0, 0, rows_offered) AS rows_stored
FROM loads"""

DAILY_SALES_SUMMARY = f"""
SELECT transaction_date, {money_sum("total_amount")} AS daily_revenue, count(*) AS transaction_count
FROM prior_facts GROUP BY ALL"""

DAILY_SALES_SUMMARY_REFRESH = f"""
WITH fact AS MATERIALIZED ({FACT_MERGE_UPSERT}),
touched AS (
    SELECT transaction_date FROM fact WHERE action <> 'KEPT'
    UNION
    SELECT transaction_date FROM prior_facts
    WHERE transaction_id IN (SELECT transaction_id FROM fact WHERE action = 'UPDATED')),
totals AS (
    SELECT transaction_date, {money_sum("total_amount")} AS daily_revenue, count(*) AS transaction_count
    FROM fact GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM touched t
                  WHERE t.transaction_date IS NOT DISTINCT FROM s.transaction_date) AS refreshed
FROM totals s"""
