"""DuckDB reference SQL for the end-to-end jobs."""

from __future__ import annotations

from tillhouse.queries.dimensions_sql import SCD2_MERGE
from tillhouse.queries.ingestion_sql import (
    FILES,
    LOAD_CRM_CSV,
    LOAD_ECOMMERCE_JSON,
    LOAD_POS_JSON,
    TARGETS,
)
from tillhouse.queries.shared_sql import (
    FACT_COLUMNS,
    PRODUCTS,
    TRACKED_COLUMNS,
    DEDUPLICATED_SALES,
    clean,
    utc_date,
    top_row_per_key,
    desc_nulls_last,
    validate_orders,
    validate_pos,
    validate_sales,
    build_fact_rows,
    merge_fact,
    is_valid_at,
    versions,
    deduplicate_sales,
)

DAILY_RUN = f"""
WITH tills AS ({LOAD_POS_JSON}), web AS ({LOAD_ECOMMERCE_JSON}), exported AS ({LOAD_CRM_CSV})
SELECT * FROM {build_fact_rows(deduplicate_sales(clean(validate_sales("tills", "web"))), versions("exported"))}"""

DAILY_RUN_INCREMENTAL = DAILY_RUN

WAREHOUSE_BUILD = f"""
SELECT transaction_id, s.product_id, transaction_date, quantity, unit_price, total_amount,
    source_system, created_at, coalesce(v.customer_id, 'UNKNOWN') AS customer_id, loyalty_status,
    country, product_name, current_price
FROM {DEDUPLICATED_SALES} s
LEFT JOIN {versions()} v ON v.customer_id = s.customer_id AND {is_valid_at("v", "s.created_at")}
LEFT JOIN {PRODUCTS} p ON p.product_id = s.product_id"""

WAREHOUSE_REFRESH = f"SELECT * FROM {merge_fact(f'({SCD2_MERGE})')}"

_SALE_DEDUP_ORDER = desc_nulls_last(
    """created_at, source_system, total_amount, quantity, unit_price, transaction_date, product_id,
    customer_sk"""
)

WAREHOUSE_REPAIR = f"""
WITH mended AS (
    SELECT customer_id AS buyer, customer_sk AS found, valid_from,
        lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM {top_row_per_key("prior_customers", "customer_id, valid_from", f"customer_sk, {TRACKED_COLUMNS}")}),
judged AS (
    SELECT *,
        (SELECT min(customer_id) FROM prior_customers WHERE customer_sk = f.customer_sk) buyer,
        CASE WHEN incomplete THEN 'CRITICAL_NULL'
            WHEN row_number() OVER (
                PARTITION BY transaction_id, incomplete ORDER BY {_SALE_DEDUP_ORDER}) = 1
            THEN 'KEPT' ELSE 'DUPLICATE' END AS outcome
    FROM (SELECT *, total_amount IS NULL OR created_at IS NULL AS incomplete FROM prior_facts) f)
SELECT {FACT_COLUMNS}, outcome, if(outcome = 'KEPT', coalesce(found, -1), NULL) AS new_customer_sk,
    valid_from AS customer_valid_from, valid_to AS customer_valid_to
FROM judged s
LEFT JOIN mended v ON outcome = 'KEPT' AND v.buyer = s.buyer AND {is_valid_at("v", "s.created_at")}"""


def _star_checks(run_no: int) -> str:
    pos_events, orders, customers = (
        f"(FROM {name} WHERE run_no <= {run_no})"
        for name in ("tills", "web", "exported")
    )
    facts = build_fact_rows(
        deduplicate_sales(clean(validate_sales(pos_events, orders))),
        versions(customers),
    )
    return f"""SELECT {run_no},
        unnest(['unique_transaction_id', 'customer_foreign_key', 'critical_nulls',
            'unknown_customer']),
        'fact_transactions', count(*), unnest([0, 0, 0, count(*) FILTER (customer_sk = -1)]), false
    FROM {facts}
    UNION ALL
    SELECT {run_no}, 'scd_interval', 'dim_customers_scd2', count(*) + 1, 0, false
    FROM {versions(customers)}"""


AUDIT_TREND = f"""
WITH files AS MATERIALIZED (
    SELECT *, least(greatest({utc_date("landed_at")} - DATE '2026-02-28', 1), 4) AS run_no
    FROM {FILES}),
offered AS (SELECT file_path, run_no FROM files),
tills AS MATERIALIZED (FROM ({LOAD_POS_JSON}) JOIN offered USING (file_path)),
web AS MATERIALIZED (FROM ({LOAD_ECOMMERCE_JSON}) JOIN offered USING (file_path)),
exported AS MATERIALIZED (FROM ({LOAD_CRM_CSV}) JOIN offered USING (file_path)),
runs AS (SELECT unnest([1, 2, 3, 4]) AS run_no, folder, target_table FROM {TARGETS}),
judged AS (
    SELECT 'pos' AS folder, run_no, file_path, rejection_reason FROM {validate_pos("tills")}
    UNION ALL
    SELECT 'ecommerce', run_no, file_path, rejection_reason FROM {validate_orders("web")}),
findings(run_no, check_name, table_name, total, failed, is_fatal) AS (
    SELECT run_no, 'load', target_table, coalesce(sum(good_lines + bad_lines), 0),
        coalesce(sum(good_lines + bad_lines - rows_loaded), 0), bool_or(status = 'FAILED')
    FROM runs LEFT JOIN files USING (run_no, target_table) GROUP BY run_no, target_table
    UNION ALL
    SELECT run_no, 'cleanse', target_table, count(file_path), count(rejection_reason), false
    FROM runs LEFT JOIN judged USING (run_no, folder) WHERE folder IN ('pos', 'ecommerce')
    GROUP BY run_no, target_table
    UNION ALL
    {" UNION ALL ".join(map(_star_checks, (1, 2, 3, 4)))}),
rated AS (
    SELECT run_no::INT AS run_no, check_name, table_name,
        CASE WHEN is_fatal THEN 'FAIL' WHEN failed > 0 THEN 'WARNING' ELSE 'PASS' END AS status,
        total::BIGINT AS records_total, failed::BIGINT AS records_failed,
        records_failed / nullif(records_total, 0) AS failure_rate
    FROM findings)
SELECT *, lag(failure_rate) OVER w AS previous_rate,
    run_no - max(if(status = 'PASS', run_no, 0)) OVER w AS runs_without_pass
FROM rated WINDOW w AS (PARTITION BY check_name, table_name ORDER BY run_no)"""
