"""DuckDB SQL equivalents of the dimension queries, excluding run timestamp columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tillhouse.queries.shared_sql import (
    PRODUCTS,
    TRACKED_COLUMNS,
    DEDUPLICATED_SALES,
    build_scd2_rows,
    flag_changes,
    utc_date,
    top_row_per_key,
    deduplicate_snapshots,
    is_valid_at,
    versions,
)

_CURRENT_ROWS = (
    "SELECT 1 FROM prior_customers p WHERE p.customer_id = s.customer_id AND is_current"
)
_SAME_VALUES = " AND ".join(
    f"p.{c} IS NOT DISTINCT FROM s.{c}" for c in TRACKED_COLUMNS.split(", ")
)

DIM_CUSTOMERS_SCD2 = f"SELECT * FROM {versions()}"

CHANGED_CUSTOMERS = f"""
SELECT customer_id, {TRACKED_COLUMNS}, updated_at,
    if(EXISTS ({_CURRENT_ROWS}), 'CHANGED', 'NEW') AS change_type
FROM {top_row_per_key(deduplicate_snapshots(), "customer_id", "updated_at")} s
WHERE NOT EXISTS ({_CURRENT_ROWS} AND {_SAME_VALUES})"""

SCD2_MERGE = f"""
WITH fresh AS (
    SELECT * FROM {deduplicate_snapshots()} s
    WHERE NOT EXISTS (SELECT 1 FROM prior_customers p
                      WHERE p.customer_id = s.customer_id AND p.valid_from >= s.updated_at)),
opening AS (
    SELECT * FROM {flag_changes("fresh")} s
    WHERE if(is_first, NOT EXISTS ({_CURRENT_ROWS} AND {_SAME_VALUES}), differs)),
added AS MATERIALIZED {build_scd2_rows("opening")},
closing AS (SELECT customer_id AS closed_id, min(valid_from) AS closed_at FROM added GROUP BY ALL)
SELECT *, 'INSERTED' AS action FROM added
UNION ALL
SELECT customer_sk, customer_id, {TRACKED_COLUMNS}, valid_from, coalesce(closed_at, valid_to),
    is_current AND closed_at IS NULL, if(closed_at IS NULL, 'KEPT', 'EXPIRED')
FROM prior_customers LEFT JOIN closing ON closed_id = customer_id AND is_current"""

SCD2_LATE_REPAIR = f"""
WITH early AS (
    SELECT * FROM crm_customers WHERE ingestion_timestamp < TIMESTAMPTZ '2026-02-28 00:00:00+00')
SELECT s.transaction_id, s.customer_id, s.created_at,
    o.valid_from AS old_valid_from, n.valid_from AS new_valid_from,
    o.loyalty_status AS old_loyalty_status, n.loyalty_status AS new_loyalty_status
FROM {DEDUPLICATED_SALES} s
LEFT JOIN {versions("early")} o ON o.customer_id = s.customer_id AND {is_valid_at("o", "s.created_at")}
LEFT JOIN {versions()} n ON n.customer_id = s.customer_id AND {is_valid_at("n", "s.created_at")}
WHERE o.valid_from IS DISTINCT FROM n.valid_from
    OR o.loyalty_status IS DISTINCT FROM n.loyalty_status"""

DIM_PRODUCT_SCD1 = f"SELECT * FROM {PRODUCTS}"

CUSTOMER_HISTORY = """
SELECT customer_id,
    (SELECT 1 + count(DISTINCT e.valid_from) FROM prior_customers e
     WHERE e.customer_id = p.customer_id AND e.valid_from < p.valid_from)::INT AS version_no,
    loyalty_status, valid_from, valid_to, is_current
FROM prior_customers p"""

CUSTOMERS_AS_OF = f"""
WITH valid_then AS (
    SELECT * FROM prior_customers p WHERE {is_valid_at("p", "TIMESTAMPTZ '2025-01-01 00:00:00+00'")})
SELECT customer_id, customer_sk, {TRACKED_COLUMNS}, valid_from
FROM {top_row_per_key("valid_then", "customer_id", f"valid_from, customer_sk, {TRACKED_COLUMNS}")}"""

TIER_TRANSITIONS = f"""
WITH steps AS (
    SELECT *, row_number() OVER w AS step, lag(loyalty_status) OVER w AS from_tier
    FROM {top_row_per_key("prior_customers", "customer_id, valid_from", "customer_sk, loyalty_status")}
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT date_trunc('quarter', {utc_date("valid_from")})::DATE AS quarter_start, from_tier,
    loyalty_status AS to_tier, count(DISTINCT customer_id) AS customers
FROM steps WHERE step > 1 AND from_tier IS DISTINCT FROM loyalty_status GROUP BY ALL"""

VANISHED_CUSTOMERS = f"""
WITH loads AS (
    SELECT ingestion_timestamp AS loaded_at, quantile_disc(
        {utc_date("if(updated_at > ingestion_timestamp, ingestion_timestamp, updated_at)")},
        0.99) AS day
    FROM crm_customers GROUP BY ALL),
dated AS (
    SELECT loaded_at, if(EXISTS (FROM loads e WHERE e.loaded_at < l.loaded_at AND e.day > l.day),
        day, {utc_date("loaded_at")}) AS exported
    FROM loads l)
SELECT customer_id, max(exported) AS last_exported,
    ((SELECT max(exported) FROM dated) - max(exported))::INT AS days_absent
FROM crm_customers JOIN dated ON loaded_at = ingestion_timestamp
WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING max(exported) + 3 <= (SELECT max(exported) FROM dated)"""

LINKED_CUSTOMER_ACCOUNTS = f"""
WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS address
    FROM crm_customers WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM used a JOIN used b USING (address) WHERE address <> ''),
reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM used
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = member)
SELECT customer_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached GROUP BY ALL"""
