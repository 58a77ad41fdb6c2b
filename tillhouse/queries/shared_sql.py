"""Shared SQL fragments used to build the DuckDB reference queries.

The reference queries are deliberately simple and share no code with the Spark implementation,
so they provide an independent check of its results.
"""

from __future__ import annotations

TRACKED_COLUMNS = "first_name, last_name, email, loyalty_status, city, country"
FACT_COLUMNS = """transaction_id, customer_sk, product_id, transaction_date, quantity, unit_price,
    total_amount, source_system, created_at"""
IS_BLANK_STORE = (
    r"(store_id IS NULL OR regexp_full_match(store_id, '[\t-\r\x{85}\p{Z}]*'))"
)


def desc_nulls_last(columns: str) -> str:
    """Build ``DESC NULLS LAST`` sort expressions for the comma-separated ``columns``."""
    return ", ".join(
        f"{column.strip()} DESC NULLS LAST" for column in columns.split(",")
    )


def exact_sum(amount: str) -> str:
    """Sum ``amount`` using decimal arithmetic and round to cents."""
    return f"round(sum(CAST({amount} AS DECIMAL(30, 8))), 2)"


def money_sum(amount: str) -> str:
    """Cast the ``exact_sum`` of ``amount`` to a double."""
    return f"CAST({exact_sum(amount)} AS DOUBLE)"


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from ``timestamp``."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def is_valid_at(alias: str, timestamp: str) -> str:
    """Build a predicate that checks whether the SCD2 row ``alias`` is valid at ``timestamp``."""
    return f"{alias}.valid_from <= {timestamp} AND ({alias}.valid_to > {timestamp}) IS NOT FALSE"


def validate_pos(source: str = "pos_events") -> str:
    """Add a ``rejection_reason`` to POS events, which is null for valid rows."""
    return f"""(SELECT *, coalesce(
        if(customer_id IS NULL, 'NULL_CUSTOMER_ID', NULL),
        if({IS_BLANK_STORE}, 'EMPTY_STORE_ID', NULL),
        if(amount IS NULL, 'INVALID_AMOUNT', NULL),
        if(quantity IS NULL, 'INVALID_QUANTITY', NULL),
        if(amount < 0 AND event_type <> 'return', 'NEGATIVE_PURCHASE_AMOUNT', NULL),
        if(quantity < 1, 'INVALID_QUANTITY_RANGE', NULL),
        if(event_timestamp IS NULL, 'NULL_TIMESTAMP', NULL),
        if(transaction_date IS NULL, 'NULL_TRANSACTION_DATE', NULL),
        if(unit_price IS NULL OR (amount < 0 AND event_type IS NULL), 'UNKNOWN_REJECTION', NULL)
    ) AS rejection_reason FROM {source})"""


def validate_orders(source: str = "ecommerce_orders") -> str:
    """Add a ``rejection_reason`` to e-commerce orders, which is null for valid rows."""
    return f"""(SELECT *, coalesce(
        if(customer_id IS NULL, 'NULL_CUSTOMER_ID', NULL),
        if(order_id IS NULL, 'NULL_ORDER_ID', NULL),
        if(total_amount IS NULL, 'INVALID_AMOUNT', NULL),
        if(total_amount < 0, 'NEGATIVE_AMOUNT', NULL),
        if(quantity < 1, 'INVALID_QUANTITY', NULL),
        if(event_timestamp IS NULL, 'NULL_TIMESTAMP', NULL),
        if(quantity IS NULL, 'UNKNOWN_REJECTION', NULL)
    ) AS rejection_reason FROM {source})"""


def validate_sales(pos: str = "pos_events", orders: str = "ecommerce_orders") -> str:
    """Union all POS and e-commerce rows into a common schema, with their ``rejection_reason``."""
    return f"""(
        SELECT transaction_id, customer_id, product_id, transaction_date, quantity, unit_price,
            amount AS total_amount, 'pos' AS source_system, event_timestamp AS created_at,
            ingestion_timestamp, rejection_reason
        FROM {validate_pos(pos)}
        UNION ALL
        SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, total_amount,
            'ecommerce', event_timestamp, ingestion_timestamp, rejection_reason
        FROM {validate_orders(orders)})"""


def clean(validated_rows: str) -> str:
    """Keep the rows that passed validation and drop ``rejection_reason``."""
    return f"(SELECT * EXCLUDE (rejection_reason) FROM {validated_rows} WHERE rejection_reason IS NULL)"


def top_row_per_key(source: str, key: str, order_by: str) -> str:
    """Select the first row per ``key``, sorted by ``order_by`` descending with nulls last."""
    return f"(SELECT DISTINCT ON ({key}) * FROM {source} ORDER BY {key}, {desc_nulls_last(order_by)})"


DEDUP_ORDER = """ingestion_timestamp, created_at, source_system, total_amount, quantity,
    unit_price, transaction_date, product_id, customer_id"""


def deduplicate_sales(sales: str) -> str:
    """Keep the latest record per transaction ID, dropping rows with a null ID."""
    sales_with_id = f"(SELECT * FROM {sales} WHERE transaction_id IS NOT NULL)"
    return top_row_per_key(sales_with_id, "transaction_id", DEDUP_ORDER)


def deduplicate_snapshots(snapshots: str = "crm_customers") -> str:
    """Keep one snapshot per ``customer_id`` and ``updated_at``, dropping rows with null keys."""
    valid_snapshots = f"(SELECT * FROM {snapshots} WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)"
    return top_row_per_key(
        valid_snapshots,
        "customer_id, updated_at",
        f"ingestion_timestamp, {TRACKED_COLUMNS}",
    )


def flag_changes(snapshots: str) -> str:
    """Flag each customer's first snapshot (``is_first``) and tracked changes (``differs``)."""
    return f"""(SELECT *, row_number() OVER w = 1 AS is_first,
            [{TRACKED_COLUMNS}] IS DISTINCT FROM lag([{TRACKED_COLUMNS}]) OVER w AS differs
        FROM {snapshots} WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))"""


def build_scd2_rows(changes: str) -> str:
    """Convert changed snapshots into SCD2 dimension rows."""
    digest = "sha256(customer_id || '|' || epoch_us(updated_at))"
    return f"""(SELECT
            CAST(CAST('0x' || left({digest}, 16) AS UBIGINT) % {2**63} AS BIGINT) AS customer_sk,
            customer_id, {TRACKED_COLUMNS}, updated_at AS valid_from,
            lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
        FROM {changes} WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))"""


def versions(snapshots: str = "crm_customers") -> str:
    """Build the SCD2 customer history from CRM snapshots."""
    return build_scd2_rows(
        f"(SELECT * FROM {flag_changes(deduplicate_snapshots(snapshots))} WHERE differs)"
    )


def build_fact_rows(sales: str, customer_dim: str) -> str:
    """Build fact rows from deduplicated sales, looking up surrogate keys in ``customer_dim``."""
    joined_sales = f"""(SELECT s.*, coalesce(v.customer_sk, -1) AS customer_sk, v.valid_from
        FROM {sales} s LEFT JOIN {customer_dim} v
        ON v.customer_id = s.customer_id AND {is_valid_at("v", "s.created_at")})"""
    return f"""(SELECT {FACT_COLUMNS}, customer_id, valid_from AS customer_valid_from
        FROM {top_row_per_key(joined_sales, "transaction_id", "valid_from, customer_sk")})"""


def merge_fact(customer_dim: str) -> str:
    """Select the prior facts with staged sales upserted, using keys from ``customer_dim``."""
    return f"""(WITH batch AS MATERIALIZED {build_fact_rows(DEDUPLICATED_SALES, customer_dim)}
        SELECT {FACT_COLUMNS}, customer_valid_from,
            if(transaction_id IN (SELECT transaction_id FROM prior_facts), 'UPDATED', 'INSERTED')
                AS action
        FROM batch
        UNION ALL
        SELECT {FACT_COLUMNS}, NULL, 'KEPT'
        FROM prior_facts ANTI JOIN batch USING (transaction_id))"""


CLEAN_SALES = clean(validate_sales())
DEDUPLICATED_SALES = deduplicate_sales(CLEAN_SALES)
PRODUCTS = f"""(SELECT product_id, product_name, price AS current_price,
        last_updated AS latest_update
    FROM {top_row_per_key("erp_inventory", "product_id",
                    "last_updated, store_id, ingestion_timestamp, price, product_name")})"""
