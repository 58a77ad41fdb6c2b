"""DuckDB reference SQL for the business reports."""

from __future__ import annotations

from tillhouse.queries.shared_sql import (
    PRODUCTS,
    DEDUPLICATED_SALES,
    exact_sum,
    top_row_per_key,
    money_sum,
    is_valid_at,
)

_DEDUP_ORDER = """ingestion_timestamp, sale_date, sale_amount, quantity, product_id, customer_id,
    is_return"""
_SIGNED_AMOUNT = "if(is_return, -sale_amount, sale_amount)"


def _top_products_sql(sales: str) -> str:
    return f"""
    SELECT product_id, sum(quantity)::BIGINT AS total_quantity_sold,
        {money_sum("sale_amount")} AS total_sale_amount
    FROM {sales} WHERE year(sale_date) = 2024 GROUP BY ALL
    ORDER BY 3 DESC NULLS LAST, 1 NULLS LAST LIMIT 5"""


def _monthly_growth_sql(sales: str) -> str:
    return f"""
    WITH totals AS (
        SELECT strftime(sale_date, '%Y-%m-01') AS month,
            (100 * {exact_sum("sale_amount")})::HUGEINT AS cents
        FROM {sales} WHERE year(sale_date) = 2024 GROUP BY ALL),
    pairs AS (
        SELECT t.*, nullif(p.cents, 0) AS base
        FROM totals t ASOF LEFT JOIN totals p ON t.month > p.month)
    SELECT month, cents / 100 AS total_sale_amount,
        sign(cents - base) * sign(base)
            * ((20000 * abs(cents - base) + abs(base)) // (2 * abs(base))) / 100
            AS mom_percentage_growth
    FROM pairs ORDER BY month"""


def _gold_customers_sql(sales: str) -> str:
    return f"""
    SELECT count(customer_id) AS distinct_gold_customers FROM (
        SELECT customer_id FROM customer_profiles WHERE is_active AND loyalty_tier = 'Gold'
        INTERSECT
        SELECT customer_id FROM {sales} WHERE NOT is_return AND sale_amount > 100)"""


def _lifetime_value_sql(sales: str) -> str:
    return f"""
    SELECT customer_id, country, {money_sum(_SIGNED_AMOUNT)} AS clv_amount
    FROM customer_profiles JOIN {sales} USING (customer_id) GROUP BY ALL
    ORDER BY 3 DESC NULLS LAST, 1"""


DEDUP_LATE_ARRIVALS = (
    f"FROM {top_row_per_key('sale_transactions', 'transaction_id', _DEDUP_ORDER)}"
)

TOP_PRODUCTS = _top_products_sql("sale_transactions")

MONTHLY_GROWTH = _monthly_growth_sql("sale_transactions")

HIGH_VALUE_TIER_CUSTOMERS = _gold_customers_sql("sale_transactions")

CUSTOMER_LIFETIME_VALUE = _lifetime_value_sql("sale_transactions")

ANALYTICS_REPORT_RUN = f"WITH latest AS MATERIALIZED ({DEDUP_LATE_ARRIVALS}) " + " UNION ALL ".join(
    f"SELECT '{report_name}' AS report, count(*) AS row_count, {money_sum(control_column)} AS control_total "
    f"FROM ({report_sql})"
    for report_name, report_sql, control_column in [
        ("dedup_late_arrivals", "FROM latest", "sale_amount"),
        ("top_products", _top_products_sql("latest"), "total_sale_amount"),
        ("monthly_growth", _monthly_growth_sql("latest"), "total_sale_amount"),
        (
            "high_value_tier_customers",
            _gold_customers_sql("latest"),
            "distinct_gold_customers",
        ),
        ("customer_lifetime_value", _lifetime_value_sql("latest"), "clv_amount"),
    ]
)

NET_SALES = f"""(
    SELECT *, coalesce({_SIGNED_AMOUNT}, 0) AS net,
        (SELECT max(country) FROM customer_profiles p WHERE p.customer_id = s.customer_id)
            AS country
    FROM ({DEDUP_LATE_ARRIVALS}) s WHERE sale_date IS NOT NULL)"""

TOP_PRODUCTS_BY_COUNTRY = f"""
WITH totals AS (
    SELECT country, product_id, {money_sum("net")} AS net_amount, count(*) AS sale_count
    FROM {NET_SALES} WHERE year(sale_date) = 2024 AND product_id IS NOT NULL GROUP BY ALL)
SELECT country, (rank() OVER w)::INT AS product_rank, product_id, net_amount, sale_count
FROM totals WINDOW w AS (PARTITION BY country ORDER BY net_amount DESC, product_id)
QUALIFY product_rank <= 5"""

NET_GROWTH_BY_COUNTRY = f"""
WITH totals AS (
    SELECT country, date_trunc('month', sale_date)::DATE AS sale_month, {money_sum("net")} AS net_amount
    FROM {NET_SALES} GROUP BY ALL)
SELECT *, 100 * (net_amount - lag(net_amount) OVER w) / nullif(lag(net_amount) OVER w, 0)
    AS growth_percent
FROM totals WINDOW w AS (PARTITION BY country ORDER BY sale_month)"""

JOIN_POINT_IN_TIME = f"""
SELECT transaction_id, s.customer_id, sale_date, sale_amount,
    coalesce(customer_sk, -1) AS customer_sk, loyalty_status, country
FROM (SELECT *, to_timestamp(epoch(sale_date)) AS sold_at FROM sale_transactions) s
LEFT JOIN prior_customers v ON v.customer_id = s.customer_id AND {is_valid_at("v", "sold_at")}"""

FACTS_WITH_PRODUCT = f"""
SELECT transaction_id, f.product_id, transaction_date, quantity, unit_price, total_amount,
    p.product_id IS NOT NULL AS product_known, product_name, current_price
FROM prior_facts f LEFT JOIN {PRODUCTS} p ON p.product_id = f.product_id"""

FACTS_FOR_DAY = """
SELECT transaction_id, total_amount, customer_sk
FROM prior_facts WHERE transaction_date = DATE '2026-01-15'"""

FACTS_FOR_MONTH = (
    "SELECT * FROM prior_facts WHERE strftime(transaction_date, '%Y-%m') = '2026-01'"
)

HIGH_SPEND_CUSTOMERS = f"""
SELECT * FROM (
    SELECT customer_sk, customer_id, first_name, last_name,
        (SELECT {money_sum("total_amount")} FROM prior_facts f WHERE f.customer_sk = v.customer_sk)
            AS total_spend
    FROM prior_customers v)
WHERE total_spend > 1000"""

RECENT_SALES_ENRICHED = """
SELECT * FROM prior_facts JOIN prior_customers USING (customer_sk)
WHERE year(transaction_date) >= 2026"""

SALES_BY_TIER_AT_PURCHASE = f"""
WITH tiered AS (
    SELECT *, (SELECT if(count(*) = 0, 'UNKNOWN', max(loyalty_status)) FROM prior_customers v
               WHERE v.customer_sk = f.customer_sk) AS loyalty_status
    FROM prior_facts f)
SELECT loyalty_status, count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
    {money_sum("total_amount")} AS revenue
FROM tiered GROUP BY ALL"""

STOCK_COVER = f"""
WITH stock AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS stock_units
    FROM {top_row_per_key("erp_inventory", "product_id, store_id",
                    "last_updated, ingestion_timestamp, quantity")}
    WHERE product_id IS NOT NULL GROUP BY ALL),
sold AS (
    SELECT product_id, sum(quantity * if(total_amount < 0, -1, 1))::BIGINT AS units
    FROM {DEDUPLICATED_SALES} WHERE transaction_date BETWEEN DATE '2026-02-22' AND DATE '2026-02-28'
    GROUP BY ALL)
SELECT product_id, stock_units, coalesce(units, 0) AS units_sold,
    if(units > 0, 7 * stock_units / units, NULL) AS days_of_cover
FROM stock LEFT JOIN sold USING (product_id)"""
