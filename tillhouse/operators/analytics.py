"""Reports on the analytics dataset, where returns are positive amounts flagged by ``is_return``.

Reports count every input row unless they state that they deduplicate. Apply
``get_latest_transactions`` first to count each transaction once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, trunc

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.functions.money import sum_cents, sum_money, cents_to_amount
from tillhouse.functions.utc import utc_midnight
from tillhouse.operators.intervals import join_valid_versions
from tillhouse.operators.ranking import latest_per_key, top_n_per_key
from tillhouse.operators.skew import lookup_join

_SIGNED_AMOUNT = "IF(is_return, -sale_amount, sale_amount)"
# Only used to make deduplication deterministic for rows with the same ingestion timestamp.
_TIE_BREAKERS = (
    "sale_date",
    "sale_amount",
    "quantity",
    "product_id",
    "customer_id",
    "is_return",
)


def get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest ingested row per transaction id. Null ids are treated as a single key."""
    return latest_per_key(
        transactions, ["transaction_id"], ["ingestion_timestamp", *_TIE_BREAKERS]
    )


def compute_net_sales(transactions: DataFrame) -> DataFrame:
    """Deduplicate, drop undated rows and add ``net``: negative for returns, 0 for null amounts."""
    dated_sales = get_latest_transactions(transactions).filter("sale_date IS NOT NULL")
    return dated_sales.withColumn("net", expr(f"coalesce({_SIGNED_AMOUNT}, 0)"))


def top_products(transactions: DataFrame, year: int, count: int = 5) -> DataFrame:
    """Return the top products by total sale amount for a year. Returns count as sales."""
    totals = (
        transactions.filter(_in_year(year))
        .groupBy("product_id")
        .agg(
            expr("sum(quantity) AS total_quantity_sold"),
            sum_money("sale_amount").alias("total_sale_amount"),
        )
    )
    return totals.orderBy(
        desc("total_sale_amount"), asc_nulls_last("product_id")
    ).limit(count)


def monthly_growth(transactions: DataFrame, year: int) -> DataFrame:
    """Compute a year's monthly sales and percentage growth over the previous month with sales."""
    monthly_totals = (
        transactions.filter(_in_year(year))
        .groupBy(trunc("sale_date", "month").alias("first_day"))
        .agg(sum_money("sale_amount").alias("total_sale_amount"))
    )
    # Use decimals so that growth exactly halfway between two hundredths rounds correctly.
    amount = "CAST(total_sale_amount AS DECIMAL(20, 2))"
    prev_amount = f"lag({amount}) OVER (ORDER BY first_day)"
    growth = f"round(try_divide(100 * ({amount} - {prev_amount}), {prev_amount}), 2)"
    return monthly_totals.selectExpr(
        "CAST(first_day AS STRING) AS month",
        "total_sale_amount",
        f"double({growth}) AS mom_percentage_growth",
    ).orderBy("month")


def high_value_tier_customers(
    transactions: DataFrame,
    profiles: DataFrame,
    tier: str = "Gold",
    threshold: float = 100,
) -> DataFrame:
    """Count the active customers in ``tier`` with at least one purchase above ``threshold``."""
    members = profiles.filter("is_active").filter(col("loyalty_tier") == tier)
    purchases = transactions.filter("NOT is_return").filter(
        col("sale_amount") > threshold
    )
    buyers = purchases.select("customer_id").distinct()
    tier_buyers = buyers.join(
        members.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return tier_buyers.agg(F.count("*").alias(f"distinct_{tier.lower()}_customers"))


def customer_lifetime_value(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each customer's all-time sales net of returns, in descending order.

    A customer's sales are counted again for each duplicate profile row. Multiplying by the
    profile row count gives that result without a join fan-out.
    """
    net_spend = transactions.groupBy("customer_id").agg(
        sum_cents(_SIGNED_AMOUNT).alias("cents")
    )
    joined = (
        profiles.groupBy("customer_id", "country")
        .count()
        .join(net_spend, "customer_id")
    )
    return joined.select(
        "customer_id",
        "country",
        cents_to_amount(expr("cents * count")).alias("clv_amount"),
    ).orderBy(desc("clv_amount"), "customer_id", "country")


def top_products_by_country(
    transactions: DataFrame, profiles: DataFrame, year: int, count: int = 5
) -> DataFrame:
    """Return each country's top products for a year by deduplicated sales net of returns."""
    totals = (
        _net_sales_with_country(transactions, profiles)
        .filter(_in_year(year))
        .filter("product_id IS NOT NULL")
        .groupBy("country", "product_id")
        .agg(sum_money("net").alias("net_amount"), expr("count(*) AS sale_count"))
    )
    order_by = ["net_amount DESC", "product_id"]
    ranked = top_n_per_key(totals, ["country"], order_by, count, "product_rank")
    return ranked.select(
        "country", "product_rank", "product_id", "net_amount", "sale_count"
    )


def net_growth_by_country(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth per country from deduplicated sales net of returns."""
    monthly_totals = (
        _net_sales_with_country(transactions, profiles)
        .groupBy("country", trunc("sale_date", "month").alias("sale_month"))
        .agg(sum_money("net").alias("net_amount"))
    )
    prev_amount = "lag(net_amount) OVER (PARTITION BY country ORDER BY sale_month)"
    return monthly_totals.selectExpr(
        "*",
        f"try_divide(100 * (net_amount - {prev_amount}), {prev_amount}) AS growth_percent",
    )


def join_customer_versions(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each sale to every customer version valid at midnight UTC on its sale date.

    Unmatched sales get surrogate key -1.
    """
    as_of = utc_midnight("sale_date").alias("_at")
    sales = transactions.select(
        "transaction_id", "customer_id", "sale_date", "sale_amount", as_of
    )
    versions = dimension.select(
        "customer_id",
        "customer_sk",
        "loyalty_status",
        "country",
        "valid_from",
        "valid_to",
    )
    return (
        join_valid_versions(sales, versions, "customer_id", "_at")
        .withColumn("customer_sk", expr(f"coalesce(customer_sk, {UNKNOWN_KEY})"))
        .drop("_at", "valid_from", "valid_to")
    )


def _in_year(year: int) -> Column:
    return col("sale_date").between(date(year, 1, 1), date(year, 12, 31))


def _net_sales_with_country(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    countries = profiles.groupBy("customer_id").agg(expr("max(country) AS country"))
    return lookup_join(
        compute_net_sales(transactions),
        countries,
        ["customer_id"],
        key_source=transactions,
    )
