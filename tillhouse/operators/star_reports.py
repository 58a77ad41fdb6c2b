"""Reports on the stored star schema, in which a return has a negative amount."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.money import sum_cents, sum_money, cents_to_amount
from tillhouse.operators.customers import UNKNOWN
from tillhouse.operators.skew import lookup_join


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count by ``transaction_date``."""
    return facts.groupBy("transaction_date").agg(
        sum_money("total_amount").alias("daily_revenue"),
        expr("count(*) AS transaction_count"),
    )


def get_sales_for_day(facts: DataFrame, day: date) -> DataFrame:
    """Return one day's sales, selecting only the dashboard columns."""
    return facts.filter(col("transaction_date") == day).select(
        "transaction_id", "total_amount", "customer_sk"
    )


def get_sales_for_month(
    facts: DataFrame, year: int, month: int, preview_rows: int | None = None
) -> DataFrame:
    """Return one calendar month's sales, limited to ``preview_rows`` rows if given."""
    last_day = date(year, month, calendar.monthrange(year, month)[1])
    sales = facts.filter(
        col("transaction_date").between(last_day.replace(day=1), last_day)
    )
    return sales if preview_rows is None else sales.limit(preview_rows)


def high_spend_customers(
    facts: DataFrame, dim_customers: DataFrame, threshold: float = 1000
) -> DataFrame:
    """Return the customer versions whose total spend exceeds ``threshold``."""
    spend = facts.groupBy("customer_sk").agg(
        sum_money("total_amount").alias("total_spend")
    )
    names = dim_customers.select(
        "customer_sk", "customer_id", "first_name", "last_name"
    )
    return lookup_join(
        names, spend.filter(col("total_spend") > threshold), ["customer_sk"], "inner"
    )


def recent_sales_enriched(
    facts: DataFrame, dim_customers: DataFrame, start_date: date
) -> DataFrame:
    """Return sales on or after ``start_date`` with point-in-time customer attributes."""
    recent_sales = facts.filter(col("transaction_date") >= start_date)
    return lookup_join(recent_sales, dim_customers, ["customer_sk"], "inner")


def sales_by_tier(facts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Aggregate sales by loyalty tier at the time of purchase, counting each sale exactly once."""
    version_totals = facts.groupBy("customer_sk").agg(
        expr("count(*) AS sales"),
        expr("sum(quantity) AS quantity"),
        sum_cents("total_amount").alias("cents"),
    )
    tiers = dim_customers.groupBy("customer_sk").agg(
        expr("max(loyalty_status) AS tier"), expr("true AS is_known")
    )
    return (
        version_totals.join(tiers, "customer_sk", "left")
        .groupBy(expr(f"IF(is_known, tier, '{UNKNOWN}') AS loyalty_status"))
        .agg(
            expr("sum(sales) AS transaction_count"),
            expr("sum(quantity) AS total_quantity"),
            cents_to_amount(F.sum("cents")).alias("revenue"),
        )
    )


def partition_ranges(facts: DataFrame) -> DataFrame:
    """Return the row count and min/max of the clustering columns for each date partition."""
    return facts.groupBy("transaction_date").agg(
        expr("count(*) AS row_count"),
        *(
            expr(f"{agg_func}({column}) AS {agg_func}_{column}")
            for column in ("customer_sk", "product_id")
            for agg_func in ("min", "max")
        ),
    )


def control_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per channel so that downstream consumers can reconcile an export."""
    return facts.groupBy("source_system").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT transaction_id) AS distinct_ids"),
        expr("sum(quantity) AS total_quantity"),
        sum_money("total_amount").alias("total_amount"),
        expr("min(created_at) AS first_sale"),
        expr("max(created_at) AS last_sale"),
    )
