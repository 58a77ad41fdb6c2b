"""Business reports on the analytics dataset and the prior star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import analytics, products, star_reports
from tillhouse.operators.sales import clean_sales, deduplicate_sales
from tillhouse.plans.publish import publish_reports
from tillhouse.sources.datasets import read_table, read_tables, read_staged_sales
from tillhouse.sources.warehouse import Warehouse

YEAR = 2024
SLICE_DAY = date(2026, 1, 15)
RECENT_SINCE = date(2026, 1, 1)
STOCK_DAY = date(2026, 2, 28)


def top_products(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return the top five products by sale amount for ``year``."""
    return analytics.top_products(
        read_table(spark, data_dir, "sale_transactions"), year
    )


def monthly_growth(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute month-over-month sales growth for ``year``."""
    return analytics.monthly_growth(
        read_table(spark, data_dir, "sale_transactions"), year
    )


def high_value_tier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active Gold customers with at least one purchase above 100."""
    return analytics.high_value_tier_customers(
        *_read_sales_and_profiles(spark, data_dir)
    )


def dedup_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested row for each transaction."""
    return analytics.get_latest_transactions(
        read_table(spark, data_dir, "sale_transactions")
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value as total sales minus returns."""
    return analytics.customer_lifetime_value(*_read_sales_and_profiles(spark, data_dir))


def run_analytics_reports(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Publish the five reports above from deduplicated sales and return their control totals."""
    return publish_reports(
        Warehouse.temporary(spark), *_read_sales_and_profiles(spark, data_dir), year
    )


def rank_top_products_by_country(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Rank each country's top five products by net revenue for ``year``."""
    return analytics.top_products_by_country(
        *_read_sales_and_profiles(spark, data_dir), year
    )


def compute_net_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue growth per country across all years."""
    return analytics.net_growth_by_country(*_read_sales_and_profiles(spark, data_dir))


def join_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical sale to the prior customer versions valid on the sale date."""
    sales, customer_dim = read_tables(
        spark, data_dir, "sale_transactions", "prior_customers"
    )
    return analytics.join_customer_versions(sales, customer_dim)


def enrich_facts_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich prior sales with the current product name and price, keeping unmatched rows."""
    facts, inventory = read_tables(spark, data_dir, "prior_facts", "erp_inventory")
    sales = facts.drop("customer_sk", "source_system", "created_at")
    return products.enrich_with_products(
        sales, products.get_current_products(inventory)
    ).select(*sales.columns, "product_known", "product_name", "current_price")


def get_facts_for_day(
    spark: SparkSession, data_dir: str, day: date = SLICE_DAY
) -> DataFrame:
    """Return prior sales for ``day``, selecting only the columns a dashboard needs."""
    return star_reports.get_sales_for_day(
        read_table(spark, data_dir, "prior_facts"), day
    )


def get_facts_for_month(
    spark: SparkSession,
    data_dir: str,
    day: date = SLICE_DAY,
    preview_rows: int | None = None,
) -> DataFrame:
    """Return prior sales for the month of ``day``, optionally limited to ``preview_rows``."""
    facts = read_table(spark, data_dir, "prior_facts")
    return star_reports.get_sales_for_month(facts, day.year, day.month, preview_rows)


def find_high_spend_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions whose total spend exceeds 1,000."""
    return star_reports.high_spend_customers(
        *_read_prior_facts_and_customers(spark, data_dir)
    )


def enrich_recent_sales(
    spark: SparkSession, data_dir: str, start_date: date = RECENT_SINCE
) -> DataFrame:
    """Enrich recent sales with customer attributes as of the time of sale."""
    return star_reports.recent_sales_enriched(
        *_read_prior_facts_and_customers(spark, data_dir), start_date
    )


def aggregate_sales_by_tier_at_purchase(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Aggregate sales by the customer's loyalty tier at the time of purchase."""
    return star_reports.sales_by_tier(*_read_prior_facts_and_customers(spark, data_dir))


def stock_cover(
    spark: SparkSession, data_dir: str, end_date: date = STOCK_DAY
) -> DataFrame:
    """Compute days of stock cover per product from sales in the week ending on ``end_date``."""
    sales = deduplicate_sales(clean_sales(*read_staged_sales(spark, data_dir)))
    return products.compute_stock_cover(
        read_table(spark, data_dir, "erp_inventory"), sales, end_date
    )


def _read_sales_and_profiles(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "sale_transactions", "customer_profiles")


def _read_prior_facts_and_customers(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "prior_facts", "prior_customers")
