"""Approximate and model-based queries: sketches, forecasts and customer segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.customer_value import forecast_customer_value
from tillhouse.models.revenue import forecast_daily_revenue
from tillhouse.models.segments import segment_customers
from tillhouse.operators import sketches
from tillhouse.operators.analytics import compute_net_sales
from tillhouse.operators.cleansing import POS, is_clean
from tillhouse.plans.publish import publish
from tillhouse.sources.datasets import read_table
from tillhouse.sources.warehouse import Warehouse

FORECAST_FROM = date(2025, 1, 1)
SEGMENTS_AS_OF = date(2025, 4, 1)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct buyers by day, month and overall."""
    daily_sketches = sketches.build_daily_buyer_sketches(
        read_table(spark, data_dir, "sale_transactions")
    )
    return sketches.estimate_buyers_by_period(
        publish(Warehouse.temporary(spark), "daily_buyers", daily_sketches)
    )


def approx_load_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's median and tail latency from sale to ingestion."""
    return sketches.estimate_load_delay_percentiles(
        read_table(spark, data_dir, "pos_events")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear in at least 0.1% of clean POS events."""
    clean_events = read_table(spark, data_dir, "pos_events").filter(is_clean(POS))
    return sketches.estimate_frequent_products(clean_events)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual daily net revenue for the 90 days from ``start_date``."""
    return forecast_daily_revenue(_read_net_sales(spark, data_dir), start_date)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual net spend per customer for the 90 days from ``start_date``."""
    return forecast_customer_value(_read_net_sales(spark, data_dir), start_date)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = SEGMENTS_AS_OF
) -> DataFrame:
    """Cluster customers into four marketing segments by recency, frequency and net spend (RFM)."""
    return segment_customers(_read_net_sales(spark, data_dir), as_of)


def _read_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_net_sales(read_table(spark, data_dir, "sale_transactions"))
