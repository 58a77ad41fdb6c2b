"""Approximate dashboard metrics using mergeable sketches, which avoid shuffling raw rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions.utc import MICROS_PER_SECOND, micros_between

# 2**14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Pre-merge sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def build_daily_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each day's buyers, excluding return transactions."""
    purchases = transactions.filter(
        "customer_id IS NOT NULL AND sale_date IS NOT NULL AND is_return IS NOT TRUE"
    )
    # Hash the ID because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return purchases.groupBy("sale_date").agg(sketch.alias("buyers_sketch"))


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, per month and overall by merging daily sketches."""
    periods = """stack(3, 'day', sale_date, 'month', trunc(sale_date, 'month'), 'all', NULL)
                 AS (grain, period_start)"""
    return (
        sketches.selectExpr(periods, "buyers_sketch")
        .groupBy("grain", "period_start")
        .agg(expr("hll_sketch_estimate(hll_union_agg(buyers_sketch)) AS buyers"))
    )


def estimate_load_delay_percentiles(pos: DataFrame) -> DataFrame:
    """Estimate each store's p50, p95 and p99 delay from sale to ingestion, in seconds."""
    delay = micros_between("event_timestamp", "ingestion_timestamp") / MICROS_PER_SECOND
    percentiles = percentile_approx(delay, [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    store_stats = (
        pos.filter("event_timestamp IS NOT NULL")
        .groupBy("store_id")
        .agg(expr("count(*) AS row_count"), percentiles.alias("p"))
    )
    return store_stats.selectExpr(
        "store_id",
        "row_count",
        "p[0] AS p50_seconds",
        "p[1] AS p95_seconds",
        "p[2] AS p99_seconds",
    )


def estimate_frequent_products(
    sales: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find products in at least ``min_support`` of the rows with a one-pass frequent-items sketch.

    The count error is below ``min_support / 10`` of the total row count. Products slightly below
    the threshold may appear as false positives, but there are no false negatives.
    """
    # The sketch's error is at most 3.5 / num_counters of the total row count.
    num_counters = math.ceil(35 / min_support)
    cutoff = 0.9 * min_support
    partial_sketches = (
        sales.filter("product_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            expr("count(*) AS row_count"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(row_count) AS total_rows"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))"
    candidates = merged.selectExpr(
        f"{top_k_sql} AS (product_id, estimated_rows)", "total_rows"
    )
    return candidates.filter(f"estimated_rows >= {cutoff}D * total_rows")
