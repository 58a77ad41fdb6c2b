"""Data quality reports on staged feeds: rejected rows, duplicates, late data and unknown IDs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, try_divide

from tillhouse.functions.money import sum_cents, cents_to_amount
from tillhouse.functions.text import sql_text
from tillhouse.functions.utc import MICROS_PER_HOUR, micros_between, to_utc_date
from tillhouse.operators.cleansing import (
    BLANK_STORE,
    ECOMMERCE,
    POS,
    Channel,
    is_clean,
    rejection_reason,
)
from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.sales import AMOUNT_ORDER_COLUMNS, clean_sales, conform_sales
from tillhouse.sources.frames import create_literal_df, union_all

# SLA thresholds: a feed is healthy while it stays below them.
QUARANTINE_LIMIT_PERCENT = 1
FRESHNESS_LIMIT_HOURS = 2
LATE_AFTER_HOURS = 24


def exceeds_quarantine_limit_sql(rejected_count: str, total_count: str) -> str:
    """Build a SQL predicate for a quarantine rate at or above the limit, using exact arithmetic."""
    return f"100 * ({rejected_count}) >= {QUARANTINE_LIMIT_PERCENT} * {total_count}"


def quarantine_by_store(pos: DataFrame) -> DataFrame:
    """Return each store's POS quarantine rate and most common rejection reason."""
    store_id = expr(f"IF({BLANK_STORE}, NULL, store_id) AS store_id")
    reason_counts = pos.groupBy(store_id, rejection_reason(POS).alias("reason")).count()
    store_stats = reason_counts.groupBy("store_id").agg(
        expr("sum(count) AS staged_rows"),
        expr("sum(IF(reason IS NULL, 0, count)) AS rejected_rows"),
        expr(
            "min(IF(reason IS NULL, NULL, struct(-count, reason))).reason AS top_reason"
        ),
    )
    return store_stats.selectExpr(
        "store_id",
        "staged_rows",
        "rejected_rows",
        "rejected_rows / staged_rows AS quarantine_rate",
        f"{exceeds_quarantine_limit_sql('rejected_rows', 'staged_rows')} AS over_limit",
        "top_reason",
    )


def quality_trend(pos: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each channel's quarantine rate per UTC load date, with the previous load date's rate."""
    daily_counts = (
        _conform_and_validate_sales(pos, orders)
        .groupBy("source_system", to_utc_date("ingestion_timestamp").alias("load_date"))
        .agg(
            expr("count(*) AS staged_rows"),
            expr("count_if(NOT is_clean) AS rejected_rows"),
        )
    )
    rate = "rejected_rows / staged_rows"
    return daily_counts.selectExpr(
        "*",
        f"{rate} AS quarantine_rate",
        f"lag({rate}) OVER (PARTITION BY source_system ORDER BY load_date) AS previous_rate",
        f"IF({exceeds_quarantine_limit_sql('rejected_rows', 'staged_rows')}, 'FAIL', 'PASS') AS status",
    )


def compute_null_rates(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the null rate for each of ``columns`` in one scan. Any null fails the check."""
    counts = df.selectExpr(
        "count(*) AS row_count", *(f"count({c}) AS {c}" for c in columns)
    )
    stack_args = ", ".join(
        f"{sql_text(column)}, row_count - {column}" for column in columns
    )
    return counts.selectExpr(
        "row_count", f"stack({len(columns)}, {stack_args}) AS (column_name, null_rows)"
    ).selectExpr(
        f"{sql_text(table_name)} AS table_name",
        "column_name",
        "row_count",
        "null_rows",
        "try_divide(null_rows, row_count) AS null_rate",
        "IF(null_rows = 0, 'PASS', 'FAIL') AS status",
    )


def compute_sla_metrics(
    staged: Mapping[str, DataFrame],
    channels: Mapping[str, Channel],
    facts: tuple[str, DataFrame],
    as_of: datetime,
) -> DataFrame:
    """Check quarantine rate, duplicate rate and freshness against their SLA thresholds.

    ``staged`` maps table names to DataFrames, and ``facts`` is a (table name, DataFrame) pair.
    ``channels`` maps the name of each staged sales table to its channel.
    """
    return union_all(
        [
            *(
                _quarantine_rate(name, staged[name], channel)
                for name, channel in channels.items()
            ),
            _duplicate_rate(*facts),
            *(_freshness(name, df, as_of) for name, df in staged.items()),
        ]
    )


def find_load_gaps(
    staged: DataFrame,
    table_name: str,
    interval_hours: int,
    start: datetime,
    as_of: datetime,
) -> DataFrame:
    """Find ranges of missed loads for a feed expected to load every ``interval_hours`` hours.

    Every complete period between ``start`` and ``as_of`` is checked, so feeds that started late,
    stopped or never loaded are also reported.
    """
    interval_seconds = interval_hours * 3600
    lower_bound = math.ceil(start.timestamp() / interval_seconds) - 1
    upper_bound = int(as_of.timestamp() // interval_seconds)
    boundaries = create_literal_df(
        staged.sparkSession,
        [[lower_bound], [max(lower_bound, upper_bound)]],
        {"end": "bigint"},
    )
    periods = (
        staged.selectExpr(
            f"floor(unix_seconds(ingestion_timestamp) / {interval_seconds}) AS period"
        )
        .filter(f"period > {lower_bound} AND period < {upper_bound}")
        .union(boundaries)
    )
    with_expected_period = periods.distinct().selectExpr(
        "period", "lag(period) OVER (ORDER BY period) + 1 AS due"
    )
    return with_expected_period.filter("period > due").selectExpr(
        f"{sql_text(table_name)} AS table_name",
        f"timestamp_seconds(due * {interval_seconds}) AS gap_start",
        f"timestamp_seconds(period * {interval_seconds}) AS gap_end",
        "period - due AS missed_loads",
    )


def compute_expected_row_counts(
    pos: DataFrame, orders: DataFrame, exports: DataFrame
) -> DataFrame:
    """Compute the expected row counts of the raw, clean, quarantine and fact layers."""
    pos_counts = pos.agg(
        expr("count(*) AS raw"), count_if(is_clean(POS)).alias("clean")
    ).selectExpr(
        """stack(3, 'POS Raw', raw, 'POS Clean', clean, 'POS Quarantine', raw - clean)
           AS (table_name, row_count)"""
    )
    crm_counts = exports.selectExpr("'CRM Raw' AS table_name", "count(*) AS row_count")
    fact_counts = clean_sales(pos, orders).selectExpr(
        "'Fact Table' AS table_name", "count(DISTINCT transaction_id) AS row_count"
    )
    return union_all([crm_counts, pos_counts, fact_counts])


def reconcile_revenue(pos: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate staged rows and revenue by outcome: QUARANTINED, NO_ID, SUPERSEDED or LOADED.

    Every clean row with an ID is first counted as SUPERSEDED, then the deduplicated totals are
    moved to LOADED. This avoids having to rank every duplicate of a transaction.
    """
    aggs = [expr("count(*) AS row_count"), sum_cents("total_amount").alias("cents")]
    outcome = """CASE WHEN NOT is_clean THEN 'QUARANTINED'
                      WHEN transaction_id IS NULL THEN 'NO_ID' ELSE 'SUPERSEDED' END AS outcome"""
    validated_sales = _conform_and_validate_sales(pos, orders)
    initial_totals = validated_sales.groupBy("source_system", expr(outcome)).agg(*aggs)
    deduplicated_sales = latest_per_key(
        validated_sales.filter("is_clean AND transaction_id IS NOT NULL"),
        ["transaction_id"],
        AMOUNT_ORDER_COLUMNS,
    )
    adjustments_sql = """stack(2, 'LOADED', row_count, cents, 'SUPERSEDED', -row_count, -cents)
               AS (outcome, row_count, cents)"""
    adjustments = (
        deduplicated_sales.groupBy("source_system")
        .agg(*aggs)
        .selectExpr("source_system", adjustments_sql)
    )
    return (
        initial_totals.unionByName(adjustments)
        .groupBy("source_system", "outcome")
        .agg(
            expr("sum(row_count) AS row_count"),
            cents_to_amount(F.sum("cents")).alias("total_amount"),
        )
        .filter("row_count > 0")
    )


def classify_duplicates(sales: DataFrame) -> DataFrame:
    """Classify duplicate transaction IDs as REDELIVERY, CORRECTION or CROSS_CHANNEL."""
    payload_columns = [
        column for column in sales.columns if column != "ingestion_timestamp"
    ]
    variants = (
        sales.filter("transaction_id IS NOT NULL")
        .groupBy(*payload_columns)
        .agg(
            expr("count(*) AS copies"),
            expr("min(ingestion_timestamp) AS first_loaded"),
            expr("max(ingestion_timestamp) AS last_loaded"),
        )
    )
    pos_variant_count = f"count_if(source_system = '{POS.source_system}')"
    duplicate_type = f"""CASE WHEN {pos_variant_count} NOT IN (0, count(*)) THEN 'CROSS_CHANNEL'
                    WHEN count(*) > 1 THEN 'CORRECTION' ELSE 'REDELIVERY' END AS repeat_kind"""
    transaction_stats = variants.groupBy("transaction_id").agg(
        expr("sum(copies) AS deliveries"),
        expr("count(*) AS variants"),
        expr(duplicate_type),
        expr("min(first_loaded) AS first_loaded"),
        expr("max(last_loaded) AS last_loaded"),
    )
    return transaction_stats.filter("deliveries > 1")


def late_arrivals_by_store(
    pos: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
) -> DataFrame:
    """Return stores and UTC dates with events first ingested late, which may indicate an outage."""
    delay_hours = (
        micros_between("event_timestamp", F.min("ingestion_timestamp"))
        / MICROS_PER_HOUR
    )
    events = (
        pos.filter("transaction_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy("store_id", "transaction_id", "event_timestamp")
        .agg(delay_hours.alias("delay_hours"))
    )
    daily_stats = events.groupBy(
        "store_id", to_utc_date("event_timestamp").alias("event_date")
    ).agg(
        expr("count(*) AS event_count"),
        expr(f"count_if(delay_hours > {late_after_hours}) AS late_events"),
        expr("max(delay_hours) AS max_delay_hours"),
    )
    return daily_stats.filter("late_events > 0")


def find_unknown_ids(
    sales: DataFrame, exports: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return customer and product IDs referenced by sales but missing from their master feeds."""

    def find_missing_ids(entity: str, master: DataFrame) -> DataFrame:
        key = f"{entity}_id"
        referenced_ids = (
            sales.filter(f"{key} IS NOT NULL")
            .groupBy(lit(entity).alias("entity"), expr(f"{key} AS missing_id"))
            .agg(
                expr("count(*) AS sale_rows"),
                expr("min(created_at) AS first_seen"),
                expr("max(created_at) AS last_seen"),
            )
        )
        known_ids = master.select(key).distinct()
        return referenced_ids.join(known_ids, expr(f"missing_id = {key}"), "left_anti")

    return find_missing_ids("customer", exports).unionByName(
        find_missing_ids("product", inventory)
    )


def _conform_and_validate_sales(pos: DataFrame, orders: DataFrame) -> DataFrame:
    return conform_sales(
        pos.withColumn("is_clean", is_clean(POS)),
        orders.withColumn("is_clean", is_clean(ECOMMERCE)),
        "is_clean",
    )


def _quarantine_rate(table_name: str, staged: DataFrame, channel: Channel) -> DataFrame:
    rate = try_divide(count_if(~is_clean(channel)), count("*"))
    pass_condition = f"< {QUARANTINE_LIMIT_PERCENT} / 100"
    return _build_metric(staged, "quarantine_rate", table_name, rate, pass_condition)


def _duplicate_rate(table_name: str, facts: DataFrame) -> DataFrame:
    rate = expr("try_divide(count(*) - count(DISTINCT transaction_id), count(*))")
    return _build_metric(facts, "duplicate_rate", table_name, rate, "= 0")


def _freshness(table_name: str, staged: DataFrame, as_of: datetime) -> DataFrame:
    hours_since_load = (
        micros_between(F.max("ingestion_timestamp"), lit(as_of)) / MICROS_PER_HOUR
    )
    return _build_metric(
        staged,
        "freshness_hours",
        table_name,
        hours_since_load,
        f"< {FRESHNESS_LIMIT_HOURS}",
    )


def _build_metric(
    df: DataFrame, metric: str, table_name: str, value: Column, pass_condition: str
) -> DataFrame:
    return df.agg(value.alias("metric_value")).selectExpr(
        f"{sql_text(metric)} AS metric",
        f"{sql_text(table_name)} AS table_name",
        "metric_value",
        f"IF(metric_value {pass_condition}, 'PASS', 'FAIL') AS status",
    )
