"""Publish data downstream: report tables, Parquet exports and tables with NOT NULL columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.money import sum_money
from tillhouse.operators import analytics
from tillhouse.operators.skew import lookup_join
from tillhouse.operators.star_reports import control_totals
from tillhouse.plans.runs import run_in_parallel
from tillhouse.sources.frames import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.tables import FACT, FACT_COLUMNS

# The column summed for each report's control total, which consumers use for reconciliation.
_CONTROL_COLUMNS = {
    "dedup_late_arrivals": "sale_amount",
    "top_products": "total_sale_amount",
    "monthly_growth": "total_sale_amount",
    "high_value_tier_customers": "distinct_gold_customers",
    "customer_lifetime_value": "clv_amount",
}


def publish(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Create or replace the table ``name`` from ``rows``, and read it back."""
    table = Table(name, dict(rows.dtypes))
    warehouse.create(table)
    warehouse.alter(table, add=table.columns)
    warehouse.replace(table, rows)
    return warehouse.read(table)


def publish_reports(
    warehouse: Warehouse, transactions: DataFrame, profiles: DataFrame, year: int
) -> DataFrame:
    """Publish the five analytics reports, all built from the latest record of each transaction.

    Returns the row count and control total of each published report.
    """
    latest = publish(
        warehouse,
        "dedup_late_arrivals",
        analytics.get_latest_transactions(transactions),
    )
    reports = {
        "top_products": analytics.top_products(latest, year),
        "monthly_growth": analytics.monthly_growth(latest, year),
        "high_value_tier_customers": analytics.high_value_tier_customers(
            latest, profiles
        ),
        "customer_lifetime_value": analytics.customer_lifetime_value(latest, profiles),
    }
    write_tasks = [
        partial(publish, warehouse, name, rows) for name, rows in reports.items()
    ]
    published = dict(
        zip(reports, run_in_parallel(warehouse.spark, write_tasks)),
        dedup_late_arrivals=latest,
    )
    return union_all(
        published[name].select(
            lit(name).alias("report"),
            expr("count(*) AS row_count"),
            sum_money(column).alias("control_total"),
        )
        for name, column in _CONTROL_COLUMNS.items()
    )


def export_facts(facts: DataFrame, destination: str) -> DataFrame:
    """Write the facts as Snappy-compressed Parquet to ``<destination>/fact_transactions``.

    Overwrites any existing export. Returns control totals computed from the new files.
    """
    export_warehouse = Warehouse(facts.sparkSession, destination)
    return control_totals(
        publish(export_warehouse, FACT.name, facts.select(*FACT_COLUMNS))
    )


def append_complete_loads(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    load_key: Sequence[str],
    batch_id: str,
) -> DataFrame:
    """Append the loads with no nulls in required columns, and reject the other loads entirely.

    A load is the set of rows sharing a ``load_key``, which must not be null. Returns one status
    row per load.
    """
    warehouse.create(table)
    null_predicate = " OR ".join(
        f"{name} IS NULL" for name in warehouse.definition(table).required
    )
    load_stats = materialize(
        rows.groupBy(*load_key).agg(
            expr("count(*) AS rows_offered"),
            expr(f"count_if({null_predicate or 'false'}) AS incomplete_rows"),
        )
    )
    rejected_keys = load_stats.filter("incomplete_rows > 0").select(*load_key)
    warehouse.write_batch(
        table, lookup_join(rows, rejected_keys, load_key, "left_anti"), batch_id
    )
    written_counts = warehouse.read(table, [batch_id]).groupBy(*load_key).count()
    return load_stats.join(written_counts, list(load_key), "left").selectExpr(
        *load_key,
        "IF(incomplete_rows > 0, 'REFUSED', 'ACCEPTED') AS status",
        "rows_offered",
        "incomplete_rows",
        "coalesce(count, 0) AS rows_stored",
    )
