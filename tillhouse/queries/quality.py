"""Queries that run data quality checks on warehouse tables and monitor feed health."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import integrity, landed_files, monitoring
from tillhouse.operators.cleansing import ECOMMERCE, POS
from tillhouse.operators.sales import clean_sales
from tillhouse.plans import audit, validate
from tillhouse.plans.runs import Run, run_in_parallel
from tillhouse.sources.datasets import read_table, read_tables, read_staged_sales
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.frames import union_all
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import AUDIT

FEEDS_FROM = datetime(2026, 2, 1, tzinfo=UTC)
METRICS_AS_OF = datetime(2026, 3, 1, 1, tzinfo=UTC)
# Each table's ID, amount and timestamp columns, which must never be null.
CRITICAL_COLUMNS = {
    "pos_events": ("transaction_id", "amount", "event_timestamp"),
    "ecommerce_orders": ("order_id", "total_amount", "event_timestamp"),
    "prior_facts": ("transaction_id", "total_amount", "created_at"),
}
# Expected load interval for each feed, in hours.
LOAD_PERIODS = {
    "pos_events": 1,
    "ecommerce_orders": 1,
    "crm_customers": 24,
    "erp_inventory": 24,
}

_SALES_FEEDS = {"pos_events": POS, "ecommerce_orders": ECOMMERCE}


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and audit the four post-load checks on the prior tables without raising on violations."""
    checks = validate.build_gate_checks("prior_facts", "prior_customers")
    results = validate.run_checks(spark, checks, partial(read_table, spark, data_dir))
    findings = validate.to_findings(spark, results)
    audit.record_findings(Warehouse.temporary(spark), Run(), findings)
    return findings.selectExpr(
        "check_name", "table_name", "records_failed AS violations", "status"
    )


def build_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ingestion, cleansing and validation findings and return the run's audit entries."""
    warehouse = Warehouse.temporary(spark)
    run = Run()
    read_input = partial(read_table, spark, data_dir)
    checks = [
        *validate.build_gate_checks("prior_facts", "prior_customers"),
        validate.build_unknown_customer_check("prior_facts"),
    ]

    def record_loads() -> None:
        file_report = landed_files.dry_run(read_input("landing_lines"), FEEDS)
        audit.record_findings(
            warehouse, run, audit.build_load_findings(file_report, FEEDS)
        )

    def record_cleansing_and_checks() -> None:
        cleansing_findings = [
            audit.build_cleansing_findings(read_input(n), n, c)
            for n, c in _SALES_FEEDS.items()
        ]
        results = validate.run_checks(spark, checks, read_input)
        audit.record_findings(
            warehouse, run, *cleansing_findings, validate.to_findings(spark, results)
        )

    warehouse.create(AUDIT)
    run_in_parallel(spark, [record_loads, record_cleansing_and_checks])
    return audit.read_run_entries(warehouse, run)


def find_duplicate_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs in the prior fact table."""
    return integrity.find_duplicate_keys(
        read_table(spark, data_dir, "prior_facts"), "transaction_id"
    )


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prior fact rows whose customer surrogate key is missing from the prior dimension."""
    facts, dim_customers = read_tables(
        spark, data_dir, "prior_facts", "prior_customers"
    )
    return integrity.find_orphans(facts, dim_customers, "customer_sk")


def compute_critical_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each critical column's null rate and check it against a threshold of zero."""
    return union_all(
        monitoring.compute_null_rates(read_table(spark, data_dir, name), name, columns)
        for name, columns in CRITICAL_COLUMNS.items()
    )


def scd_interval_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with inverted, overlapping or incorrectly flagged prior SCD2 versions."""
    return integrity.find_interval_violations(
        read_table(spark, data_dir, "prior_customers")
    )


def compute_quality_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = METRICS_AS_OF
) -> DataFrame:
    """Compute quarantine rate, duplicate rate and freshness, and check them against their SLAs."""
    staged = {name: read_table(spark, data_dir, name) for name in LOAD_PERIODS}
    facts = ("prior_facts", read_table(spark, data_dir, "prior_facts"))
    return monitoring.compute_sla_metrics(staged, _SALES_FEEDS, facts, as_of)


def find_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FEEDS_FROM,
    as_of: datetime = METRICS_AS_OF,
) -> DataFrame:
    """Find the hours or days between ``start`` and ``as_of`` in which a feed missed a load."""
    return union_all(
        monitoring.find_load_gaps(
            read_table(spark, data_dir, name), name, interval_hours, start, as_of
        )
        for name, interval_hours in LOAD_PERIODS.items()
    )


def compute_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's quarantine rate by load date."""
    return monitoring.quality_trend(*read_staged_sales(spark, data_dir))


def count_rows_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected row counts of the raw, clean, quarantine and fact layers to verify a run."""
    customers = read_table(spark, data_dir, "crm_customers")
    return monitoring.compute_expected_row_counts(
        *read_staged_sales(spark, data_dir), customers
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and fact revenue, breaking down the difference by row outcome."""
    return monitoring.reconcile_revenue(*read_staged_sales(spark, data_dir))


def classify_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate sales as harmless resends, corrections or cross-channel ID collisions."""
    return monitoring.classify_duplicates(
        clean_sales(*read_staged_sales(spark, data_dir))
    )


def find_late_arrivals_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores and dates with sales that reached staging more than a day late."""
    return monitoring.late_arrivals_by_store(read_table(spark, data_dir, "pos_events"))


def find_missing_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products referenced by cleansed sales but missing from master data."""
    master_tables = read_tables(spark, data_dir, "crm_customers", "erp_inventory")
    return monitoring.find_unknown_ids(
        clean_sales(*read_staged_sales(spark, data_dir)), *master_tables
    )
