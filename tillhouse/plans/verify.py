"""Read-only verification of an existing warehouse, using only its tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from tillhouse import tables
from tillhouse.operators.cleansing import CHANNELS, Channel
from tillhouse.operators.integrity import find_duplicate_keys
from tillhouse.operators.sales import conform_sales
from tillhouse.plans.build import QUARANTINE_SUMMARY, STAGING_TABLES, STAR_TABLES
from tillhouse.plans.validate import QualityGateFailed, build_gate_checks, run_checks
from tillhouse.sources.frames import (
    parse_columns,
    create_empty_df,
    create_literal_df,
    union_all,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Table, Warehouse

# A staging table may be stored under its input table name instead.
INPUT_NAMES = {
    tables.STG_POS.name: "pos_events",
    tables.STG_ORDERS.name: "ecommerce_orders",
    tables.STG_CUSTOMERS.name: "crm_customers",
    tables.STG_INVENTORY.name: "erp_inventory",
}

_TABLES = (*STAGING_TABLES, *STAR_TABLES)
_ROW_COUNT_COLUMNS = parse_columns("item string, row_count bigint")


def build_verification_report(warehouse: Warehouse) -> DataFrame:
    """Return six reports as ``report, item, row_count`` rows. Missing tables are treated as empty.

    ``rows`` is the row count of each table. ``lost`` counts staged sales that are neither clean nor
    quarantined (negative after a purge) and clean ids missing from the fact table. ``checks``
    counts violations, ``quarantine`` rejected rows by source and reason, ``duplicates`` rows per
    duplicated transaction id, and ``versions`` rows per customer with multiple versions.
    """
    spark = warehouse.spark
    resolved_names = {
        table.name: _resolve_table_name(warehouse, table) for table in _TABLES
    }
    table_dfs = {
        table.name: _read_or_empty(warehouse, resolved_names[table.name], table)
        for table in _TABLES
    }
    facts = table_dfs[tables.FACT.name]
    dimension = table_dfs[tables.DIM_CUSTOMERS.name]
    clean_sales = conform_sales(
        *(table_dfs[channel.clean_table.name] for channel in CHANNELS)
    )
    missing_id_count, row_counts = _compare_ids(clean_sales, facts)

    gate_checks = {
        check.name: check
        for check in build_gate_checks(tables.FACT.name, tables.DIM_CUSTOMERS.name)
    }
    # Run this check in the same query plan as the duplicates report to reuse its scan and shuffle.
    uniqueness_check = gate_checks.pop("unique_transaction_id")
    uniqueness_violations = uniqueness_check.count(facts).select(
        lit(uniqueness_check.name), "violations"
    )
    results = run_checks(spark, list(gate_checks.values()), table_dfs.get)
    violations = [(result.check_name, result.violations) for result in results]

    row_counts |= {
        r.table_name: r.records_total for r in results if r.records_total is not None
    }
    remaining_counts = (
        _count_rows(name, df)
        for name, df in table_dfs.items()
        if name not in row_counts
    )
    row_counts |= dict(union_all(remaining_counts).collect())
    lost_counts = [
        (
            resolved_names[channel.staging_table.name],
            _count_lost_rows(row_counts, channel),
        )
        for channel in CHANNELS
    ]

    quarantine_summary = spark.sql(QUARANTINE_SUMMARY, **table_dfs)
    reports = {
        "rows": create_literal_df(
            spark,
            [(resolved_names[t], row_counts[t]) for t in table_dfs],
            _ROW_COUNT_COLUMNS,
        ),
        "lost": create_literal_df(
            spark,
            [*lost_counts, (tables.FACT.name, missing_id_count)],
            _ROW_COUNT_COLUMNS,
        ),
        "checks": create_literal_df(spark, violations, _ROW_COUNT_COLUMNS).union(
            uniqueness_violations
        ),
        "quarantine": quarantine_summary.selectExpr(
            "source || ':' || rejection_reason", "record_count"
        ),
        "duplicates": find_duplicate_keys(facts, "transaction_id"),
        "versions": find_duplicate_keys(dimension, "customer_id"),
    }
    return union_all(
        counts.toDF(*_ROW_COUNT_COLUMNS).select(lit(name).alias("report"), "*")
        for name, counts in reports.items()
    )


def verify_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Return the verification report, or raise ``QualityGateFailed`` on lost rows or failed checks."""
    report = materialize(build_verification_report(Warehouse(spark, root)))
    failures = report.filter(
        "report IN ('lost', 'checks') AND (row_count > 0) IS NOT FALSE"
    ).collect()
    if failures:
        raise QualityGateFailed(
            "; ".join(f"{f.report} {f.item}: {f.row_count}" for f in failures)
        )
    return report


def _resolve_table_name(warehouse: Warehouse, table: Table) -> str:
    input_name = INPUT_NAMES.get(table.name)
    return input_name if input_name and warehouse.has(input_name) else table.name


def _read_or_empty(warehouse: Warehouse, name: str, table: Table) -> DataFrame:
    if warehouse.has(name):
        return warehouse.read_named(name)
    return create_empty_df(warehouse.spark, table.columns)


def _compare_ids(
    clean_sales: DataFrame, facts: DataFrame
) -> tuple[int, dict[str, int]]:
    """Count clean ids missing from the fact table, and the rows per clean table, in one pass."""
    sources = {channel.clean_table.name: channel.source_system for channel in CHANNELS}
    ids = clean_sales.select("transaction_id", "source_system").unionByName(
        facts.select("transaction_id"), allowMissingColumns=True
    )
    counts_by_id = ids.groupBy("transaction_id").agg(
        expr("bool_or(source_system IS NULL) AS in_fact"),
        *(
            count_if(ids.source_system == source).alias(name)
            for name, source in sources.items()
        ),
    )
    missing_id_count, *row_counts = counts_by_id.selectExpr(
        "count_if(transaction_id IS NOT NULL AND NOT in_fact)",
        *(f"coalesce(sum({name}), 0)" for name in sources),
    ).first()
    return missing_id_count, dict(zip(sources, row_counts, strict=True))


def _count_lost_rows(row_counts: Mapping[str, int], channel: Channel) -> int:
    processed_count = (
        row_counts[channel.clean_table.name] + row_counts[channel.quarantine_table.name]
    )
    return row_counts[channel.staging_table.name] - processed_count


def _count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{name}' AS item", "count(*) AS row_count")
