"""Data quality gate: post-load checks that can fail a run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.operators.integrity import (
    count_faulty,
    count_orphans,
    count_orphans_and_violations,
    count_repeated_keys,
)
from tillhouse.plans import audit
from tillhouse.plans.runs import Run, run_in_parallel
from tillhouse.sources.frames import create_literal_df
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import DIM_CUSTOMERS, FACT

log = logging.getLogger(__name__)

UNIQUE_CUSTOMER_KEY = "unique_customer_key"

_FOREIGN_KEY = "customer_foreign_key"
# Row-level checks on the fact table, evaluated in the same scan as the foreign key check.
_FACT_VIOLATION_CONDITIONS = {
    "critical_nulls": "total_amount IS NULL OR created_at IS NULL",
    "unknown_customer": f"customer_sk = {UNKNOWN_KEY}",
}


class QualityGateFailed(RuntimeError):
    """At least one check found violations or could not run."""


@dataclass(frozen=True)
class Check:
    """A data quality check that counts violations in the first table named in ``tables``.

    ``count`` takes these tables and returns a row with ``records_total`` and ``violations``.
    If violations exceed ``allowed``, the status is ``severity``; only FAIL stops a run. A check
    with a ``shared_column`` can read its count from that column of the shared fact table scan.
    """

    name: str
    tables: Sequence[str]
    count: Callable[..., DataFrame]
    severity: str = "FAIL"
    allowed: int = 0
    shared_column: str | None = None


class CheckResult(NamedTuple):
    """The result of a check. If it could not run, counts are ``None`` and ``remark`` says why."""

    check_name: str
    table_name: str
    status: str
    records_total: int | None = None
    violations: int | None = None
    remark: str | None = None


def build_gate_checks(fact_table: str, dimension_table: str) -> list[Check]:
    """Build the four checks that every load must pass."""
    count_fk_violations = partial(count_orphans, key="customer_sk")
    return [
        Check(
            "unique_transaction_id",
            [fact_table],
            partial(count_repeated_keys, key="transaction_id"),
        ),
        Check(
            _FOREIGN_KEY,
            [fact_table, dimension_table],
            count_fk_violations,
            shared_column="violations",
        ),
        _build_fact_check("critical_nulls", fact_table, "FAIL"),
        Check(
            "scd_interval",
            [dimension_table],
            partial(count_faulty, fault="valid_to < valid_from"),
        ),
    ]


def build_unknown_customer_check(fact_table: str) -> Check:
    """Build a check that warns about sales with no matching customer version."""
    return _build_fact_check("unknown_customer", fact_table, "WARNING")


def build_customer_key_check(dimension_table: str) -> Check:
    """Build a check that warns about non-unique keys from duplicate rows or hash collisions."""
    count = partial(count_repeated_keys, key="customer_sk")
    return Check(UNIQUE_CUSTOMER_KEY, [dimension_table], count, "WARNING")


def run_checks(
    spark: SparkSession, checks: Sequence[Check], read: Callable[[str], DataFrame]
) -> list[CheckResult]:
    """Run every check on the tables loaded by ``read``, even if some checks fail."""
    shared_checks = [check for check in checks if check.shared_column]
    tasks = [
        partial(_run_check, check, read) for check in checks if not check.shared_column
    ]
    shared_results, *standalone_results = run_in_parallel(
        spark, [partial(_run_checks_in_single_scan, shared_checks, read), *tasks]
    )
    return [
        (shared_results if check.shared_column else standalone_results).pop(0)
        for check in checks
    ]


def to_findings(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame of findings for the audit table."""
    rows = [("VALIDATION", *result) for result in results]
    return create_literal_df(spark, rows, audit.FINDING_COLUMNS)


def validate_warehouse(
    warehouse: Warehouse, run: Run, more_checks: Sequence[Check] = ()
) -> list[CheckResult]:
    """Check the stored star schema, audit the results, and raise if any check failed."""
    checks = [
        *build_gate_checks(FACT.name, DIM_CUSTOMERS.name),
        build_unknown_customer_check(FACT.name),
        build_customer_key_check(DIM_CUSTOMERS.name),
        *more_checks,
    ]
    results = run_checks(warehouse.spark, checks, warehouse.read_named)
    audit.record_findings(warehouse, run, to_findings(warehouse.spark, results))
    if failed := [result.check_name for result in results if result.status == "FAIL"]:
        raise QualityGateFailed(f"failed checks: {', '.join(failed)}")
    return results


def _build_fact_check(name: str, fact_table: str, severity: str) -> Check:
    count = partial(count_faulty, fault=_FACT_VIOLATION_CONDITIONS[name])
    return Check(name, [fact_table], count, severity, shared_column=name)


def _run_checks_in_single_scan(
    checks: Sequence[Check], read: Callable[[str], DataFrame]
) -> list[CheckResult]:
    """Run checks in a single scan of the fact table, falling back to running them individually."""
    tables = next(
        (check.tables for check in checks if check.name == _FOREIGN_KEY), None
    )
    if tables and all(check.tables[0] == tables[0] for check in checks):
        try:
            table_dfs = map(read, tables)
            counts = count_orphans_and_violations(
                *table_dfs, "customer_sk", _FACT_VIOLATION_CONDITIONS
            ).first()
        except Exception:
            log.warning("the checks could not share a scan and will run one by one")
        else:
            return [
                _build_check_result(c, counts.records_total, counts[c.shared_column])
                for c in checks
            ]
    return [_run_check(check, read) for check in checks]


def _run_check(check: Check, read: Callable[[str], DataFrame]) -> CheckResult:
    try:
        counts = check.count(*map(read, check.tables))
        total, violations = counts.select("records_total", "violations").first()
    except Exception as error:
        log.exception("check %s could not run", check.name)
        return CheckResult(
            check.name, check.tables[0], "FAIL", remark=f"could not run: {error}"
        )
    return _build_check_result(check, total, violations)


def _build_check_result(check: Check, total: int, violations: int) -> CheckResult:
    status = check.severity if violations > check.allowed else "PASS"
    return CheckResult(check.name, check.tables[0], status, total, violations)
