"""The daily job: ingest, transform and validate.

The job is incremental: it transforms only unprocessed batches and merges them into the existing
tables. The result matches a full build, except that purged staging rows remain in the fact table.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillhouse import tables
from tillhouse.operators.cleansing import CHANNELS
from tillhouse.plans import audit
from tillhouse.plans.build import STAR_TABLES, define_quarantine_view
from tillhouse.plans.customer_updates import add_unknown_customer, history_may_overlap
from tillhouse.plans.fact_updates import start_daily_sales
from tillhouse.plans.ingest import ingest_folder, ingest_lines, list_completed_batches
from tillhouse.plans.intake import build_intake_steps, merge_new_sales
from tillhouse.plans.runs import Run, run_steps, run_in_parallel
from tillhouse.plans.validate import validate_warehouse
from tillhouse.sources.feeds import FEEDS, MAX_BAD_LINES, configure_feeds
from tillhouse.sources.frames import in_partitions, union_all
from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse

log = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse,
    landing: str | DataFrame,
    run: Run,
    max_bad_lines: int = MAX_BAD_LINES,
) -> None:
    """Load a landing folder, or a DataFrame of its lines, into a validated, audited star schema.

    Raises ``StepFailed`` or ``QualityGateFailed``. After any failure, the next run completes the
    remaining work without creating duplicates, whether or not it uses the same run id.
    """
    warehouse.create(*STAR_TABLES, tables.AUDIT)
    run_steps(
        warehouse,
        run,
        {"ingest": partial(_ingest, warehouse, landing, run, max_bad_lines)},
    )
    load_audit_step = {"audit-loads": partial(_audit_loads, warehouse, run)}
    run_steps(warehouse, run, build_intake_steps(warehouse, run) | load_audit_step)
    run_steps(
        warehouse,
        run,
        {
            "update-fact": partial(merge_new_sales, warehouse),
            "audit-cleansing": partial(_audit_cleansing, warehouse, run),
        },
    )
    if history_may_overlap(warehouse):
        add_unknown_customer(warehouse)
    summary_step = {"summarize": partial(start_daily_sales, warehouse)}
    run_in_parallel(
        warehouse.spark,
        [
            partial(validate_warehouse, warehouse, run),
            partial(run_steps, warehouse, run, summary_step),
            partial(define_quarantine_view, warehouse),
        ],
    )


def _ingest(
    warehouse: Warehouse, landing: str | DataFrame, run: Run, max_bad_lines: int
) -> None:
    ingest_fn = ingest_folder if isinstance(landing, str) else ingest_lines
    report = ingest_fn(warehouse, landing, run, configure_feeds(max_bad_lines))
    skipped = (
        report.filter("status = 'SKIPPED'")
        .selectExpr("count(*)", "min(file_path)")
        .first()
    )
    if skipped[0]:
        log.warning("skipped %d files that belong to no feed, such as %s", *skipped)


def _claim_unaudited_batches(
    warehouse: Warehouse, run: Run, category: str, staging: Table
) -> list[str]:
    return audit.claim_batches(
        warehouse,
        run,
        category,
        staging.name,
        list_completed_batches(warehouse, staging),
    )


def _audit_loads(warehouse: Warehouse, run: Run) -> None:
    files = union_all(
        warehouse.read(tables.LOAD_LOG, [feed.table.name]).filter(
            in_partitions(
                BATCH_COLUMN,
                _claim_unaudited_batches(warehouse, run, "INGESTION", feed.table),
            )
        )
        for feed in FEEDS.values()
    )
    audit.record_findings(warehouse, run, audit.build_load_findings(files, FEEDS))


def _audit_cleansing(warehouse: Warehouse, run: Run) -> None:
    findings = []
    for channel in CHANNELS:
        staging = channel.staging_table
        staged = warehouse.read(
            staging, _claim_unaudited_batches(warehouse, run, "TRANSFORMATION", staging)
        )
        findings.append(audit.build_cleansing_findings(staged, staging.name, channel))
    audit.record_findings(warehouse, run, *findings)
