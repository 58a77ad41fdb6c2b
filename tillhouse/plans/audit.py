"""Record each run's ingestion, cleansing and validation findings in the audit table.

Findings are DataFrames with the ``FINDING_COLUMNS`` schema and one row per check and table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, try_divide

from tillhouse.functions.text import sql_text
from tillhouse.operators.cleansing import Channel, is_clean
from tillhouse.plans.runs import Run
from tillhouse.sources.feeds import Feed
from tillhouse.sources.frames import (
    parse_columns,
    conform_to_schema,
    create_literal_df,
    union_all,
)
from tillhouse.sources.warehouse import BATCH_COLUMN, Warehouse
from tillhouse.tables import AUDIT

FINDING_COLUMNS = parse_columns(
    """check_category string, check_name string, table_name string, status string,
    records_total bigint, records_failed bigint, remark string"""
)


def build_load_findings(files: DataFrame, feeds: Mapping[str, Feed]) -> DataFrame:
    """Count the lines that did not load per staging table. Any failed file fails the check."""
    table_names = [[feed.table.name] for feed in feeds.values()]
    staging_tables = create_literal_df(
        files.sparkSession, table_names, {"target_table": "string"}
    )
    totals = (
        files.filter("target_table IS NOT NULL")
        .unionByName(staging_tables, allowMissingColumns=True)
        .groupBy(expr("target_table AS table_name"))
        .agg(
            expr("coalesce(sum(good_lines + bad_lines), 0) AS records_total"),
            expr(
                "coalesce(sum(good_lines + bad_lines - rows_loaded), 0) AS records_failed"
            ),
            expr("count_if(status = 'FAILED') AS failed_files"),
        )
    )
    return totals.selectExpr(
        "*",
        "'INGESTION' AS check_category",
        "'load' AS check_name",
        "IF(failed_files > 0, 'FAIL', IF(records_failed > 0, 'WARNING', 'PASS')) AS status",
        "IF(failed_files > 0, concat('failed files: ', failed_files), NULL) AS remark",
    )


def build_cleansing_findings(
    staged: DataFrame, table_name: str, channel: Channel
) -> DataFrame:
    """Count the staged rows that a channel's cleansing rules send to quarantine."""
    counts = staged.agg(
        expr("count(*) AS records_total"),
        count_if(~is_clean(channel)).alias("records_failed"),
    )
    return counts.selectExpr(
        "*",
        "'TRANSFORMATION' AS check_category",
        "'cleanse' AS check_name",
        f"{sql_text(table_name)} AS table_name",
        "IF(records_failed > 0, 'WARNING', 'PASS') AS status",
    )


def claim_batches(
    warehouse: Warehouse,
    run: Run,
    category: str,
    table_name: str,
    batches: Iterable[str],
) -> list[str]:
    """Claim and return the ``batches`` not yet audited in ``category``, whichever run loaded them.

    A claim takes effect only once its run has recorded findings for that category, so each batch
    is audited exactly once even if a run is interrupted.
    """
    topic = f"audited-{category}-{table_name}"
    recorded_runs = set(warehouse.batches(AUDIT, within=category)) - {run.run_id}
    claims = (marker.partition(".") for marker in warehouse.marks(topic))
    pending = sorted(
        set(batches) - {batch for batch, _, run_id in claims if run_id in recorded_runs}
    )
    for batch in pending:
        warehouse.mark(topic, f"{batch}.{run.run_id}")
    return pending


def record_findings(warehouse: Warehouse, run: Run, *findings: DataFrame) -> None:
    """Append findings. A retried run overwrites its own entries in the same categories."""
    run_id = sql_text(run.run_id)
    message_sql = "concat(records_failed, ' of ', records_total, ' records failed')"
    entries = union_all(
        conform_to_schema(df, FINDING_COLUMNS) for df in findings
    ).selectExpr(
        "*",
        f"concat_ws('/', {run_id}, check_name, table_name) AS audit_id",
        f"{run_id} AS run_id",
        "records_total - records_failed AS records_passed",
        f"IF(status = 'PASS', NULL, concat_ws('; ', {message_sql}, remark)) AS error_details",
    )
    timestamped_entries = entries.withColumn("check_timestamp", lit(run.started_at))
    warehouse.write_batch(AUDIT, timestamped_entries, run.run_id)


def read_run_entries(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read the audit entries for one run."""
    return (
        warehouse.read(AUDIT)
        .filter(col(BATCH_COLUMN) == run.run_id)
        .select(*AUDIT.columns)
    )


def audit_trend(entries: DataFrame) -> DataFrame:
    """Compute the failure rate and number of consecutive non-passing runs per check and run.

    Runs are numbered chronologically from 1. A run interrupted before validation is grouped with
    the next run, which completed its work. The unpartitioned window processes only one row per run.
    """
    runs = entries.groupBy("run_id").agg(
        expr("max(check_timestamp) AS ran_at"),
        expr("int(bool_or(check_category = 'VALIDATION')) AS ended"),
    )
    run_no = "int(1 + sum(ended) OVER (ORDER BY ran_at, run_id) - ended) AS run_no"
    worst_status = "max_by(status, array_position(array('PASS', 'WARNING', 'FAIL'), status)) AS status"
    checks = (
        entries.join(runs.selectExpr("run_id", run_no), "run_id")
        .groupBy("run_no", "check_name", "table_name")
        .agg(
            expr(worst_status),
            expr("coalesce(sum(records_total), 0) AS records_total"),
            expr("coalesce(sum(records_failed), 0) AS records_failed"),
        )
        .withColumn("failure_rate", try_divide("records_failed", "records_total"))
    )
    check_window = "OVER (PARTITION BY check_name, table_name ORDER BY run_no)"
    last_pass = f"max(IF(status = 'PASS', turn, 0)) {check_window}"
    return checks.selectExpr("*", f"row_number() {check_window} AS turn").selectExpr(
        *checks.columns,
        f"lag(failure_rate) {check_window} AS previous_rate",
        f"turn - {last_pass} AS runs_without_pass",
    )
