"""Run a warehouse job. The exit status is 1 if a step or a quality check fails."""

from __future__ import annotations

import importlib
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.operators.cleansing import CHANNELS
from tillhouse.operators.customers import customer_history
from tillhouse.operators.landed_files import sample_bad_lines
from tillhouse.operators.monitoring import compute_sla_metrics
from tillhouse.operators.sales import clean_sales
from tillhouse.plans import audit, build, fact_updates, refresh
from tillhouse.plans.customer_updates import history_may_overlap
from tillhouse.plans.daily import run_daily
from tillhouse.plans.ingest import ingest_folder
from tillhouse.plans.publish import export_facts
from tillhouse.plans.repair import repair_warehouse
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.retention import purge
from tillhouse.plans.runs import Run, StepFailed
from tillhouse.plans.validate import QualityGateFailed, validate_warehouse
from tillhouse.plans.verify import build_verification_report, verify_warehouse
from tillhouse.session import build_session, build_local_session
from tillhouse.sources.datasets import stream_table
from tillhouse.sources.feeds import FEEDS, MAX_BAD_LINES, configure_feeds
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import dashboards, live, tills
from tillhouse.streaming.customers import start_customer_history

log = logging.getLogger(__name__)

# Each stream's start function and the input table that it follows.
_STREAMS = {
    "event-log": (tills.start_event_log, "pos_messages"),
    "routing": (tills.start_routing, "pos_messages"),
    "dedup": (tills.start_dedup, "pos_messages"),
    "fact-upsert": (tills.start_fact_upsert, "pos_messages"),
    "hourly-sales": (dashboards.start_hourly_sales, "pos_messages"),
    "live-sales": (live.start_live_sales, "pos_messages"),
    "tier-sales": (dashboards.start_tier_sales, "pos_messages"),
    "fault-alerts": (dashboards.start_fault_alerts, "pos_messages"),
    "customer-history": (start_customer_history, "crm_customers"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or (
        build_local_session(args.local) if args.local else build_session()
    )
    try:
        with scratch_scope():
            summary = args.command(spark, args)
            if summary is not None:
                summary.show(args.show_rows, truncate=False)
    except (StepFailed, QualityGateFailed, build.WouldLoseRows) as failure:
        log.error("%s", failure, exc_info=failure.__cause__)
        return 1
    return 0


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files, update the star schema and check it."""
    run_daily(
        Warehouse(spark, args.warehouse),
        args.landing,
        _create_run(args),
        args.max_bad_lines,
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new files into the staging tables."""
    feeds = configure_feeds(args.max_bad_lines)
    files = ingest_folder(
        Warehouse(spark, args.warehouse), args.landing, _create_run(args), feeds
    )
    totals = {"file_path": "count", "rows_loaded": "sum", "bad_lines": "sum"}
    return (
        files.groupBy("target_table", "status")
        .agg(totals)
        .orderBy("target_table", "status")
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from the staging tables, if they account for all its rows."""
    warehouse = Warehouse(spark, args.warehouse)
    build.build_warehouse(
        warehouse, build.Staged.in_warehouse(warehouse), _create_run(args), args.discard
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Run and audit the post-load checks."""
    validate_warehouse(Warehouse(spark, args.warehouse), _create_run(args))


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look for lost rows and failed checks in the stored tables, and show their sizes."""
    report = verify_warehouse(spark, args.warehouse)
    return report.filter("report IN ('rows', 'lost', 'checks')").orderBy(
        "report", "item"
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one report on the stored tables, the largest counts first."""
    reports = build_verification_report(Warehouse(spark, args.warehouse))
    return reports.filter(reports.report == args.name).orderBy(
        reports.row_count.desc(), "item"
    )


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how many rows each channel has in quarantine, by reason."""
    return Warehouse(spark, args.warehouse).read_view(build.QUARANTINE_VIEW)


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one customer's stored versions."""
    dimension = Warehouse(spark, args.warehouse).read(tables.DIM_CUSTOMERS)
    return customer_history(dimension, args.customer_id)


def _trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each audited check from run to run, the newest first."""
    trend = audit.audit_trend(Warehouse(spark, args.warehouse).read(tables.AUDIT))
    return trend.orderBy(trend.run_no.desc(), "check_name", "table_name")


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove repeated and incomplete sales, mend customer histories and key the sales again."""
    return (
        repair_warehouse(Warehouse(spark, args.warehouse), _create_run(args))
        .groupBy("outcome")
        .count()
    )


def _health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show quarantine rates, the duplicate rate and freshness against their limits."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = {feed.table.name: warehouse.read(feed.table) for feed in FEEDS.values()}
    channels = {channel.staging_table.name: channel for channel in CHANNELS}
    facts = (tables.FACT.name, warehouse.read(tables.FACT))
    return compute_sla_metrics(staged, channels, facts, datetime.now(UTC))


def _errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first bad lines of the files with the most."""
    samples = sample_bad_lines(Warehouse(spark, args.warehouse).read(tables.BAD_LINES))
    return samples.orderBy(
        "bad_lines", "file_path", "line_no", ascending=[False, True, True]
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy in a fact and a customer dimension that another system built."""
    facts = spark.read.parquet(args.facts)
    dimension = spark.read.parquet(args.customers)
    refresh.adopt(Warehouse(spark, args.warehouse), facts, dimension)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge newly staged and released rows into the star schema."""
    refresh.refresh_from_staging(Warehouse(spark, args.warehouse), _create_run(args))


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the complete load days that the fact has missed."""
    warehouse = Warehouse(spark, args.warehouse)
    sales = clean_sales(
        warehouse.read(tables.STG_POS), warehouse.read(tables.STG_ORDERS)
    )
    versions = build.read_customer_versions(warehouse)
    may_overlap = history_may_overlap(warehouse)
    days = fact_updates.backfill(
        warehouse, sales, versions, args.today, may_overlap=may_overlap
    )
    return days.orderBy("load_date", ascending=False)


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Release the quarantined sales that staff have corrected."""
    warehouse = Warehouse(spark, args.warehouse)
    fixes = spark.read.parquet(args.fixes)
    judged = replay_quarantine(warehouse, fixes, _create_run(args))
    return judged.groupBy("source_system", "new_reason").count()


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Compute the daily sales summary anew. From then on, every merge keeps it current."""
    fact_updates.refresh_daily_sales(Warehouse(spark, args.warehouse))


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove expired staging and quarantine rows."""
    return purge(Warehouse(spark, args.warehouse), args.today)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the fact as Parquet and show its control totals."""
    return export_facts(
        Warehouse(spark, args.warehouse).read(tables.FACT), args.destination
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream until it has caught up or, given an interval, until it is stopped."""
    start, source = _STREAMS[args.name]
    rows = stream_table(spark, args.data, source)
    start(Warehouse(spark, args.warehouse), rows, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show or store the result of a ready-made query."""
    result = args.query(spark, args.data)
    return result if args.output is None else result.write.parquet(args.output)


def _create_run(args: Namespace) -> Run:
    run = Run(args.run_id, retries=args.retries, retry_delay_seconds=args.retry_delay)
    log.info("starting run %s", run.run_id)
    return run


def _named_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"tillhouse.queries.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"there is no query {name}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--run-id", default=Run().run_id, help="repeat an id to resume that run"
    )
    parser.add_argument(
        "--retries", type=int, default=3, help="retries of a failed step"
    )
    parser.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    parser.add_argument(
        "--show-rows", type=int, default=50, help="rows of a result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *paths: str) -> ArgumentParser:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        return sub

    for command in (_daily, _ingest):
        loader = add(command, "warehouse", "landing")
        loader.add_argument(
            "--max-bad-lines", type=int, default=MAX_BAD_LINES, help="per file"
        )
    for command in (_refresh, _backfill, _summarize, _purge, _repair):
        add(command, "warehouse")
    for command in (_validate, _verify, _quarantine, _trend, _health, _errors):
        add(command, "warehouse")
    discard = "drop stored rows that the staging tables do not account for"
    add(_build, "warehouse").add_argument(
        "--discard", action="store_true", help=discard
    )
    add(_history, "warehouse").add_argument("customer_id")
    reports = ("rows", "lost", "checks", "quarantine", "duplicates", "versions")
    add(_report, "warehouse").add_argument("name", choices=reports)
    add(_adopt, "warehouse", "facts", "customers")
    add(_replay, "warehouse", "fixes")
    add(_export, "warehouse", "destination")
    stream = add(_stream, "warehouse", "data")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--interval", help='for example "5 minutes"')
    query = add(_query, "data")
    query.add_argument(
        "query", type=_named_query, help="for example reports.top_products"
    )
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    return parser
