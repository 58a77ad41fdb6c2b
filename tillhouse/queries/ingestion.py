"""Queries that load or inspect raw lines from landing zone files."""

from __future__ import annotations

import dataclasses
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse import tables
from tillhouse.operators import landed_files
from tillhouse.operators.cleansing import CHANNELS, Channel
from tillhouse.plans import ingest
from tillhouse.plans.runs import Run, run_in_parallel
from tillhouse.sources.datasets import INPUT_COLUMNS, read_table
from tillhouse.sources.feeds import FEEDS, Feed, in_folders, matches_pattern
from tillhouse.sources.frames import (
    parse_columns,
    conform_to_schema,
    create_literal_df,
    union_all,
)
from tillhouse.sources.landing import filter_landed_before
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FIRST_RUN_CUTOFF = datetime(2026, 3, 3, tzinfo=UTC)
# String field added to each JSON feed's schema, effective from NEW_FIELDS_FROM.
NEW_JSON_FIELDS = {"pos": "cashier", "ecommerce": "courier"}
NEW_FIELDS_FROM = datetime(2026, 3, 4, tzinfo=UTC)
ATOMIC_PATTERNS = {"crm": "crm/crm_customers_*.csv", "erp": "erp/stock_*.csv"}


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all landed files to the four staging tables and report each file's load status."""
    report = ingest.ingest_lines(
        Warehouse.temporary(spark), _read_landing_lines(spark, data_dir), Run()
    )
    return report.select(
        "file_path", "target_table", "status", "rows_loaded", "bad_lines"
    )


def ingest_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Ingest up to ``cutoff``, then twice with no cutoff, counting files and rows added per run."""
    lines = _read_landing_lines(spark, data_dir)
    root = Warehouse.temporary(spark).root
    run_reports = []
    for run_no, input_lines in enumerate(
        [filter_landed_before(lines, cutoff), lines, lines], start=1
    ):
        warehouse = Warehouse(spark, root)
        report = ingest.ingest_lines(warehouse, input_lines, Run())
        table_counts = union_all(
            warehouse.read(feed.table).selectExpr(
                f"'{feed.table.name}' AS target_table", "count(*) AS table_rows"
            )
            for feed in FEEDS.values()
        )
        loaded_counts = report.filter("status = 'LOADED'").select(
            "target_table", "rows_loaded"
        )
        run_counts = loaded_counts.unionByName(table_counts, allowMissingColumns=True)
        run_reports.append(materialize(run_counts.withColumn("run_no", lit(run_no))))
    return (
        union_all(run_reports)
        .groupBy("run_no", "target_table")
        .agg(
            expr("count(rows_loaded) AS files_loaded"),
            expr("coalesce(sum(rows_loaded), 0) AS rows_added"),
            expr("sum(table_rows) AS table_rows"),
        )
    )


def load_pos_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the POS events, skipping up to 100 bad lines per file."""
    return _stage_feed(spark, data_dir, "pos")


def load_ecommerce_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the e-commerce orders, skipping up to 100 bad lines per file."""
    return _stage_feed(spark, data_dir, "ecommerce")


def load_crm_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer exports, mapping columns by each file's header."""
    return _stage_feed(spark, data_dir, "crm")


def load_erp_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inventory snapshots, mapping columns by each file's header."""
    return _stage_feed(spark, data_dir, "erp")


def load_json_inferred(
    spark: SparkSession, data_dir: str, folder: str = "loyalty"
) -> DataFrame:
    """Stage a JSON feed using schema inference and profile the inferred columns."""
    lines = _read_landing_lines(spark, data_dir).filter(in_folders([folder], [".json"]))
    return ingest.load_undeclared_json(
        Warehouse.temporary(spark), f"stg_{folder}", lines, Run()
    )


def load_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both CSV feeds using schema inference and profile the added columns."""
    warehouse = Warehouse.temporary(spark)
    lines = _read_landing_lines(spark, data_dir)
    warehouse.create(tables.LOAD_LOG, tables.BAD_LINES)

    def load_folder(folder: str) -> DataFrame:
        feed_lines = lines.filter(in_folders([folder]))
        added_columns = ingest.load_undeclared_csv(
            warehouse, f"stg_{folder}", feed_lines, Run()
        )
        return added_columns.select(lit(folder).alias("feed"), "*")

    folders = [folder for folder, feed in FEEDS.items() if feed.file_format == "csv"]
    return union_all(
        run_in_parallel(spark, [partial(load_folder, folder) for folder in folders])
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of every column in each landed CSV file."""
    folders = [folder for folder, feed in FEEDS.items() if feed.file_format == "csv"]
    lines = _read_landing_lines(spark, data_dir).filter(in_folders(folders, [".csv"]))
    return landed_files.infer_csv_schemas(lines)


def evolve_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed customer files to a copy of the existing staging table, adding new columns."""
    warehouse = Warehouse.temporary(spark)
    table = tables.batched_table("crm_customers", INPUT_COLUMNS["crm_customers"])
    warehouse.replace(table, read_table(spark, data_dir, "crm_customers"))
    feed = dataclasses.replace(FEEDS["crm"], table=table)
    ingest.load_feed(
        warehouse,
        feed,
        _read_landing_lines(spark, data_dir).filter(in_folders(["crm"])),
        Run(),
    )
    return conform_to_schema(warehouse.read(table), _get_output_columns(feed))


def evolve_declared_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both JSON feeds, add a field to each schema, then stage the later files with it."""
    warehouse = Warehouse.temporary(spark)
    lines = _read_landing_lines(spark, data_dir)
    old_feeds = {folder: FEEDS[folder] for folder in NEW_JSON_FIELDS}
    evolved_feeds = {
        folder: dataclasses.replace(
            old_feeds[folder], fields={**old_feeds[folder].fields, name: "string"}
        )
        for folder, name in NEW_JSON_FIELDS.items()
    }
    ingest.ingest_lines(
        warehouse, filter_landed_before(lines, NEW_FIELDS_FROM), Run(), old_feeds
    )
    ingest.ingest_lines(warehouse, lines, Run(), evolved_feeds)

    def read_staging_table(channel: Channel) -> DataFrame:
        return warehouse.read(channel.staging_table).selectExpr(
            *tables.SOURCE_LINE_COLUMNS,
            f"'{channel.staging_table.name}' AS target_table",
            f"{channel.column('transaction_id')} AS record_id",
            "customer_id",
            f"{channel.column('amount')} AS amount",
            "event_timestamp",
            *tables.INGESTION_COLUMNS,
            NEW_JSON_FIELDS[channel.source_system],
        )

    pos_events, orders = map(read_staging_table, CHANNELS)
    return pos_events.unionByName(orders, allowMissingColumns=True)


def evolve_relax_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both CSV feeds and report the first file with a null in each required column."""
    warehouse = Warehouse.temporary(spark)
    feeds = {
        folder: feed for folder, feed in FEEDS.items() if feed.file_format == "csv"
    }
    ingest.ingest_lines(warehouse, _read_landing_lines(spark, data_dir), Run(), feeds)
    return union_all(
        ingest.get_relaxed_columns(warehouse, feed.table).selectExpr(
            f"'{folder}' AS feed", "*"
        )
        for folder, feed in feeds.items()
    )


def load_error_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bad lines of each landed file, with the file's error count."""
    bad_lines = materialize(
        landed_files.find_bad_lines(_read_landing_lines(spark, data_dir), FEEDS)
    )
    return landed_files.sample_bad_lines(bad_lines)


def load_glob_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files matching each glob pattern as a single atomic job."""
    lines = _read_landing_lines(spark, data_dir)

    def load_pattern(folder: str, pattern: str) -> tuple:
        warehouse = Warehouse.temporary(spark)
        feed = FEEDS[folder]
        matched_lines = lines.filter(matches_pattern(pattern))
        result = ingest.load_feed(
            warehouse, feed, matched_lines, Run(), all_or_nothing=True
        )
        rows_loaded = warehouse.read(feed.table).count()
        status = "FAILED" if result.failed_files else "LOADED"
        return (
            pattern,
            result.file_count,
            result.failed_files,
            result.bad_lines,
            rows_loaded,
            status,
        )

    report_schema = parse_columns(
        """file_pattern string, file_count bigint, failed_files bigint, bad_lines bigint,
        rows_loaded bigint, status string"""
    )
    load_tasks = [partial(load_pattern, *entry) for entry in ATOMIC_PATTERNS.items()]
    return create_literal_df(spark, run_in_parallel(spark, load_tasks), report_schema)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpected fields in each landed file, for alerting on schema drift."""
    return landed_files.detect_schema_drift(_read_landing_lines(spark, data_dir), FEEDS)


def _read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _stage_feed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    feed = FEEDS[folder]
    ingest.load_feed(
        warehouse,
        feed,
        _read_landing_lines(spark, data_dir).filter(in_folders([folder])),
        Run(),
    )
    return conform_to_schema(
        warehouse.read(feed.table),
        tables.SOURCE_LINE_COLUMNS | _get_output_columns(feed),
    )


def _get_output_columns(feed: Feed) -> dict[str, str]:
    """Return a feed's columns followed by the ingestion columns.

    The order matches the feed's latest files, where the time field still comes last.
    """
    *leading_fields, time_field = feed.fields.items()
    return (
        dict([*leading_fields, *feed.later_fields.items(), time_field])
        | tables.INGESTION_COLUMNS
    )
