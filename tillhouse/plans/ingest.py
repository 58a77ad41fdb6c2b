"""Load landing files into staging tables, with bad line handling and schema evolution.

Each load of a table is a numbered batch. Its load log entry is written last and acts as the commit
marker: after a failure, the next load reuses the batch number and overwrites any partial output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, xxhash64

from tillhouse.functions.text import sql_text
from tillhouse.operators.landed_files import (
    summarize_file_loads,
    find_files_over_key_limit,
    infer_csv_schemas,
    infer_json_schema,
)
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.runs import Run, run_in_parallel
from tillhouse.sources.feeds import (
    IS_BAD_LINE,
    FEEDS,
    IS_GOOD_LINE,
    Feed,
    column_name,
    decode_feed,
    in_folders,
)
from tillhouse.sources.frames import (
    parse_columns,
    conform_to_schema,
    create_empty_df,
    create_literal_df,
    union_all,
)
from tillhouse.sources.landing import list_landing_files, read_lines
from tillhouse.sources.scratch import cached, materialize
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.tables import (
    BAD_LINES,
    LOAD_LOG,
    INGESTION_COLUMNS,
    SOURCE_LINE_COLUMNS,
    batched_table,
)

log = logging.getLogger(__name__)

# A file that would push its table over this limit fails; the feed's other files still load.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: one row per file in ``files``, plus totals across all files."""

    files: DataFrame
    file_count: int = 0
    failed_files: int = 0
    bad_lines: int = 0
    rows_loaded: int = 0


def ingest_folder(
    warehouse: Warehouse,
    landing_root: str,
    run: Run,
    feeds: Mapping[str, Feed] = FEEDS,
    files_per_load: int = 10_000,
) -> DataFrame:
    """Load the new files under ``landing_root``, whose subfolders are the keys of ``feeds``.

    Reads only pending files, in batches of ``files_per_load`` until none remain. Returns the same
    report as ``ingest_lines``.
    """
    listing = materialize(list_landing_files(warehouse.spark, landing_root))

    def load_files(folder: str, files: DataFrame) -> Iterator[LoadResult]:
        pending_files = _get_pending_files(warehouse, feeds[folder].table, files)
        while batch_files := pending_files.orderBy("file_path").take(files_per_load):
            is_in_batch = col("file_path") <= batch_files[-1].file_path
            # Add a blank placeholder line for each empty file so that it is still reported.
            lines = pending_files.filter(is_in_batch & (col("size") == 0)).selectExpr(
                "file_path", "1L AS line_no", "'' AS line_text", "landed_at"
            )
            if paths := [file.file_path for file in batch_files if file.size]:
                lines = lines.unionByName(
                    read_lines(warehouse.spark, landing_root, paths)
                )
            yield load_feed(warehouse, feeds[folder], lines, run)
            pending_files = pending_files.filter(
                ~is_in_batch & lit(len(batch_files) == files_per_load)
            )

    return _ingest(warehouse, listing, load_files, feeds)


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, run: Run, feeds: Mapping[str, Feed] = FEEDS
) -> DataFrame:
    """Route raw lines to the staging tables by folder, and return a per-file load report.

    Files processed by earlier runs are neither reloaded nor reported again. Files that belong to
    no feed are reported as SKIPPED.
    """
    listing = _list_files(lines)
    # On the initial load every file is pending, so the listing is not reused enough to materialize.
    if any(list_completed_batches(warehouse, feed.table) for feed in feeds.values()):
        listing = materialize(listing)

    def load_files(folder: str, files: DataFrame) -> list[LoadResult]:
        feed_lines = lines.filter(in_folders([folder]))
        return [load_feed(warehouse, feeds[folder], feed_lines, run, listing=files)]

    return _ingest(warehouse, listing, load_files, feeds)


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    run: Run,
    *,
    all_or_nothing: bool = False,
    unfit_files: DataFrame | None = None,
    listing: DataFrame | None = None,
) -> LoadResult:
    """Append the valid lines of all pending files as a single batch.

    A file fails and loads no rows if it has too many bad lines or columns, or is listed in
    ``unfit_files``. With ``all_or_nothing``, one failed file aborts the load: valid files are
    marked REFUSED, and all files remain pending. Bad lines are saved in either case. Any newly
    declared feed fields are added to the table.
    Pass a ``listing`` of the files in ``lines`` to avoid an extra scan.
    """
    table = feed.table
    warehouse.create(table, LOAD_LOG, BAD_LINES)
    warehouse.alter(table, add=feed.fields)
    if (lines := _get_pending_lines(warehouse, table, lines, listing)) is None:
        return LoadResult(create_empty_df(warehouse.spark, LOAD_LOG.columns))
    batch_id = f"{len(list_completed_batches(warehouse, table)) + 1:08d}"

    with cached(decode_feed(lines, feed)) as decoded:
        file_stats = summarize_file_loads(decoded, feed, *_layout_aggregates(feed))
        if unfit_files is not None:
            flagged_files = unfit_files.withColumn("unfit", lit(True))
            file_stats = _mark_files_not_loaded(
                file_stats.join(flagged_files, "file_path", "left"), "unfit", "FAILED"
            )
        files = materialize(file_stats.withColumn("run_id", lit(run.run_id)))
        layouts = _summarize_layouts(files)
        if over_limit_hashes := _find_headers_over_column_limit(
            layouts, warehouse.definition(table)
        ):
            files = _mark_files_not_loaded(
                files, f"xxhash64(header) IN ({', '.join(over_limit_hashes)})", "FAILED"
            )
            layouts = _summarize_layouts(files)
        if is_aborted := all_or_nothing and any(
            layout.status == "FAILED" for layout in layouts
        ):
            files = _mark_files_not_loaded(files, "status != 'FAILED'", "REFUSED")
            layouts = _summarize_layouts(files)
        result = _build_load_result(files, layouts)
        valid_lines = decoded.filter(IS_GOOD_LINE)
        if result.failed_files:
            rejected_files = files.filter("status IN ('FAILED', 'REFUSED')").select(
                "file_path"
            )
            valid_lines = lookup_join(
                valid_lines, rejected_files, ["file_path"], "left_anti"
            )
        bad_lines = decoded.filter(IS_BAD_LINE).withColumn(
            "target_table", lit(table.name)
        )
        outputs = [
            (table, _evolve_schema(warehouse, feed, layouts, valid_lines)),
            (BAD_LINES, bad_lines),
        ]
        run_in_parallel(
            warehouse.spark,
            [partial(warehouse.write_batch, *output, batch_id) for output in outputs],
        )
    if not is_aborted:
        warehouse.write_batch(LOAD_LOG, files, batch_id)

    if feed.warns_of_drift and (
        unexpected_columns := _find_unexpected_columns(feed, layouts)
    ):
        log.warning(
            "%s: schema drift, with unexpected fields %.500s",
            table.name,
            unexpected_columns,
        )
    if result.failed_files:
        log.warning(
            "%s: failed files: %d, see %s",
            table.name,
            result.failed_files,
            LOAD_LOG.name,
        )
    log.info(
        "%s: loaded %d rows, set %d lines aside",
        table.name,
        result.rows_loaded,
        result.bad_lines,
    )
    return result


def load_undeclared_json(
    warehouse: Warehouse, table_name: str, lines: DataFrame, run: Run
) -> DataFrame:
    """Load JSON lines into ``table_name`` using schema inference, and return the inferred schema.

    New keys are added as columns. Existing columns keep their types.
    """
    inferred_schema = materialize(infer_json_schema(lines))
    over_limit_files = None
    if inferred_schema.count() > MAX_COLUMNS:
        over_limit_files = materialize(find_files_over_key_limit(lines, MAX_COLUMNS))
        remaining_lines = lookup_join(
            lines, over_limit_files, ["file_path"], "left_anti"
        )
        if (
            inferred_schema := materialize(infer_json_schema(remaining_lines))
        ).count() > MAX_COLUMNS:
            raise ValueError(
                f"{table_name} has over {MAX_COLUMNS} keys in all; declare its fields"
            )
    types = dict(sorted(inferred_schema.select("column_name", "data_type").collect()))
    source_keys = {column_name(key): key for key in types}
    table = batched_table(table_name, SOURCE_LINE_COLUMNS | INGESTION_COLUMNS)
    warehouse.create(table)
    warehouse.alter(
        table, add={column: types[key] for column, key in source_keys.items()}
    )
    fields = {
        column: warehouse.definition(table).columns[column] for column in source_keys
    }
    feed = Feed(table, "json", fields, source_keys, nested_as_text=True)
    load_feed(warehouse, feed, lines, run, unfit_files=over_limit_files)
    return inferred_schema


def load_undeclared_csv(
    warehouse: Warehouse, table_name: str, lines: DataFrame, run: Run
) -> DataFrame:
    """Load CSV files into ``table_name``, inferring each column's type when it first appears.

    Files are considered in arrival order. The first loadable file with a new column fixes its type
    permanently, and later lines with incompatible values are treated as bad lines. Inference takes
    one pass per file that adds columns, scanning only the files with unknown columns.

    Returns each added column with its type, the file that added it, and non-null and null counts.
    """
    table = batched_table(table_name, SOURCE_LINE_COLUMNS | INGESTION_COLUMNS)
    warehouse.create(table, LOAD_LOG)
    pending_lines, added_columns = _get_pending_lines(warehouse, table, lines), []
    if pending_lines is not None:
        inferred_columns = materialize(
            _infer_distinct_columns(pending_lines, MAX_COLUMNS - len(table.columns))
        )
        table_schema = warehouse.definition(table).columns
        source_names = (
            row[0]
            for row in inferred_columns.select("column_name")
            .distinct()
            .toLocalIterator()
        )
        types = {
            key: table_schema[column_name(key)]
            for key in source_names
            if column_name(key) in table_schema
        }
        while new_columns := _find_next_new_columns(
            pending_lines, inferred_columns, _build_undeclared_csv_feed(table, types)
        ):
            types |= {key: data_type for key, data_type, _ in new_columns}
            added_columns += new_columns
        load_feed(
            warehouse, _build_undeclared_csv_feed(table, types), pending_lines, run
        )

    metadata_schema = parse_columns(
        "column_name string, data_type string, added_by string"
    )
    count_exprs = [f"count(`{column_name(key)}`)" for key, _, _ in added_columns]
    total, *non_null_counts = (
        warehouse.read(table).selectExpr("count(*)", *count_exprs).first()
    )
    rows = [
        (*column, count, total - count)
        for column, count in zip(added_columns, non_null_counts, strict=True)
    ]
    counts_schema = parse_columns("filled_rows bigint, null_rows bigint")
    return create_literal_df(warehouse.spark, rows, metadata_schema | counts_schema)


def list_completed_batches(warehouse: Warehouse, staging_table: Table) -> list[str]:
    """Return the batches of a staging table that are committed in the load log."""
    return warehouse.batches(LOAD_LOG, within=staging_table.name)


def get_relaxed_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    """Report which originally required columns are now nullable, and which file relaxed each."""
    required = warehouse.definition(table).required
    null_counts = [
        expr(f"count_if({name} IS NULL) AS {name}") for name in table.required
    ]
    nulls_per_file = warehouse.read(table).groupBy("file_path").agg(*null_counts)
    loaded_files = warehouse.read(LOAD_LOG, [table.name]).filter("status = 'LOADED'")
    findings = ", ".join(
        f"""named_struct(
            'column_name', '{name}', 'is_nullable', {name not in required},
            'null_rows', coalesce(sum({name}), 0),
            'relaxed_by', min(IF({name} > 0, struct(landed_at, file_path), NULL)).file_path)"""
        for name in table.required
    )
    file_stats = nulls_per_file.join(
        loaded_files.select("file_path", "landed_at"), "file_path"
    )
    return file_stats.selectExpr(f"array({findings}) AS findings").selectExpr(
        "inline(findings)"
    )


def _ingest(
    warehouse: Warehouse,
    listing: DataFrame,
    load_files: Callable[[str, DataFrame], Iterable[LoadResult]],
    feeds: Mapping[str, Feed],
) -> DataFrame:
    """Load all feeds in parallel, passing ``load_files`` each folder and its ``listing`` rows."""
    warehouse.create(LOAD_LOG, BAD_LINES)

    def load_folder(folder: str) -> list[DataFrame]:
        feed_files = listing.filter(in_folders([folder]))
        feed = feeds[folder]
        warehouse.create(feed.table)
        results = list(load_files(folder, feed_files))
        if not any(result.file_count for result in results) and feed_files.isEmpty():
            log.warning("landing folder %s is missing or has no data files", folder)
        if (
            not any(result.rows_loaded for result in results)
            and warehouse.read(feed.table).isEmpty()
        ):
            log.warning("staging table %s is empty", feed.table.name)
        return [result.files for result in results]

    reports = run_in_parallel(
        warehouse.spark, [partial(load_folder, folder) for folder in feeds]
    )
    skipped = listing.filter(~in_folders(feeds)).selectExpr(
        "file_path",
        "'SKIPPED' AS status",
        "0 AS rows_loaded",
        "0 AS bad_lines",
        "0 AS good_lines",
    )
    return union_all([*chain(*reports), conform_to_schema(skipped, LOAD_LOG.columns)])


def _list_files(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its earliest and latest landing timestamps."""
    return lines.groupBy("file_path").agg(
        expr("min(landed_at) AS first_landed_at"), expr("max(landed_at) AS landed_at")
    )


def _get_pending_files(
    warehouse: Warehouse, table: Table, files: DataFrame
) -> DataFrame:
    """Return files that are new, or that previously loaded no rows and have been redelivered."""
    load_log = warehouse.read(LOAD_LOG, [table.name])
    entries = load_log.selectExpr("file_path AS _path", "status", "last_landed_at")
    is_processed = (
        "file_path = _path AND (status = 'LOADED' OR landed_at <= last_landed_at)"
    )
    return materialize(files.join(entries, expr(is_processed), "left_anti"))


def _get_pending_lines(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    listing: DataFrame | None = None,
) -> DataFrame | None:
    """Return the lines of pending files, or ``None`` if earlier loads processed every file."""
    if not list_completed_batches(warehouse, table):
        return lines
    pending_files = _get_pending_files(
        warehouse, table, _list_files(lines) if listing is None else listing
    )
    file_count, *time_range = pending_files.selectExpr(
        "count(*)", "unix_micros(min(first_landed_at))", "unix_micros(max(landed_at))"
    ).first()
    if not file_count:
        return None
    # Unlike the join, this filter is pushed down to the scan, which can then skip older data.
    min_ts, max_ts = (timestamp_micros(lit(micros)) for micros in time_range)
    is_in_range = col("landed_at").between(min_ts, max_ts) | col("landed_at").isNull()
    return lookup_join(
        lines.filter(is_in_range),
        pending_files.select("file_path"),
        ["file_path"],
        "left_semi",
    )


def _layout_aggregates(feed: Feed) -> list[Column]:
    """Build the per-file aggregates for source column names and fields that contain nulls."""
    if feed.file_format != "csv":
        empty_array = "CAST(array() AS array<string>)"
        keys = "nullif(unexpected_keys, array())"
        sample_keys = (
            f"array_union(min({keys}), max({keys}))" if feed.warns_of_drift else "NULL"
        )
        return [
            expr(f"coalesce({sample_keys}, {empty_array}) AS header"),
            expr(f"{empty_array} AS null_fields"),
        ]
    null_fields = ", ".join(
        f"IF(bool_or({IS_GOOD_LINE} AND `{name}` IS NULL), '{name}', NULL)"
        for name in feed.fields
    )
    null_fields = f"CAST(array({null_fields}) AS array<string>)"
    return [expr("max(header) AS header"), expr(f"{null_fields} AS null_fields")]


def _summarize_layouts(files: DataFrame) -> list[Row]:
    """Aggregate file totals by status and layout, ordered by each group's earliest arrival."""
    totals = files.groupBy("status", "header", "null_fields").agg(
        expr("count(*) AS files"),
        expr("sum(bad_lines) AS bad_lines"),
        expr("sum(rows_loaded) AS rows_loaded"),
        expr("min(struct(unix_micros(landed_at), file_path)) AS first_file"),
    )
    header_exprs = {
        "header_hash": xxhash64("header"),
        "header": F.slice("header", 1, MAX_COLUMNS + 1),
    }
    return sorted(
        totals.withColumns(header_exprs).collect(), key=lambda layout: layout.first_file
    )


def _build_load_result(files: DataFrame, layouts: Sequence[Row]) -> LoadResult:
    return LoadResult(
        conform_to_schema(files, LOAD_LOG.columns),
        file_count=sum(layout.files for layout in layouts),
        failed_files=sum(
            layout.files for layout in layouts if layout.status == "FAILED"
        ),
        bad_lines=sum(layout.bad_lines for layout in layouts),
        rows_loaded=sum(layout.rows_loaded for layout in layouts),
    )


def _filter_accepted_layouts(layouts: Sequence[Row]) -> list[Row]:
    return [layout for layout in layouts if layout.status in ("LOADED", "EMPTY")]


def _find_headers_over_column_limit(layouts: Sequence[Row], table: Table) -> list[str]:
    """Return the hashes of the headers that would push the table over ``MAX_COLUMNS``."""
    columns = set(table.columns)
    over_limit_hashes = []
    for layout in _filter_accepted_layouts(layouts):
        merged_columns = columns | set(map(column_name, layout.header))
        if max(len(merged_columns), len(layout.header)) > MAX_COLUMNS:
            over_limit_hashes.append(str(layout.header_hash))
        else:
            columns = merged_columns
    return over_limit_hashes


def _mark_files_not_loaded(files: DataFrame, condition: str, status: str) -> DataFrame:
    return files.withColumns(
        {
            "status": expr(f"IF({condition}, '{status}', status)"),
            "rows_loaded": expr(f"IF({condition}, 0, rows_loaded)"),
        }
    )


def _find_unexpected_columns(feed: Feed, layouts: Sequence[Row]) -> list[str]:
    source_names = {name for layout in layouts for name in layout.header}
    return sorted(source_names - set(feed.expected_names))


def _evolve_schema(
    warehouse: Warehouse, feed: Feed, layouts: Sequence[Row], rows: DataFrame
) -> DataFrame:
    """Add columns and relax nullability for accepted files; return ``rows`` with the new columns."""
    accepted_layouts = _filter_accepted_layouts(layouts)
    extra_columns = (
        _find_unexpected_columns(feed, accepted_layouts)
        if feed.file_format == "csv"
        else []
    )
    declared = {
        name: feed.later_fields[name]
        for name in extra_columns
        if name in feed.later_fields
    }
    undeclared = [
        name
        for name in extra_columns
        if name not in declared and feed.keeps_other_columns
    ]
    warehouse.alter(
        feed.table,
        add=declared | dict.fromkeys(map(column_name, undeclared), "string"),
        relax=[name for layout in accepted_layouts for name in layout.null_fields],
    )
    column_exprs = (
        f"other_fields[{sql_text(name)}] AS `{column_name(name)}`"
        for name in undeclared
    )
    return rows.selectExpr("*", *column_exprs)


def _build_undeclared_csv_feed(table: Table, types: Mapping[str, str]) -> Feed:
    fields = {column_name(name): data_type for name, data_type in types.items()}
    return Feed(
        table, "csv", fields, dict(zip(fields, types)), keeps_other_columns=False
    )


def _infer_distinct_columns(lines: DataFrame, max_columns: int) -> DataFrame:
    """Infer each file's column types, keeping the first occurrence of a duplicate column name.

    Files with more than ``max_columns`` distinct columns are excluded.
    """
    inferred_columns = infer_csv_schemas(lines).filter("column_name != ''")
    distinct_columns = top_n_per_key(
        inferred_columns, ["file_path", "column_name"], ["column_no"], 1, "turn"
    )
    column_count = expr("count(*) OVER (PARTITION BY file_path)")
    return distinct_columns.withColumn("width", column_count).filter(
        col("width") <= max_columns
    )


def _find_next_new_columns(
    lines: DataFrame, inferred_columns: DataFrame, feed: Feed
) -> list[Row]:
    """Return the unknown columns (name, type, file) of the first loadable file that has any."""
    unknown_columns = inferred_columns.filter(
        ~col("column_name").isin(feed.expected_names)
    )
    candidate_lines = lookup_join(
        lines, unknown_columns.select("file_path"), ["file_path"], "left_semi"
    )
    loadable_files = summarize_file_loads(
        decode_feed(candidate_lines, feed), feed
    ).filter("status = 'LOADED'")
    first_path = loadable_files.selectExpr(
        "min(struct(landed_at, file_path)).file_path"
    ).first()[0]
    new_columns = unknown_columns.filter(col("file_path") == first_path).orderBy(
        "column_no"
    )
    return new_columns.select("column_name", "data_type", "file_path").take(MAX_COLUMNS)
