"""Reports on landed files: load dry runs, malformed lines, schema drift and schema inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from tillhouse.functions.text import (
    common_type_sql,
    detect_type_sql,
    is_blank_sql,
    sql_text,
)
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.csv_lines import extract_csv_headers, split_csv
from tillhouse.sources.feeds import (
    IS_BAD_LINE,
    IS_GOOD_LINE,
    MAX_BAD_LINES,
    Feed,
    decode_feed,
    in_folders,
)
from tillhouse.sources.frames import union_all
from tillhouse.sources.json_lines import with_json_keys, with_json_types
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import with_accurate_size, repartition_small_input


def summarize_file_loads(
    decoded: DataFrame, feed: Feed, *extra_aggs: Column
) -> DataFrame:
    """Return line counts, ``status`` (LOADED, EMPTY or FAILED) and ``extra_aggs`` per file."""
    counts = decoded.groupBy("file_path").agg(
        expr(f"count_if({IS_GOOD_LINE}) AS good_lines"),
        expr(f"count_if({IS_BAD_LINE}) AS bad_lines"),
        expr("min(ingestion_timestamp) AS landed_at"),
        expr("max(ingestion_timestamp) AS last_landed_at"),
        *extra_aggs,
    )
    has_failed = f"bad_lines > {feed.max_bad_lines}"
    return counts.selectExpr(
        "*",
        f"{sql_text(feed.table.name)} AS target_table",
        f"IF({has_failed}, 'FAILED', IF(good_lines = 0, 'EMPTY', 'LOADED')) AS status",
        f"IF({has_failed}, 0, good_lines) AS rows_loaded",
    )


def dry_run(lines: DataFrame, feeds: Mapping[str, Feed]) -> DataFrame:
    """Report the expected load result for every file in ``feeds`` without loading it."""
    return union_all(
        summarize_file_loads(
            decode_feed(lines.filter(in_folders([folder])), feed), feed
        )
        for folder, feed in feeds.items()
    )


def find_bad_lines(lines: DataFrame, feeds: Mapping[str, Feed]) -> DataFrame:
    """Return the bad lines from all files in ``feeds``, each with its ``error``."""
    return union_all(
        decode_feed(lines.filter(in_folders([folder])), feed)
        .filter(IS_BAD_LINE)
        .select("file_path", "line_no", "line_text", "error")
        for folder, feed in feeds.items()
    )


def sample_bad_lines(bad_lines: DataFrame, per_file: int = 5) -> DataFrame:
    """Return the first ``per_file`` stored bad lines of each file, with its total bad line count."""
    counts = bad_lines.groupBy("file_path").agg(expr("count(*) AS bad_lines"))
    samples = top_n_per_key(bad_lines, ["file_path"], ["line_no"], per_file, "_rank")
    return samples.join(counts, "file_path").select(
        "file_path", "line_no", "line_text", "bad_lines", "error"
    )


def detect_schema_drift(lines: DataFrame, feeds: Mapping[str, Feed]) -> DataFrame:
    """Return each file's unexpected JSON keys or CSV header names, with affected row counts."""
    return union_all(
        _find_unexpected_fields(lines.filter(in_folders([folder])), feed)
        for folder, feed in feeds.items()
    )


def infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each CSV file."""
    headers = with_accurate_size(extract_csv_headers(lines))
    values = (
        split_csv(lines, headers)
        .filter("is_record AND layout_error IS NULL")
        .selectExpr(
            "file_path", "posexplode(slice(fields, 1, size(header))) AS (place, value)"
        )
        .filter("value != ''")
    )
    observed_types = (
        values.groupBy(
            "file_path", "place", expr(f"{detect_type_sql('value')} AS data_type")
        )
        .count()
        .groupBy("file_path", "place")
        .agg(expr("collect_set(data_type) AS types"), expr("sum(count) AS total"))
    )
    header_columns = headers.selectExpr(
        "file_path", "posexplode(header) AS (place, column_name)"
    )
    return header_columns.join(
        observed_types, ["file_path", "place"], "left"
    ).selectExpr(
        "file_path",
        "place + 1 AS column_no",
        "column_name",
        f"{common_type_sql('types')} AS data_type",
        "coalesce(total, 0) AS value_count",
    )


def find_files_over_key_limit(lines: DataFrame, max_keys: int) -> DataFrame:
    """Return the JSON Lines files with more than ``max_keys`` distinct top-level keys."""
    keys = with_json_keys(repartition_small_input(lines), "line_text").select(
        "file_path", explode("json_keys")
    )
    return (
        keys.distinct()
        .groupBy("file_path")
        .count()
        .filter(f"count > {max_keys}")
        .drop("count")
    )


def infer_json_schema(
    lines: DataFrame, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Infer the type of each top-level key in JSON Lines files, with non-null and null counts.

    Files with more than ``max_bad_lines`` lines that are not JSON objects are excluded.
    """
    typed_lines = with_json_types(
        repartition_small_input(lines).filter(f"NOT {is_blank_sql('line_text')}"),
        "line_text",
    )
    # Aggregate lines by schema first, so keys are exploded once per schema rather than per line.
    schema_counts = materialize(typed_lines.groupBy("file_path", "json_types").count())
    failed_files = schema_counts.filter(
        f"json_types IS NULL AND count > {max_bad_lines}"
    ).select("file_path")
    valid_schemas = lookup_join(
        schema_counts.filter("json_types IS NOT NULL"),
        failed_files,
        ["file_path"],
        "left_anti",
    )
    row_count = valid_schemas.agg(F.sum("count")).scalar()
    return (
        valid_schemas.selectExpr("count", "inline(json_types)")
        .groupBy(expr("key AS column_name"))
        .agg(
            expr(f"{common_type_sql('collect_set(data_type)')} AS data_type"),
            expr("sum(IF(data_type IS NULL, 0, count)) AS filled_rows"),
        )
        .withColumn("null_rows", row_count - col("filled_rows"))
    )


def _find_unexpected_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    expected_fields = f"array({', '.join(map(sql_text, feed.expected_names))})"
    if feed.file_format == "csv":
        unexpected_fields = f"explode(array_remove(array_except(header, {expected_fields}), '')) AS field_name"
        return extract_csv_headers(lines).selectExpr(
            "file_path", unexpected_fields, "record_count AS row_count"
        )
    return (
        with_json_keys(repartition_small_input(lines), "line_text")
        .selectExpr(
            "file_path",
            f"explode(array_except(json_keys, {expected_fields})) AS field_name",
        )
        .groupBy("file_path", "field_name")
        .agg(expr("count(*) AS row_count"))
    )
