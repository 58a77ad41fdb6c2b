"""Read landing files as numbered lines: ``file_path, line_no, line_text, landed_at``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.operators.skew import lookup_join
from tillhouse.sources.files import Folder, list_input_files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizes import with_accurate_size, repartition_small_input

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file under ``root`` with its relative ``file_path``, ``size`` and ``landed_at``."""
    folder = Folder(spark, root)
    files_df = spark.read.load(
        folder.root, format="binaryFile", recursiveFileLookup=True
    )
    metadata_df = files_df.selectExpr(
        _file_path_sql("_metadata.file_path", folder), "length", "modificationTime"
    )
    # The metadata-only scan skips empty files. Add them back, with the epoch as their timestamp.
    paths_df = list_input_files(files_df).selectExpr(_file_path_sql("uri", folder))
    return paths_df.join(metadata_df, "file_path", "left").selectExpr(
        "file_path",
        "coalesce(length, 0) AS size",
        "coalesce(modificationTime, timestamp_seconds(0)) AS landed_at",
    )


def read_lines(spark: SparkSession, root: str, file_paths: Sequence[str]) -> DataFrame:
    """Read the given files under ``root``, numbering the lines from 1 within each file.

    Spark splits a large file into blocks across tasks. A line's number is its position in its
    block plus the line count of the file's earlier blocks, which avoids shuffling the lines.
    """
    folder = Folder(spark, root)
    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", folder.path(path)) for path in file_paths
    ]
    raw_df = materialize(
        spark.read.option("recursiveFileLookup", True)
        .text(escaped_paths)
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block_start",
            "_metadata.file_modification_time AS landed_at",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    blocks_df = raw_df.groupBy("uri", "block_start").agg(
        expr("min(serial) AS first_serial"), expr("count(*) AS line_count")
    )
    offsets_df = blocks_df.selectExpr(
        "uri",
        "block_start",
        _file_path_sql("uri", folder),
        """sum(line_count) OVER (PARTITION BY uri ORDER BY block_start)
           - line_count - first_serial + 1 AS line_offset""",
    )
    return lookup_join(
        repartition_small_input(raw_df),
        with_accurate_size(offsets_df),
        ["uri", "block_start"],
        "inner",
    ).selectExpr(
        "file_path", "serial + line_offset AS line_no", "line_text", "landed_at"
    )


def filter_landed_before(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all lines of the files that have at least one line landed before ``cutoff``."""
    eligible_files_df = (
        lines.filter(col("landed_at") < cutoff).select("file_path").distinct()
    )
    return lookup_join(
        lines, with_accurate_size(eligible_files_df), ["file_path"], "left_semi"
    )


def _file_path_sql(uri_column: str, root: Folder) -> str:
    """Build SQL that converts ``uri_column`` to a ``file_path`` relative to ``root``."""
    # Escape literal plus signs, which url_decode would otherwise turn into spaces.
    full_path_sql = f"url_decode(replace(regexp_replace({uri_column}, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"
    root_length = len(re.sub(_SCHEME_AND_HOST, "", root.path("")))
    return f"substr({full_path_sql}, {root_length + 1}) AS file_path"
