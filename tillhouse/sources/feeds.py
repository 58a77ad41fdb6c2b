"""Feed definitions that map landing folders to staging tables and specify how to parse them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, expr, json_object_keys, lit, sort_array

from tillhouse import tables
from tillhouse.functions.text import is_blank_sql, matches_sql, sql_text
from tillhouse.sources.csv_lines import decode_csv
from tillhouse.sources.frames import Columns, parse_columns
from tillhouse.sources.json_lines import decode_json
from tillhouse.sources.sizes import repartition_small_input
from tillhouse.sources.warehouse import BATCH_COLUMN, Table

MAX_BAD_LINES = 100
DATA_SUFFIXES = (".csv", ".json")
IS_GOOD_LINE = "is_record AND error IS NULL"
IS_BAD_LINE = "is_record AND error IS NOT NULL"

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
# Reserved column names: the loader adds these columns, so source fields cannot use them.
_LINE_COLUMNS = {
    "file_path",
    "line_no",
    "line_text",
    "landed_at",
    "ingestion_timestamp",
}
_CSV_COLUMNS = {"header", "header_line", "fields", "other_fields", "layout_error"}
_LOADER_COLUMNS = (
    _LINE_COLUMNS
    | _CSV_COLUMNS
    | {"is_record", "error", "unexpected_keys", BATCH_COLUMN}
)


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one landing folder.

    ``fields`` is the expected schema, and ``delivered_as`` maps columns to their JSON keys or CSV
    headers where the names differ. ``later_fields`` declares the types of anticipated CSV columns;
    other new columns load as strings if ``keeps_other_columns`` is set. A file with more than
    ``max_bad_lines`` bad lines is rejected entirely. ``warns_of_drift`` logs unexpected fields.
    """

    table: Table
    file_format: Literal["json", "csv"]
    fields: Columns
    delivered_as: Mapping[str, str] = field(default_factory=dict)
    later_fields: Columns = field(default_factory=dict)
    nested_as_text: bool = False
    max_bad_lines: int = MAX_BAD_LINES
    keeps_other_columns: bool = True
    warns_of_drift: bool = False

    @property
    def expected_names(self) -> list[str]:
        """The JSON keys or CSV header names expected in the source files."""
        return [self.delivered_as.get(name, name) for name in self.fields]


_EVENT_TIME_KEY = {"event_timestamp": "timestamp"}

FEEDS: Mapping[str, Feed] = {
    "pos": Feed(tables.STG_POS, "json", tables.POS_FIELDS, _EVENT_TIME_KEY),
    "ecommerce": Feed(tables.STG_ORDERS, "json", tables.ORDER_FIELDS, _EVENT_TIME_KEY),
    "crm": Feed(
        tables.STG_CUSTOMERS,
        "csv",
        tables.CUSTOMER_FIELDS,
        later_fields=parse_columns("membership_tier string, loyalty_points bigint"),
    ),
    "erp": Feed(tables.STG_INVENTORY, "csv", tables.INVENTORY_FIELDS),
}


def configure_feeds(max_bad_lines: int) -> dict[str, Feed]:
    """Return ``FEEDS`` with the given bad line limit and schema drift warnings enabled."""
    return {
        folder: replace(feed, max_bad_lines=max_bad_lines, warns_of_drift=True)
        for folder, feed in FEEDS.items()
    }


def in_folders(
    folders: Iterable[str], suffixes: Iterable[str] = DATA_SUFFIXES
) -> Column:
    """Build a predicate for whether ``file_path`` is a data file in the landing ``folders``."""
    folder_filter = " OR ".join(
        f"startswith(file_path, {sql_text(f'{name}/')})" for name in folders
    )
    suffix_filter = " OR ".join(
        f"endswith(file_path, {sql_text(suffix)})" for suffix in suffixes
    )
    return expr(f"({folder_filter}) AND ({suffix_filter})")


def matches_pattern(pattern: str) -> Column:
    """Build a predicate matching ``file_path`` to ``pattern``, where ``*`` does not cross ``/``."""
    parts = pattern.split("*")
    full_match_sql = matches_sql("file_path", "[^/]*".join(map(re.escape, parts)))
    return expr(f"startswith(file_path, {sql_text(parts[0])}) AND {full_match_sql}")


def decode_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into typed fields, for filtering with ``IS_GOOD_LINE`` or ``IS_BAD_LINE``.

    Headers and blank lines match neither filter. Only bad lines keep their ``line_text``.
    """
    if feed.file_format == "csv":
        header_names = [*feed.expected_names, *feed.later_fields]
        decoded_df = decode_csv(
            lines, {**feed.fields, **feed.later_fields}, header_names
        )
    else:
        flagged_df = repartition_small_input(lines).selectExpr(
            "*", f"NOT {is_blank_sql('line_text')} AS is_record"
        )
        decoded_df = decode_json(
            flagged_df, "line_text", feed.fields, feed.delivered_as, feed.nested_as_text
        )
        if feed.warns_of_drift:
            expected_keys = lit(feed.expected_names)
            unexpected_keys = sort_array(
                array_except(json_object_keys("line_text"), expected_keys)
            )
            decoded_df = decoded_df.withColumn("unexpected_keys", unexpected_keys)
    bad_line_text = expr(f"IF({IS_BAD_LINE}, line_text, NULL)")
    return decoded_df.withColumn("line_text", bad_line_text).withColumnRenamed(
        "landed_at", "ingestion_timestamp"
    )


def column_name(delivered: str) -> str:
    """Return the normalized column name for a source field.

    Lowercase identifiers are unchanged unless reserved. Other names are sanitized and suffixed
    with a hash of the original, since Spark cannot distinguish columns that differ only in case.
    """
    if _IDENTIFIER_PATTERN.fullmatch(delivered) and delivered not in _LOADER_COLUMNS:
        return delivered
    sanitized = re.sub(r"[^a-z0-9]+", "_", delivered.lower()).strip("_") or "field"
    return f"{sanitized}_{hashlib.sha256(delivered.encode()).hexdigest()[:8]}"
