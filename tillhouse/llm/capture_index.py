"""A two-level index that maps URLs to capture locations in web archives.

Captures are sorted by URL key, with the host reversed so that a site's pages are contiguous. They
are stored as CDXJ lines in compressed blocks. A sparse directory holds the key range of each block,
and a manifest holds the key range of each directory. A lookup binary-searches both, reads only the
candidate blocks by byte range, and binary-searches those.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.columns import ascii_lower, null_to_empty
from tillhouse.llm.stored_files import GzipMemberWriter, read_gzip_members

LOCATION_COLUMNS = ["file", "offset", "length"]

_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_ENTRY_SCHEMA = pa.schema(
    [("low", pa.string()), ("high", pa.string()), *_LOCATION_FIELDS]
)
_COMPRESSION_LEVEL = 6
_HOST_AND_PORT = (
    r"[^/?#]*://(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)"
)
_URL_PARTS = rf"^(?:{_HOST_AND_PORT})?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """``com,example)/a?x=1&y=2`` for ``https://www.Example.com/a?y=2&x=1#top``.

    The scheme, user, default port, ``www.`` and fragment are dropped, arguments are sorted and A-Z
    put in lower case. Whatever lacks ``://``, as null does, is a path without a host.
    """
    url = regexp_replace(ascii_lower(null_to_empty(url)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def write_index(
    captures: DataFrame,
    index_dir: str,
    block_lines: int = 1000,
    file_blocks: int = 4096,
) -> None:
    """Write an index of ``captures`` to a new folder. The manifest is written last.

    ``captures`` must have ``url`` and ``LOCATION_COLUMNS``. The location is part of the sort key,
    so captures of one URL may span multiple tasks and blocks.
    """

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        blocks = batched(lines, block_lines)
        for first_block in blocks:
            block_writer, directory = (
                GzipMemberWriter(index_dir, ".cdxj.gz", _COMPRESSION_LEVEL),
                [],
            )
            for block in chain([first_block], islice(blocks, file_blocks - 1)):
                location = block_writer.append(
                    "".join(f"{line}\n" for line in block).encode()
                )
                directory.append(
                    (_parse_line_key(block[0]), _parse_line_key(block[-1]), *location)
                )
            file_name, directory_writer = block_writer.publish(), GzipMemberWriter(
                index_dir, ".directory.gz", _COMPRESSION_LEVEL
            )
            entries = [
                (low, high, file_name, *location) for low, high, *location in directory
            ]
            location = directory_writer.append(json.dumps(entries).encode())
            yield _to_entry_batch(
                [(entries[0][0], entries[-1][1], directory_writer.publish(), *location)]
            )

    line = concat_ws(" ", url_key(col("url")), to_json(struct(*LOCATION_COLUMNS)))
    lines = captures.select(line.alias("line")).repartitionByRange("line")
    lines = lines.sortWithinPartitions("line")
    manifest = lines.mapInArrow(write_blocks, from_arrow_schema(_ENTRY_SCHEMA))
    manifest.write.parquet(f"{index_dir}/manifest")


def find_captures(urls: DataFrame, index_dir: str, prefix: bool = False) -> DataFrame:
    """Return ``url_key`` and ``LOCATION_COLUMNS`` once per capture whose key matches a ``url``.

    With ``prefix``, keys are matched by prefix: ``https://example.com/`` matches the whole host.
    """
    spark = urls.sparkSession
    # The manifest is small enough to collect: one row per index file, covering millions of captures.
    manifest = spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(
        f"{index_dir}/manifest"
    )
    broadcast_manifest = spark.sparkContext.broadcast(
        sorted(map(tuple, manifest.collect()))
    )

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_directory = _cached_reader(index_dir, json.loads)
        for batch in batches:
            candidate_blocks = (
                (low, high, *block_location)
                for low, high in zip(*batch.to_pydict().values(), strict=True)
                for directory_location in _find_overlapping_locations(
                    broadcast_manifest.value, low, high
                )
                for block_location in _find_overlapping_locations(
                    read_directory(directory_location), low, high
                )
            )
            yield from map(_to_entry_batch, batched(candidate_blocks, 10_000))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_block = _cached_reader(
            index_dir, lambda content: content.decode().split("\n")[:-1]
        )
        for batch in batches:
            matching_lines = chain.from_iterable(
                _slice_by_key_range(
                    read_block(tuple(location)),
                    low,
                    high,
                    _parse_line_key,
                    _parse_line_key,
                )
                for low, high, *location in zip(
                    *batch.to_pydict().values(), strict=True
                )
            )
            yield from (
                pa.record_batch({"line": lines})
                for lines in batched(matching_lines, 10_000)
            )

    key = url_key(col("url"))
    key_ranges = urls.select(key.alias("low")).distinct().orderBy("low")
    key_ranges = key_ranges.withColumn(
        "high", concat("low", lit(chr(0x10FFFF) if prefix else ""))
    )
    blocks = key_ranges.mapInArrow(find_blocks, from_arrow_schema(_ENTRY_SCHEMA))
    blocks = blocks.hint("rebalance", "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    lines = blocks.mapInArrow(search_blocks, "line string")
    location_json = expr("substring(line, instr(line, ' ') + 1)")
    location = from_json(location_json, "file string, offset long, length long")
    return (lines.distinct() if prefix else lines).select(
        substring_index("line", " ", 1).alias("url_key"), inline(array(location))
    )


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _slice_by_key_range(
    entries: list, low: str, high: str, get_min_key, get_max_key
) -> list:
    start = bisect_left(entries, low, key=get_max_key)
    return entries[start : bisect_right(entries, high, start, key=get_min_key)]


def _find_overlapping_locations(entries: list, low: str, high: str) -> list[tuple]:
    """Return the locations of the sorted ``entries`` whose key ranges overlap ``[low, high]``."""
    overlapping = _slice_by_key_range(entries, low, high, itemgetter(0), itemgetter(1))
    return [tuple(location) for _, _, *location in overlapping]


def _cached_reader(index_dir: str, parse):
    """Return a cached gzip member reader. Lookups are sorted, so a small LRU cache is enough."""
    return lru_cache(4)(
        lambda location: parse(*read_gzip_members(index_dir, [location]))
    )


def _to_entry_batch(entries) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*entries, strict=True)), _ENTRY_SCHEMA)
