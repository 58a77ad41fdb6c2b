"""Distributed reading and writing of web archives in the WARC 1.1 format (ISO 28500).

Each record is a separate gzip member, which allows random access through the capture index.
Payloads are deduplicated: a duplicate is written as a revisit record that refers to the original
response.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, shiftright, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.capture_index import LOCATION_COLUMNS, find_captures, write_index
from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.stored_files import (
    GzipMemberWriter,
    read_gzip_members,
    scan_gzip_members,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.sizes import get_shuffle_partition_count

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_PER_BATCH = 256
_MAX_HEADER_BYTES = 1 << 20
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

_CAPTURE_SCHEMA = pa.schema(
    {"url": "string", "file": "string", "offset": "int64", "length": "int64"}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class WebArchive:
    """WARC files and their index, stored in a directory accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._files, self._index = self._folder.path("warc"), self._folder.path("index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        compression_level: int = 3,
    ) -> None:
        """Write one record per row of ``pages``, which has ``page_id``, ``url`` and ``html``.

        Among identical payloads of at least ``min_revisit_bytes``, the row with the lowest id is
        written as the response and the rest as revisits. Null ids sort last, and rows tied for the
        lowest id are all responses. Null html becomes an empty payload, and a null or empty URL
        becomes ``about:blank``. Duplicate rows produce duplicate records.
        """
        self._require_no_index()
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        warc_dir = self._files

        def write_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for first_row in rows:
                writer = GzipMemberWriter(warc_dir, ".warc.gz", compression_level)
                index_entries = []
                for row in chain([first_row], rows):
                    index_entries.append(
                        (row["url"], *writer.append(_serialize_record(row, warc_date)))
                    )
                    if writer.size >= file_bytes:
                        break
                urls, offsets, lengths = zip(*index_entries, strict=True)
                file_names = [writer.publish()] * len(urls)
                yield pa.record_batch(
                    [urls, file_names, offsets, lengths], _CAPTURE_SCHEMA
                )

        with scratch_scope():
            prepared_pages = _with_originals(pages, min_revisit_bytes)
            captures = prepared_pages.mapInArrow(
                write_records, from_arrow_schema(_CAPTURE_SCHEMA)
            )
            write_index(materialize(captures), self._index)

    def index_files(self) -> None:
        """Index the response and revisit records in a crawler's ``warc/*.warc.gz`` files.

        Each file is streamed by one task. A file that is truncated or not compressed per record
        fails the job, so captures are never silently skipped.
        """
        self._require_no_index()
        warc_dir = self._files

        def list_captures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            paths = (path for batch in batches for path in batch["path"].to_pylist())
            for file_name in (unquote(path.rpartition("/")[2]) for path in paths):
                for chunk in batched(
                    _scan_captures(warc_dir, file_name), _RECORDS_PER_BATCH
                ):
                    yield pa.record_batch(
                        list(zip(*chunk, strict=True)), _CAPTURE_SCHEMA
                    )

        files = self._spark.read.load(
            warc_dir, "binaryFile", pathGlobFilter="*.warc.gz"
        )
        paths = files.selectExpr("_metadata.file_path AS path")
        paths = paths.repartition(get_shuffle_partition_count(paths), "path")
        with scratch_scope():
            captures = paths.mapInArrow(
                list_captures, from_arrow_schema(_CAPTURE_SCHEMA)
            )
            write_index(materialize(captures), self._index)

    def find(self, urls: DataFrame, prefix: bool = False) -> DataFrame:
        """Look up the captures for each ``url``. See ``capture_index.find_captures``."""
        return find_captures(urls, self._index, prefix)

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch each capture's record using range reads. Revisits have a null ``payload``."""
        warc_dir = self._files

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            locations = (
                loc
                for batch in batches
                for loc in zip(*batch.to_pydict().values(), strict=True)
            )
            records = map(_parse_record, read_gzip_members(warc_dir, locations))
            for chunk in batched(records, _RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), _RECORD_SCHEMA)

        # Small index rows expand into large records, so don't size partitions by input bytes.
        offset_bucket = shiftright("offset", 14)
        partitioned = captures.select(*LOCATION_COLUMNS).repartition(
            get_shuffle_partition_count(captures), "file", offset_bucket
        )
        sorted_locations = partitioned.sortWithinPartitions(*LOCATION_COLUMNS)
        return sorted_locations.mapInArrow(
            read_records, from_arrow_schema(_RECORD_SCHEMA)
        )

    def _require_no_index(self) -> None:
        if self._folder.exists("index/manifest/_SUCCESS"):
            raise FileExistsError(f"{self._folder.root} already holds an archive")


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response and add ``original_page_id``.

    Both are null if the response is missing from ``records``.
    """
    referenced_ids = (
        records.where("refers_to IS NOT NULL")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    originals = records.join(referenced_ids, "record_id").select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *columns,
    )
    originals = materialize(originals.dropDuplicates(["refers_to"]))
    is_revisit = col("record_type") == REVISIT
    revisits = lookup_join(
        records.where(is_revisit).drop(*columns), originals, ["refers_to"]
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with their payload, its hash and, for revisits, the ``original`` page."""
    payload = null_to_empty(col("html")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("sha", sha2("payload", 256))
    original = F.min(struct(col("page_id").isNull(), "page_id", "url")).alias(
        "original"
    )
    duplicates = pages.where(F.length("payload") >= min_bytes).groupBy("sha")
    duplicates = (
        duplicates.agg(original, count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    joined = lookup_join(pages, materialize(duplicates), ["sha"])
    return joined.withColumn("original", when(is_revisit, col("original")))


def _serialize_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, page["sha"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['sha']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha"]),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(page: dict, sha: str) -> str:
    """Build a deterministic record id, so any task can derive the id of a revisit's response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], sha))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _scan_captures(
    warc_dir: str, file_name: str
) -> Iterator[tuple[str, str, int, int]]:
    for offset, length, size, head in scan_gzip_members(
        warc_dir, file_name, _MAX_HEADER_BYTES
    ):
        headers, block_slice = _parse_headers(head)
        if not block_slice.stop <= size <= block_slice.stop + len(_BLANK_LINE):
            raise ValueError(
                f"the member at byte {offset} of {file_name} is not exactly one record"
            )
        if headers["warc-type"] in (RESPONSE, REVISIT):
            yield headers["warc-target-uri"], file_name, offset, length


def _parse_headers(record: bytes) -> tuple[dict[str, str], slice]:
    """Return a record's headers, keyed by lowercase name, and the slice of its content block."""
    header_end = record.index(_BLANK_LINE)
    lines = _HEADER_FOLD_PATTERN.sub(
        " ", record[:header_end].decode(errors="replace")
    ).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    # WARC 1.0 allowed angle brackets around the target URI.
    if record.startswith(b"WARC/1.0") and "warc-target-uri" in headers:
        headers["warc-target-uri"] = headers["warc-target-uri"].strip("<>")
    block_start = header_end + len(_BLANK_LINE)
    return headers, slice(block_start, block_start + int(headers["content-length"]))


def _parse_record(record: bytes) -> dict:
    headers, block_slice = _parse_headers(record)
    page_id = headers.get("warc-page-id")
    record_type = headers["warc-type"]
    return {
        "page_id": None if page_id is None else int(page_id),
        "target_uri": headers["warc-target-uri"],
        "record_type": record_type,
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": (
            record[block_slice].partition(_BLANK_LINE)[2]
            if record_type == RESPONSE
            else None
        ),
    }
