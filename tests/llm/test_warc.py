"""Tests for WARC archives and their CDXJ index. All pages are synthetic."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    write_corpus,
)
from tests.support import at, row_multiset, create_df, records
from tillhouse.llm import queries_sql
from tillhouse.llm.capture_index import find_captures, url_key, write_index
from tillhouse.llm.queries import warc_round_trip
from tillhouse.llm.stored_files import GzipMemberWriter, read_gzip_members
from tillhouse.llm.warc import WebArchive, resolve_revisits

_WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
PAGES = [
    *((n, f"http://a.test/{n}", "é" * 50) for n in (7, 3, 3, None, 5)),
    *((n, "http://a.test/small", "x" * 99) for n in (10, 11)),
    *(
        (n, url, _WARC_LIKE_PAYLOAD)
        for n, url in [(20, "http://b.test/a b\r\nX: 梦"), (21, "no url")]
    ),
    *[(30, None, None), (31, "", ""), (32, "http://c.test", generate_text(1, 100_000))],
]


def test_query_matches_sql_on_edge_cases(spark, tmp_path):
    input_dir = write_corpus(tmp_path, pages=PAGES)
    assert_matches_sql(
        warc_round_trip(spark, input_dir), input_dir, queries_sql.WARC_ROUND_TRIP
    )


def test_archive_writes_valid_warc_and_round_trips_payloads(crowded_spark, tmp_path):
    root = tmp_path / "an archive%20"
    pages_df = create_corpus_df(crowded_spark, "pages", PAGES)
    archive = WebArchive(crowded_spark, str(root))
    archive.write(pages_df, at(1), file_bytes=1000)
    with pytest.raises(FileExistsError):
        archive.write(pages_df)

    type_counts = Counter()
    files = list(root.glob("warc/*"))
    for content in (gzip.decompress(path.read_bytes()) for path in files):
        while content:
            header, _, content = content.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2026-02-01T00:00:00Z" in header
            )
            type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert content[length : length + 4] == b"\r\n\r\n"
            content = content[length + 4 :]
    assert type_counts == {b"response": 8, b"revisit": 4} and len(files) > 1

    resolved_df = resolve_revisits(archive.read(archive.find(pages_df)), ["payload"])
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert row_multiset(resolved_df, "page_id", "payload") == expected


def test_url_key_canonicalizes_to_surt_format(spark):
    expected_keys = {
        "https://user@www.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "not a url": ")not%20a%20url",
        None: ")/",
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert set(row_multiset(urls_df.withColumn("key", url_key(col("url"))))) == set(
        expected_keys.items()
    )


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path):
    urls = [f"http://s{n % 10}.test/{n}" for n in range(200)] + [
        "http://s3.test/hot"
    ] * 100
    captures = [(url, "file", n, 1) for n, url in enumerate(urls)]
    captures = create_df(
        spark, "url string, file string, offset bigint, length bigint", captures
    )
    write_index(captures, str(tmp_path), block_lines=7, file_blocks=5)
    assert len(list(tmp_path.glob("*.directory.gz"))) > 5
    for path in tmp_path.glob("*.cdxj.gz"):
        if b"test,s3)" not in gzip.decompress(path.read_bytes()):
            path.write_bytes(b"corrupted on purpose")

    def find_offsets(lookup_urls, prefix):
        matches_df = find_captures(
            create_df(spark, "url string", zip(lookup_urls)), str(tmp_path), prefix
        )
        return sorted(row["offset"] for row in records(matches_df))

    lookup_urls = [f"https://S3.test/{path}" for path in ("13", "hot", "hot#2", "1")]
    assert find_offsets(lookup_urls, prefix=False) == [13, *range(200, 300)]
    site_offsets = find_offsets(["http://s3.test/", *lookup_urls], prefix=True)
    assert site_offsets == [*range(3, 200, 10), *range(200, 300)]


def test_task_retry_does_not_create_duplicate_archive(tmp_path):
    failed_writer, first_writer, second_writer = (
        GzipMemberWriter(str(tmp_path), ".gz", 1) for _ in range(3)
    )
    byte_ranges = [
        [writer.append(b"one"), writer.append(b"two")]
        for writer in (failed_writer, first_writer, second_writer)
    ]
    filename = first_writer.publish()
    assert second_writer.publish() == filename and [
        path.name for path in tmp_path.glob("*.gz")
    ] == [filename]
    assert list(read_gzip_members(str(tmp_path), [(filename, *byte_ranges[1][1])])) == [
        b"two"
    ]
