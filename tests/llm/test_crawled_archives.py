"""Tests for indexing and reading WARC files written by other tools. All records are synthetic."""

from __future__ import annotations

import gzip
from random import Random

import pytest

from tests.support import row_multiset, create_df
from tillhouse.llm.warc import WebArchive


def _build_warc_record(
    record_type: str, uri: str | None, payload: bytes = b""
) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header_lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        "WARC-Record-ID:\r\n\t<urn:made-up>",
    ]
    header_lines += [f"WARC-Target-URI: {uri}"] if uri else []
    header = "\r\n".join([*header_lines, f"Content-Length: {len(block)}"]).encode()
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def _create_archive(spark, root, files: dict[str, bytes]) -> WebArchive:
    (root / "warc").mkdir()
    for name, content in files.items():
        (root / "warc" / name).write_bytes(content)
    return WebArchive(spark, str(root))


def test_indexes_only_response_and_revisit_records(spark, tmp_path):
    large_payload = Random(1).randbytes(1_200_000)
    first_records = [
        _build_warc_record("warcinfo", None),
        _build_warc_record("request", "http://a.example/large"),
        _build_warc_record("response", "http://a.example/large", large_payload),
        _build_warc_record("response", "<http://a.example/small>", b"x\r\n\r\ny"),
    ]
    second_records = [
        _build_warc_record("revisit", "https://www.a.example/"),
        _build_warc_record("response", "http://b.example"),
    ]
    files = {
        "crawl 1%41.warc.gz": b"".join(map(gzip.compress, first_records)),
        "crawl-2.warc.gz": b"".join(map(gzip.compress, second_records)),
        "empty.warc.gz": b"",
        "notes.txt": b"no archive",
    }
    archive = _create_archive(spark, tmp_path, files)
    archive.index_files()
    captures = archive.find(
        create_df(spark, "url string", [("http://a.example/",)]), prefix=True
    )
    assert row_multiset(
        archive.read(captures), "target_uri", "record_id", "payload"
    ) == {
        ("http://a.example/large", "<urn:made-up>", large_payload): 1,
        ("http://a.example/small", "<urn:made-up>", b"x\r\n\r\ny"): 1,
        ("https://www.a.example/", "<urn:made-up>", None): 1,
    }


@pytest.mark.parametrize(
    ("records", "end", "complaint"),
    [(1, -9, "cut off"), (2, None, "not exactly one record")],
)
def test_rejects_truncated_or_multi_record_gzip_members(
    spark, tmp_path, records, end, complaint
):
    content = gzip.compress(
        _build_warc_record("response", "http://a.example/") * records
    )[:end]
    with pytest.raises(Exception, match=f"bad.warc.gz is {complaint}"):
        _create_archive(spark, tmp_path, {"bad.warc.gz": content}).index_files()
