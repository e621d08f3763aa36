"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import io

import pytest

from layerflow import ConfigError, DataError, storage
from layerflow.llm import shard_files, warc_records
from layerflow.llm.warc import WarcWriter, read_warc
from tests.llm.corpus import documents, generate_text
from tests.support import sort_nulls_first, rows

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
CRAWLED_PAGES = [
    (1, "http://a.example/1", LARGE),
    (50, None, LARGE),
    (None, "http://a.example/no id", LARGE),
    (20, "http://a.example/\r\nWARC-Type: forged é", LARGE),
    (2, "", SMALL),
    (3, None, SMALL),
    (4, None, None),
    (-(2**63), None, ""),
    (5, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, None, generate_text(0, 30_000)),
    *((100 + n, f"http://b.example/{n}", generate_text(n, 200)) for n in range(30)),
]
WRITER = WarcWriter(max_file_bytes=4_000, ranges=3)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    return archive_dir, WRITER.write(
        documents(spark, [*CRAWLED_PAGES, *CRAWLED_PAGES[:5]], PAGE_SCHEMA),
        str(archive_dir),
    )


def test_duplicate_large_payloads_become_revisit_records_of_max_page_id(spark, archive):
    expected = []
    for page_id, _, html in CRAWLED_PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 50
        record = ("revisit", 50, None) if is_revisit else ("response", None, payload)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert rows(read_warc(spark, str(archive[0])), *columns) == sort_nulls_first(
        expected
    )


def test_files_roll_over_by_compressed_size_and_preserve_record_order_and_references(
    archive,
):
    archive_dir, manifest = archive
    headers = []
    for entry in manifest:
        content = (archive_dir / entry["file"]).read_bytes()
        warcinfo, *page_headers = [
            h for h, _ in warc_records.records(io.BytesIO(gzip.decompress(content)))
        ]
        assert (warcinfo["warc-filename"], len(page_headers)) == (
            entry["file"],
            entry["records"],
        )
        assert hashlib.sha256(content).hexdigest() == entry["sha256"]
        assert len(content) <= WRITER.max_file_bytes or len(page_headers) == 1
        headers += page_headers
    page_ids = [int(header["page-id"]) for header in headers[1:]]
    page_id_by_record = {
        header["warc-record-id"]: header.get("page-id") for header in headers
    }
    assert (
        len(manifest) > 6
        and page_ids == sorted(page_ids)
        and len(page_id_by_record) == len(CRAWLED_PAGES)
    )
    assert [
        page_id_by_record[h["warc-refers-to"]] for h in headers if "warc-profile" in h
    ] == ["50"] * 3


def test_interrupted_write_is_not_visible_and_retry_is_byte_identical(
    spark, archive, tmp_path, stop_at
):
    pages_df = documents(spark, CRAWLED_PAGES[::-1], PAGE_SCHEMA).repartition(2)
    with stop_at(storage, "commit_text"):
        WRITER.write(pages_df, str(tmp_path))
    with pytest.raises(ConfigError, match="does not exist"):
        read_warc(spark, str(tmp_path))
    assert WRITER.write(pages_df, str(tmp_path)) == archive[1]


def test_failed_write_leaves_no_file_at_final_path(tmp_path):
    with pytest.raises(ZeroDivisionError), shard_files.new_file(
        f"file:{tmp_path}/a"
    ) as stream:
        stream.write(b"half" * (1 // 0))
    assert not (tmp_path / "a").exists()


def test_detects_corrupt_record():
    record = gzip.decompress(
        warc_records.build_compressed_record(
            {"WARC-Type": "resource"}, b"sound", level=1
        )
    )
    with pytest.raises(DataError, match="damaged"):
        list(warc_records.records(io.BytesIO(record.replace(b"sound", b"wound"))))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert WRITER.write(documents(spark, [], PAGE_SCHEMA), str(tmp_path)) == []
    assert rows(read_warc(spark, str(tmp_path))) == []
