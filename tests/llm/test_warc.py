import gzip
import hashlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from tablewatch.llm.warc import (
    coalesce_ranges,
    index_files,
    read_pages,
    read_records,
    write_archive,
)
from tablewatch.llm.warc_format import parse_record
from tests.llm.support import bag, create_df, generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 2, 12)
LARGE, SMALL = "é" * 50, "x" * 99
# The URL and page body that mimic WARC headers are synthetic test data.
PAGES = [
    (5, "https://example.org/5", LARGE),
    (3, "https://example.org/3", LARGE),
    (3, "https://example.org/3", LARGE),
    (None, None, LARGE),
    (6, "https://example.org/6", SMALL),
    (7, "https://example.org/7", SMALL),
    (
        8,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (9, "", None),
    (10, "https://example.org/10", generate_text(0, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "crawl 50% é"
    return archive_dir, write_archive(
        with_clashing_columns(create_df(spark, PAGES, PAGE_SCHEMA)),
        str(archive_dir),
        NOON,
    )


def test_read_records_returns_sizes_digests_and_revisit_references(archive):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (5, None) else ("response", None)
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    records_df = read_records(archive[1])
    assert (
        bag(
            records_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_pages_round_trip_and_revisit_payloads_are_resolved(archive):
    _, index_df = archive
    assert bag(read_pages(index_df, index_df)) == Counter(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    assert bag(read_pages(index_df.filter("page_id = 5"), index_df)) == {PAGES[0]: 1}


def test_rebuilt_index_matches_written_index(spark, archive):
    archive_dir, index_df = archive
    columns = ["offset", "length", "page_id", "record_type", "payload_digest"]
    rebuilt_index_df = index_files(spark, f"{archive_dir}/records")
    assert (
        bag(rebuilt_index_df, *columns)
        == bag(index_df, *columns)
        == bag(read_records(rebuilt_index_df), *columns)
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in archive_dir.glob("records/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2025-01-02T12:00:00Z\r\n") == len(PAGES)


def test_reads_only_selected_byte_ranges(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(n, f"https://example.org/{n}", generate_text(n, 200)) for n in range(40)],
        PAGE_SCHEMA,
        1,
    )
    index_df = write_archive(pages_df, str(tmp_path / "crawl"), NOON, file_bytes=10_000)
    assert len(list(tmp_path.glob("crawl/records/*"))) > 2
    corrupted_record = index_df.filter("page_id = 3").first()
    with open(corrupted_record.file.removeprefix("file:"), "r+b") as file:
        file.seek(corrupted_record.offset + corrupted_record.length // 2)
        file.write(bytes(20))
    assert bag(read_records(index_df.filter("page_id != 3")), "page_id") == Counter(
        (n,) for n in range(40) if n != 3
    )
    with pytest.raises(PythonException):
        read_records(index_df).collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    byte_ranges = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 100, 110, 120, 130, 140)
    ]
    groups = coalesce_ranges(byte_ranges, max_gap=5, max_bytes=40)
    assert [[byte_range["offset"] for byte_range in group] for group in groups] == [
        [0, 10, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]


def test_parses_and_validates_third_party_records():
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 2\r\nWARC-Payload-Digest: "
    assert parse_record(header + b"sha1:ABC\r\n\r\nhi\r\n\r\n")["payload"] == b"hi"
    with pytest.raises(ValueError, match="digest"):
        parse_record(header + b"sha256:" + b"0" * 64 + b"\r\n\r\nhi\r\n\r\n")
    with pytest.raises(ValueError, match="whole"):
        parse_record(header + b"sha1:ABC\r\n\r\nh")


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_records(
            write_archive(
                create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"), NOON
            )
        ).collect()
        == []
    )
