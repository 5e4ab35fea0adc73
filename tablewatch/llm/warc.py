"""Indexed WARC archives, where read cost scales with the selected records rather than the archive size.

The index is a regular table with the file, offset, length, URL and digest of every record. Filter or join it as
needed and pass the result to ``read_records``. Tasks access the files through PyArrow, so any file system it
supports will work.

    <folder>/records/<random name>.warc.gz
    <folder>/index/part-*.parquet
"""

import gzip
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, make_valid_utf8, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from tablewatch.llm.batches import SLICE_SIZE, iter_slices
from tablewatch.llm.columns import text_or_empty
from tablewatch.llm.stages import materialize_lookup
from tablewatch.llm.warc_format import (
    RESPONSE,
    REVISIT,
    encode_uri,
    format_record,
    iter_gzip_members,
    parse_record,
)
from tablewatch.sources.filesystem import FileSystem, child_path
from tablewatch.sources.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    [
        *_INDEX_SCHEMA,
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)

# Files are split across read tasks in sections of this size, which also caps a coalesced range request.
_SECTION_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder, and return the index.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``revisit_bytes`` are deduplicated: the
    lowest ``page_id`` (nulls last) is written as a response and the rest as revisits. Rows tied for the lowest id,
    such as duplicates, are all responses. Null URLs and ids round-trip as null. ``captured_at`` is in UTC.

    Each task attempt writes its own files, and only those from the successful attempt are indexed.
    """
    records_uri = f"{FileSystem(pages.sparkSession, folder).uri()}/records"
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        page_iter = (
            page
            for batch in batches
            for rows in iter_slices(batch["payload"])
            for page in batch[rows].to_pylist()
        )
        for first_page in page_iter:
            uri = f"{records_uri}/{uuid4().hex}.warc.gz"
            fs, path = pyarrow.fs.FileSystem.from_uri(uri)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                path, compression=None, buffer_size=SLICE_SIZE
            ) as output:
                for page in chain([first_page], page_iter):
                    offset, length = output.tell(), output.write(
                        format_record(page, date)
                    )
                    record_type = REVISIT if page["original"] else RESPONSE
                    yield page | {
                        "file": uri,
                        "offset": offset,
                        "length": length,
                        "record_type": record_type,
                    }
                    if offset + length >= file_bytes:
                        break

    records = _with_originals(pages, revisit_bytes)
    index = records.mapInArrow(
        lambda batches: _batched(write_partition(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(child_path(folder, "index"))
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        child_path(folder, "index")
    )


def index_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Index externally written ``.warc.gz`` files with one gzip member per record. Each file is streamed once."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            with _open(uri) as stream:
                for offset, length, record in iter_gzip_members(stream):
                    yield parse_record(record) | {
                        "file": uri,
                        "offset": offset,
                        "length": length,
                    }

    files = spark.read.format("binaryFile").load(pattern).select("_metadata.file_path")
    return files.mapInArrow(
        lambda batches: _batched(index_partition(batches), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )


def read_records(selection: DataFrame, *, max_gap: int = 64 << 10) -> DataFrame:
    """Read one record per index row in ``selection``. All fields except the location come from the file itself.

    Returns the index columns plus ``refers_to``, ``payload_bytes`` and ``payload`` (null for revisits).
    Records at most ``max_gap`` bytes apart are fetched in one request. A corrupt record raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for uri, file_locations in groupby(
            (loc for batch in batches for loc in batch.to_pylist()), itemgetter("file")
        ):
            with _open(uri) as file:
                for group in coalesce_ranges(file_locations, max_gap, _SECTION_BYTES):
                    start = group[0]["offset"]
                    buffer = memoryview(
                        file.read_at(_end_offset(group[-1]) - start, start)
                    )
                    for loc in group:
                        member = buffer[
                            loc["offset"] - start : _end_offset(loc) - start
                        ]
                        yield parse_record(gzip.decompress(member)) | loc

    # Index rows are far smaller than their records, so set the partition count rather than let Spark size by input.
    num_partitions = int(
        selection.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    locations = selection.select("file", "offset", "length")
    section = floor(col("offset") / _SECTION_BYTES)
    ordered = locations.repartition(
        num_partitions, "file", section
    ).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(
        lambda batches: _batched(read_partition(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_pages(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the selected records, resolving revisits against all of ``index``."""
    pages = selection.select("page_id", "url", "payload_digest")
    responses = index.where(col("record_type") == RESPONSE).dropDuplicates(
        ["payload_digest"]
    )
    matched_responses = responses.join(
        pages.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = materialize(
        read_records(matched_responses).select("payload_digest", "payload"), "payloads"
    )
    html = make_valid_utf8(col("payload").cast("string"))
    return pages.join(payloads, "payload_digest", "left").select(
        "page_id", "url", html.alias("html")
    )


def coalesce_ranges(
    locations: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Coalesce one file's record locations into one group per range request. Input must be sorted by ``offset``."""
    group = []
    for loc in locations:
        if group and (
            loc["offset"] - _end_offset(group[-1]) > max_gap
            or _end_offset(loc) - group[0]["offset"] > max_bytes
        ):
            yield group
            group = []
        group.append(loc)
    if group:
        yield group


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, digest and, for revisits, the ``original`` page that stores the payload."""
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("payload_digest"),
    )
    original = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    ).alias("original")
    candidates = records.where(F.length("payload") >= revisit_bytes)
    groups = candidates.groupBy("payload_digest").agg(original, count("*").alias("n"))
    joined = records.join(
        materialize_lookup(groups.where("n > 1").drop("n"), "originals"),
        "payload_digest",
        "left",
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    return joined.withColumn("original", when(~is_original, col("original")))


def _open(uri: str) -> pa.NativeFile:
    fs, path = pyarrow.fs.FileSystem.from_uri(encode_uri(uri))
    return fs.open_input_file(path)


def _end_offset(location: dict) -> int:
    return location["offset"] + location["length"]


def _batched(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["payload"] or b"") + 500
        if buffer_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
