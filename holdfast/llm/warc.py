"""Write web pages to WARC 1.1 archives (ISO 28500) and read individual records by byte range."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    struct,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import InputError
from holdfast.llm.columns import quoted_column
from holdfast.llm.members import MemberWriter, open_file, read_member
from holdfast.llm.tasks import CHUNK_BYTES, iter_chunk_slices, distribute_library
from holdfast.operators.lookups import lookup_join
from holdfast.runtime import get_shuffle_partitions
from holdfast.sources.files import qualify_path
from holdfast.sources.tables import write_table

REVISIT_BYTES = 1_000
FILE_BYTES = 2**30
FILE_RECORDS = 100_000
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, file string, offset bigint, length bigint"
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, refers_to_url string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

_READ_SPAN = 2**20
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new ``output_dir`` and return the capture index (``CAPTURES_SCHEMA``).

    Archives are written to ``output_dir/warc`` with per-record compression. Files roll over at ``file_bytes`` or
    ``FILE_RECORDS``. The index is saved to ``output_dir/captures``; only the files it lists belong to the archive.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest integer id becomes a
    response record and the rest become revisit records with no payload. Null ids sort lowest and ties go to the
    greater URL; exact duplicate rows are all written, as identical records. Null HTML becomes an empty payload, a null
    or blank URL becomes ``about:blank``, and other columns are ignored. Records are timestamped with ``captured_at``,
    which defaults to the current time.
    """
    spark, output_dir = pages.sparkSession, qualify_path(pages.sparkSession, output_dir)
    distribute_library(spark)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(quoted_column(html_col).cast("binary"), lit(b""))
    df = pages.select(
        quoted_column(id_col).cast("bigint"),
        target_url(quoted_column(url_col)),
        payload,
        sha1(payload),
    )
    df = df.toDF("page_id", "url", "payload", "payload_digest")
    page_key = struct("page_id", "url")
    by_digest = df.where(F.length("payload") >= revisit_bytes).groupBy("payload_digest")
    originals = (
        by_digest.agg(F.max(page_key).alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    df = lookup_join(df, originals, ["payload_digest"], "page_id")
    df = df.withColumn("original", when(col("original") != page_key, col("original")))
    schema = arrow_schema(CAPTURES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for first in rows:
            yield pa.RecordBatch.from_pylist(
                _write_file(chain([first], rows), output_dir, file_bytes, warc_date),
                schema,
            )

    return write_table(
        df.mapInArrow(write_partition, CAPTURES_SCHEMA), f"{output_dir}/captures"
    )


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Read the record at each ``file``, ``offset`` and ``length`` in ``archive_dir``, as ``RECORDS_SCHEMA`` rows.

    Nearby records are read sequentially by the same task. For response records, the size and SHA-1 hex digest are
    recomputed from the payload. Revisit records have a null payload and report the referenced payload's size and digest
    from their headers. Rows with a null location are skipped, duplicate rows are read again, and a corrupt record
    fails the job.
    """
    distribute_library(captures.sparkSession)
    archive_dir, schema = qualify_path(
        captures.sparkSession, archive_dir
    ), arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for filename, locations in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with open_file(f"{archive_dir}/warc/{filename}") as file:
                for location in locations:
                    content = read_member(file, location["offset"], location["length"])
                    records.append(_parse_record(content))
                    if (buffered_bytes := buffered_bytes + len(content)) >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Set the partition count explicitly; Spark would otherwise derive it from the small size of the index rows.
    n_partitions = get_shuffle_partitions(captures.sparkSession)
    locations_df = captures.select("file", "offset", "length").dropna()
    locations_df = locations_df.repartition(
        n_partitions, "file", floor(col("offset") / _READ_SPAN)
    )
    records_df = locations_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )
    size = F.length("payload").cast("bigint")
    digest = sha1("payload")
    return records_df.withColumns(
        {
            "payload_bytes": coalesce(size, "payload_bytes"),
            "payload_digest": coalesce(digest, "payload_digest"),
        }
    )


def target_url(url: Column) -> Column:
    """Normalize a URL for archiving: repair invalid UTF-8, trim, and fall back to ``NO_URL`` if null or blank."""
    return coalesce(
        nullif(trim(make_valid_utf8(url.cast("string"))), lit("")), lit(NO_URL)
    )


def escape_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is a single token on one line."""
    return quote(url, _VISIBLE_ASCII)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_file(
    pages: Iterable[dict], output_dir: str, file_bytes: int, warc_date: str
) -> list[dict]:
    """Write pages to one file until it reaches the size or record limit, and return their capture index rows."""
    captures = []
    prefix = f"part-{TaskContext.get().partitionId():05d}"
    with MemberWriter(f"{output_dir}/warc", prefix, ".warc.gz") as writer:
        for page in pages:
            if not captures:
                writer.append(
                    _build_warcinfo_record(
                        _record_id(page, prefix, warc_date), warc_date
                    )
                )
            offset, length = writer.append(_build_page_record(page, warc_date))
            metadata = {
                name: page[name] for name in ("page_id", "url", "payload_digest")
            }
            captures.append(
                metadata
                | {
                    "record_type": _record_type(page),
                    "offset": offset,
                    "length": length,
                }
            )
            if writer.size >= file_bytes or len(captures) >= FILE_RECORDS:
                break
    for capture in captures:
        capture["file"] = writer.name
    return captures


def _record_type(page: dict) -> str:
    return "revisit" if page["original"] else "response"


def _record_id(page: dict, content_key: str, warc_date: str) -> str:
    """Build a deterministic record ID so a revisit can reference a response written by another task."""
    name = f"{page['url']} {page['page_id']} {content_key} {warc_date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_warcinfo_record(record_id: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
    }
    fields = b"software: holdfast\r\nformat: WARC File Format 1.1\r\n"
    return _record(headers | {"Content-Type": "application/warc-fields"}, fields)


def _build_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    digest = page["payload_digest"]
    original = page["original"]
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": _record_type(page),
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _record(headers, http_head + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, warc_date),
        "WARC-Refers-To-Target-URI": escape_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _record(headers, http_head)


def _record(headers: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_record(content: bytes) -> dict:
    headers, block = _split_headers(content)
    length = int(headers["Content-Length"])
    if not content.startswith(b"WARC/") or block[length:] != b"\r\n\r\n":
        raise InputError(
            f"the record {headers.get('WARC-Record-ID')} is not one complete WARC record"
        )
    http_headers, payload = _split_headers(block[:length])
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_url": headers.get("WARC-Refers-To-Target-URI"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }
