"""Test WARC archives and their index with round trips and against the gzip module. The pages are synthetic."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from holdfast.llm.capture_index import CaptureIndex, url_key
from holdfast.llm.members import MemberWriter, to_arrow_uri
from holdfast.llm.queries import warc_round_trip
from holdfast.llm.warc import write_warc
from tests.llm import corpus

PAGES_SCHEMA = "page_id bigint, url string, html string"
RESULT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
ROWS = [
    *(
        (
            n,
            f"https://{['', 'www.', 'blog.'][n % 3]}site{n % 7}.example/p/{n}",
            f"page {n}",
        )
        for n in range(100, 400)
    ),
    *((n, "http://hot.example/", AT_LIMIT) for n in range(400, 550)),
    (1, "http://a.example/1", BELOW_LIMIT),
    (2, "http://a.example/2", BELOW_LIMIT),
    (3, None, None),
    (4, " ", ""),
    (5, "http://a.example/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "no url at all", corpus.generate_text(1, 1_000_000)),
    (7, "http://a.example:8080/7", "y" * 2_000),
    (7, "http://a.example:8080/7", "y" * 2_000),
    (None, "http://a.example/8", "y" * 2_000),
]


def build_expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 1_000 and page_id != max_id_by_payload[payload]
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web archive")


@pytest.fixture(scope="module")
def index(spark, folder):
    pages = corpus.add_conflicting_columns(
        corpus.table(spark, ROWS, PAGES_SCHEMA), "payload", "original", "file"
    )
    captures = write_warc(pages, folder, file_bytes=20_000)
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        return CaptureIndex.build(captures, folder, block_lines=8)
    finally:
        spark.conf.unset(coalesce_conf_key)


def count_lookup_matches(index, urls, match):
    requests = corpus.table(index.spark, [(url,) for url in urls], "url string")
    return Counter(row.page_id for row in index.lookup(requests, match=match).collect())


def test_all_pages_round_trip_through_index(spark, index):
    records = index.fetch(corpus.table(spark, ROWS, PAGES_SCHEMA))
    assert Counter(map(tuple, records.select(*RESULT_COLUMNS).collect())) == Counter(
        build_expected_records(ROWS)
    )
    payloads = Counter(
        (row.page_id, bytes(row.payload))
        for row in index.resolve_revisits(records).collect()
    )
    assert payloads == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in ROWS
    )


def test_archives_are_readable_as_plain_gzip(index, folder):
    records = []
    for file in (folder / "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert stream.read(int(headers["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                records.append(headers)
    type_counts = Counter(record["WARC-Type"] for record in records)
    assert type_counts.pop("warcinfo") == len(list((folder / "warc").iterdir())) > 3
    assert type_counts == Counter(record[3] for record in build_expected_records(ROWS))
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    } <= response_ids


def test_blocks_are_sorted_and_hot_key_spans_shards(index, folder):
    shards = [
        gzip.decompress(file.read_bytes()).decode()
        for file in sorted(folder.glob("index/*.blocks.gz"))
    ]
    keys = re.findall(r"(?m)^\S+", "".join(shards))
    assert keys == sorted(keys) and len(keys) == len(ROWS)
    assert sum("example,hot)/" in shard for shard in shards) > 1


def test_lookup_supports_exact_prefix_host_and_domain_matches(index):
    def expected_pages(predicate):
        return Counter(filter(predicate, range(100, 400)))

    assert count_lookup_matches(
        index,
        ["HTTP://site2.example:80/p/100#top", "site2.example/p/100", "zz.zz"],
        "exact",
    ) == {100: 1}
    assert count_lookup_matches(index, [None], "exact") == {3: 1, 4: 1}
    overlapping_prefixes = ["site2.example/p/1", "site2.example/p/10"]
    assert count_lookup_matches(
        index, overlapping_prefixes, "prefix"
    ) == expected_pages(lambda n: n % 7 == 2 and n % 3 < 2 and n < 200)
    assert count_lookup_matches(
        index, ["blog.site2.example/x"], "host"
    ) == expected_pages(lambda n: n % 7 == 2 and n % 3 == 2)
    assert count_lookup_matches(
        index, ["site2.example", "blog.site2.example"], "domain"
    ) == expected_pages(lambda n: n % 7 == 2)
    assert count_lookup_matches(index, [], "exact") == {}


def test_lookup_reads_only_matching_block(spark, tmp_path):
    rows = [(n, f"http://a.example/{n:03d}", "") for n in range(100)]
    capture_index = CaptureIndex.build(
        write_warc(corpus.table(spark, rows, PAGES_SCHEMA), tmp_path),
        tmp_path,
        block_lines=4,
    )
    # Corrupt the last block so that any lookup that reads it fails.
    last_shard = max(tmp_path.glob("index/*.blocks.gz"))
    last_shard.write_bytes(last_shard.read_bytes()[:-30] + bytes(30))
    assert count_lookup_matches(capture_index, ["a.example/090"], "exact") == {90: 1}
    with pytest.raises(PythonException, match="zlib"):
        count_lookup_matches(capture_index, ["a.example/099"], "exact")


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://user@WWW.Blog.Example.com:443/A?b=2&a=1#x")
        == "com,example,blog)/a?a=1&b=2"
    )
    assert url_key("example.com.:8080") == "com,example:8080)/"
    assert url_key("http://example.com/é x") == "com,example)/%c3%a9%20x"


def test_task_uris_resolve_to_same_file_system_as_spark(index, folder):
    assert index.folder == f"file:{folder}"
    assert to_arrow_uri("s3a://bucket/web archive") == "s3://bucket/web%20archive"
    assert to_arrow_uri("hdfs://names:8020/é") == "hdfs://names:8020/%C3%A9"


def test_writes_are_atomic_and_deterministic(spark, tmp_path):
    with pytest.raises(InterruptedError), MemberWriter(
        str(tmp_path), "part", ".gz"
    ) as writer:
        writer.append(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("*.gz"))
    pages = corpus.table(spark, ROWS[:20], PAGES_SCHEMA)
    captured_at = datetime(2025, 1, 1, tzinfo=UTC)
    first, second = (
        write_warc(pages, f"file://{tmp_path}/{run}", captured_at=captured_at)
        for run in ("a", "b c")
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_fetch_from_empty_index_returns_no_records(spark, tmp_path):
    capture_index = CaptureIndex.build(
        write_warc(corpus.table(spark, [], PAGES_SCHEMA), tmp_path), tmp_path
    )
    assert capture_index.fetch(corpus.table(spark, ROWS[:1], PAGES_SCHEMA)).count() == 0


def test_query_round_trip(spark, medium_dir):
    rows = [
        tuple(page.values()) for page in corpus.read_parquet_rows(medium_dir, "pages")
    ]
    assert sorted(
        warc_round_trip(spark, medium_dir).select(*RESULT_COLUMNS).collect()
    ) == sorted(build_expected_records(rows))
