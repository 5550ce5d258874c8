"""A two-level index from URLs to their records in a WARC archive.

Captures are sorted by a reversed-host key (``com,example,blog)/post``), so that page, path, host and domain queries
become key range scans. Each task writes its partition of the sorted lines as a *shard* of compressed blocks, along
with a sparse directory that has one line per block. A lookup binary searches the shard key ranges, then the
directory, and reads only the blocks that may contain the requested keys.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, from_json, struct, to_json

from holdfast.errors import InputError
from holdfast.llm.columns import quoted_column
from holdfast.llm.members import MemberWriter, open_file, read_member
from holdfast.llm.tasks import with_arrow_columns, distribute_library
from holdfast.llm.warc import (
    CAPTURES_SCHEMA,
    arrow_schema,
    escape_url,
    read_records,
    target_url,
)
from holdfast.operators.lookups import lookup_join
from holdfast.runtime import materialize
from holdfast.sources.files import qualify_path

BLOCK_LINES = 1_000
MATCH_TYPES = ("exact", "prefix", "host", "domain")

_SHARDS_SCHEMA = "first string, last string, blocks string, directory string"
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)\.?(?::(\d*))?([/?][^#]*)?(?:#.*)?"
)
_DEFAULT_PORTS = (None, "", "80", "443")
_MAX_KEY_SENTINEL = "\x7f"


def url_key(url: str) -> str:
    """Normalize a URL into its sort key.

    Lowercases the URL, drops the scheme, user info, ``www.``, default port and fragment, and sorts query parameters.
    """
    host, port, path_and_query = _URL.fullmatch(escape_url(url).lower()).groups()
    path, separator, query = (path_and_query or "").partition("?")
    host_key = ",".join(reversed(host.split("."))).replace(")", "%29") + (
        "" if port in _DEFAULT_PORTS else f":{port}"
    )
    return f"{host_key}){path or '/'}{separator}{'&'.join(sorted(query.split('&')))}"


def key_ranges(url: str, match: str) -> list[tuple[str, str]]:
    """Return the inclusive key ranges to scan for a URL and match type."""
    key = url_key(url)
    if match == "exact":
        return [(key, key)]
    host_key = key.partition(")")[0]
    prefixes = {
        "prefix": [key],
        "host": [f"{host_key})"],
        "domain": [f"{host_key})", f"{host_key},", f"{host_key}:"],
    }[match]
    return [(prefix, prefix + _MAX_KEY_SENTINEL) for prefix in prefixes]


@dataclass(frozen=True)
class CaptureIndex:
    """URL index for an archive written to ``folder`` by ``write_warc``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
    ) -> "CaptureIndex":
        """Write an index of the captures to ``folder/index``, with at most one shard per shuffle partition.

        Captures with equal keys are ordered by file and offset, so a single hot URL can span multiple shards.
        """
        folder, schema = qualify_path(captures.sparkSession, folder), arrow_schema(
            _SHARDS_SCHEMA
        )
        keyed = with_arrow_columns(
            captures,
            [col("url")],
            "key string",
            lambda urls: [list(map(url_key, urls.to_pylist()))],
        )
        line = concat_ws(
            " ", "key", to_json(struct(*arrow_schema(CAPTURES_SCHEMA).names))
        )
        # Materialize first, because range partitioning makes an extra pass to sample the input.
        lines = materialize(keyed.select("key", "file", "offset", line.alias("line")))
        sort_cols = ["key", "file", "offset"]

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            line_iter = (
                line for batch in batches for line in batch["line"].to_pylist()
            )
            for first_line in line_iter:
                yield pa.RecordBatch.from_pylist(
                    [_write_shard(chain([first_line], line_iter), folder, block_lines)],
                    schema,
                )

        sorted_lines = (
            lines.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("line")
        )
        sorted_lines.mapInArrow(write_partition, _SHARDS_SCHEMA).write.parquet(
            f"{folder}/index/shards"
        )
        return cls(captures.sparkSession, folder)

    def lookup(
        self, requests: DataFrame, url_col: str = "url", match: str = "exact"
    ) -> DataFrame:
        """Return one ``CAPTURES_SCHEMA`` row for each capture that matches any requested URL.

        ``match`` is ``exact`` for the same ``url_key``, ``prefix`` for keys that start with it, ``host`` for its host,
        or ``domain`` to include all subdomains and ports. A null URL matches pages archived without a URL.
        """
        if match not in MATCH_TYPES:
            raise InputError(f"match must be one of {', '.join(MATCH_TYPES)}")
        distribute_library(self.spark)
        folder = qualify_path(self.spark, self.folder)
        # Safe to collect: one row per task that built the index, regardless of the number of captures.
        shard_rows = (
            self.spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{folder}/index/shards")
            .collect()
        )
        shards = self.spark.sparkContext.broadcast(sorted(map(tuple, shard_rows)))
        route_schema = "shard int, low string, high string"
        route_type = pa.struct(arrow_schema(route_schema))

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                query_ranges = {
                    bounds
                    for url in batch[0].unique().to_pylist()
                    for bounds in key_ranges(url, match)
                }
                rows = [
                    (shard, *bounds)
                    for bounds in query_ranges
                    for shard in _find_overlapping_entries(shards.value, *bounds)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, route_type))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for shard, queries in groupby(rows, itemgetter(0)):
                matched_lines = _search_shard(
                    folder, *shards.value[shard][2:], (row[1:] for row in queries)
                )
                while lines := list(islice(matched_lines, BLOCK_LINES)):
                    yield pa.record_batch(
                        {"capture": [line.partition(" ")[2] for line in lines]}
                    )

        routed = (
            requests.select(target_url(quoted_column(url_col)))
            .mapInArrow(route_to_shards, route_schema)
            .distinct()
        )
        matches = (
            routed.repartition("shard")
            .sortWithinPartitions("shard", "low")
            .mapInArrow(search_partition, "capture string")
        )
        return matches.select(
            from_json("capture", CAPTURES_SCHEMA).alias("capture")
        ).select("capture.*")

    def fetch(
        self, requests: DataFrame, url_col: str = "url", match: str = "exact"
    ) -> DataFrame:
        """Look up the requested URLs and read the matching WARC records."""
        return read_records(self.lookup(requests, url_col, match), self.folder)

    def resolve_revisits(self, records: DataFrame) -> DataFrame:
        """Fill in the payloads of revisit records from their original responses, fetching each payload once."""
        records = materialize(records)
        revisit_refs = (
            records.filter("record_type = 'revisit'")
            .select("refers_to_url", "payload_digest")
            .distinct()
        )
        responses = self.lookup(revisit_refs, "refers_to_url").filter(
            "record_type = 'response'"
        )
        responses = responses.dropDuplicates(["payload_digest"]).join(
            revisit_refs, "payload_digest", "left_semi"
        )
        payloads = read_records(responses, self.folder).select(
            "payload_digest", col("payload").alias("original")
        )
        joined = lookup_join(records, payloads, ["payload_digest"], "page_id")
        return joined.withColumn("payload", coalesce("payload", "original")).drop(
            "original"
        )


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _find_overlapping_entries(entries: list, low: str, high: str) -> range:
    """Return the indices of the sorted ``(first_key, last_key, ...)`` entries that overlap ``[low, high]``."""
    return range(
        bisect_left(entries, low, key=itemgetter(1)),
        bisect_right(entries, high, key=itemgetter(0)),
    )


def _write_shard(lines: Iterator[str], folder: str, block_lines: int) -> dict:
    shard_name = f"shard-{TaskContext.get().partitionId():05d}"
    entries = []
    with MemberWriter(f"{folder}/index", shard_name, ".blocks.gz") as block_writer:
        while block := list(islice(lines, block_lines)):
            byte_range = block_writer.append(
                "".join(f"{line}\n" for line in block).encode()
            )
            entries.append(
                (_extract_key(block[0]), _extract_key(block[-1]), *map(str, byte_range))
            )
    with MemberWriter(
        f"{folder}/index", shard_name, ".directory.gz"
    ) as directory_writer:
        directory_writer.append(
            "".join(" ".join(entry) + "\n" for entry in entries).encode()
        )
    return {
        "first": entries[0][0],
        "last": entries[-1][1],
        "blocks": block_writer.name,
        "directory": directory_writer.name,
    }


def _search_shard(
    folder: str,
    blocks_file: str,
    directory_file: str,
    query_ranges: Iterable[tuple[str, str]],
) -> Iterator[str]:
    """Yield the lines in ``query_ranges``, which must be sorted by lower bound. Each block is read at most once."""
    with open_file(f"{folder}/index/{directory_file}") as file:
        entries = [
            line.split(" ")
            for line in read_member(file, 0, file.size()).decode().splitlines()
        ]

    with open_file(f"{folder}/index/{blocks_file}") as file:

        @lru_cache(1)
        def read_block(block_index: int) -> tuple[list[str], list[str]]:
            lines = (
                read_member(file, *map(int, entries[block_index][2:]))
                .decode()
                .split("\n")[:-1]
            )
            return list(map(_extract_key, lines)), lines

        max_scanned_key = ""
        for low, high in query_ranges:
            # Prefix ranges are nested or disjoint, so any range ending at or before max_scanned_key is already covered.
            if high > max_scanned_key:
                max_scanned_key = high
                for keys, lines in map(
                    read_block, _find_overlapping_entries(entries, low, high)
                ):
                    yield from lines[bisect_left(keys, low) : bisect_right(keys, high)]
