"""Find hashed passages that are duplicated across documents, shuffling only a few bytes per occurrence.

A corpus has nearly as many occurrences as words, so one Spark row per occurrence would be larger than the text itself.
Instead, occurrences are shuffled as NumPy records, packed into one binary value per text chunk and hash bucket.

Among occurrences with the same hash, those outside the document with the smallest ID are confirmed duplicates (flagged
``settled``), regardless of the remaining data. Each chunk is deduplicated map-side, so it sends only one document per
hash to that hash's bucket, however common the passage is. Each bucket deduplicates incoming records incrementally
and keeps state only for its distinct hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from holdfast.llm.texts import key_change_mask, to_list_array
from holdfast.runtime import get_shuffle_partitions

PACKED_SCHEMA = "bucket int, settled boolean, records binary"
RANGES_SCHEMA = "array<struct<version:bigint,start:bigint,end:bigint>>"

_PACKED_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "settled": pa.bool_(), "records": pa.binary()}
)
_RECORDS_PER_BATCH = 2**19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Exchange:
    """Shuffles occurrences into ``buckets``. Within a bucket, passages are identified by a hash of ``digest_bytes``."""

    buckets: int
    digest_bytes: int

    @property
    def _record(self) -> np.dtype:
        """The dtype of an occurrence record.

        ``version`` distinguishes texts with the same ID, and ``shared`` marks a first occurrence that has duplicates.
        """
        position_fields = [("doc_id", "<i8"), ("version", "<u4"), ("start", "<u4")]
        return np.dtype(
            [("digest", f"<u{self.digest_bytes}"), *position_fields, ("shared", "?")]
        )

    def send(
        self,
        bucket_hashes: np.ndarray,
        digests: np.ndarray,
        doc_ids: np.ndarray,
        versions: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Pack a chunk's occurrences as ``PACKED_SCHEMA`` rows. ``bucket_hashes`` and ``digests`` are independent."""
        records = np.zeros(len(digests), self._record)
        for name, values in zip(
            self._record.names, (digests, doc_ids, versions, starts)
        ):
            records[name] = values
        is_duplicate = _mark_duplicates(records, digests)
        yield self._pack(
            records[~is_duplicate], bucket_hashes[~is_duplicate], settled=False
        )
        yield self._to_documents(records[is_duplicate])

    def repeated_ranges(
        self, packed: DataFrame, before: int, after: int, with_first: bool
    ) -> DataFrame:
        """Return the merged word ``ranges`` around duplicate occurrences for each ``doc_id``.

        An occurrence at ``start`` covers ``start - before`` to ``start + after``. It is a duplicate if its passage also
        appears in a document with a smaller ID or, when ``with_first`` is set, in any other document.
        """

        def find_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._resolve(batches, with_first)

        def collect_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            n_buffered = 0
            limit = _RECORDS_PER_BATCH
            for batch in batches:
                for records in map(self._unpack, batch["records"]):
                    buffer.append(records)
                    if (n_buffered := n_buffered + len(records)) > limit:
                        buffer = [_deduplicate_positions(buffer)]
                        n_buffered = len(buffer[0])
                        limit = max(limit, 2 * len(buffer[0]))
            yield _merge_ranges(_deduplicate_positions(buffer), before, after)

        duplicates = _group_by_bucket(packed).applyInArrow(
            find_duplicates, PACKED_SCHEMA
        )
        return _group_by_bucket(duplicates).applyInArrow(
            collect_ranges, f"doc_id bigint, ranges {RANGES_SCHEMA}"
        )

    def _resolve(
        self, batches: Iterator[pa.RecordBatch], with_first: bool
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_pending = [np.zeros(0, self._record)], 0

        def flush_duplicates() -> pa.RecordBatch:
            records = np.concatenate(buffer)
            is_duplicate = _mark_duplicates(records, records["digest"])
            buffer[:] = [records[~is_duplicate]]
            return self._to_documents(records[is_duplicate])

        for batch in batches:
            is_known_duplicate = batch["settled"].to_numpy(zero_copy_only=False)
            yield batch.filter(is_known_duplicate)
            for records in map(
                self._unpack, batch["records"].filter(~is_known_duplicate)
            ):
                buffer.append(records)
                if (n_pending := n_pending + len(records)) > max(
                    _RECORDS_PER_BATCH, len(buffer[0])
                ):
                    yield flush_duplicates()
                    n_pending = 0
        yield flush_duplicates()
        if with_first:
            yield self._to_documents(buffer[0][buffer[0]["shared"]])

    def _to_documents(self, records: np.ndarray) -> pa.RecordBatch:
        """Bucket confirmed duplicates by document ID, clearing their digests, which are no longer needed."""
        records["digest"], records["shared"] = 0, False
        return self._pack(
            records, records["doc_id"].astype(np.uint64) * _GOLDEN_RATIO, settled=True
        )

    def _pack(
        self, records: np.ndarray, bucket_hashes: np.ndarray, settled: bool
    ) -> pa.RecordBatch:
        """Serialize each bucket's records into one binary value.

        Bytes are transposed (all first bytes, then all second bytes, and so on) for much better compression.
        """
        buckets = ((bucket_hashes >> 32) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(buckets, kind="stable")
        record_bytes = (
            records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        )
        bucket_starts = np.flatnonzero(key_change_mask(buckets[order]))
        packed = [
            record_bytes[start:end].T.tobytes()
            for start, end in pairwise([*bucket_starts, len(records)])
        ]
        return pa.record_batch(
            [buckets[order[bucket_starts]], [settled] * len(packed), packed],
            _PACKED_ARROW_SCHEMA,
        )

    def _unpack(self, packed: pa.BinaryScalar) -> np.ndarray:
        byte_planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(
            self._record.itemsize, -1
        )
        return byte_planes.T.copy().view(self._record).ravel()


def _group_by_bucket(packed: DataFrame) -> GroupedData:
    """Group by bucket, assigning buckets to partitions round-robin. Hashing so few buckets would cause heavy skew."""
    return packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), "bucket"
    ).groupBy("bucket")


def _mark_duplicates(records: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return a mask of the records whose digest also appears in a document with a smaller ID.

    Also sets ``shared`` in place on every record with such a digest.
    """
    order = np.argsort(digests)
    is_group_start = key_change_mask(digests[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    doc_ids = records["doc_id"][order]
    is_later_doc = doc_ids > np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    records["shared"][order] = np.logical_or.reduceat(
        is_later_doc | records["shared"][order], group_starts
    )[group_ids]
    is_duplicate = np.empty(len(records), bool)
    is_duplicate[order] = is_later_doc
    return is_duplicate


def _deduplicate_positions(record_arrays: list[np.ndarray]) -> np.ndarray:
    """Sort and deduplicate records by (``doc_id``, ``version``, ``start``), so duplicate input rows count once."""
    records = np.concatenate(record_arrays)
    records = records.take(
        np.lexsort((records["start"], records["version"], records["doc_id"]))
    )
    return records[
        key_change_mask(records["doc_id"], records["version"], records["start"])
    ]


def _merge_ranges(
    sorted_records: np.ndarray, before: int, after: int
) -> pa.RecordBatch:
    doc_ids, versions, positions = (
        sorted_records[name].astype(np.int64) for name in ("doc_id", "version", "start")
    )
    is_range_start = key_change_mask(doc_ids, versions) | (
        positions - np.roll(positions, 1) > before + after
    )
    merged = [
        versions[is_range_start],
        positions[is_range_start] - before,
        positions[np.roll(is_range_start, -1)] + after,
    ]
    doc_starts = np.flatnonzero(key_change_mask(doc_ids[is_range_start]))
    ranges = to_list_array(
        np.append(doc_starts, is_range_start.sum()),
        pa.StructArray.from_arrays(merged, ["version", "start", "end"]),
    )
    return pa.record_batch(
        {"doc_id": doc_ids[is_range_start][doc_starts], "ranges": ranges}
    )
