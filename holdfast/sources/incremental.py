"""Incremental Parquet tables, updated with each output version (a load, batch or month)."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.functions.columns import nested_literal
from holdfast.operators.lookups import lookup_join
from holdfast.sources.files import exists, list_names
from holdfast.sources.outputs import Output, Version

DELTAS_PER_COMPACTION = 10
BUCKETS = 4_096


@dataclass(frozen=True)
class LookupKeys:
    """Distinct key ``values`` to look up, reusable across tables with the same lookup column."""

    values: DataFrame
    bucket: Column

    @cached_property
    def buckets(self) -> list[int]:
        """The distinct hash buckets of the key values."""
        return self.values.agg(collect_set(self.bucket)).first()[0]


@dataclass(frozen=True)
class _Table:
    """A Parquet table stored as one directory per output version."""

    output: Output
    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _scan(
        self, paths: list[str], schema: str | None = None, **options: str
    ) -> DataFrame:
        spark = self.output.spark
        schema = schema or self.schema
        if not paths:
            return (
                spark.range(1)
                .select(inline(nested_literal([], f"array<struct<{schema}>>")))
                .limit(0)
            )
        return spark.read.schema(schema).options(**options).parquet(*paths)

    def _live_parts(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent deltas, newest first."""
        delta_paths = []
        for version in reversed(self.output.versions()):
            snapshot_path = version.path(f"{self.name}/whole")
            if exists(self.output.spark, snapshot_path):
                return [*delta_paths, snapshot_path]
            delta_paths.append(version.path(f"{self.name}/changes"))
        return delta_paths


@dataclass(frozen=True)
class _BucketedTable(_Table):
    """A table whose files are sorted by the hash bucket of the lookup column ``found_by``, if set.

    Lookups push a bucket filter down to Parquet, which skips non-matching pages and row groups.
    """

    found_by: str | None = field(default=None, kw_only=True)

    def keys_of(self, rows: DataFrame) -> LookupKeys:
        """Build lookup keys from ``rows``, which must be unique on ``found_by`` and materialized or cheap to compute."""
        return LookupKeys(rows.select(self.found_by), self._bucket())

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.found_by:
            rows = rows.withColumn("_bucket", self._bucket()).sortWithinPartitions(
                "_bucket"
            )
        rows.write.parquet(path)

    def _scan_matching(
        self, paths: list[str], schema: str, lookup: DataFrame | LookupKeys
    ) -> DataFrame:
        """Scan the rows that match ``lookup`` on ``found_by``. Stored rows are not shuffled if ``lookup`` is small."""
        if not paths:
            return self._scan([], schema)
        keys = (
            lookup
            if isinstance(lookup, LookupKeys)
            else self.keys_of(lookup.select(self.found_by).distinct())
        )
        rows = self._scan(paths, f"{schema}, _bucket int")
        if len(keys.buckets) < BUCKETS:
            rows = rows.filter(
                f"_bucket IS NULL OR _bucket IN ({', '.join(map(str, keys.buckets)) or 'NULL'})"
            )
        rows = rows.drop("_bucket")
        rows = rows.withColumn("_row", xxhash64(*rows.columns))
        return lookup_join(rows, keys.values, [self.found_by], "_row", "inner").drop(
            "_row"
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(col(self.found_by).cast("string")), lit(BUCKETS)).cast(
            "int"
        )


@dataclass(frozen=True)
class AppendOnlyTable(_BucketedTable):
    """A table to which each version appends rows."""

    def read(self) -> DataFrame:
        """Read the rows of all published versions."""
        return self._scan(self._paths())

    def read_matching(self, lookup: DataFrame | LookupKeys) -> DataFrame:
        """Read the rows that match ``lookup`` on ``found_by``. Evaluates ``lookup`` twice."""
        return self._scan_matching(self._paths(), self.schema, lookup)

    def append(self, version: Version, rows: DataFrame) -> DataFrame:
        """Write this version's rows and return a DataFrame backed by the written files."""
        self._write(rows, version.path(self.name))
        return self._scan([version.path(self.name)])

    def _paths(self) -> list[str]:
        return [version.path(self.name) for version in self.output.versions()]


@dataclass(frozen=True)
class PartitionedTable(_Table):
    """A table partitioned by the ``partition`` column, whose partitions can be overwritten individually."""

    partition: str

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        rows, superseded = self._scan([]), set()
        for path in self._live_parts():
            partition_dirs = {
                name for name in list_names(self.output.spark, path) if "=" in name
            } - superseded
            rows = rows.unionByName(
                self._scan([f"{path}/{name}" for name in partition_dirs], basePath=path)
            )
            superseded |= partition_dirs
        return rows

    def replace(self, version: Version, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        rows.write.partitionBy(self.partition).parquet(
            version.path(f"{self.name}/whole")
        )

    def replace_partitions(self, version: Version, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        rows.write.partitionBy(self.partition).parquet(
            version.path(f"{self.name}/changes")
        )


@dataclass(frozen=True)
class KeyedTable(_BucketedTable):
    """A merge-on-read table with one row per key, where each version stores a delta of the changed rows.

    After ``DELTAS_PER_COMPACTION`` deltas the table is compacted into a full snapshot, which bounds the row
    versions per key that a read must deduplicate. ``found_by`` must be the key or a column that is immutable per key.
    """

    key: str

    def __post_init__(self):
        object.__setattr__(self, "found_by", self.found_by or self.key)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        paths = self._live_parts()
        return self._current(self._copies(paths), paths)

    def read_matching(self, lookup: DataFrame | LookupKeys) -> DataFrame:
        """Read the current rows that match ``lookup`` on ``found_by``. Evaluates ``lookup`` twice."""
        paths = self._live_parts()
        return self._current(
            self._scan_matching(paths, f"{self.schema}, _version int", lookup), paths
        )

    def upsert(self, version: Version, rows: DataFrame) -> None:
        """Insert or replace ``rows``, which must have unique keys."""
        paths = self._live_parts()
        rows = rows.withColumn("_version", lit(version.number))
        if len(paths) > DELTAS_PER_COMPACTION:
            rows = self._newest(self._copies(paths).unionByName(rows))
            paths = []
        self._write(
            rows, version.path(f"{self.name}/{'changes' if paths else 'whole'}")
        )

    def accumulate(
        self,
        version: Version,
        increments: DataFrame,
        *aggs: Column,
        keys: LookupKeys | None = None,
    ) -> None:
        """Aggregate ``increments`` with the matching stored rows by key using ``aggs``, and upsert the result.

        Columns missing from either side are filled with nulls. If ``keys`` holds exactly their keys, ``increments``
        are evaluated once. Otherwise they are evaluated several times, so should be materialized or cheap to compute.
        """
        rows = self.read_matching(keys or increments).unionByName(
            increments, allowMissingColumns=True
        )
        self.upsert(version, rows.groupBy(self.key).agg(*aggs))

    def _copies(self, paths: list[str]) -> DataFrame:
        return self._scan(paths, f"{self.schema}, _version int")

    def _current(self, row_versions: DataFrame, paths: list[str]) -> DataFrame:
        return (self._newest(row_versions) if len(paths) > 1 else row_versions).drop(
            "_version"
        )

    def _newest(self, row_versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_version"))
        )
        return (
            row_versions.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age")
        )
