"""Versioned output locations with atomic, crash-safe publishing.

Spark's overwrite mode deletes the old output before it writes the new one, so a failure in between loses
both. Here each run writes a new numbered directory and then creates an empty commit marker under ``_published``.
Readers only see versions with a marker, so they get all outputs of a run or none, and a later run supersedes an
earlier one without deleting anything. Concurrent writers to the same location are not supported.

Exports for other teams, whose tools do not read commit markers, are moved to a fixed path instead.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from holdfast.errors import PublishError
from holdfast.runtime import new_scratch_path
from holdfast.sources.files import create_file, exists, list_names, move


@dataclass(frozen=True)
class Version:
    """The output directory of a single run, load or batch, identified by ``label``."""

    number: int
    label: str
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


class Output:
    """A versioned output location. Defaults to a new scratch path in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark)).rstrip("/")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        markers = list_names(self.spark, f"{self.location}/_published")
        return [self._version(name) for name in markers if not name.startswith(".")]

    def current(self) -> Version:
        """Return the latest published version."""
        versions = self.versions()
        if not versions:
            raise PublishError(f"nothing has been published at {self.location}")
        return versions[-1]

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been published, meaning its work is complete."""
        return any(version.label == label for version in self.versions())

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an exception."""
        existing = self.versions()
        name = f"{existing[-1].number + 1 if existing else 1:08d}_{label}_{uuid.uuid4().hex[:8]}"
        yield self._version(name)
        if self.versions() != existing:
            raise PublishError(
                f"another writer published at {self.location} in the meantime"
            )
        create_file(self.spark, f"{self.location}/_published/{name}")

    def hand_over(self, staged_path: str, name: str) -> str:
        """Move a fully written directory to ``name`` in this location and return the target path.

        Any existing target is archived under ``_replaced``, which readers of the location ignore.
        """
        target_path = f"{self.location}/{name}"
        if exists(self.spark, target_path):
            move(
                self.spark,
                target_path,
                f"{self.location}/_replaced/{uuid.uuid4().hex}/{name}",
            )
        move(self.spark, staged_path, target_path)
        return target_path

    def _version(self, name: str) -> Version:
        number, suffix = name.split("_", 1)
        return Version(int(number), suffix.rsplit("_", 1)[0], f"{self.location}/{name}")
