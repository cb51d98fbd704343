"""Versioned outputs with atomic commits.

Spark's overwrite mode empties the target first, so a job that fails midway also loses the old
result, and a job can't read the table it overwrites. Here each result is written to a numbered
subdirectory (``v000001``, ``v000002``, ...) and committed by adding a marker file. For directories
with external readers, use ``outputs.Output``, which exposes only the current version.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareword.sources.files import read_parquet
from fareword.sources.folder import Folder, OwnFolder

_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v(\d+)")

# A writer retains this many of its own versions so that in-flight reads can finish.
_RETAINED_VERSIONS = 3


class Version(NamedTuple):
    """A committed result: its data path and the metadata (``notes``) published with it."""

    path: str
    notes: dict


class VersionedOutput:
    """A single-writer output directory whose readers see the latest committed version.

    Data from earlier runs is never deleted; ``superseded`` lists the versions that can be expired.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)
        self._published: list[OwnFolder] = []

    def complete(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in self._version_names():
            version_dir = self._root / name
            if (metadata_json := version_dir.read_note(_MARKER)) is not None:
                yield Version(_data_path(version_dir), json.loads(metadata_json))

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.complete(), None)

    def require_current(self) -> Version:
        """Return the latest committed version; raise if nothing has been published yet."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self._root.path}")
        return version

    def superseded(self) -> list[str]:
        """Return the directories of all versions older than the current one."""
        version_dirs = [self._root / name for name in self._version_names()]
        for i, version_dir in enumerate(version_dirs):
            if version_dir.read_note(_MARKER) is not None:
                return [older_dir.path for older_dir in version_dirs[i + 1 :]]
        return []

    @contextmanager
    def publishing(self, metadata: Mapping | None = None) -> Iterator[str]:
        """Yield the data path of a new version and commit it if the block succeeds."""
        latest_name = next(iter(self._version_names()), "v0")
        version_dir = self._root.create_child(f"v{int(latest_name[1:]) + 1:06d}")
        yield _data_path(version_dir)
        version_dir.write_note(_MARKER, json.dumps(metadata or {}))
        self._published.append(version_dir)
        if len(self._published) > _RETAINED_VERSIONS:
            self._published.pop(0).remove()

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> DataFrame:
        """Publish ``df`` as Parquet and return the stored copy."""
        with self.publishing(metadata) as path:
            df.write.parquet(path)
        return read_parquet(self._spark, path, df.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version as a DataFrame."""
        return read_parquet(self._spark, self.require_current().path, schema)

    def _version_names(self) -> list[str]:
        """Return the names of all versions, including uncommitted ones, newest first."""
        names = filter(_VERSION_NAME.fullmatch, self._root.names())
        return sorted(names, key=lambda name: int(name[1:]), reverse=True)


def _data_path(version_dir: Folder) -> str:
    return f"{version_dir.path}/data"
