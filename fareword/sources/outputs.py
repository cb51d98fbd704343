"""Output directories that are replaced on rerun and expose exactly one copy to any reader.

A result is first staged as a version under ``_versions/``, a name that Spark and Arrow ignore. Once
it is complete, the previous result's entries are moved back to their version directory and the new
ones are moved in. A run that fails while writing leaves the output unchanged, and the next run
completes any interrupted swap.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareword.sources.files import read_parquet
from fareword.sources.folder import Folder
from fareword.sources.versions import Version, VersionedOutput

VERSIONS = "_versions"

# Per-version files: a manifest of entries, and markers for being swapped into or out of the output.
_ENTRIES = "_ENTRIES"
_SHOWN = "_SHOWN"
_RETIRED = "_RETIRED"


class Output:
    """A single-writer output directory. Each named ``part`` is replaced independently.

    Data from earlier runs is never deleted; ``superseded`` lists the versions that can be expired.
    """

    def __init__(self, spark: SparkSession, root: str, part: str = ""):
        self._spark = spark
        self._root = Folder(spark, root)
        self._part = part
        self._versions = VersionedOutput(spark, f"{self._root.path}/{VERSIONS}/{part}")

    def current(self) -> Version | None:
        """Return the current result's path and metadata, or ``None`` if nothing is published."""
        version = self._versions.current()
        if version is None:
            return None
        if _SHOWN not in Folder(self._spark, version.path).names():
            raise OSError(
                f"{self._root.path} is being replaced, or its job must be run again"
            )
        return Version((self._root / self._part).path, version.notes)

    def require_current(self) -> Version:
        """Like ``current``, but raise if nothing has been published yet."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self._root.path}")
        return version

    def superseded(self) -> list[str]:
        """Return the hidden directories that hold earlier results."""
        return self._versions.superseded() if self.current() else []

    @contextmanager
    def publishing(self, metadata: Mapping | None = None) -> Iterator[str]:
        """Yield a new staging path and publish its contents if the block succeeds."""
        self.settle()
        old_entries = {
            name for latest_dir in self._newest(1) for name in _entries(latest_dir)
        }
        with self._versions.publishing(metadata) as path:
            staging_dir = Folder(self._spark, path)
            yield (staging_dir / self._part).path
            entries = staging_dir.names()
            if conflicts := (set(self._root.names()) - old_entries).intersection(
                entries
            ):
                raise FileExistsError(
                    f"{self._root.path}/{min(conflicts)} belongs to another writer"
                )
            staging_dir.write_note(_ENTRIES, json.dumps(entries))
        self.settle()

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> DataFrame:
        """Publish ``df`` as Parquet and return the stored copy."""
        with self.publishing(metadata) as path:
            df.write.parquet(path)
        return self.read(df.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current result as a DataFrame."""
        return read_parquet(self._spark, self.require_current().path, schema)

    def settle(self) -> None:
        """Swap in the latest complete version. Only the writer may call this."""
        for latest_dir in self._newest(1):
            if _SHOWN in latest_dir.names():
                return
            for previous_dir in self._newest(2)[1:]:
                if _RETIRED not in previous_dir.names():
                    self._root.move(_entries(previous_dir), previous_dir)
                    previous_dir.write_note(_RETIRED, "")
            latest_dir.move(_entries(latest_dir), self._root)
            latest_dir.write_note(_SHOWN, "")

    def _newest(self, count: int) -> list[Folder]:
        versions = islice(self._versions.complete(), count)
        return [Folder(self._spark, version.path) for version in versions]


def _entries(version_dir: Folder) -> list[str]:
    return json.loads(version_dir.read_note(_ENTRIES))
