"""Helpers for running this package's array kernels in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fareword
from fareword.llm.kernels.ragged import lengths_to_offsets
from fareword.sources.folder import Folder
from fareword.sources.scratch import create_scratch_dir

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_PACKAGE_ARCHIVE = "fareword-tasks.zip"

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# With long texts, copies of Spark's default-sized batches cause memory pressure on small executors.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Ship Fareword to the executors and cap the Arrow batch size unless already configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Make Fareword importable on the executors, unless the session already has it as an archive."""
    package_dir = Path(fareword.__file__).parent
    if not package_dir.is_dir() or any(
        f.endswith(_PACKAGE_ARCHIVE) for f in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, create_scratch_dir(spark, "code"))
    folder.write_file(_PACKAGE_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{_PACKAGE_ARCHIVE}")


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to small batches of rows, sized by the byte length of ``text``."""
    return map_partitions(df, lambda batches: map(func, slice_batches(batches)), schema)


def slice_batches(
    batches: Batches, size: int = _SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``size`` bytes or elements, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        starts = lengths_to_offsets(length_fn(batch[column]).to_numpy())[:-1]
        boundaries = np.flatnonzero(np.diff(starts // size)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch[start:stop]


def align_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the numeric ``key``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def list_file_sizes(folder_uri: str) -> dict[str, int]:
    """Return the size of every file under a folder on shared storage, keyed by relative path."""
    fs, path = _resolve_filesystem(folder_uri)
    entries = fs.get_file_info(FileSelector(path, recursive=True))
    return {e.path.removeprefix(path).lstrip("/"): e.size for e in entries if e.is_file}


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for writing. The parent directory must exist."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_output_stream(path, compression=None)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '%/:@')}"
    )
