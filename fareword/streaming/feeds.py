"""Streaming sources for directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareword.limits import BATCH_BYTES
from fareword.sources.files import read_parquet
from fareword.sources.folder import Folder
from fareword.sources.scratch import create_scratch_dir


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving files in ``input_dir`` as a stream.

    Micro-batches are limited by file count if given, otherwise by bytes (default ``BATCH_BYTES``).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_batch or BATCH_BYTES.of(spark)
        )
    return reader.parquet(str(input_dir))


def read_backfill_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Read a stored table as a stream to backfill a job with historical data.

    A small table takes about ``num_batches`` micro-batches; a large one takes as many as
    ``BATCH_BYTES`` requires. A directory with enough files is read in place; otherwise the data is
    first split into smaller files in a scratch directory.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < num_batches:
        path = f"{create_scratch_dir(spark, 'feed')}/files"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = read_parquet(spark, path, df.schema)
    # Micro-batches contain whole files, so allow each an extra half of the average file size.
    target_bytes = Folder(spark, path).size() * (
        1 / num_batches + 0.5 / max(len(df.inputFiles()), 1)
    )
    max_bytes = min(math.ceil(target_bytes), BATCH_BYTES.of(spark))
    return read_file_stream(spark, path, df.schema, bytes_per_batch=max_bytes)
