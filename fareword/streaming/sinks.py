"""Streaming Parquet sinks with exactly-once semantics across restarts.

A sink stores its table and the stream's checkpoint under one directory. Restarting the same stream
on the same directory resumes where the last run stopped.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareword.session import is_local
from fareword.sources.files import read_parquet
from fareword.sources.versions import VersionedOutput

# Keys never expire in these jobs, so keep state on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Sink(ABC):
    """Base class for sinks that write a stream to an output directory."""

    def __init__(self, stream_df: DataFrame, output_dir: str):
        self._stream = stream_df
        self._spark = stream_df.sparkSession
        self._table_dir = f"{output_dir}/table"
        self._checkpoint_dir = f"{output_dir}/checkpoint"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing any arguments to ``DataStreamWriter.trigger``."""
        writer = self._writer().option("checkpointLocation", self._checkpoint_dir)
        with _state_store_defaults(self._spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the stored table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the stored table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class AppendSink(Sink):
    """Appends every row. Readers use Spark's file commit log, which excludes failed attempts."""

    def read(self) -> DataFrame:
        return read_parquet(self._spark, self._table_dir, self._stream.schema)

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.format("parquet").option(
            "path", self._table_dir
        )


class UpsertSink(Sink):
    """Upserts a streaming aggregate, keeping the latest row per key.

    Each batch appends only its changed rows, tagged with the batch ID, and readers select the
    latest row per key (merge-on-read), so retries are idempotent. Every ``compact_every`` batches
    the table is compacted to one row per key; use 1 for a small table.
    """

    _BATCH = "_batch_id"

    def __init__(
        self,
        stream_df: DataFrame,
        output_dir: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        super().__init__(stream_df, output_dir)
        self._keys = list(keys)
        self._compact_every = compact_every
        self._output = VersionedOutput(self._spark, self._table_dir)
        self._schema = self._marked(stream_df, 0).schema

    def read(self) -> DataFrame:
        if self._output.current() is None:
            return self._spark.createDataFrame([], self._stream.schema)
        return self._newest(self._output.read(self._schema)).drop(self._BATCH)

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = self._marked(batch_df, batch_id)
        current_version = self._output.current()
        if current_version is None:
            self._output.replace(updates_df)
        elif batch_id % self._compact_every == 0:
            existing_df = read_parquet(
                batch_df.sparkSession, current_version.path, self._schema
            )
            self._output.replace(self._newest(updates_df.unionByName(existing_df)))
        else:
            updates_df.write.mode("append").parquet(current_version.path)

    def _marked(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(self._BATCH, F.lit(batch_id).cast("long"))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in df.columns if name not in self._keys)
        latest_exprs = (
            F.max_by(name, self._BATCH).alias(name) for name in value_columns
        )
        return df.groupBy(*self._keys).agg(*latest_exprs).select(*df.columns)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset session configs while a stream starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store; the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
