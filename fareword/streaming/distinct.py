"""Streaming deduplication, regardless of how often or how late duplicates arrive."""

from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fareword.operators.joins import prefilter
from fareword.operators.schemas import SchemaError, columns_by_name
from fareword.sources.files import read_parquet
from fareword.sources.folder import Folder
from fareword.streaming.sinks import Sink

_SECTION = "section"


class DistinctSink(Sink):
    """Appends rows of a Parquet stream that aren't already in the table, using null-safe equality.

    Batches are deduplicated against the table itself, so the stream is stateless and retries are
    idempotent. The table is partitioned by ``section``, an integer expression that should follow
    arrival order, such as the row's day. A batch reads only the partitions it affects.
    """

    def __init__(self, stream_df: DataFrame, output_dir: str, section: Column):
        super().__init__(stream_df, output_dir)
        self._section = F.coalesce(section.cast("long").cast("string"), F.lit("none"))

    def read(self) -> DataFrame:
        if not Folder(self._spark, self._table_dir).names():
            return self._spark.createDataFrame([], self._stream.schema)
        return read_parquet(self._spark, self._table_dir, self._stream.schema).drop(
            _SECTION
        )

    def _writer(self) -> DataStreamWriter:
        with_file_df = self._stream.withColumn("_file", F.input_file_name())
        return with_file_df.writeStream.foreachBatch(self._append_new)

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        table_dir = Folder(self._spark, self._table_dir)
        files, partitions = batch_df.agg(
            F.collect_set("_file"), F.collect_set(self._section)
        ).first()
        df = batch_df.drop("_file")
        _reject_undeclared_columns(df, [unquote(file) for file in files if file])

        partition_dirs = {f"{_SECTION}={value}" for value in partitions}.intersection(
            table_dir.names()
        )
        paths = [f"{table_dir.path}/{name}" for name in sorted(partition_dirs)]
        new_df = get_new_rows(
            df, spark.read.schema(df.schema).parquet(*paths) if paths else None
        )
        partitioned_df = new_df.withColumn(_SECTION, self._section).hint(
            "rebalance", _SECTION
        )
        partitioned_df.write.mode("append").partitionBy(_SECTION).parquet(
            table_dir.path
        )


def get_new_rows(df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the distinct rows not in ``existing_df``. Each task deduplicates locally first."""
    if existing_df is None:
        return df.distinct()
    aliases = {name: f"_known_{i}" for i, name in enumerate(df.columns)}
    join_cond = reduce(
        and_, (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items())
    )
    candidates_df = prefilter(existing_df, df, df.columns).withColumnsRenamed(aliases)
    return df.distinct().join(candidates_df, join_cond, "left_anti")


def _reject_undeclared_columns(df: DataFrame, files: list[str]) -> None:
    """Raise on undeclared columns, as rows differing only in those would look like duplicates."""
    if files:
        source_df = df.sparkSession.read.parquet(*files, mergeSchema=True)
        if (
            extra_columns := columns_by_name(source_df).keys()
            - columns_by_name(df).keys()
        ):
            raise SchemaError(f"undeclared columns: {', '.join(sorted(extra_columns))}")
