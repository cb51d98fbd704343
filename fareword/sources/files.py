"""I/O for Parquet, CSV, plain text and in-memory rows. Input paths may be files or directories."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

# Standard CSV: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_ONLY_CONTROL_CHARACTERS = r"\A *[\x00-\x1f][\x00-\x20]*\z"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet using its embedded schema, unless ``schema`` is provided."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(str(path))


def read_csv(
    spark: SparkSession,
    path: str,
    text_columns: Iterable[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with a header row and an inferred schema.

    ``text_columns`` are read as strings even if they look like numbers or dates, so ``007`` keeps
    its leading zeros. ``multiline`` allows newlines in quoted fields, but makes files unsplittable.
    """
    reader = spark.read.options(**_CSV_DIALECT, multiLine=multiline)
    inferred_schema = reader.csv(str(path), inferSchema=True).schema
    string_cols = {name.lower() for name in text_columns}
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in string_cols
            else field
        )
        for field in inferred_schema
    ]
    return reader.csv(str(path), schema=StructType(fields))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, using the same dialect as ``read_csv``."""
    df.write.options(**_CSV_DIALECT).csv(str(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text as one ``line`` per row, including empty lines."""
    return spark.read.text(str(path)).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory of UTF-8 files that round-trip unchanged."""
    line = F.col("line")
    # Readers strip one BOM at the start of a file, so add another to preserve a BOM in the data.
    needs_extra_bom = _is_first_in_partition() & line.startswith(_BYTE_ORDER_MARK)
    _write_text(lines, _prefix_when(line, _BYTE_ORDER_MARK, needs_extra_bom), path)


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows of raw CSV to a new directory, ordered by line number.

    The first line is the header, which is repeated at the start of each output file.
    """
    sorted_lines = lines.orderBy("line_no")
    header = sorted_lines.first()
    if header is None:
        raise ValueError("the CSV text has no header line")
    needs_header = _is_first_in_partition() & (F.col("line_no") != header.line_no)
    # Spark's reader skips tab-only lines as blank, so append an empty field to keep the record.
    line = F.regexp_replace("line", _ONLY_CONTROL_CHARACTERS, "$0,")
    _write_text(
        sorted_lines, _prefix_when(line, f"{header.line}\n", needs_header), path
    )


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from in-memory tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _is_first_in_partition() -> Column:
    """Check whether a row is the first in its partition. Must be evaluated for every row."""
    return F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )


def _prefix_when(line: Column, prefix: str, condition: Column) -> Column:
    return F.when(condition, F.concat(F.lit(prefix), line)).otherwise(line)


def _write_text(df: DataFrame, text: Column, path: str) -> None:
    """Write one file per partition, overriding the session's ``maxRecordsPerFile`` setting."""
    df.select(text).write.option("maxRecordsPerFile", 0).text(str(path))
