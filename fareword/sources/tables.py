"""Input tables for the named queries: one ``NAME.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from fareword.sources.files import read_parquet

# Tables with a fixed schema. Trip files are omitted because their schema drifts from year to year.
SCHEMAS = {
    "taxi_zones": "LocationID bigint, Borough string, Zone string, service_zone string",
    "zone_csv_lines": "line_no bigint, line string",
    "books": "book_id bigint, title string, lang string, original_id bigint",
    "book_lines": "book_id bigint, line_no bigint, line string",
    "text_files": "file_id bigint, file_name string, content string",
    "stop_words": "word string, lang string",
    "person_ages": "name string, age bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name))
