"""Schema validation and merging for combining DataFrames with schema drift."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StructField,
    StructType,
)


class SchemaError(ValueError):
    """Raised when a column is missing or has an incompatible type."""


def columns_by_name(df: DataFrame) -> dict[str, Column]:
    """Map lowercase column names to columns for case-insensitive lookup."""
    return {name.lower(): F.col(f"`{name}`") for name in df.columns}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the columns is missing, ignoring case."""
    columns = columns_by_name(df)
    missing = [name for name in dict.fromkeys(names) if name.lower() not in columns]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, matching columns case-insensitively and keeping the first casing seen.

    Mixed integer types widen to ``bigint`` and other mixed numeric types to ``double``. Any other
    type conflict raises ``SchemaError``.
    """
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = fields.get(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                existing.name, _common_type(existing, field)
            )
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing ones with null."""
    columns = columns_by_name(df)
    return df.select(
        *(
            columns.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same column names, prepending each one's key as ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _common_type(first: StructField, second: StructField) -> DataType:
    types = {first.dataType, second.dataType} - {NullType()} or {NullType()}
    if len(types) == 1:
        return types.pop()
    if all(isinstance(dtype, IntegralType) for dtype in types):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in types):
        return DoubleType()
    raise SchemaError(
        f"no common type for {first.simpleString()} and {second.simpleString()}"
    )
