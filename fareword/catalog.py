"""Catalog of named queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fareword.plans.books import queries as book_queries
from fareword.plans.people import queries as people_queries
from fareword.plans.trips import queries as trip_queries
from fareword.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name, in definition order."""
    return {
        name: member
        for module in (trip_queries, book_queries, people_queries, stream_queries)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_duckdb_sql(query: Query) -> str | None:
    """Load the query's DuckDB SQL from its package's ``sql`` directory.

    Returns ``None`` if the query has no SQL equivalent. The SQL expects each table in the data
    directory to be registered as a view of the same name.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
