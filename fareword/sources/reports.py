"""Reports: sets of named tables that are published and replaced together."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fareword.sources.concurrency import run_concurrently
from fareword.sources.files import read_parquet
from fareword.sources.outputs import Output

Report = Mapping[str, DataFrame]


def publish_report(spark: SparkSession, report: Report, output_dir: str) -> Report:
    """Write each table of ``report`` under its name in ``output_dir``; return the stored copies."""
    with Output(spark, output_dir).publishing({"tables": list(report)}) as path:
        run_concurrently(
            spark, lambda name: report[name].write.parquet(f"{path}/{name}"), report
        )
    return {
        name: read_parquet(spark, f"{output_dir}/{name}", df.schema)
        for name, df in report.items()
    }


def read_report(spark: SparkSession, output_dir: str) -> Report:
    """Read the tables most recently published to ``output_dir``."""
    version = Output(spark, output_dir).require_current()
    return {
        name: read_parquet(spark, f"{version.path}/{name}")
        for name in version.notes["tables"]
    }
