"""Jobs for taxi trip records and plain-text corpora. Each command prints its main table."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from fareword.catalog import get_named_queries
from fareword.operators.words import StopList
from fareword.plans.books import counts
from fareword.plans.trips import boroughs, exploration, loading, periods, quality, views
from fareword.plans.trips.layouts import SCHEMA_2025
from fareword.plans.trips.zones import read_zone_csv
from fareword.session import build_session
from fareword.sources.files import read_lines, read_parquet
from fareword.sources.tables import SCHEMAS
from fareword.streaming import jobs
from fareword.streaming.feeds import read_file_stream

Arguments = argparse.Namespace

_TRIP_STREAMS = {
    "hourly-pickups": jobs.hourly_pickups,
    "outlier-alerts": jobs.outlier_alerts,
    "distinct-trips": jobs.distinct_trips,
}
_OTHER_STREAM_SCHEMAS = {
    "word-counts": SCHEMAS["text_files"],
    "name-ages": SCHEMAS["person_ages"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:<30}{inspect.getdoc(query)}")
        return 0

    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        result = args.run(spark, args)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.rows, truncate=False)
    except (AnalysisException, StreamingQueryException, OSError, ValueError) as error:
        print(f"fareword {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data directory."""
    if args.name not in get_named_queries():
        raise ValueError(f"no query is named {args.name!r}; see 'fareword list'")
    return get_named_queries()[args.name](spark, args.data_dir)


def _run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest monthly trip files into the landing directory and summarize them."""
    return loading.ingest_months(spark, dict(args.periods), args.landing_dir)


def _run_explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write an exploratory report for one monthly trip file."""
    return exploration.explore_month(spark, args.trips, args.output_dir)["summary"]


def _run_boroughs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a report of trip volumes, distances, fares and busiest weekdays per borough."""
    report = boroughs.report_boroughs(
        spark, args.trips, args.zones, args.output_dir, args.boroughs
    )
    return report["summary"]


def _run_compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare key metrics across monthly trip files."""
    return periods.compare_periods(spark, dict(args.periods))


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query against the trips and zones views."""
    zones = read_zone_csv(spark, args.zones) if args.zones else None
    return views.run_trip_sql(args.text, read_parquet(spark, args.trips), zones)


def _run_quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write clean and quarantined trips to separate outputs."""
    return quality.quarantine(read_parquet(spark, args.trips), args.output_dir).account


def _run_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load or reload monthly trip files into the trip history table."""
    history = loading.TripHistory(spark, args.table_dir)
    for period, path in args.periods:
        history.load(period, path)
    return loading.monthly_totals(history.read())


def _run_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Idempotently merge a named batch of trips into the daily summary table."""
    summary = loading.DailySummary(spark, args.table_dir)
    summary.merge(args.delivery, read_parquet(spark, args.trips), args.late)
    return summary.read()


def _words(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the most frequent words in text files after cleaning."""
    return counts.top_words(spark, args.texts, _load_stop_list(spark, args), args.top)


def _run_stages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write word counts for text files after each cleaning stage."""
    report = counts.report_stages(
        spark, args.texts, _load_stop_list(spark, args), args.output_dir
    )
    return report["summary"]


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update a table from new Parquet files in an input directory."""
    schema = (
        args.schema
        or _OTHER_STREAM_SCHEMAS.get(args.job)
        or _detect_trip_schema(spark, args.inbox)
    )
    stream_df = read_file_stream(spark, args.inbox, schema, args.files_per_batch)
    if args.job == "borough-routes":
        if not args.zones:
            raise ValueError("borough-routes needs --zones")
        sink = jobs.borough_routes(
            stream_df, read_zone_csv(spark, args.zones), args.output_dir
        )
    elif args.job == "word-counts":
        sink = jobs.word_counts(
            stream_df, _load_stop_list(spark, args), args.output_dir
        )
    elif args.job == "name-ages":
        sink = jobs.name_ages(stream_df, args.output_dir)
    else:
        sink = _TRIP_STREAMS[args.job](stream_df, args.output_dir)
    if not args.every:
        return sink.catch_up()
    sink.start(processingTime=args.every).awaitTermination()
    return sink.read()


def _detect_trip_schema(spark: SparkSession, input_dir: str) -> str:
    """Infer the schema from the input files, or use the latest trip schema if there are none."""
    if read_parquet(spark, input_dir, SCHEMA_2025).inputFiles():
        return read_parquet(spark, input_dir).schema.toDDL()
    return SCHEMA_2025


def _load_stop_list(spark: SparkSession, args: Arguments) -> StopList:
    if args.stop_words:
        return StopList(read_lines(spark, args.stop_words).toDF("word"))
    return StopList()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a Spark setting, KEY=VALUE",
    )
    common.add_argument(
        "--rows", type=int, default=40, help="rows to print (default 40)"
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the table to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="fareword", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = commands.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("query", _run_query, "name", "data_dir")
    add_command("explore", _run_explore, "trips", "output_dir")
    add_command("quarantine", _run_quarantine, "trips", "output_dir")
    for period_parser in (
        add_command("ingest", _run_ingest, "landing_dir"),
        add_command("history", _run_history, "table_dir"),
        add_command("compare", _run_compare),
    ):
        period_parser.add_argument(
            "periods", nargs="+", type=_parse_key_value, metavar="PERIOD=PATH"
        )
    add_command("daily", _run_daily, "table_dir", "delivery", "trips").add_argument(
        "--late", action="store_true", help="count these trips as late"
    )
    add_command("boroughs", _run_boroughs, "trips", "zones", "output_dir").add_argument(
        "--boroughs",
        nargs="+",
        default=boroughs.MAIN_BOROUGHS,
        help="whose weekdays to rank",
    )
    sql = add_command("sql", _run_sql, "text", "trips")
    words = add_command("words", _words, "texts")
    words.add_argument("--top", type=int, default=10, help="words to keep (default 10)")
    stages = add_command("stages", _run_stages, "texts", "output_dir")

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=[*_TRIP_STREAMS, "borough-routes", *_OTHER_STREAM_SCHEMAS]
    )
    stream.add_argument("inbox")
    stream.add_argument("output_dir")
    stream.add_argument(
        "--schema", help="the files' columns, as in 'name string, age bigint'"
    )
    stream.add_argument("--files-per-batch", type=int, help="most files in one batch")
    stream.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' for example"
    )

    for zone_parser in (sql, stream):
        zone_parser.add_argument("--zones", metavar="CSV", help="the zone lookup")
    for text_parser in (words, stages, stream):
        text_parser.add_argument(
            "--stop-words", metavar="FILE", help="one per line (default English)"
        )
    return parser
