"""Tests that each CLI command runs and that user errors print a message, not a traceback."""

import pyarrow.parquet as pq
import pytest

from fareword.catalog import get_named_queries
from fareword.cli import main
from tests.support import make_trip, make_trip_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a directory of synthetic input files."""
    (tmp_path / "trips").mkdir()
    pq.write_table(
        make_trip_table([make_trip(), make_trip(trip_distance=250)]),
        tmp_path / "trips" / "a.parquet",
    )
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone\n1,Queens,Quay\n2,Bronx,Hill\n"
    )
    (tmp_path / "book.txt").write_text("The cab and the fare , the cab\n")
    (tmp_path / "stop.txt").write_text("cab\n")

    def run_command(*args: str) -> tuple[int, str]:
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in args])
        return exit_code, "".join(capsys.readouterr()).replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("explore @trips @out", "|2|1.0|2.0|250.0|"),
        ("quarantine @trips @out", "|long_distance|quarantine|1|"),
        ("ingest @out jan=@trips", "|jan|VendorID|1|bigint|2|"),
        ("history @out jan=@trips feb=@trips", "|feb|2019-01-01|2|"),
        ("compare jan=@trips feb=@trips", "|feb|2|126.0|"),
        ("daily @out monday @trips --late", "|2019-01-07|1|2|2|"),
        ("boroughs @trips @zones.csv @out", "|Bronx|0|2|"),
        ("words @book.txt --top 1", "|cab|2|"),
        ("words @book.txt --top 1 --stop-words @stop.txt", "|the|3|"),
        ("stages @book.txt @out", "|no_punctuation|3|2|cab|2|"),
        ("stream outlier-alerts @trips @out", "|long_distance|250.0|"),
        ("stream borough-routes @trips @out --zones @zones.csv", "|Queens|Bronx|2|"),
    ],
)
def test_commands_print_result_table(run, command, printed):
    exit_code, output = run(*command.split())
    assert exit_code == 0
    assert printed in output


def test_stream_starts_with_empty_source_directory(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert "|Airport_fee|" in run("stream", "distinct-trips", "@inbox", "@out")[1]
    schema_args = ["--schema", "tpep_pickup_datetime timestamp_ntz, cab string"]
    assert (
        "|cab|" in run("stream", "distinct-trips", "@inbox", "@other", *schema_args)[1]
    )


def test_sql_command_registers_trips_and_zones_views(run):
    query = "SELECT Zone, count(*) FROM trips JOIN zones ON LocationID = PULocationID GROUP BY 1"
    assert "|Quay|2|" in run("sql", query, "@trips", "--zones", "@zones.csv")[1]


def test_named_query_result_can_be_saved(run, odd_dir, tmp_path):
    assert run("query", "sql_top_routes", odd_dir, "--save", "@routes")[0] == 0
    assert pq.read_table(tmp_path / "routes").num_rows == 10


def test_list_prints_one_line_per_query(run):
    assert len(run("list")[1].splitlines()) == len(get_named_queries())


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("query nonsense @", "noqueryisnamed"),
        ("compare jan=@trips feb=@absent", "cannotreadperiodfeb"),
        ("stream borough-routes @trips @out", "needs--zones"),
        ("words @book.txt --save @trips", "alreadyexists"),
    ],
)
def test_user_errors_are_reported(run, command, printed):
    exit_code, output = run(*command.split())
    assert exit_code == 1
    assert printed in output
