"""A small dataset of edge-case rows. All trips, names and texts are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TRIP_SCHEMA = pa.schema(
    {
        "VendorID": pa.int64(),
        "tpep_pickup_datetime": pa.timestamp("us"),
        "tpep_dropoff_datetime": pa.timestamp("us"),
        "passenger_count": pa.float64(),
        "trip_distance": pa.float64(),
        "store_and_fwd_flag": pa.string(),
        "PULocationID": pa.int64(),
        "DOLocationID": pa.int64(),
        "payment_type": pa.int64(),
        "fare_amount": pa.float64(),
        "extra": pa.float64(),
        "tip_amount": pa.float64(),
        "total_amount": pa.float64(),
        "airport_fee": pa.float64(),
    }
)

OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2018, 12, 31, 23, 59, 59, 999_999),
    datetime(2019, 2, 1),
    datetime(2019, 3, 10, 1, 59),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(2088, 2, 29, 12),
]

ZONES = [
    (1, "Manhattan", 'Mid, "the" Town', "Core"),
    (2, "Queens", " padded ", "Outer"),
    (3, "Brooklyn", "Twice", "Outer"),
    (3, "Brooklyn", "Twice", "Outer"),
    (4, "Bronx", "Border", "Outer"),
    (4, "Queens", "Border", "Outer"),
    (4, None, "Border", None),
    (5, None, None, None),
    (6, "N/A", "007", "N/A"),
    (7, "", "Nameless", ""),
    (8, ' Isle,\n"Café" \\', "Line\nbreak", "Outer"),
    (9, "manhattan", "Unused", "Core"),
    (None, "Queens", "Keyless", "Outer"),
]

ZONE_CSV = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,Queens,"Bay, ""The Hook""",1',
    '2," padded ", bare ,02',
    '2,"",,',
    "",
    "   ",
    " \t",
    "3,Bronx",
    "4,N/A,null,3,surplus,fields",
    "five,Café,back\\slash,4",
    "6.5,#hash,NaN,5",
    '"7",,2019-01-01,6',
    "8589934592,Far,Away,7",
    ",,,",
    "LocationID,Borough,Zone,service_zone",
]

TOKENS = [
    *[
        "the",
        "The",
        "THE",
        "the.",
        "The,",
        "a",
        "la",
        "La",
        "don't",
        "don’t",
        "",
        "",
        "",
    ],
    *[
        "cat",
        "Cat",
        "cat,",
        "sat",
        "mat",
        "dog",
        "half-way",
        "1,500",
        "_under_",
        "“quoted”",
    ],
    *[
        ",",
        "()",
        "--",
        "...",
        '"',
        "\\",
        "*",
        "a\tb",
        "\t",
        "no\N{NO-BREAK SPACE}break",
    ],
    *["null", "NaN", "Été", "été", "e\N{COMBINING ACUTE ACCENT}te", "Straße", "Жало"],
    *[
        "\N{LATIN SMALL LIGATURE FI}n",
        "\N{MATHEMATICAL FRAKTUR CAPITAL G}o",
        "\N{TAXI}",
    ],
]

BOOKS = [
    (1, "Serial", "en", None),
    (2, " Padded ", "fr", 1),
    (3, None, None, 1),
    (4, "Without lines", "fr", 1),
    (5, "Of a lost original", "en", 99),
    (6, "Its own original", "de", 6),
    (7, "Of an empty original", "en", 4),
    (2**40, "Blank", "en", None),
]

STOP_WORDS = [
    *[("the", "en"), ("the", "en"), ("a", "en"), ("don't", "en")],
    *[("a", "fr"), ("la", "fr"), ("été", "fr")],
]


def build_tables() -> dict[str, pa.Table]:
    """Build all tables of the edge-case dataset deterministically."""
    rng = random.Random(7)
    ages = [
        (
            rng.choice(["Ada", "Ada", "ada", "Ada ", "", None]),
            rng.choice([20, 33, -1, 999, None]),
        )
        for _ in range(60)
    ]
    return {
        "trips_2019": _make_trips(rng, 2019, [0, 1, 1, 2, 2.5, 6, 7, 9, -1]),
        "trips_2025": _apply_schema_drift(_make_trips(rng, 2025, [0, 1, 1, 2, 6, 7])),
        "taxi_zones": _table(ZONES, "LocationID", "Borough", "Zone", "service_zone"),
        "zone_csv_lines": _table(list(enumerate(ZONE_CSV)), "line_no", "line"),
        "books": _table(BOOKS, "book_id", "title", "lang", "original_id"),
        "book_lines": _table(_make_book_lines(rng), "book_id", "line_no", "line"),
        "text_files": _table(_make_text_files(rng), "file_id", "file_name", "content"),
        "stop_words": _table(STOP_WORDS, "word", "lang"),
        "person_ages": _table([*ages, ("Ageless", None)], "name", "age"),
    }


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=64)
    return str(data_dir)


def _table(rows: list[tuple], *columns: str) -> pa.Table:
    return pa.table(list(map(list, zip(*rows, strict=True))), names=list(columns))


def _make_trips(
    rng: random.Random, year: int, passenger_counts: list[float]
) -> pa.Table:
    def make_random_trip() -> dict:
        pickup = datetime(year, 1, rng.randint(1, 31)) + timedelta(
            hours=rng.choice([0, 5, 6, 11, 12, 17, 21, 22, 23]),
            seconds=rng.choice([0, 0.9, 30, 1800, 3599.999999]),
        )
        if rng.random() < 0.06:
            pickup = rng.choice(OUT_OF_RANGE_TIMESTAMPS)
        seconds = rng.choice(
            [-60, 0, 0.05, 20, 59.2, 10_800, 10_801, 2e6, *range(300, 1500, 60)]
        )
        payment_type = rng.choice([0, 1, 1, 2, 3])
        values = [
            rng.choice([1, 2, 4]),
            pickup,
            pickup + timedelta(seconds=seconds),
            rng.choice(passenger_counts),
            rng.choice([-1, 0, 0.01, 0.7, 1, 2, 3.3, 5, 20, 100, 100.01]),
            rng.choice("NNNYy"),
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 999]),
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -1, 2**40]),
            payment_type,
            rng.choice([-5, 0, 5, 7.5, 52, 900]),
            rng.choice([-1, 0, 0.5, 9]),
            {2: 0, 3: 0.1}.get(payment_type, rng.choice([-2, 0, 1.1, 3, 40])),
            rng.choice(
                [-8, 0, 500, 500.01, 9000, *(rng.randint(500, 3000) / 100,) * 60]
            ),
            rng.choice([None, 0, 1.75]),
        ]
        values_with_nulls = (None if rng.random() < 0.04 else value for value in values)
        return dict(zip(TRIP_SCHEMA.names, values_with_nulls, strict=True))

    def negate_columns(row: dict, *columns: str) -> dict:
        return row | {
            column: -float(row[column]) for column in columns if row[column] is not None
        }

    rows = [make_random_trip() for _ in range(600)]
    rows += [negate_columns(row, "fare_amount", "total_amount") for row in rows[:40]]
    rows += [negate_columns(row, "tip_amount") for row in rows[:40]]
    rows += [*rows[20:60], *[rows[3]] * 300, dict.fromkeys(TRIP_SCHEMA.names)]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, TRIP_SCHEMA)


def _apply_schema_drift(trips: pa.Table) -> pa.Table:
    """Convert to the newer schema: integer passenger counts, one renamed and one added column."""
    passenger_counts = trips["passenger_count"].cast(pa.int64())
    return (
        trips.set_column(3, "passenger_count", passenger_counts)
        .append_column("cbd_congestion_fee", trips["extra"])
        .rename_columns({"airport_fee": "Airport_fee"})
    )


def _make_line(rng: random.Random) -> str:
    return " ".join(rng.choices(TOKENS, k=rng.choice([0, 1, 2, 6, 12])))


def _make_book_lines(rng: random.Random) -> list[tuple]:
    line_numbers = {
        1: range(150),
        2: range(5, 200, 7),
        3: [-(2**62), -3, 0, 2**21, 2**21 + 1, 2**45, 2**62],
        5: [0],
        6: range(4),
        7: range(3),
        88: range(6),
    }
    rows = [
        (book, n, _make_line(rng))
        for book, numbers in line_numbers.items()
        for n in numbers
    ]
    rows += [(2**40, n, " " * (n % 3)) for n in range(25)]
    rng.shuffle(rows)
    return [(5, 1, "\N{ZERO WIDTH NO-BREAK SPACE}marked " + "long line " * 300), *rows]


def _make_text_files(rng: random.Random) -> list[tuple]:
    newlines = ["\n", "\r", "\r\n"]
    texts = [
        "".join(_make_line(rng) + rng.choice(newlines) for _ in range(12))
        for _ in range(4)
    ]
    texts += [
        texts[0],
        "",
        "\n",
        "\r\n\r",
        "\n\r",
        "no end",
        "a\x0bb\x0cc\x85d\u2028e\u2028",
    ]
    return [(2**33 + n, f"{n}.txt", text) for n, text in enumerate(texts)]
