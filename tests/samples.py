"""Small flight datasets for tests. All records, codes and corrupt files are synthetic."""

import bz2
import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from latebird.record import (
    COLUMNS,
    LEAKAGE_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PERMITTED_COLUMNS,
)

_STRING_FIELDS = {name: pa.string() for name in COLUMNS}
_TIMESTAMP_TYPE = pa.timestamp("us")

SCHEMAS = {
    "flights": _STRING_FIELDS,
    "old_flights": _STRING_FIELDS,
    "departures": {name: pa.string() for name in PERMITTED_COLUMNS if name != LABEL},
    "flight_reports": {
        "report_id": pa.int64(),
        "reported_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "stage": pa.string(),
    }
    | _STRING_FIELDS,
    "flight_files": {
        "file_name": pa.string(),
        "delivered_at": _TIMESTAMP_TYPE,
        "content": pa.binary(),
    },
    "run_requests": {
        "request_id": pa.int64(),
        "file_name": pa.string(),
        "algorithm": pa.string(),
    },
}

# Daylight saving time starts the following night in the test session's time zone.
START = datetime(2009, 3, 7)

EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "na",
    " ",
    " 12",
    "12\t",
    "+12",
    "012",
    "-0",
    "12.5",
    "7.0",
    "1e2",
    "1,204",
    "--",
    "+",
    "1 2",
    "99999999999",
    "2147483648",
    "１２",
    "−5",
    "\x0112",
    "12\x7f",
    "\u00a012",
    "0x1F",
    "1_0",
    "12d",
]
EDGE_CASE_CODES = [
    None,
    "",
    "NA",
    "na",
    " ",
    "qa",
    "QA ",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    "it's",
    "a\\",
    '"',
    '""',
    "#x",
    "${x}",
    'a,"b" \\"c\\\\',
    "x, " * 1000,
]


def flight(**overrides) -> dict:
    """Build a typical completed flight record with string values and optional field overrides."""
    values = "2008,1,3,4,1010,1000,1215,1200,QA,1423,T1,125,120,105,15,10,QHB,ZPC,700,5,15,0,,0,NA,NA,NA,NA,NA"
    record = (
        dict(zip(COLUMNS, values.split(","), strict=True))
        | {"cancellationcode": None}
        | overrides
    )
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def random_flights(n: int, seed: int = 1, **overrides) -> list[dict]:
    """Generate clean flights whose arrival delay depends on departure delay, taxi time and carrier, plus noise."""
    rng, flights = random.Random(seed), []
    for _ in range(n):
        carrier = rng.choice([0, 0, 0, 1, 1, 2, 3])
        depdelay = int(rng.expovariate(1 / 25)) - 10
        taxiout = rng.randint(4, 40)
        fields = {
            name: rng.randrange(24) * 100 + rng.randrange(60)
            for name in ("deptime", "crsdeptime", "crsarrtime")
        }
        fields |= {
            "year": rng.choice([2007, 2008]),
            "month": rng.choice([1, 2, 12]),
            "dayofmonth": rng.randint(1, 28),
            "dayofweek": rng.randint(1, 7),
            "uniquecarrier": ["QA", "ZB", "XC", "7Q"][carrier],
            "flightnum": rng.choice([1423, rng.randint(1, 60), rng.randint(1, 5000)]),
            "tailnum": f"T{rng.randint(1, 150)}",
            "crselapsedtime": rng.randint(40, 300),
            "arrdelay": depdelay + taxiout - 20 + 4 * carrier + rng.randint(-8, 8),
            "depdelay": depdelay,
            "origin": rng.choice(
                ["QHB", "QHB", "ZPC", "XDN", f"R{rng.randint(1, 40)}"]
            ),
            "dest": rng.choice(["QHB", "ZPC", "XDN", "QIO"]),
            "distance": rng.randint(100, 2500),
            "taxiout": taxiout,
        }
        flights.append(flight(**fields | overrides))
    return flights


def dirty_flights() -> list[dict]:
    """Build dirty records: malformed values, invalid dates and times, near duplicates, header rows and empty rows."""
    rng = random.Random(2)
    rows = [
        flight(**{name: text})
        for name in NUMERIC_COLUMNS
        for text in rng.sample(EDGE_CASE_NUMBERS, 6)
    ]
    rows += [
        flight(**{name: text})
        for name in ("arrdelay", "cancelled", "taxiout")
        for text in EDGE_CASE_NUMBERS
    ]
    rows += [
        flight(**{name: text})
        for name in ("uniquecarrier", "tailnum", "origin", "dest")
        for text in EDGE_CASE_CODES
    ]
    rows += [
        flight(**{name: hhmm})
        for name in ("deptime", "crsdeptime", "crsarrtime")
        for hhmm in (0, 5, 2359, 2400, 2515, 1275, -5, -100)
    ]
    dates = [
        (2008, 2, 29),
        (2007, 2, 29),
        (2008, 2, 30),
        (2008, 12, 31),
        (2008, 0, 1),
        (2008, 13, 1),
        (2008, 1, 32),
    ]
    dates += [
        (0, 1, 1),
        (-1, 1, 1),
        (7, 1, 1),
        (1582, 10, 10),
        (9999, 12, 31),
        (10000, 1, 1),
        (2009, 3, 8),
    ]
    rows += [
        flight(
            year=y, month=m, dayofmonth=d, deptime=230, crsdeptime=2300, crsarrtime=100
        )
        for y, m, d in dates
    ]
    rows += [
        flight(),
        flight(),
        flight(taxiin=9),
        flight(taxiin=""),
        flight(taxiin=None),
        flight(cancellationcode=""),
    ]
    rows += [
        flight(origin="AB", dest="C"),
        flight(origin="A", dest="BC"),
        flight(flightnum="01423"),
    ]
    rows += [flight(origin="NEW", depdelay="NA"), flight(dayofweek=9)]
    rows += [flight(arrdelay=900, depdelay=890), flight(arrdelay=-500, depdelay=-490)]
    rows += [
        flight(cancelled=1, cancellationcode="A", arrdelay=delay, deptime="NA")
        for delay in ("NA", "NA", 3)
    ]
    rows += [
        dict.fromkeys(COLUMNS),
        dict.fromkeys(COLUMNS, "NA"),
        {name: name for name in COLUMNS},
    ]
    rows += [
        dict.fromkeys(COLUMNS) | fields
        for fields in ({"origin": " "}, {"cancelled": "0", "arrdelay": "1"})
    ]
    return rows


def make_report(
    report_id: int, stage: str | None, minutes: float, late: float = 0, **overrides
) -> dict:
    """Build a report for :func:`flight`, issued ``minutes`` after ``START`` and received ``late`` minutes later."""
    reported_at = START + timedelta(minutes=minutes)
    metadata = {
        "report_id": report_id,
        "reported_at": reported_at,
        "received_at": reported_at + timedelta(minutes=late),
    }
    return metadata | {"stage": stage} | flight(**overrides)


def feed(flights: list[dict], seed: int = 3) -> list[dict]:
    """Generate shuffled flight reports with missing events, timestamp ties, corrections, late data and duplicates."""
    rng, reports = random.Random(seed), []
    for record in flights:
        departure_minute = rng.randrange(4 * 1440)
        stages = [
            ("departed", 0),
            ("closed", rng.choice([0, 90, 90, 400, 1440, 1440.01])),
        ]
        stages += rng.choice(
            [
                [],
                [],
                [("corrected", 2000)],
                [("closed", 90)],
                [(None, 5)],
                [("Closed", 5)],
            ]
        )
        for stage, minutes in stages:
            masked_fields = (
                dict.fromkeys([LABEL, *LEAKAGE_COLUMNS], "NA")
                if stage == "departed"
                else {}
            )
            if rng.random() < 0.9:
                lag_minutes = rng.choice([0, 0, 7000])
                reports.append(
                    make_report(
                        rng.getrandbits(60),
                        stage,
                        departure_minute + minutes,
                        lag_minutes,
                        **record | masked_fields,
                    )
                )
    reports += rng.choices(reports, k=len(reports) // 5) + reports[:1] * (
        len(reports) // 2
    )
    rng.shuffle(reports)
    return reports


def csv_bytes(rows: list[dict], columns=COLUMNS, **dialect) -> bytes:
    """Encode records as CSV bytes with a mixed-case header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerows(
        [
            [name.title() for name in columns],
            *([row.get(name) for name in columns] for row in rows),
        ]
    )
    return buffer.getvalue().encode()


def make_delivery() -> dict[str, bytes]:
    """Return file contents by name for a delivery of valid, edge-case and deliberately corrupt files."""
    rows = random_flights(300, seed=4)
    uncompressed = csv_bytes(rows[:100])
    compressed = bz2.compress(csv_bytes(rows[80:200]))
    line = uncompressed.split(b"\n")[1]
    ragged_lines = [
        b"",
        line,
        b"2008,1",
        b" ",
        line + b",extra",
        b"",
        b"x," + line,
        b"," * 28,
        b'"1,204",' * 28,
        line,
    ]
    return {
        "plain.csv": uncompressed,
        "again_csv": uncompressed,
        "packed.CSV.BZ2": compressed,
        "two_streams.csv.bz2": bz2.compress(uncompressed[:500])
        + bz2.compress(uncompressed[500:]),
        "odd.csv": csv_bytes(dirty_flights()),
        "windows.CSV": b"\xef\xbb\xbf"
        + csv_bytes(rows[200:220], lineterminator="\r\n")
        + b"\r\n",
        "quoted.csv": csv_bytes(rows[220:240], quoting=csv.QUOTE_ALL),
        "reordered.csv": csv_bytes(rows[240:270], ["gate", *reversed(COLUMNS)]),
        "narrow.csv": csv_bytes(
            rows[270:],
            [name for name in PERMITTED_COLUMNS if name not in ("taxiout", "month")],
        ),
        "ragged.csv": b"\n\r\n" + csv_bytes([]) + b"\n".join(ragged_lines),
        "header_only.csv": csv_bytes([]).rstrip(),
        "blank.csv": b"\n\n",
        "nothing_inside.csv.bz2": bz2.compress(b""),
        "empty.csv": b"",
        "empty.log": b"",
        "empty 100% é+.csv": b"",
        "full 100% é+.csv": csv_bytes(rows[:2]),
        "notes.txt": uncompressed,
        "other.bz2": compressed,
        "cut_off.csv.bz2": compressed[:-20],
        "not_packed.csv.bz2": uncompressed,
    }


def file_rows(files: dict[str, bytes]) -> list[dict]:
    """Convert delivered files to rows of the ``flight_files`` table."""
    return [
        {"file_name": name, "delivered_at": START, "content": content}
        for name, content in files.items()
    ]


def run_requests() -> list[dict]:
    """Build run requests for every combination of valid and invalid file names and algorithms."""
    names = [*make_delivery(), None, "", "PLAIN.CSV", " plain.csv", "unknown.csv"]
    algorithms = [
        "1",
        "2",
        "3",
        " 2",
        "03",
        "+1\n",
        "-1",
        "0",
        "4",
        "2.0",
        "forest",
        "",
        None,
    ]
    algorithms += ["0" * 50 + "3", "9" * 50, "1", "２", "+-1"]
    pairs = [(name, algorithm) for name in names for algorithm in algorithms]
    return [
        {"request_id": i, "file_name": name, "algorithm": algorithm}
        for i, (name, algorithm) in enumerate(pairs)
    ]


def append_parquet_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), part_path
    )


def write_tables(folder: Path, n_files: int = 1, **tables: list[dict]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        for i in range(n_files):
            append_parquet_file(folder, name, tables.get(name, [])[i::n_files])
    return str(folder)
