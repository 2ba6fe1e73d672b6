"""Small input tables with data quality issues. All values, valid or corrupt, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.lines import line, write_parquet
from tillmart.schema import (
    CSV_HEADERS,
    FEED_SCHEMA,
    RAW_SCHEMA,
    REVISION_SCHEMA,
    UPLOAD_SCHEMA,
)

# The last two codes sort in opposite orders by code point and by UTF-16 code unit.
CODES = [
    "10",
    "9",
    "A1",
    "a1",
    " A1",
    "",
    "É",
    "é",
    *map(str, range(20, 40)),
    "Ａ",
    "😀",
]
EDGE_CASE_NAMES = [
    None,
    "  ",
    " mug 10 ",
    '7" CAFÉ, "X"',
    "\tTAB",
    "BACK\\SLASH\\",
    "TWO\nLINES",
    "LONG " * 700,
]
EDGE_CASE_TIMES = [
    None,
    "",
    "1/1/70 0:00",
    "2/30/23 1:00",
    "3/26/23 2:30",
    "3/7/23 24:00",
    "####",
]
CUSTOMERS = [*["7"] * 20, *map(str, range(8, 50)), " 9 ", "\t9", "NA", None, "", " "]
COUNTRIES = [*["UK"] * 9, "uk", "UK ", "NA", "", None]
QUANTITIES = [*[1, 2, 12, 30] * 8, -1, -2, -40, 0, None]
PRICES = [*["2.5", "2.5", "10"] * 10, "0.0001", "0.8333", "7.5", "100", "0", "-3", None]
HEADER = ",".join(CSV_HEADERS.values())


def write(output_dir: Path) -> None:
    """Write all four tables as Parquet."""
    write_parquet(output_dir / "invoice_lines.parquet", invoice_lines(), RAW_SCHEMA)
    write_parquet(output_dir / "invoice_feed.parquet", invoice_feed(), FEED_SCHEMA)
    write_parquet(
        output_dir / "invoice_revisions.parquet", invoice_revisions(), REVISION_SCHEMA
    )
    write_parquet(output_dir / "upload_lines.parquet", upload_lines(), UPLOAD_SCHEMA)


def invoice_lines() -> list[tuple]:
    rng = random.Random(1)
    lines = [
        row
        for _ in range(320)
        for row in _random_invoice(rng, _random_timestamp(rng, datetime(2022, 11, 1)))
    ]
    return [
        *lines,
        *rng.sample(lines, 60),
        line("C900", "10", quantity=-(2**31)),
        line("901", "9", quantity=2**31 - 1, price="0.0001", customer=None),
        line("902", "UNDATED", time=None, customer="never dated"),
        line(
            "C903", "UNSOLD", quantity=None, time="6/1/21 9:00", customer="only returns"
        ),
        line("905", time="1/5/0010 9:00", customer="ancient"),
        line("904", None, time="2/12/24 9:00", customer="no codes"),
    ]


def invoice_feed() -> list[tuple]:
    rng = random.Random(2)
    events = []
    for _ in range(150):
        event_time = _random_timestamp(
            rng, rng.choice([datetime(2024, 2, 1)] * 5 + [datetime(2022, 9, 1)]), 70
        )
        for row in _random_invoice(rng, event_time):
            delay = timedelta(minutes=rng.choice([-90, 1, 1, 1, 1440, 1441, 90_000]))
            events.append((len(events) - 5, event_time + delay, *row))
    calendar_gap_event = (
        len(events),
        datetime(2024, 2, 1),
        *line("906", time="10/10/1582 9:00"),
    )
    return [*events, calendar_gap_event, *rng.choices(events, k=120)]


def invoice_revisions() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for _ in range(90):
        invoice = str(rng.randrange(230, 300))
        revision = rng.randint(0, 3)
        for row in _random_invoice(rng, _random_timestamp(rng, datetime(2022, 11, 1)))[
            : rng.choice([1, 9])
        ]:
            received_at = datetime(2024, 3, 1) + timedelta(days=rng.randrange(16))
            rows.append((invoice, *row[1:], revision, received_at, rng.random() < 0.25))
    tombstone = ("904", *[None] * 7, 1, datetime(2024, 3, 2), True)
    return [*rows, *rng.sample(rows, 15), tombstone]


def upload_lines() -> list[tuple]:
    valid_rows = [row for row in invoice_lines() if "\n" not in (row[2] or "")]
    edge_case_lines = [
        "",
        " ",
        HEADER,
        HEADER,
        "1,A,CUT SHORT,1",
        "1,A,TOO LONG,1,1/2/23 9:00,2.5,7,UK,",
        '1,A,"UNCLOSED,1,1/2/23 9:00,2.5,7,UK',
        '1,A,"SHUT"EARLY,1,1/2/23 9:00,2.5,7,UK',
        '1,A,STRAY 7" QUOTE,1,1/2/23 9:00,2.5,7,UK',
        ",,,,,,,",
        *[
            f"1,A,MUG,{n},1/2/23 9:00,x,7,UK"
            for n in ("2.0", " 1", "2147483648", "1e3")
        ],
        *[
            f"1,A,MUG,+007,x,{p},7,UK"
            for p in ("1e2", "2 ", ".", "99999999.99995", "£1", "NaN")
        ],
        *[
            f"1,A,MUG,-0,x,{p},7,UK"
            for p in (".5", "5.", "-0.00005", "+99999999.99994")
        ],
    ]
    lines_by_file = {
        "plain.csv": [HEADER, *map(_to_csv, valid_rows[:900]), *edge_case_lines],
        "quoted + reversed 100%.csv": [
            _to_csv([*reversed(row), "extra"], csv.QUOTE_ALL)
            for row in [tuple(CSV_HEADERS.values()), *valid_rows[900:]]
        ],
        "misnamed.csv": [HEADER.lower(), _to_csv(valid_rows[0]), "", HEADER.lower()],
        "twice.csv": [f"{HEADER},Price", f"{_to_csv(valid_rows[0])},1"],
        "blank_first.csv": ["", HEADER, _to_csv(valid_rows[0])],
        "header_only.csv": [HEADER],
    }
    return [
        (file_name, 5 + 2 * index, text)
        for file_name, lines in lines_by_file.items()
        for index, text in reversed(list(enumerate(lines)))
    ]


def write_upload_files(output_dir: Path, rows: list[tuple]) -> None:
    """Write ``upload_lines`` rows as Latin-1 CSV files, one per file name."""
    output_dir.mkdir(exist_ok=True)
    for file_name in {row[0] for row in rows}:
        text = "".join(f"{row[2]}\n" for row in sorted(rows) if row[0] == file_name)
        (output_dir / file_name).write_bytes(text.encode("latin-1", errors="replace"))


def _random_timestamp(rng: random.Random, start: datetime, days: int = 440) -> datetime:
    day = start + timedelta(days=rng.randrange(0, days, 5))
    skip_june_offset = timedelta(days=30 if day.month == 6 else 0)
    return day + skip_june_offset + timedelta(hours=rng.choice([9, 9, 23]))


def _random_invoice(rng: random.Random, timestamp: datetime) -> list[tuple]:
    prefix = rng.choice([*[""] * 14, "C", "C", "c", " C", None])
    invoice = None if prefix is None else f"{prefix}{rng.randrange(280)}"
    formats = ["%-m/%-d/%y %-H:%M", "%m/%d/%y %H:%M", " %-m/%-d/%Y %-H:%-M "]
    time = timestamp.strftime(rng.choice(formats))
    customer = rng.choice(CUSTOMERS)
    codes = rng.choices(
        [*CODES, None], [12] * 4 + [1] * (len(CODES) - 3), k=rng.randint(1, 10)
    )
    return [
        line(
            invoice,
            code,
            rng.choice(EDGE_CASE_NAMES) if rng.random() < 0.04 else f"MUG {code}",
            rng.choice(QUANTITIES),
            rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.04 else time,
            rng.choice(PRICES),
            customer,
            rng.choice(COUNTRIES),
        )
        for code in codes
    ]


def _to_csv(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()
