"""Generate a small set of tables with a high density of edge cases.

All data is synthetic, including the email addresses and corrupted text. Low-cardinality IDs
and values make ties, duplicates and collisions common.
"""

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedsieve import CUSTOMERS, EVENTS, FEEDS, ORDERS, Feed
from feedsieve.metrics.daily import ROW_COUNTS, get_feed_metric_names

FIRST_DAY = date(2024, 12, 26)

# Delivery dates per feed, as day offsets from FIRST_DAY. They cross week and year boundaries.
_DELIVERY_DAY_OFFSETS = {
    CUSTOMERS: (1, 2, 3, 6, 7, 8, 10),
    EVENTS: (0, 1, 2, 3, 5, 6, 8, 10),
    ORDERS: (1, 2, 6, 7, 10, 11),
}
_NULL_LIKE_VALUES = (
    None,
    "",
    " ",
    "N/A",
    " N/A",
    "none",
    "NULL\t",
    "#N/A N/A",
    "\u3000",
)
_EDGE_CASE_TIMESTAMPS = (
    "20241231",
    "20241301",
    "1735689600",
    "1735689600123",
    "999999999999",
    "0000000001",
    "2024",
    "2024-12-31T23:59:59.9999999-05:00",
    "2025-01-01T00:10+05:30",
    "2024-12-30 10:00 UTC",
    "2024-02-30 10:00:00",
    "2024-12-30 24:00:00",
    "1899-12-31T23:00:00-05:00",
    "0001-01-01",
    "13/1/2025 7:05",
    "1/2/2025",
    "13/13/2025",
    "Dec 31 2024 12:05AM",
    "Dec 31 2024 13:05PM",
    "Tue, 31 December 2024 9:00",
    "10:30:00",
    "٢٠٢٤١٢٣١",
    "9999-12-31 23:59:59",
    "9" * 40,
)
_EDGE_CASE_NUMBERS = (
    "-0",
    "1_000",
    "1__0",
    "1e3",
    ".5",
    "5.",
    "-3",
    "inf",
    "-Infinity",
    "NAN",
    "2f",
    "1,5",
)


def write(output_dir: Path) -> str:
    """Write the tables using a fixed seed and return the output directory."""
    rng = random.Random(7)
    for feed in FEEDS:
        _write_feed(
            output_dir / f"{feed.name}_raw.parquet",
            feed,
            _DELIVERY_DAY_OFFSETS[feed],
            rng,
        )
    _write_feed(output_dir / "customers_resent.parquet", CUSTOMERS, (2, 5, 30), rng)
    _write_feed(output_dir / "events_resent.parquet", EVENTS, (3, 4), rng)
    _write_lines(output_dir / "feed_lines.parquet", rng)
    _write_history(output_dir, rng)
    _write_store(output_dir, rng)
    return str(output_dir)


def _generate_row(feed: Feed, day: date, rng: random.Random) -> dict[str, str | None]:
    def maybe_corrupt(value: str, *edge_cases: str | None) -> str | None:
        return (
            value if rng.random() < 0.9 else rng.choice(edge_cases + _NULL_LIKE_VALUES)
        )

    choice = rng.choice
    customer_id = (
        f"c{choice((0, 0, 0, 1, 63, 64, 65, 1000, 99_999, rng.randrange(2, 9))):05}"
    )
    event_time = f"{day} {rng.randrange(24):02}:00:{choice((0, 0, 30, 59)):02}"
    values = {
        "customer_id": maybe_corrupt(
            customer_id, f"x/{customer_id.upper()}9", "c123", "ｃ00001"
        ),
        "email": maybe_corrupt(
            f"{choice('abcdefgHhijklmn')}@mail.example", "a b@c.d", "a@b", "é@ü.ß "
        ),
        "created_at": maybe_corrupt(f"2024-0{choice('12')}-01", *_EDGE_CASE_TIMESTAMPS),
        "country": maybe_corrupt(
            choice(("US", "us", "India")), " uk\xa0", "united  states", "indai"
        ),
        "event_id": maybe_corrupt(f"e{rng.randrange(400)}", " e1", "E1", "é" * 3_000),
        "event_time": maybe_corrupt(event_time, *_EDGE_CASE_TIMESTAMPS),
        "event_type": maybe_corrupt(
            choice(("login", "error", "search")), "ÉCRAN ", 'a,"b"', "😀"
        ),
        "platform": maybe_corrupt(
            choice(("web", "iPhone", "and")), "ｗｅｂ", "andriod"
        ),
        "session_id": maybe_corrupt(choice(("s1", "s2", "S2")), " s1\t"),
        "duration_ms": maybe_corrupt(
            str(rng.randrange(50)), "86400000", "86400001", *_EDGE_CASE_NUMBERS
        ),
        "order_id": maybe_corrupt(f"o{rng.randrange(150)}", "o1 "),
        "order_time": maybe_corrupt(
            f"{day} 10:0{choice('012')}:00.{choice(('0', '0004'))}",
            *_EDGE_CASE_TIMESTAMPS,
        ),
        "amount": maybe_corrupt(
            choice(("9.5", "9.50", "20")), "0", *_EDGE_CASE_NUMBERS[:7]
        ),
        "currency": maybe_corrupt(
            choice(("$", "usd", "€")), "U S $", "u\xa0sd", "euro"
        ),
        "status": (
            maybe_corrupt(
                choice(("active", "active", "banned")),
                "acti",
                "nactive",
                "ban",
                "x" * 500,
            )
            if feed is CUSTOMERS
            else maybe_corrupt(
                choice(("paid", "paid", "succeeded", "refunded", "failed")), "payed"
            )
        ),
        "ingest_date": maybe_corrupt(str(day), f" {day}", "2099-01-01"),
    }
    return {name: values[name] for name in (*feed.columns, "ingest_date")}


def _write_feed(
    path: Path, feed: Feed, day_offsets: tuple[int, ...], rng: random.Random
) -> None:
    rows_per_day = {CUSTOMERS: 14, EVENTS: 120, ORDERS: 40}[feed]
    days = [FIRST_DAY + timedelta(days=offset) for offset in day_offsets]
    rows = [
        {"partition_date": day, **_generate_row(feed, day, rng)}
        for day in days * rows_per_day
    ]
    rows += rng.sample(rows, len(rows) // 10)
    arrival_numbers = rng.sample(range(-100, 100_000), len(rows))
    string_fields = [(name, pa.string()) for name in (*feed.columns, "ingest_date")]
    schema = pa.schema(
        [("arrival_no", pa.int64()), ("partition_date", pa.date32()), *string_fields]
    )
    numbered_rows = [
        {"arrival_no": number, **row} for number, row in zip(arrival_numbers, rows)
    ]
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def _generate_file_lines(
    feed: Feed, day: date, scenario: str, rng: random.Random
) -> list[str]:
    header = [*feed.columns, "ingest_date"]
    header = {
        "reordered": header[::-1],
        "extra": ["Campaign Name", *header, "customer_id"],
        "narrow": header[:3] + header[5:],
    }.get(scenario, header)
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if scenario == "quoted" else csv.QUOTE_MINIMAL
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
    rows = (_generate_row(feed, day, rng) for _ in range(12))
    writer.writerows(
        [header, *([row.get(name, "x\\") for name in header] for row in rows)]
    )
    header_line, *data_lines = buffer.getvalue().split("\n")[:-1]
    return {
        "marked": [
            "\ufeff" + header_line + "\r",
            *(line + "\r" for line in data_lines),
            "\r",
        ],
        "late header": [
            "\ufeff",
            " ",
            header_line,
            *data_lines,
            header_line,
            "short,line",
        ],
        "torn": [
            header_line,
            'a,"torn',
            'b,5"',
            *data_lines,
            data_lines[0] + ",one too many",
            'a,"torn "" here',
        ],
        "header only": [header_line],
        "blank": [""],
    }.get(scenario, [header_line, *data_lines])


def _write_lines(path: Path, rng: random.Random) -> None:
    scenarios_by_offset = {
        0: ("none", "reordered"),
        1: ("quoted", "extra"),
        2: ("marked", "late header"),
        4: ("torn",),
        5: ("header only",),
        6: ("none", "narrow", "blank"),
    }
    rows = [(FIRST_DAY, "clicks", 1, "not,a,feed")]
    for offset, scenarios in scenarios_by_offset.items():
        day = FIRST_DAY + timedelta(days=offset)
        for feed in FEEDS:
            for file_id, scenario in zip((9, -2, 10), scenarios):
                lines = _generate_file_lines(feed, day, scenario, rng)
                rows += [(day, feed.name, file_id, line) for line in lines]
    columns = dict(zip(("partition_date", "feed", "file_id", "line_text"), zip(*rows)))
    pq.write_table(pa.table({"line_id": range(0, 3 * len(rows), 3), **columns}), path)


def _write_history(output_dir: Path, rng: random.Random) -> None:
    day_offsets = (-30, -9, -8, -7, -4, -3, -1, 0, 4, 14)
    days = [FIRST_DAY + timedelta(days=offset) for offset in day_offsets]
    counts = {
        name: [rng.choice((0, 20, 40, 80, 200)) for _ in days] for name in ROW_COUNTS
    }
    pq.write_table(
        pa.table({"ingest_date": days, **counts}), output_dir / "daily_history.parquet"
    )
    hourly_rows = [
        {
            "ingest_date": day,
            "hour_utc": datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
            + timedelta(hours=hour),
            "event_count": rng.choice((None, 0, *range(1, 25))),
        }
        for day in days[1:]
        for hour in rng.sample(range(-2, 24), rng.randrange(18, 26))
    ]
    pq.write_table(
        pa.Table.from_pylist(hourly_rows), output_dir / "hourly_history.parquet"
    )


def _write_store(output_dir: Path, rng: random.Random) -> None:
    """Write independently sampled stored rows and metrics. Low cardinality makes matches common."""
    choice = rng.choice
    noon = datetime(2024, 12, 26, 12, tzinfo=timezone.utc)
    values_by_type = {
        "string": ("a", "a", "NULL", None),
        "double": (0.0, 1.0, 1.0000001, None),
        "boolean": (True,),
        "timestamp": (noon, noon + timedelta(minutes=90), None),
    }

    def write_stored_table(
        name: str, n_rows: int, row_factory: Callable[[], dict]
    ) -> None:
        days = (FIRST_DAY + timedelta(days=rng.randrange(40)) for _ in range(n_rows))
        rows = [
            {"row_no": n, "ingest_date": day, **row_factory()}
            for n, day in enumerate(days)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), output_dir / f"{name}_stored.parquet"
        )

    def generate_stored_row(feed: Feed) -> dict:
        values = {
            name: choice(values_by_type[dtype])
            for name, dtype in feed.standard_types.items()
        }
        return {**values, "reject_reason": choice((None, None, "x"))}

    def generate_metric(name: str) -> object:
        if "_by_" in name:
            entry = {"category": choice(("a", "NULL")), "row_count": 1}
            return choice((None, [], [entry], [entry], [entry, entry]))
        is_count = name in ROW_COUNTS or name.startswith("active")
        return choice((0, 1, None) if is_count else values_by_type["double"])

    def generate_report() -> dict:
        n_clean = choice((0, 1))
        by_reason = choice(({}, {}, {"x": 1}, None, []))
        n_rejected = len(by_reason or ())
        counts = {
            "total": n_clean + n_rejected,
            "clean": n_clean,
            "quarantine": n_rejected,
        }
        payload = json.dumps(
            {feed.name: {**counts, "by_reason": by_reason} for feed in FEEDS}
        )
        return {
            "document": choice(
                (
                    payload,
                    payload,
                    payload,
                    payload,
                    payload[:40],
                    f"[{payload}]",
                    "",
                    None,
                )
            )
        }

    metric_names = [name for feed in FEEDS for name in get_feed_metric_names(feed)]
    for feed in FEEDS:
        write_stored_table(feed.name, 40, partial(generate_stored_row, feed))
    write_stored_table(
        "daily", 40, lambda: {name: generate_metric(name) for name in metric_names}
    )
    write_stored_table(
        "hourly", 30, lambda: {"hour_utc": noon, "event_count": choice((0, 1, None))}
    )
    write_stored_table("reports", 40, generate_report)
