from datetime import date

from pyspark.sql.functions import col

from feedsieve.functions.timestamps import (
    epoch_hour,
    epoch_hour_to_timestamp,
    utc_date,
    utc_hour_of_day,
)
from feedsieve.operators.times import recover_times, with_utc_time
from tests.builders import collect_column, collect_rows, table, utc

YEARS = (1900, 2026)


def parse_timestamps(spark, texts):
    rows = (
        (arrival_no, date(2025, 1, 10), text) for arrival_no, text in enumerate(texts)
    )
    df = table(
        spark, "arrival_no int, ingest_date date, text string", rows
    ).repartition(1)
    return with_utc_time(df, "text", "time", YEARS)


def test_parses_declared_formats(spark):
    midnight = utc(2025, 1, 10)
    cases = {
        "2025-01-10": midnight,
        "20250110": midnight,
        "1736467200": midnight,
        "\xa01736467200000\t": midnight,
        "1/10/2025": midnight,
        "2025-01-10 00:00 UTC": midnight,
        "2025-01-10T00:00Z": midnight,
        "2025-01-10T05:30+05:30": midnight,
        "Jan 10 2025 12:00AM": midnight,
        "2025-12-10T10:00:00-05:00": utc(2025, 12, 10, 15),
        "2025-01-10 08:09": utc(2025, 1, 10, 8, 9),
        "2025-01-10 08:09:10.12345678912": utc(2025, 1, 10, 8, 9, 10, 123456),
        "1736467200123": utc(2025, 1, 10, 0, 0, 0, 123000),
        "01/07/2025 01:00:00": utc(2025, 1, 7, 1),
        "13/7/2025 9:05": utc(2025, 7, 13, 9, 5),
        "Mar 4 2025 5:30PM": utc(2025, 3, 4, 17, 30),
        "0000000001": utc(1970, 1, 1, 0, 0, 1),
        "1899-12-31T23:00:00-05:00": utc(1900, 1, 1, 4),
        "2026-12-31 23:59:59": utc(2026, 12, 31, 23, 59, 59),
    }
    assert (
        dict(zip(cases, collect_column(parse_timestamps(spark, cases), "time")))
        == cases
    )


def test_unsupported_formats_invalid_times_and_out_of_range_years_are_null(spark):
    texts = [
        None,
        "",
        "not a date",
        "2025",
        "202512",
        "123456789",
        "999999999999",
        "9" * 30,
        "-1",
        "20251301",
        "2025-02-29",
        "2025-01-10 24:00",
        "2025-01-10 10:00:60",
        "2025-1-10",
        "2025-01-10T10:00:00+25:00",
        "2025-01-10Z",
        "13/13/2025",
        "0/5/2025",
        "Feb 30 2025 1:00AM",
        "Mar 4 2025 13:30PM",
        "1899-12-31",
        "2027-01-01",
        "2026-12-31T23:00:00-05:00",
        "٢٠٢٥٠١١٠",
        "10:30:00",
    ]
    assert collect_column(parse_timestamps(spark, texts), "time") == [None] * len(texts)


def test_recovers_freeform_timestamps(spark):
    cases = {
        "Fri, 28 April 2023 12:33": (utc(2023, 4, 28, 12, 33), "minute"),
        "Tuesday, March 4th, 2025 at 5 p.m.": (utc(2025, 3, 4, 17), "hour"),
        "Tue, 04 Mar 2025 17:30:15 -0500": (utc(2025, 3, 4, 22, 30, 15), "second"),
        "Tue Mar  4 12:30:15 EST 2025": (utc(2025, 3, 4, 17, 30, 15), "second"),
        "4 Sept 2024 12:05 am GMT+3": (utc(2024, 9, 3, 21, 5), "minute"),
        "2025/03/04 17:30:15,25": (utc(2025, 3, 4, 17, 30, 15, 250000), "second"),
        "2025-03-04T17:30:15+0100": (utc(2025, 3, 4, 16, 30, 15), "second"),
        "20250304T173015Z": (utc(2025, 3, 4, 17, 30, 15), "second"),
        "20250304T1730": (utc(2025, 3, 4, 17, 30), "minute"),
        "20250304 5pm": (utc(2025, 3, 4, 17), "hour"),
        "2025-3-4T17": (utc(2025, 3, 4, 17), "hour"),
        "the 1st of May 2024": (utc(2024, 5, 1), "day"),
        "24.12.2024": (utc(2024, 12, 24), "day"),
        "04-MAR-99": (utc(1999, 3, 4), "day"),
        "3/4/25": (utc(2025, 3, 4), "day"),
        "December 30": (utc(2024, 12, 30), "day"),
        "March 2025": (utc(2025, 3, 1), "month"),
        "2025-03": (utc(2025, 3, 1), "month"),
        "2025-01-10": (utc(2025, 1, 10), None),
    }
    invalid_inputs = [
        None,
        "pending",
        "Invalid Date",
        "??:??",
        "10:30",
        "202503",
        "-1",
        "marching 2025",
        "30 February 2025",
        "4 March 2025 25:00",
        "4 March 2025 or later",
        "4 March 1850",
    ]
    cases |= dict.fromkeys(invalid_inputs, (None, None))
    recovered_df = recover_times(parse_timestamps(spark, cases), "text", "time", YEARS)
    actual = collect_rows(recovered_df, "arrival_no", "time", "time_precision")
    assert dict(zip(cases, (row[1:] for row in actual))) == cases


def test_calendar_arithmetic_uses_utc_including_before_1970(spark):
    rows = [(utc(1969, 12, 31, 23, 59, 59, 5),), (utc(2025, 1, 1, 20),)]
    df = table(spark, "t timestamp", rows)
    t = col("t")
    assert collect_rows(
        df.select(
            epoch_hour_to_timestamp(epoch_hour(t)), utc_date(t), utc_hour_of_day(t)
        )
    ) == [
        (utc(1969, 12, 31, 23), date(1969, 12, 31), 23),
        (utc(2025, 1, 1, 20), date(2025, 1, 1), 20),
    ]


def test_timestamp_column_value_is_preserved(spark):
    df = table(spark, "t timestamp", [(utc(2025, 1, 1, 20),)])
    assert collect_rows(with_utc_time(df, "t", "time", YEARS), "time") == [
        (utc(2025, 1, 1, 20),)
    ]
