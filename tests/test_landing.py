"""Tests for reading landing CSV files. All file contents, including corrupt ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException

from feedsieve import ORDERS, Landing, UnreadableDay
from feedsieve.operators.lookup import BROADCAST_BYTES_SETTING
from feedsieve.plans.screening import (
    count_landed_rows,
    get_malformed_table,
    scan_landed_records,
)
from feedsieve.sources import csv_records
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    collect_column,
    write_landing_day,
    write_landing_file,
    collect_rows,
)

HEADER = "order_id,customer_id,order_time,amount,currency,status"


def make_orders_landing(spark, root, days=(DAY_1,), **options):
    return Landing(spark, root, days, [ORDERS], **options)


def test_reads_files_in_name_order_with_per_file_headers(spark, tmp_path):
    root = tmp_path / "odd [name] {here}"
    first_csv = f'\ufeff{HEADER},ingest_date\r\n\r\no1,,t, 5 ,"N/A","a ""b"", c",2099-01-01\r\no2\r\n'
    second_csv = (
        "status,currency,amount,order_time,customer_id,order_id\npaid\\,$,7,t,c,o3"
    )
    write_landing_file(root, DAY_1, "orders_raw.csv", first_csv)
    write_landing_file(root, DAY_1, "orders_raw_2.csv.gz", "").write_bytes(
        gzip.compress(second_csv.encode())
    )
    write_landing_file(root, DAY_1, "orders_raw_3.csv/part-0", f"{HEADER}\n{HEADER}\n")
    write_landing_file(root, DAY_1, "orders_raw.csv.tmp", "still being uploaded")
    columns = ("arrival_no", "order_id", "amount", "currency", "status", "claimed_date")
    assert [
        row[1:]
        for row in collect_rows(make_orders_landing(spark, root).raw(ORDERS), *columns)
    ] == [
        ("o1", " 5 ", None, 'a "b", c', "2099-01-01"),
        ("o2", None, None, None, None),
        ("o3", "7", "$", "paid\\", None),
        ("order_id", "amount", "currency", "status", None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_preserves_record_order_across_file_splits(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    ids = [f"o{n}" for n in range(500)]
    write_landing_file(
        tmp_path, DAY_1, "orders_raw.csv", "\n" * 700 + "\n\n".join([HEADER, *ids])
    )
    records_df = make_orders_landing(spark, tmp_path).records(ORDERS)
    assert collect_rows(records_df, "record_no", "order_id") == list(
        enumerate(ids, start=1)
    )


def test_raises_instead_of_dropping_lines_when_splits_change_between_passes(
    spark, tmp_path, configure
):
    write_landing_file(tmp_path, DAY_1, "orders_raw.csv", HEADER + "\no1" * 500)
    raw_df = make_orders_landing(spark, tmp_path).raw(ORDERS)
    configure("spark.sql.files.maxPartitionBytes", 300)
    with pytest.raises(PySparkException, match="did not agree"):
        raw_df.collect()


def test_parses_multiline_records_across_splits_by_default(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    statuses = ["paid", 'a\n\n"b"\r\nc', "x\n" * 150] * 5
    buffer = io.StringIO()
    records = (
        [f"o\n{n}" if n % 2 else "o", "", "", "", "", s] for n, s in enumerate(statuses)
    )
    csv.writer(buffer).writerows([HEADER.split(","), *records])
    write_landing_file(tmp_path, DAY_1, "orders_raw.csv", buffer.getvalue())
    write_landing_file(tmp_path, DAY_2, "orders_raw.csv", f'{HEADER}\no1,"torn\no2,c\n')

    assert list(make_orders_landing(spark, tmp_path, one_line_records=True).faults) == [
        DAY_1
    ]
    landing = make_orders_landing(spark, tmp_path, [DAY_1, DAY_2])
    assert collect_rows(landing.malformed_records(), "line") == [('o1,"torn',)]
    assert list(landing.faults) == [DAY_2]
    assert collect_column(landing.raw(ORDERS, [DAY_1]), "status") == statuses


def test_literal_quotes_and_multiline_fields_match_stdlib_csv_reader(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 400)
    rng = random.Random(0)
    fields = [
        "x",
        '5" disk',
        '"a,b"',
        '"\n"',
        '"a""\n""b"',
        '"\r\n,""\n\nc\\"',
        '"""\n"""',
        '"q"',
    ]
    records = [f"o{n}," + ",".join(rng.choices(fields, k=5)) for n in range(150)]
    write_landing_file(
        tmp_path, DAY_1, "orders_raw_1.csv", f'{HEADER}\nfirst,,,5",7"\n'
    )
    write_landing_file(
        tmp_path, DAY_1, "orders_raw_2 %.csv", "\r\n".join([HEADER, *records])
    )
    write_landing_file(tmp_path, DAY_1, "orders_raw_3.csv", f"{HEADER}\nlast\n")
    actual = collect_rows(
        make_orders_landing(spark, tmp_path).raw(ORDERS), "arrival_no", *ORDERS.columns
    )
    assert [list(row[1:]) for row in actual[1:-1]] == list(csv.reader(records))
    assert (actual[0][1], actual[-1][1]) == ("first", "last")


def test_quoted_field_exceeding_line_limit_is_malformed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MOST_LINES_PER_RECORD", 3)
    write_landing_file(tmp_path, DAY_1, "orders_raw.csv", f'{HEADER}\no1,"a\nb\nc"\n')
    write_landing_file(
        tmp_path, DAY_2, "orders_raw.csv", f'{HEADER}\no1,"torn\no2\no3\no4,5"\n'
    )
    assert list(make_orders_landing(spark, tmp_path, [DAY_1, DAY_2]).faults) == [DAY_2]


def test_preserves_extra_columns_keyed_by_header_name(spark, tmp_path):
    header = f'"Ad\nCampaign",{HEADER},Status,reject_reason,,status,n,n,n.1,void'
    record = "spring,o1,,,,,paid,other,own,last,again,1,2,3,N/A"
    write_landing_file(tmp_path, DAY_1, "orders_raw.csv", f"{header}\n{record}\n")
    (row,) = make_orders_landing(spark, tmp_path).raw(ORDERS).collect()
    assert row.status == "paid"
    assert row.extras == {
        **{
            "Ad\nCampaign": "spring",
            "Status": "other",
            "reject_reason": "own",
            "": "last",
        },
        **{"status.1": "again", "n": "1", "n.2": "2", "n.1": "3"},
    }


def test_faults_report_file_name_and_cause(spark, tmp_path):
    write_landing_file(
        tmp_path, DAY_2, "orders_raw.csv", HEADER.replace("amount", "Amount")
    )
    write_landing_file(
        tmp_path, DAY_3, "orders_raw.csv", f'{HEADER}\n1,2,3,4,5,6,7\no1,"torn'
    )
    write_landing_file(tmp_path, DAY_4, "orders_raw.csv", "")
    landing = make_orders_landing(spark, tmp_path, [DAY_1, DAY_2, DAY_3, DAY_4])
    assert [
        cause.partition("orders_raw.csv ")[2] for cause in landing.faults.values()
    ] == [
        "is absent",
        "lacks the columns amount",
        "has 2 malformed records",
        f"lacks the columns {HEADER}",
    ]
    with pytest.raises(
        UnreadableDay, match=f"ingest_date={DAY_1}/orders_raw.csv is absent"
    ):
        landing.raw(ORDERS)


def test_stores_malformed_records_with_source_file_and_raw_text(spark, tmp_path, store):
    write_landing_file(tmp_path, DAY_1, "orders_raw.csv", f'{HEADER}\no1\no2,"torn')
    records_df = scan_landed_records(make_orders_landing(spark, tmp_path), store)
    assert collect_rows(records_df, "malformed", "order_id") == [
        (False, "o1"),
        (True, None),
    ]
    malformed_rows = collect_rows(get_malformed_table(store).read())
    assert malformed_rows == [(DAY_1, "orders", "orders_raw.csv", 2, 'o2,"torn')]


def test_reads_only_selected_partitions(spark, tmp_path):
    events = [
        {"ingest_date": claimed_date}
        for claimed_date in (f"{DAY_1} ", "2099-01-01", "")
    ]
    write_landing_day(tmp_path, DAY_1, events=events, orders=[])
    write_landing_file(
        tmp_path, DAY_2, "events_raw.csv.gz", "not gzip, so opening it would fail"
    )
    counts_df = count_landed_rows(spark, tmp_path, DAY_1, start=DAY_1, end=DAY_2)
    expected = [("customers", 1, 1), ("events", 3, 2), ("orders", 0, 0)]
    assert collect_rows(counts_df, "feed", "row_count", "other_claims") == expected
    assert (
        collect_rows(count_landed_rows(spark, tmp_path, start=DAY_2, end=DAY_1)) == []
    )
