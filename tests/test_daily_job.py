"""End-to-end tests for the daily job, from CSV input to all outputs."""

import json
import shutil
from pathlib import Path

import duckdb
import pytest

from feedsieve import CUSTOMERS, EVENTS, Policy, Store, UnreadableDay, erase, run
from feedsieve.__main__ import main
from feedsieve.plans import daily
from feedsieve.plans.audit import audit_days, refresh_stale_days
from feedsieve.plans.replay import release_orphans
from feedsieve.sources.landing import group_days_by_size
from tests.builders import DAY_1, DAY_2, DAY_3, write_landing_day, collect_rows, table

DATE_RANGE = {"start": DAY_1, "end": DAY_3}


def make_hourly_events(count):
    return [
        {"event_id": f"e{h}", "event_time": f"2025-03-03 {h:02}:30"}
        for h in range(count)
    ]


def read_job_output(output_dir: Path) -> dict[str, list]:
    """Read all daily job output without Spark, keyed by partition directory."""
    rows_by_partition = {}
    for file in output_dir.glob("*/*/*=*/part-*"):
        rows = rows_by_partition.setdefault(
            str(file.parent.relative_to(output_dir)), []
        )
        if file.suffix == ".json":
            rows += map(json.loads, file.read_text("utf-8").splitlines())
        else:
            rows += duckdb.sql(
                f"SELECT COLUMNS(*)::VARCHAR FROM '{file}' ORDER BY ALL"
            ).fetchall()
    return rows_by_partition


def list_day_files(output_dir: Path, day) -> set[Path]:
    """Return the part files for a day. File names change on every write."""
    return set(output_dir.glob(f"*/*/*={day}/part-*"))


@pytest.fixture(scope="module")
def backfill(spark, tmp_path_factory):
    """Backfill a normal day, a low-volume day with rejects and a day without events in one run."""
    root = tmp_path_factory.mktemp("backfill")
    invalid_events = [{"event_id": f"x{n}", "platform": "tv"} for n in range(2)]
    invalid_events.append({"event_id": "x9", "event_time": "junk"})
    churned_customer = {"customer_id": "c00002"}
    day_1_feeds = {
        "events": make_hourly_events(24),
        "customers": [{"App-Version": "one"}, churned_customer],
    }
    day_2_feeds = {
        "events": make_hourly_events(6) + invalid_events,
        "customers": [{"app_version": "two\nlines"}],
    }
    write_landing_day(root / "in", DAY_1, **day_1_feeds)
    write_landing_day(root / "in", DAY_2, **day_2_feeds, orders=[churned_customer])
    write_landing_day(root / "in", DAY_3, events=[])
    assert run(spark, root / "in", root / "out", **DATE_RANGE).written == [
        DAY_1,
        DAY_2,
        DAY_3,
    ]
    return root


@pytest.fixture
def folders(backfill, tmp_path):
    """Return copies of the backfill input and output directories that a test can modify."""
    shutil.copytree(backfill, tmp_path / "copy")
    return tmp_path / "copy" / "in", tmp_path / "copy" / "out"


def test_writes_all_ten_outputs_per_day_even_when_empty(backfill):
    assert len(read_job_output(backfill / "out")) == 3 * 10


def test_validation_report_lists_most_frequent_reason_first(backfill):
    (report,) = read_job_output(backfill / "out")[
        f"reports/validation/report_date={DAY_2}"
    ]
    assert list(report) == ["ingest_date", "customers", "events", "orders"]
    assert list(report["events"].pop("by_reason").items()) == [
        ("missing_platform", 2),
        ("invalid_event_time", 1),
    ]
    duplicates = {"full_row": 0, "event_id": 0}
    assert report["events"] == {
        "total": 9,
        "clean": 6,
        "quarantine": 3,
        "duplicates": duplicates,
    }


def test_alert_documents(backfill):
    outputs = read_job_output(backfill / "out")
    healthy, low_volume, empty = (
        outputs[f"reports/alerts/report_date={day}"][0] for day in (DAY_1, DAY_2, DAY_3)
    )
    assert healthy == {"ingest_date": str(DAY_1), "flags": []}
    assert low_volume["flags"][0]["details"] == {
        "zero_hours": 0,
        "missing_hours": 18,
        "total_bad_hours": 18,
        "threshold": 4,
        "expected_hours": 24,
    }
    assert low_volume["flags"][1]["details"]["drop_ratio"] == 0.75
    assert [flag["severity"] for flag in empty["flags"]] == ["high", "high"]
    assert empty["flags"][1]["details"]["trailing_median_events_clean"] == 15


def test_multi_day_run_preserves_extra_column_names(spark, backfill):
    customers_df = Store(spark, backfill / "out").judged(CUSTOMERS)[CUSTOMERS]
    assert [
        row.extras
        for row in customers_df.orderBy("ingest_date", "customer_id").collect()
    ] == [
        {"App-Version": "one"},
        {},
        {"app_version": "two\nlines"},
        None,
    ]


def test_metrics_count_duplicates_retained_by_policy(spark, tmp_path):
    write_landing_day(tmp_path / "in", DAY_1, events=[{"event_id": ""}] * 3 + [{}])
    run(
        spark,
        tmp_path / "in",
        tmp_path / "out",
        DAY_1,
        policy=Policy(keep_keyless_rows=True),
    )
    store = Store(spark, tmp_path / "out")
    rate_columns = ("duplicate_id_rate_events", "duplicate_fullrow_rate_events")
    assert collect_rows(store.daily_metrics.read(), *rate_columns) == [(0.75, 0.75)]
    report = store.validation_reports.read().first().events
    assert (report.total, report.by_reason) == (4, {"missing_event_id": 3})
    assert report.duplicates.asDict() == {"full_row": 3, "event_id": 0}


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(spark, folders):
    store = Store(spark, folders[1])
    ids = [(" C00002",), ("c00002",), ("c000019",), (None,)]
    unaffected_files = list_day_files(folders[1], DAY_3) | set(
        folders[1].glob("reports/alerts/*/part-*")
    )
    erased_df = erase(spark, store.root, table(spark, "customer_id string", ids))
    assert collect_rows(erased_df) == [(DAY_1, "customers", 1), (DAY_2, "orders", 1)]
    assert "c00002" not in str(read_job_output(folders[1])) and all(
        file.exists() for file in unaffected_files
    )
    assert store.clean(CUSTOMERS).read([DAY_1]).first().extras == {"App-Version": "one"}
    assert collect_audit_faults(store) == []

    files = list_day_files(folders[1], "*")
    assert (
        collect_rows(erase(spark, store.root, table(spark, "customer_id string", ids)))
        == []
    )
    assert list_day_files(folders[1], "*") == files


def test_erasing_all_events_of_a_day_clears_hourly_metrics(spark, folders):
    store = Store(spark, folders[1])
    erase(spark, store.root, table(spark, "customer_id string", [("c00001",)]))
    assert collect_rows(store.hourly_events.read()) == []
    metrics_df = store.daily_metrics.read([DAY_1])
    assert collect_rows(
        metrics_df, "customers_total", "events_total", "duration_ms_p50"
    ) == [(1, 0, 0)]


def test_rerun_is_idempotent(spark, backfill, folders):
    run(spark, *folders, **DATE_RANGE)
    assert read_job_output(folders[1]) == read_job_output(backfill / "out")


def test_single_day_batches_match_backfill_output(spark, backfill, tmp_path):
    assert group_days_by_size(spark, backfill / "in", [DAY_2, DAY_1], 1) == [
        [DAY_1],
        [DAY_2],
    ]
    run(spark, backfill / "in", tmp_path, **DATE_RANGE, bytes_per_pass=1)
    assert read_job_output(tmp_path) == read_job_output(backfill / "out")


def test_rerun_fully_overwrites_only_the_target_day(spark, folders):
    landing_dir, output_dir = folders
    unaffected_files = list_day_files(output_dir, DAY_1) | list_day_files(
        output_dir, DAY_3
    )
    write_landing_day(
        landing_dir, DAY_2, events=[{"customer_id": "c00009", "campaign": "spring"}]
    )
    run(spark, landing_dir, output_dir, DAY_2)

    outputs = read_job_output(output_dir)
    for table_path in ("clean/events", "quarantine/orders", "metrics/hourly_events"):
        assert outputs[f"{table_path}/ingest_date={DAY_2}"] == []
    quarantine_df = Store(spark, output_dir).quarantine(EVENTS).read()
    actual = collect_rows(quarantine_df, "extras.campaign", "reject_reason")
    assert actual == [("spring", "orphan_customer_id")]
    assert (
        list_day_files(output_dir, DAY_1) | list_day_files(output_dir, DAY_3)
        == unaffected_files
    )


def test_run_fails_on_missing_file_and_resumes_with_same_output(
    spark, backfill, folders
):
    landing_dir = folders[0]
    output_dir = folders[1].with_name("fresh")
    orders_path = landing_dir / f"ingest_date={DAY_2}" / "orders_raw.csv"
    backup_path = orders_path.rename(orders_path.with_name("withheld"))
    with pytest.raises(UnreadableDay, match=str(DAY_2)):
        run(spark, landing_dir, output_dir, **DATE_RANGE)
    day_1_files = list_day_files(output_dir, DAY_1)
    assert {
        partition.rpartition("=")[2] for partition in read_job_output(output_dir)
    } == {str(DAY_1)}

    backup_path.rename(orders_path)
    result = run(spark, landing_dir, output_dir, **DATE_RANGE, resume=True)
    assert (result.already_finished, result.written) == ([DAY_1], [DAY_2, DAY_3])
    assert list_day_files(output_dir, DAY_1) == day_1_files
    assert read_job_output(output_dir) == read_job_output(backfill / "out")


def test_failed_rerun_leaves_partially_written_day_unfinished(
    spark, folders, monkeypatch
):
    def fail_publish(*_):
        raise OSError("the cluster went away")

    monkeypatch.setattr(daily, "publish", fail_publish)
    with pytest.raises(OSError):
        run(spark, *folders, DAY_2)
    assert Store(spark, folders[1]).finished_days() == {DAY_1, DAY_3}


def test_cli_skips_unreadable_days_and_records_cause(spark, tmp_path, capsys):
    write_landing_day(tmp_path / "in", DAY_1, events=None)
    write_landing_day(tmp_path / "in", DAY_2)
    args = [str(tmp_path / "in"), str(tmp_path / "out"), "--start", str(DAY_1)]
    with pytest.raises(SystemExit):
        main(args)
    assert main([*args, "--end", str(DAY_2), "--skip-unreadable"]) == 1

    store = Store(spark, tmp_path / "out")
    assert str(DAY_2) in capsys.readouterr().out
    assert store.finished_days() == {DAY_2} and not list_day_files(
        tmp_path / "out", DAY_1
    )
    failures_df = store.journal.read().filter("state = 'failed'")
    ((day, cause),) = collect_rows(failures_df, "ingest_date", "cause")
    assert day == DAY_1 and cause.endswith("events_raw.csv is absent")


def test_refreshes_metrics_from_stored_rows_after_replay(spark, folders):
    store = Store(spark, folders[1])
    assert collect_rows(release_orphans(store), "feed", "matched_day") == [
        ("orders", DAY_1)
    ]
    daily.refresh_metrics(store, [DAY_2])
    metrics_df = store.daily_metrics.read([DAY_2])
    assert collect_rows(
        metrics_df, "orders_clean", "orders_quarantine", "events_clean"
    ) == [(1, 0, 6)]


def collect_audit_faults(store):
    audit_df = audit_days(store, [DAY_1, DAY_2, DAY_3])
    return collect_rows(
        audit_df.dropna(subset="faults"), "ingest_date", "feed", "faults"
    )


def test_refreshes_only_days_changed_by_replay(spark, folders):
    store = Store(spark, folders[1])
    unaffected_files = list_day_files(folders[1], DAY_1)
    release_orphans(store)
    assert collect_audit_faults(store) == [
        (DAY_2, "orders", "stale_daily_metrics|stale_validation_report")
    ]
    assert refresh_stale_days(store, [DAY_1, DAY_2, DAY_3]) == [DAY_2]
    assert (
        collect_audit_faults(store) == []
        and list_day_files(folders[1], DAY_1) == unaffected_files
    )


def test_missing_outputs_are_rebuilt_and_duplicate_rows_are_only_reported(
    spark, folders
):
    store = Store(spark, folders[1])
    store.hourly_events.replace(store.hourly_events.read([]), [DAY_1])
    store.alerts.replace(store.alerts.read([]), [DAY_3])
    store.clean(EVENTS).append(store.clean(EVENTS).read([DAY_2]))
    faults = {
        (day, feed): fault_codes
        for day, feed, fault_codes in collect_audit_faults(store)
    }
    assert faults[DAY_1, "events"] == "stale_hourly_events"
    assert faults[DAY_2, "events"].startswith("doubled_rows|")
    assert faults[DAY_3, "events"] == "missing_alerts"

    assert refresh_stale_days(store, [DAY_1, DAY_2, DAY_3]) == [DAY_1, DAY_3]
    assert collect_audit_faults(store) == [(DAY_2, "events", faults[DAY_2, "events"])]
