from datetime import timedelta

import pytest

from feedsieve import AlertLimits
from feedsieve.metrics.alerts import build_alert_documents, compute_alert_metrics
from feedsieve.metrics.volumes import HOURLY_SCHEMA
from tests.builders import DAY_1, table, utc

FULL_DAY_COUNTS = [10] * 24


def flags(spark, hourly_counts, volumes=None, limits=AlertLimits()):
    """Return alert flags for DAY_1, given its hourly counts and volumes keyed by days before DAY_1."""
    hourly_rows = (
        (DAY_1, utc(2025, 3, 3, hour), count)
        for hour, count in enumerate(hourly_counts)
    )
    history_df = volumes and table(
        spark,
        "ingest_date date, events_clean bigint",
        (
            (DAY_1 - timedelta(days=days_ago), volume)
            for days_ago, volume in volumes.items()
        ),
    )
    metrics_df = compute_alert_metrics(
        table(spark, HOURLY_SCHEMA, hourly_rows), history_df, [DAY_1], limits
    )
    return build_alert_documents(metrics_df, limits).first().flags


@pytest.mark.parametrize(
    ("counts", "severities"),
    [
        ([1] * 20, []),
        ([1] * 19, ["medium"]),
        ([1] * 19 + [0, None], ["medium"]),
        ([], ["high"]),
    ],
)
def test_flags_more_than_four_missing_or_empty_hours(spark, counts, severities):
    assert [flag.severity for flag in flags(spark, counts)] == severities


@pytest.mark.parametrize(
    ("volumes", "raised"),
    [
        ({1: 1000, 0: 500}, False),
        ({1: 1000, 0: 499}, True),
        ({1: 0, 0: 0}, False),
        ({0: 0}, False),
        ({1: 1000}, False),
        ({0: 1, -1: 1000}, False),
    ],
)
def test_flags_volume_drop_over_50_percent(spark, volumes, raised):
    assert bool(flags(spark, FULL_DAY_COUNTS, volumes)) == raised


def test_baseline_uses_latest_rows_regardless_of_age_and_coverage_flag_is_first(spark):
    volumes = {300: 9_999, 200: 100, 30: 300, 0: 50}
    coverage_flag, volume_flag = flags(spark, [], volumes, AlertLimits(trailing_days=2))
    assert (coverage_flag.type, coverage_flag.details.missing_hours) == (
        "missing_hour_coverage",
        24,
    )
    assert (volume_flag.type, volume_flag.severity) == (
        "volume_drop_vs_trailing_median",
        "high",
    )
    assert {
        name: value for name, value in volume_flag.details.asDict().items() if value
    } == {
        "today_events_clean": 50,
        "trailing_days_used": 2,
        "trailing_median_events_clean": 200,
        "drop_ratio": 0.75,
        "threshold_drop_pct": 0.5,
    }


def test_alert_limits_are_configurable(spark):
    lenient_limits = AlertLimits(missing_hours=1, expected_hours=8, least_history=2)
    assert flags(spark, [1] * 7, {1: 1000, 0: 1}, lenient_limits) == []
    assert (
        len(
            flags(spark, FULL_DAY_COUNTS, {1: 100, 0: 89}, AlertLimits(volume_drop=0.1))
        )
        == 1
    )
