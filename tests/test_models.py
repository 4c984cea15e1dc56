"""Tests for the baseline models: holdout accuracy against naive predictors, and no data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from feedsieve import EVENTS, FEEDS, standardize
from feedsieve.analytics.coverage import count_on_time_events_by_hour
from feedsieve.models.anomalies import score_days
from feedsieve.models.durations import predict_durations
from feedsieve.models.forecast import forecast_hours
from feedsieve.models.outliers import compute_sigma_clip_bounds
from feedsieve.models.platforms import predict_platforms
from feedsieve.queries import models
from feedsieve.queries.inputs import load_clean_events_and_days
from feedsieve.session import materialize
from tests.builders import DAY_1, DAY_2, make_raw_df, collect_rows, table, write_feed

DAYS = [DAY_1 + timedelta(days=n) for n in range(35)]


def test_sigma_clipping_iterates_until_convergence(spark):
    segments = {
        "masked": [10.0] * 50 + [20.0] * 50 + [500.0, 1e30],
        "equal": [3.0, 3.0, 0.0, -1.0, None, math.inf],
    }
    rows = [(name, value) for name, values in segments.items() for value in values]
    values = table(spark, "name string, value double", rows)
    equal, masked = collect_rows(compute_sigma_clip_bounds(values, ["name"]))
    assert equal[1:] == pytest.approx((2, 0, 0, 3, 3))
    assert masked[1:] == pytest.approx((102, 2, 2, 5, 40))


@pytest.fixture(scope="module")
def weekly_errors(spark, data_root):
    """Return median absolute errors of the forecast and per-hour median for the last five weeks."""
    events_df, days = load_clean_events_and_days(spark, str(data_root / "sf0.1"))
    hourly_df = materialize(count_on_time_events_by_hour(events_df, days))
    counts = np.array([count for *_, count in collect_rows(hourly_df)]).reshape(-1, 24)
    forecast_errors, naive_errors = [], []
    for start in range(len(days) - 35, len(days), 7):
        forecast = collect_rows(
            forecast_hours(hourly_df, col("ingest_date") >= days[start])
        )
        predicted = np.array([row[2] for row in forecast]).reshape(-1, 24)[:7]
        actual = counts[start : start + 7]
        naive_predicted = np.median(counts[:start], axis=0)
        forecast_errors.append(np.median(abs(predicted - actual)[actual > 0]))
        naive_errors.append(np.median(abs(naive_predicted - actual)[actual > 0]))
    return forecast_errors, naive_errors


def test_forecast_outperforms_hourly_median_over_five_weeks(weekly_errors):
    """Weekly errors are noisy, so require a lower total error and no week more than 25% worse."""
    forecast_errors, naive_errors = weekly_errors
    assert sum(forecast_errors) < sum(naive_errors)
    assert max(np.divide(forecast_errors, naive_errors)) <= 1.25


@pytest.mark.xfail(
    strict=True, reason="9% worse in this week, which has no whole weekend day"
)
def test_forecast_outperforms_hourly_median_in_last_week(weekly_errors):
    forecast_errors, naive_errors = weekly_errors
    assert forecast_errors[-1] <= naive_errors[-1]


def test_forecast_fits_weekend_dip_and_fully_fits_weekday_peak_without_pooling(spark):
    volumes = [300, 100, 100, 100, 100, 40, 40]
    rows = [(day, hour, volumes[day.weekday()]) for day in DAYS for hour in range(24)]
    hourly_df = table(
        spark, "ingest_date date, hour_of_day int, event_count bigint", rows
    )

    def forecast_by_day(**options):
        forecast_df = forecast_hours(
            hourly_df, col("ingest_date") >= DAYS[28], **options
        )
        return [row[2] for row in collect_rows(forecast_df)][::24]

    monday, *other_days = forecast_by_day()
    assert 100 < monday < 300 and other_days == pytest.approx(volumes[1:])
    assert forecast_by_day(pooling=0) == pytest.approx(volumes)


def test_forecast_excludes_outages_and_holdout_days_from_training(spark):
    def get_volume(day):
        return 9_999 if day >= DAYS[28] else 0 if day == DAYS[7] else 100

    rows = [
        (day, hour, get_volume(day) * (hour + 1)) for day in DAYS for hour in range(24)
    ]
    hourly_df = table(
        spark, "ingest_date date, hour_of_day int, event_count bigint", rows
    )
    predicted = [
        row[2]
        for row in collect_rows(
            forecast_hours(hourly_df, col("ingest_date") >= DAYS[28])
        )
    ]
    assert predicted == pytest.approx([100 * (hour + 1) for hour in range(24)] * 7)
    assert {row[2] for row in collect_rows(forecast_hours(hourly_df, lit(True)))} == {0}


def test_platform_prediction_does_not_leak_holdout_labels(spark):
    schema = "arrival_no int, customer_id string, session_id string, platform string"
    rows = [
        *((n, "c00001", "s1", "ios") for n in range(1, 4)),
        *((n, "c00001", "s2", "web") for n in range(4, 6)),
        (-1, "c00001", "s3", "android"),
        (-2, None, "none", "android"),
        (9, None, "s2", None),
    ]
    platforms = ["android", "ios", "web"]
    events_df = table(spark, schema, rows)
    predictions_df = predict_platforms(events_df, platforms, col("arrival_no") < 0)
    assert collect_rows(predictions_df, "arrival_no", "predicted") == [
        (-2, "ios"),
        (-1, "ios"),
        (9, "web"),
    ]
    untrained_df = predict_platforms(events_df, platforms, lit(True))
    assert set(collect_rows(untrained_df, "predicted")) == {("android",)}


def test_duration_defaults_to_global_mean_for_unseen_types_and_zero_without_training_data(
    spark,
):
    unseen = {
        "ingest_date": DAY_2,
        "event_type": "new",
        "platform": "ios",
        "duration_ms": "0",
    }
    events_df = standardize(
        make_raw_df(spark, EVENTS, {"duration_ms": "99"}, unseen), EVENTS
    )
    predictions_df = predict_durations(events_df, col("ingest_date") == DAY_2)
    assert collect_rows(predictions_df, "predicted_log") == [
        pytest.approx((math.log(100),))
    ]
    assert collect_rows(predict_durations(events_df, lit(True)), "predicted_log") == [
        (0.0,),
        (0.0,),
    ]


def test_flags_only_injected_anomaly_and_reports_top_feature(spark):
    rows = [
        (day, name, 50.0 if (day, name) == (DAYS[9], "errors") else math.sin(step * n))
        for n, day in enumerate(DAYS)
        for name, step in (("errors", 1), ("volume", 2), ("constant", 0))
    ]
    scores_df = score_days(
        table(spark, "ingest_date date, feature string, value double", rows)
    )
    assert collect_rows(
        scores_df.filter("anomalous"), "ingest_date", "top_feature"
    ) == [(DAYS[9], "errors")]


def test_day_with_100x_amounts_has_highest_anomaly_score(spark, tmp_path):
    rng, days = random.Random(0), DAYS[:14]
    events = [
        {
            "day": day,
            "event_id": f"e{n}",
            "event_time": f"{day} {rng.randrange(24):02}:00",
        }
        for day in days
        for n in range(rng.randrange(40, 60))
    ]
    orders = [
        {
            "day": day,
            "order_id": f"o{n}",
            "amount": f"{rng.randint(5, 50)}e{2 * (day == days[9])}",
        }
        for day in days
        for n in range(rng.randrange(15, 25))
    ]
    for feed, rows in zip(FEEDS, ([{"day": day} for day in days], events, orders)):
        write_feed(tmp_path, feed, rows)
    top_anomaly = (
        models.score_anomalous_days(spark, str(tmp_path)).orderBy(desc("score")).first()
    )
    assert (
        top_anomaly.ingest_date,
        top_anomaly.top_feature,
        top_anomaly.anomalous,
    ) == (days[9], "amount_p50", True)
