"""Tests that compare estimates and samples with exact results."""

import math

import pytest
from feedsieve.queries.diagnostics import quarantine_review_sample
from feedsieve.queries.values import parse_freeform_timestamps
from tests.builders import collect_rows
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_review_sample_depends_on_seed_but_not_partition_count(
    spark, odd_dir, configure
):
    baseline = collect_rows(quarantine_review_sample(spark, odd_dir))
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_rows(quarantine_review_sample(spark, odd_dir)) == baseline
    assert collect_rows(quarantine_review_sample(spark, odd_dir, seed=1)) != baseline


def test_parses_freeform_timestamps_and_returns_null_for_invalid_text(spark, data_dir):
    ((parsed_count, mismatch_count),) = run_sql(
        data_dir,
        """SELECT count(time_utc), count(*) FILTER (epoch(time_utc) IS DISTINCT FROM epoch(wordy))
           FROM (SELECT *, try_strptime(trim(time_text, (FROM white_space)), '%a, %-d %B %Y %-H:%M')
                               AS wordy FROM found)""",
        found=parse_freeform_timestamps(spark, data_dir),
    )
    assert parsed_count > 0 and mismatch_count == 0
