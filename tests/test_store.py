from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from feedsieve.session import get_checkpoint_dir, materialize, new_scratch_path
from feedsieve.sources.day_table import DayTable
from feedsieve.sources.staging import staging
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, collect_rows, table

SCHEMA = "ingest_date date, n int"


@pytest.fixture
def numbers(spark, tmp_path):
    return DayTable(spark, str(tmp_path / "numbers [1]"), SCHEMA)


def test_unwritten_table_is_empty(numbers):
    assert (numbers.stored_days(), collect_rows(numbers.read())) == ([], [])


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, numbers
):
    initial_df = table(spark, SCHEMA, [(DAY_1, 1), (DAY_2, 2), (DAY_3, 3)])
    numbers.replace(initial_df, [DAY_1, DAY_2, DAY_3])
    for _ in range(2):
        numbers.replace(table(spark, SCHEMA, [(DAY_2, 20)]), [DAY_2, DAY_3, DAY_4])
        assert collect_rows(numbers.read()) == [(DAY_1, 1), (DAY_2, 20)]
    assert numbers.stored_days() == [DAY_1, DAY_2, DAY_3, DAY_4]
    assert collect_rows(numbers.read([DAY_1, DAY_4])) == [(DAY_1, 1)]


def test_new_empty_partitions_reuse_one_written_file(spark, numbers):
    numbers.replace(table(spark, SCHEMA, [(DAY_1, 1)]), [DAY_1, DAY_2, DAY_3, DAY_4])
    assert len({file.name for file in Path(numbers.path).glob("*/*.parquet")}) == 2
    assert (len(numbers.stored_days()), collect_rows(numbers.read())) == (
        4,
        [(DAY_1, 1)],
    )


def test_rebuild_clears_stale_partitions(spark, numbers):
    numbers.rebuild(table(spark, SCHEMA, [(DAY_1, 1), (DAY_2, 2)]))
    numbers.rebuild(table(spark, SCHEMA, [(DAY_3, 3)]), [DAY_2, DAY_3, DAY_4])
    assert collect_rows(numbers.read()) == [(DAY_1, 1), (DAY_3, 3)]
    numbers.rebuild(table(spark, SCHEMA, []))
    assert (numbers.stored_days(), collect_rows(numbers.read())) == (
        [DAY_1, DAY_2, DAY_3],
        [],
    )


def test_writes_one_file_per_day_regardless_of_input_partitioning(spark, numbers):
    numbers.replace(
        table(spark, SCHEMA, [(DAY_1, n) for n in range(99)]).repartition(8), [DAY_1]
    )
    assert len(list(Path(numbers.path).glob("*/*.parquet"))) == 1


def test_add_batch_is_idempotent(spark, numbers):
    for batch_id in (0, 1, 1):
        numbers.add_batch(table(spark, SCHEMA, [(DAY_1, batch_id)]), batch_id)
    assert collect_rows(numbers.read()) == [(DAY_1, 0), (DAY_1, 1)]


def test_imported_history_reads_missing_columns_as_null(spark, store):
    rows = [(day, day.day) for day in (DAY_1, DAY_2, DAY_3, DAY_4)]
    store.import_history(
        daily=table(spark, "ingest_date date, events_clean bigint", rows)
    )
    assert collect_rows(
        store.daily_metrics.read([DAY_1]), "events_clean", "amount_p50"
    ) == [(3, None)]
    assert collect_rows(store.volume_history([DAY_3], rows_back=1)) == rows[1:3]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "any")


def test_staging_cleans_up_only_its_own_tables_on_failure(spark):
    checkpointed_df = materialize(spark.range(2))
    with pytest.raises(OSError), staging(spark) as stage:
        staged_df = stage(spark.range(3))
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
        raise OSError("the cluster went away")
    assert not any(file.exists() for file in files)
    assert checkpointed_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
