"""A date-partitioned table with partition-level overwrites.

Streaming jobs write each micro-batch to its own subpartition and overwrite at that level.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, unix_date
from pyspark.sql.types import StructType

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.session import (
    limit_scan_partition_size,
    create_empty_df,
    get_parquet_codec,
    run_concurrently,
)
from feedsieve.sources.files import (
    build_glob_alternation,
    copy_to_dirs,
    escape_glob,
    list_matching_paths,
)
from feedsieve.sources.staging import staging

BATCH = "batch_id"

DayBatch = tuple[date, int]

_TASKS_FOR_SMALL_DAYS = 8


@dataclass(frozen=True)
class DayTable:
    """A Parquet or JSON table under ``path``. It need not exist before the first write."""

    spark: SparkSession
    path: str
    schema: StructType | str
    """The schema returned by ``read``. Columns missing from a partition are read as null."""

    file_format: str = "parquet"
    day: str = INGEST_DATE_COL
    few_rows_per_day: bool = False
    """Whether every partition is known to be small, as in a daily metrics table."""

    def stored_days(self) -> list[date]:
        """Return the sorted dates of all existing partitions, including empty ones."""
        partition_dirs = list_matching_paths(
            self.spark, f"{escape_glob(self.path)}/{self.day}=????-??-??"
        )
        return sorted(map(_parse_partition_date, partition_dirs))

    def read(
        self, days: Iterable[date] | None = None, *, all_columns: bool = False
    ) -> DataFrame:
        """Read the given days (default: all) without listing the files of other partitions.

        ``all_columns`` adds columns beyond the schema, at the cost of reading every file's footer.
        """
        existing_days = self.stored_days()
        selected_days = (
            set(existing_days)
            if days is None
            else set(days).intersection(existing_days)
        )
        streamed_days = self._days_holding(f"{BATCH}=*", selected_days)
        # Spark cannot read partition directories of different depths in one scan.
        layout_groups = (selected_days - streamed_days, streamed_days)
        return self._load(
            [map(self._day_folder, group) for group in layout_groups if group],
            all_columns,
        )

    def read_batches(self, batches: Iterable[DayBatch]) -> DataFrame:
        """Read the given (day, batch ID) subpartitions, all of which must exist."""
        partition_dirs = [self._batch_folder(*batch) for batch in set(batches)]
        return self._load([partition_dirs] if partition_dirs else [], all_columns=False)

    def days_written_whole(self, days: Iterable[date]) -> list[date]:
        """Return the subset of ``days`` stored without batch subpartitions."""
        return sorted(self._days_holding("part-*", days))

    def replace(
        self, df: DataFrame, days: Iterable[date], cluster: bool = True
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, whose rows must belong to those days.

        Pass ``cluster=False`` to skip the shuffle if ``df`` is already ``clustered``.
        """
        partition_dirs = set(map(self._day_folder, days))
        if partition_dirs:
            self._overwrite(self.clustered(df) if cluster else df, partition_dirs)

    def rebuild(self, df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Overwrite ``days`` (default: all) of a sparse table without adding empty partitions."""
        existing_days = set(self.stored_days())
        replaced_days = existing_days if days is None else existing_days & set(days)
        self._overwrite(self.clustered(df), set(map(self._day_folder, replaced_days)))

    def append(self, df: DataFrame, cluster: bool = True) -> None:
        """Append rows to their date partitions. Call ``compact`` on streamed days first."""
        self._writer(self.clustered(df) if cluster else df).mode("append").save(
            self.path
        )

    def compact(self, days: Iterable[date]) -> None:
        """Merge any batch subpartitions of ``days`` into their date partitions."""
        streamed_days = self._days_holding(f"{BATCH}=*", days)
        if streamed_days:
            with staging(self.spark) as stage:
                self.replace(
                    stage(self.read(streamed_days, all_columns=True)), streamed_days
                )

    def add_batch(self, df: DataFrame, batch_id: int, *, cluster: bool = True) -> None:
        """Write a micro-batch to a ``batch_id`` subpartition of each day. A retry overwrites it."""
        self.replace_batches(df.withColumn(BATCH, lit(batch_id)), [], cluster=cluster)

    def replace_batches(
        self, df: DataFrame, batches: Iterable[DayBatch], *, cluster: bool = True
    ) -> None:
        """Overwrite the batch subpartitions in ``df`` and clear any of ``batches`` not in it."""
        partition_dirs = {self._batch_folder(*batch) for batch in batches}
        self._overwrite(self.clustered(df) if cluster else df, partition_dirs, BATCH)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by day so the output file count scales with data volume.

        Rebalancing splits a large day across as many tasks as needed. It would send all the tiny
        files of a metrics table to one task, so those tables are hash-partitioned by day instead.
        """
        if self.few_rows_per_day:
            return df.repartition(_TASKS_FOR_SMALL_DAYS, unix_date(self.day))
        return df.hint("rebalance", self.day)

    def _load(self, dir_groups: list[Iterable[str]], all_columns: bool) -> DataFrame:
        limit_scan_partition_size(self.spark)
        empty_df = create_empty_df(self.spark, self.schema)

        def read_partitions(partition_dirs: Iterable[str]) -> DataFrame:
            reader = self.spark.read.format(self.file_format).option(
                "basePath", self.path
            )
            paths = [
                escape_glob(f"{self.path}/{subdir}")
                for subdir in sorted(partition_dirs)
            ]
            if all_columns:
                df = reader.option("mergeSchema", True).load(paths)
                return df if BATCH in empty_df.columns else df.drop(BATCH)
            return reader.schema(self.schema).load(paths).select(*empty_df.columns)

        dfs = list(map(read_partitions, dir_groups))
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, [empty_df, *dfs] if all_columns or not dfs else dfs)

    def _overwrite(
        self, df: DataFrame, partition_dirs: set[str], *subpartition_cols: str
    ) -> None:
        """Overwrite the partitions in ``df``, then the other ``partition_dirs`` with an empty file.

        Dynamic partition overwrite skips partitions with no new rows, which would leave stale
        quarantine rows for a repaired day. Stale partitions are detected by their surviving old
        files, and each takes a job to clear. New empty partitions share one job, whose output file
        is copied to the rest.
        """
        old_files = self._files(partition_dirs)
        self._writer(df, *subpartition_cols).mode("overwrite").save(self.path)

        current_files = self._files(partition_dirs)
        stale_dirs = {current_files[file] for file in old_files.keys() & current_files}
        missing_paths = sorted(
            f"{self.path}/{subdir}"
            for subdir in partition_dirs.difference(current_files.values())
        )
        empty_df = create_empty_df(
            self.spark, df.drop(self.day, *subpartition_cols).schema
        )
        empty_writes = (
            partial(empty_df.write.save, path, self.file_format, "overwrite")
            for path in (
                *(f"{self.path}/{subdir}" for subdir in stale_dirs),
                *missing_paths[:1],
            )
        )
        run_concurrently(self.spark, *empty_writes)
        if missing_paths[1:]:
            (empty_file,) = list_matching_paths(
                self.spark, f"{escape_glob(missing_paths[0])}/part-*"
            )
            copy_to_dirs(self.spark, empty_file, missing_paths[1:])

    def _writer(self, df: DataFrame, *subpartition_cols: str) -> DataFrameWriter:
        writer = df.write.format(self.file_format).partitionBy(
            self.day, *subpartition_cols
        )
        if self.file_format == "parquet" and not self.few_rows_per_day:
            writer = writer.option("compression", get_parquet_codec(self.spark))
        return writer.option("partitionOverwriteMode", "dynamic")

    def _files(self, partition_dirs: set[str]) -> dict[str, str]:
        """Map each path directly under ``partition_dirs`` to its partition directory."""
        if not partition_dirs:
            return {}
        paths = list_matching_paths(
            self.spark,
            f"{escape_glob(self.path)}/{build_glob_alternation(partition_dirs)}/*",
        )
        return {
            path: path[path.rindex(f"/{self.day}=") + 1 : path.rindex("/")]
            for path in paths
        }

    def _days_holding(self, name_glob: str, days: Iterable[date]) -> set[date]:
        pattern = f"{escape_glob(self.path)}/{self.day}={build_glob_alternation(days)}/{name_glob}"
        return {
            _parse_partition_date(path.rpartition("/")[0])
            for path in list_matching_paths(self.spark, pattern)
        }

    def _day_folder(self, day: date) -> str:
        return f"{self.day}={day}"

    def _batch_folder(self, day: date, batch_id: int) -> str:
        return f"{self.day}={day}/{BATCH}={batch_id}"


def _parse_partition_date(partition_dir: str) -> date:
    return date.fromisoformat(partition_dir.rpartition("=")[2])
