"""Read CSV files from the landing zone: ``ingest_date=YYYY-MM-DD/<feed>_raw*.csv``.

A feed's daily delivery may be one file, several files, or directories of part files with matching
names. Path order defines arrival order. Compressed files such as ``.csv.gz`` are also supported.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, regexp_extract

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    CLAIMED_DATE_COL,
    INGEST_DATE_COL,
    EXTRAS_COL,
    FEED_COL,
)
from feedsieve.feeds import FEEDS, Feed, get_feed_names
from feedsieve.operators.days import on_days
from feedsieve.operators.lookup import lookup_join, estimate_size_bytes
from feedsieve.session import (
    limit_scan_partition_size,
    limit_shuffle_partition_size,
    materialize,
    run_concurrently,
    set_if_unset,
)
from feedsieve.sources import csv_lines
from feedsieve.sources.csv_lines import FILE, LINE, ROW
from feedsieve.sources.csv_records import merge_multiline_records
from feedsieve.sources.file_checks import READABLE, delivery_status
from feedsieve.sources.files import (
    build_glob_alternation,
    escape_glob,
    list_matching_paths,
    size_in_bytes,
)

FILE_NAME = "file_name"
"""A file's path relative to its date partition directory."""

RECORD_COLUMNS = (INGEST_DATE_COL, FEED_COL, FILE_NAME, "record_no", "malformed", LINE)
"""Metadata columns returned alongside a record's parsed fields."""

_PATH_REGEX = rf".*/{INGEST_DATE_COL}=(\d{{4}}-\d\d-\d\d)/(({'|'.join(get_feed_names(FEEDS))})_raw.*)"


class UnreadableDay(RuntimeError):
    """Raised when a day's files are missing or malformed."""

    def __init__(self, day: date, cause: str):
        super().__init__(f"cannot read the delivery of {day}: {cause}")
        self.day, self.cause = day, cause


def build_file_glob(feed_pattern: str) -> str:
    """Build the glob that matches a feed's files within a date partition."""
    return f"{feed_pattern}_raw*.csv{{,.gz,.bz2,.zst}}"


def locate(files_df: DataFrame) -> DataFrame:
    """Add ``ingest_date``, ``feed`` and ``file_name`` columns parsed from the ``file`` path."""
    day, file_name, feed = (
        regexp_extract(FILE, _PATH_REGEX, group) for group in (1, 2, 3)
    )
    return files_df.withColumns(
        {INGEST_DATE_COL: day.try_cast("date"), FEED_COL: feed, FILE_NAME: file_name}
    )


def get_header_mapping(feeds: Iterable[Feed]) -> dict[str, str]:
    """Map each raw column of the feeds to its CSV header name."""
    return {name: name for feed in feeds for name in feed.columns} | {
        CLAIMED_DATE_COL: INGEST_DATE_COL
    }


def group_days_by_size(
    spark: SparkSession, root: str, days: Iterable[date], max_bytes: int
) -> list[list[date]]:
    """Split the sorted days into groups of up to ``max_bytes``. A larger day gets its own group."""
    groups: list[list[date]] = []
    remaining_bytes = -1
    for day in sorted(days):
        day_bytes = size_in_bytes(spark, f"{root}/{INGEST_DATE_COL}={day}")
        if day_bytes > remaining_bytes:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append(day)
        remaining_bytes -= day_bytes
    return groups


class _Scan:
    """The lines of a set of files, grouped by feed, and their index.

    Row numbers depend on which files are scanned together, so an index is valid only for lines
    from the same scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[Feed, Sequence[str]],
        *,
        join_lines: bool = False,
    ):
        def read_text(feed_paths: Sequence[str]) -> DataFrame:
            escaped_paths = [escape_glob(path) for path in feed_paths]
            return spark.read.text(
                escaped_paths, lineSep="\n", recursiveFileLookup=True
            )

        def to_numbered_lines(text_df: DataFrame) -> DataFrame:
            if join_lines:
                return merge_multiline_records(csv_lines.text_lines(text_df))
            return csv_lines.number_rows(
                csv_lines.content_lines(csv_lines.text_lines(text_df))
            )

        self._spark = spark
        self.texts = run_concurrently(
            spark, *(partial(read_text, feed_paths) for feed_paths in paths.values())
        )
        lines = run_concurrently(
            spark, *(partial(to_numbered_lines, text_df) for text_df in self.texts)
        )
        self.lines = dict(zip(paths, lines))

    @cached_property
    def index(self) -> DataFrame:
        lines = reduce(DataFrame.union, self.lines.values())
        index = locate(csv_lines.index_lines(lines, [FILE]))
        return materialize(
            csv_lines.count_earlier_files(index, [INGEST_DATE_COL, FEED_COL], FILE)
        )

    @cached_property
    def index_bytes(self) -> int:
        return estimate_size_bytes(self.index)

    def again(self, predicate: Column, *, join_lines: bool) -> list["_Scan"]:
        """Rescan the files with an index row matching ``predicate``. Returns ``[]`` if none do."""
        files_by_feed = dict(
            self.index.filter(predicate)
            .groupBy(FEED_COL)
            .agg(collect_set(FILE))
            .collect()
        )
        feeds = (feed for feed in self.lines if feed.name in files_by_feed)
        paths = {feed: sorted(map(unquote, files_by_feed[feed.name])) for feed in feeds}
        return [_Scan(self._spark, paths, join_lines=join_lines)] if paths else []


class Landing:
    """Reader for the given days' CSV files. Files in other partitions are never listed or opened.

    Quoted fields may contain line breaks. The first pass detects the affected files, and only those
    are rescanned. With ``one_line_records``, a line that ends inside quotes is malformed instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days: Iterable[date],
        feeds: Sequence[Feed] = FEEDS,
        *,
        one_line_records: bool = False,
    ):
        self.spark = spark
        self.root = str(root)
        self.feeds = tuple(feeds)
        self.days = sorted(set(days))
        self._one_line_records = one_line_records
        # File splits must be identical across passes, even if executors are added or removed.
        parallelism = spark.sparkContext.defaultParallelism
        set_if_unset(spark, "spark.sql.files.minPartitionNum", str(parallelism))
        limit_scan_partition_size(spark)
        paths = run_concurrently(
            spark, *(partial(self._paths, feed) for feed in self.feeds)
        )
        self._scan = _Scan(spark, dict(zip(self.feeds, paths)))
        limit_shuffle_partition_size(spark, *self._scan.texts)

    def files(self) -> DataFrame:
        """Return one row per file with its header, record count and malformed record count."""
        paths = [path for text_df in self._scan.texts for path in text_df.inputFiles()]
        files_df = self.spark.createDataFrame(
            pa.table({FILE: pa.array(paths, pa.string())})
        )
        index = self._scan.index
        keys = (INGEST_DATE_COL, FEED_COL, FILE_NAME)
        for rescan in self._rescans:
            index = index.filter(~col("has_open_quotes")).unionByName(rescan.index)
        return csv_lines.summarize_files(locate(files_df).select(*keys), index, keys)

    def status(self) -> DataFrame:
        """Return a status per day and feed indicating whether the files can be ingested."""
        return delivery_status(self.files(), self.days, self.feeds)

    @cached_property
    def faults(self) -> dict[date, str]:
        """The error message for each day that cannot be ingested, in date order."""
        errors_by_day: dict[date, list[str]] = {}
        for failure in sorted(
            self.status().filter(~col("status").isin(*READABLE)).collect()
        ):
            path = f"{self.root}/{INGEST_DATE_COL}={failure[INGEST_DATE_COL]}/{failure[FEED_COL]}_raw.csv"
            message = {
                "missing_file": "is absent",
                "missing_columns": f"lacks the columns {failure.missing_columns}",
                "malformed": f"has {failure.malformed_records} malformed records",
            }[failure.status]
            errors_by_day.setdefault(failure[INGEST_DATE_COL], []).append(
                f"{path} {message}"
            )
        return {day: "; ".join(messages) for day, messages in errors_by_day.items()}

    def records(
        self, feed: Feed, header_mapping: dict[str, str] | None = None
    ) -> DataFrame:
        """Return a feed's records, including malformed ones, with file, record number and raw text.

        The record number is that of its first line, excluding the header and blank lines.
        """
        return self._bind(
            feed, header_mapping or get_header_mapping([feed]), RECORD_COLUMNS
        )

    def malformed_records(self) -> DataFrame:
        """Return all feeds' malformed records, unparsed. Only the affected files are rescanned."""
        has_malformed, scans = col("malformed_lines") > 0, []
        for rescan in self._rescans:
            scans += rescan.again(has_malformed, join_lines=True)
            has_malformed &= ~col("has_open_quotes")
        scans += self._scan.again(has_malformed, join_lines=False)
        dfs = [
            csv_lines.bind_records(
                lines, scan.index, [FILE], {}, RECORD_COLUMNS, scan.index_bytes
            )
            for scan in scans
            for lines in scan.lines.values()
        ]
        records_df = (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.records(self.feeds[0]).limit(0)
        )
        return records_df.filter(col("malformed") & isnotnull(LINE)).select(
            *RECORD_COLUMNS
        )

    def raw(self, feed: Feed, days: Sequence[date] | None = None) -> DataFrame:
        """Return a feed's raw rows for ``days`` (default: all), with other fields in ``extras``.

        Raises ``UnreadableDay`` for the earliest requested day that cannot be ingested.
        """
        days = self.days if days is None else days
        unreadable_day = min(self.faults.keys() & days, default=None)
        if unreadable_day:
            raise UnreadableDay(unreadable_day, self.faults[unreadable_day])
        metadata_cols = [
            csv_lines.arrival_number().alias(ARRIVAL_NO_COL),
            INGEST_DATE_COL,
            EXTRAS_COL,
        ]
        df = self._bind(feed, get_header_mapping([feed]), metadata_cols)
        # Lines missing from the index have a null date. Keep them so they reach the check that
        # raises instead of being silently dropped.
        return df.filter(on_days(days) | isnull(INGEST_DATE_COL))

    def _bind(
        self,
        feed: Feed,
        header_mapping: dict[str, str],
        metadata_cols: Sequence[str | Column],
    ) -> DataFrame:
        def parse_records(lines: DataFrame, index: DataFrame, scan: _Scan) -> DataFrame:
            feed_index = index.filter(col(FEED_COL) == feed.name)
            return csv_lines.bind_records(
                lines,
                feed_index,
                [FILE],
                header_mapping,
                metadata_cols,
                scan.index_bytes,
            )

        lines, index, dfs = self._scan.lines[feed], self._scan.index, []
        for rescan in (scan for scan in self._rescans if feed in scan.lines):
            offset_col = "lines_in_earlier_files"
            multiline_files = (
                index.filter("has_open_quotes").select(FILE, offset_col).distinct()
            )
            lines = lookup_join(
                lines,
                multiline_files,
                [FILE],
                how="anti",
                spread_by=ROW,
                most_bytes=self._scan.index_bytes,
            )
            rescan_index = rescan.index.drop(offset_col).join(multiline_files, FILE)
            dfs.append(
                parse_records(
                    rescan.lines[feed].dropna(subset=LINE), rescan_index, rescan
                )
            )
        return reduce(DataFrame.union, [parse_records(lines, index, self._scan), *dfs])

    def _paths(self, feed: Feed) -> list[str]:
        pattern = f"{escape_glob(self.root)}/{INGEST_DATE_COL}={build_glob_alternation(self.days)}/{build_file_glob(feed.name)}"
        return list_matching_paths(self.spark, pattern)

    @cached_property
    def _rescans(self) -> list[_Scan]:
        """The rescan of files that may contain multiline records, if there are any."""
        if self._one_line_records:
            return []
        return self._scan.again(col("has_open_quotes"), join_lines=True)
