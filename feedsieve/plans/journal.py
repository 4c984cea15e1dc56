"""Run journal that tracks which days each run started, finished or failed to read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedsieve.columns import INGEST_DATE_COL
from feedsieve.session import create_empty_df
from feedsieve.sources.files import escape_glob, list_matching_paths

_SCHEMA = f"{INGEST_DATE_COL} date, cause string, attempt int, state string"


@dataclass(frozen=True)
class RunJournal:
    """An append-only table with one row per day, attempt and state.

    A day's ten outputs cannot be committed atomically, so the day is logged as started before the
    first write and as finished after the last. Only then is it considered complete.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all entries. ``state`` is started, finished or failed; only failures have a ``cause``."""
        if not list_matching_paths(self.spark, escape_glob(self.path)):
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(escape_glob(self.path))

    def next_attempt(self) -> int:
        """Return the attempt number for a new run, starting at 1."""
        return (self.read().agg(F.max("attempt")).first()[0] or 0) + 1

    def finished(self) -> DataFrame:
        """Return the days whose most recently started attempt finished, with that ``attempt``."""
        latest_attempt = {
            state: F.max(when(col("state") == state, col("attempt")))
            for state in ("started", "finished")
        }
        return (
            self.read()
            .groupBy(INGEST_DATE_COL)
            .agg(
                latest_attempt["started"].alias("started"),
                latest_attempt["finished"].alias("attempt"),
            )
            .filter("attempt = started")
            .drop("started")
        )

    def enter(
        self, attempt: int, state: str, days: Sequence[date] | Mapping[date, str]
    ) -> None:
        """Append an entry with ``state`` for each day. Pass a mapping to also record each cause."""
        causes = days if isinstance(days, Mapping) else dict.fromkeys(days)
        entries = pa.table(
            {
                INGEST_DATE_COL: pa.array(causes.keys(), pa.date32()),
                "cause": pa.array(causes.values(), pa.string()),
            }
        )
        entries_df = self.spark.createDataFrame(entries)
        entries_df = entries_df.withColumns(
            {"attempt": lit(attempt), "state": lit(state)}
        )
        entries_df.coalesce(1).write.parquet(self.path, mode="append")
