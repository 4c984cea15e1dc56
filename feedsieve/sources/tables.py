"""Read deliveries and metrics stored as Parquet tables in a single directory.

A feed's table is ``<feed>_raw.parquet``, or ``<feed>_resent.parquet`` for redeliveries. Fields are
stored as strings, with the landing partition's date in ``partition_date`` and the line order in
``arrival_no``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from feedsieve.columns import ARRIVAL_NO_COL, INGEST_DATE_COL, FEED_COL
from feedsieve.feeds import FEEDS, Feed, get_feed_names
from feedsieve.functions.text import null_if_token
from feedsieve.operators.days import stamp_ingest_date
from feedsieve.operators.lookup import lookup_join
from feedsieve.session import limit_scan_partition_size, limit_shuffle_partition_size
from feedsieve.sources.csv_lines import LINE, ROW, SPLIT

PARTITION_DATE = "partition_date"
FILE_KEYS = (INGEST_DATE_COL, FEED_COL, "file_id")

_BYTE_ORDER_MARK = "\ufeff"


def table_schema(feed: Feed) -> str:
    """Return the DDL schema of a feed's table."""
    fields_ddl = ", ".join(
        f"{name} string" for name in (*feed.columns, INGEST_DATE_COL)
    )
    return f"{ARRIVAL_NO_COL} bigint, {PARTITION_DATE} date, {fields_ddl}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from ``data_dir`` as is. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def to_raw_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Convert a batch or streaming feed table to raw rows.

    Replaces null tokens with null and sets the ingest date from the partition date.
    """
    normalized_df = df.withColumns(
        {name: null_if_token(col(name)) for name in (*feed.columns, INGEST_DATE_COL)}
    )
    return stamp_ingest_date(normalized_df, col(PARTITION_DATE)).drop(PARTITION_DATE)


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, delivery: str = "raw"
) -> DataFrame:
    """Read the raw rows of a feed's original deliveries (``raw``) or redeliveries (``resent``)."""
    limit_scan_partition_size(spark)
    df = read_table(spark, data_dir, f"{feed.name}_{delivery}", table_schema(feed))
    limit_shuffle_partition_size(spark, df)
    return to_raw_rows(df, feed)


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file in ``feed_lines``, the table of unparsed CSV lines.

    ``first_line`` gives the files' arrival order.
    """
    return (
        _scan_feed_lines(spark, data_dir)
        .groupBy(*FILE_KEYS)
        .agg(F.min(ROW).alias("first_line"))
    )


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feed_lines`` with the schema that ``csv_lines`` expects.

    A byte order mark is stripped only at the start of a file, as a file reader would do.
    """
    lines = _scan_feed_lines(spark, data_dir)
    first_lines = lines.groupBy(*FILE_KEYS).agg(F.min(ROW).alias(ROW))
    flagged_lines = lookup_join(
        lines,
        first_lines.select(ROW, lit(True).alias("is_first")),
        [ROW],
        spread_by=ROW,
    )
    without_bom = when(
        col("is_first"), regexp_replace(LINE, f"^{_BYTE_ORDER_MARK}", "")
    )
    return flagged_lines.select(
        *FILE_KEYS, lit(0).alias(SPLIT), ROW, coalesce(without_bom, LINE).alias(LINE)
    )


def _scan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = f"line_id bigint, {PARTITION_DATE} date, feed string, file_id bigint, line_text string"
    return (
        read_table(spark, data_dir, "feed_lines", schema)
        .filter(col(FEED_COL).isin(*get_feed_names(FEEDS)))
        .withColumnsRenamed(
            {PARTITION_DATE: INGEST_DATE_COL, "line_id": ROW, "line_text": LINE}
        )
    )
