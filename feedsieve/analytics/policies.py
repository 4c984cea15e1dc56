"""Preview the row-level impact of a policy change before applying it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedsieve.columns import (
    ARRIVAL_NO_COL,
    INGEST_DATE_COL,
    FEED_COL,
    REJECT_REASON_COL,
)
from feedsieve.feeds import FeedTables, union_feed_columns
from feedsieve.operators.rules import is_clean


def diff_validation_outcomes(before: FeedTables, after: FeedTables) -> DataFrame:
    """Return rows whose outcome or reject reason differs between two validations of the same feeds.

    The outcome is ``clean``, ``quarantined``, or ``dropped`` for a row removed by deduplication.
    Indirect effects are included, such as a different duplicate being kept, or changes to the fact
    rows of a customer who is now clean. Rows are joined on their unique arrival number, which
    avoids key skew.
    """

    def select_outcomes(validated: FeedTables, suffix: str) -> DataFrame:
        outcome = (
            when(is_clean(), "clean").otherwise("quarantined").alias(f"fate_{suffix}")
        )
        return union_feed_columns(
            validated,
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            outcome,
            col(REJECT_REASON_COL).alias(f"reason_{suffix}"),
        )

    same_reason = col("reason_before").eqNullSafe(col("reason_after"))
    return (
        select_outcomes(before, "before")
        .join(
            select_outcomes(after, "after"),
            [ARRIVAL_NO_COL, INGEST_DATE_COL, FEED_COL],
            "full",
        )
        .fillna("dropped", ["fate_before", "fate_after"])
        .filter((col("fate_before") != col("fate_after")) | ~same_reason)
        .select(
            FEED_COL,
            ARRIVAL_NO_COL,
            INGEST_DATE_COL,
            "fate_before",
            "reason_before",
            "fate_after",
            "reason_after",
        )
    )
