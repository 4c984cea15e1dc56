"""Apply validation rules, and split or recombine clean and quarantined rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, split

from feedsieve.columns import REJECT_REASON_COL
from feedsieve.functions.text import concat_matching_names

Rules = Mapping[str, Column]
"""Mapping of rule name to failure condition, in reporting order."""

MISSING_COLUMNS_PREFIX = "missing_required_columns:"


def tag_reject_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``reject_reason``, listing every rule the row fails. A null condition passes."""
    return df.withColumn(REJECT_REASON_COL, concat_matching_names(rules, "|"))


def is_clean() -> Column:
    """Return a predicate matching validated rows that pass every rule."""
    return col(REJECT_REASON_COL).isNull()


def failed_rules() -> Column:
    """Split ``reject_reason`` into an array of failed rule names."""
    return split(REJECT_REASON_COL, r"\|")


def filter_clean_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without the ``reject_reason`` column."""
    return validated_df.filter(is_clean()).drop(REJECT_REASON_COL)


def filter_quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that fail at least one rule."""
    return validated_df.filter(~is_clean())


def split_quarantine(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into clean and quarantined DataFrames; every row is in exactly one of them."""
    return filter_clean_rows(validated_df), filter_quarantined_rows(validated_df)


def union_clean_and_quarantined(clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Union clean and quarantined rows by column name, reversing ``split_quarantine``."""
    return clean.unionByName(quarantine, allowMissingColumns=True)


def missing_columns_reason(
    actual_cols: Sequence[str], required_cols: Sequence[str]
) -> str | None:
    """Return the table-level reject reason for missing required columns, or None if all exist."""
    missing_cols = [name for name in required_cols if name not in actual_cols]
    return MISSING_COLUMNS_PREFIX + ",".join(missing_cols) if missing_cols else None
