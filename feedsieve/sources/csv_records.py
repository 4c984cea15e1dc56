"""Reassemble multiline CSV records, whose quoted fields contain line breaks.

Whether a line starts a record depends on every preceding line, so Spark reads such files in a
single task. However, each line is just a transition between two states, inside and outside quotes,
and transitions can be composed: first within each split, then across splits. This shuffles only
two bits of state per line containing a quote, and only the text of records that actually span
lines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    inline,
    lag,
    last,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from feedsieve.functions.csv_fields import ends_in_quotes
from feedsieve.operators.lookup import lookup_join
from feedsieve.sources.csv_lines import (
    FILE,
    LINE,
    ROW,
    SPLIT,
    content_lines,
    number_rows,
)

MOST_LINES_PER_RECORD = 100_000

_LINE_POSITION = "place"
_LINE_KEYS = [FILE, SPLIT, _LINE_POSITION]


def merge_multiline_records(text_lines: DataFrame) -> DataFrame:
    """Return numbered content lines, with each multiline record merged onto its first line.

    Continuation lines become null. A quote opens a quoted field only at the start of the field.
    If a field is unterminated, or closes only after ``MOST_LINES_PER_RECORD`` lines, its lines are
    left unchanged so they are flagged as malformed downstream.
    """
    physical_lines = number_rows(text_lines, _LINE_POSITION)
    fragments = lookup_join(
        physical_lines,
        _find_multiline_record_lines(physical_lines),
        _LINE_KEYS,
        how="inner",
        spread_by=_LINE_POSITION,
    )
    merged_text = regexp_replace(array_join(f"pieces.{LINE}", "\n"), r"\r\z", "")
    replacements = (
        fragments.groupBy(FILE, "record")
        .agg(
            sort_array(collect_list(struct(SPLIT, _LINE_POSITION, LINE))).alias(
                "pieces"
            )
        )
        .select(FILE, "pieces", posexplode("pieces").alias("at", "piece"))
        .select(FILE, "piece.*", when(col("at") == 0, merged_text).alias("whole"))
        .select(*_LINE_KEYS, "whole", lit(True).alias("spanned"))
    )
    content_df = number_rows(content_lines(physical_lines))
    line = when(col("spanned"), col("whole")).otherwise(col(LINE))
    joined_df = lookup_join(
        content_df, replacements, _LINE_KEYS, spread_by=_LINE_POSITION
    )
    return joined_df.select(FILE, SPLIT, line.alias(LINE), ROW)


def _find_multiline_record_lines(physical_lines: DataFrame) -> DataFrame:
    """Return the keys and ``record`` number of every line in a multiline record."""
    running_window = Window.partitionBy(FILE).orderBy(SPLIT)
    file_window = Window.partitionBy(FILE)
    starts_inside = col("starts_inside")
    ends_inside = col("from_outside")
    change_points = col("turns")
    states = when(starts_inside, change_points["from_inside"]).otherwise(
        change_points["from_outside"]
    )
    change_positions = F.filter(
        change_points[_LINE_POSITION],
        lambda _, i: get("states", i) != coalesce(get("states", i - 1), starts_inside),
    )
    boundaries = concat(
        array(when(starts_inside, col("first"))),
        change_positions,
        array(when(ends_inside, col("last"))),
    )
    num_ranges = (size("borders") / 2).cast("int")
    num_closed = num_ranges - ends_inside.cast("int")
    range_length = col("to") - col("from") + 1
    return (
        _accumulate_transitions(
            _compute_split_transitions(physical_lines), running_window
        )
        .withColumn(
            "starts_inside", lag(ends_inside, default=False).over(running_window)
        )
        .withColumn("states", states)
        .withColumn("borders", array_compact(boundaries))
        .withColumn(
            "closed_before", F.sum(num_closed).over(running_window) - num_closed
        )
        .withColumn("closed_in_file", F.sum(num_closed).over(file_window))
        .select(
            FILE,
            SPLIT,
            "closed_in_file",
            inline(_pair_record_boundaries(col("borders"))),
        )
        .filter(col("record") < col("closed_in_file"))
        .withColumn(
            "n_lines", F.sum(range_length).over(Window.partitionBy(FILE, "record"))
        )
        .filter(col("n_lines") <= MOST_LINES_PER_RECORD)
        .select(
            FILE, SPLIT, explode(sequence("from", "to")).alias(_LINE_POSITION), "record"
        )
    )


def _pair_record_boundaries(boundaries: Column) -> Column:
    """Pair consecutive boundaries into each ``record``'s ``from`` and ``to`` within its split."""
    return transform(
        F.filter(boundaries, lambda _, i: i % 2 == 0),
        lambda start, i: struct(
            (col("closed_before") + i).alias("record"),
            start.alias("from"),
            get(boundaries, 2 * i + 1).alias("to"),
        ),
    )


def _compute_split_transitions(physical_lines: DataFrame) -> DataFrame:
    """Compute each split's ``first`` and ``last`` line, net transition and change points.

    A transition gives the final quote state for each initial state, in ``from_outside`` and
    ``from_inside``. ``turns`` lists the points where the cumulative transition changes.
    """
    line = col(LINE)
    split_window = Window.partitionBy(FILE, SPLIT).orderBy(_LINE_POSITION)
    transitions = physical_lines.filter(line.contains('"')).select(
        *_LINE_KEYS,
        ends_in_quotes(line, starts_in_quotes=False).alias("from_outside"),
        ends_in_quotes(line, starts_in_quotes=True).alias("from_inside"),
    )
    transition = struct("from_outside", "from_inside")
    change_point = struct(_LINE_POSITION, "from_outside", "from_inside")
    change_points = (
        _accumulate_transitions(transitions, split_window)
        .withColumn(
            "is_turn", ~transition.eqNullSafe(lag(transition).over(split_window))
        )
        .filter("is_turn")
        .select(*_LINE_KEYS, change_point.alias("turn"))
    )
    last_change = try_element_at("turns", lit(-1))
    return (
        change_points.unionByName(
            physical_lines.select(*_LINE_KEYS), allowMissingColumns=True
        )
        .groupBy(FILE, SPLIT)
        .agg(
            F.min(_LINE_POSITION).alias("first"),
            F.max(_LINE_POSITION).alias("last"),
            sort_array(collect_list("turn")).alias("turns"),
        )
        .withColumn("from_outside", coalesce(last_change["from_outside"], lit(False)))
        .withColumn("from_inside", coalesce(last_change["from_inside"], lit(True)))
    )


def _accumulate_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each transition with the composition of all transitions up to and including it.

    A transition preserves the state, flips it, or resets it to a constant. The cumulative state is
    therefore the value of the last reset, inverted once for each flip since.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    reset_value = when(outside == inside, outside.cast("int") + col("flips"))
    return (
        transitions.withColumn("flips", count_if(outside & ~inside).over(window))
        .withColumn("set_to", last(reset_value, ignorenulls=True).over(window))
        .withColumn(
            "from_outside", (coalesce("set_to", lit(0)) + col("flips")) % 2 == 1
        )
        .withColumn("from_inside", (coalesce("set_to", lit(1)) + col("flips")) % 2 == 1)
        .drop("flips", "set_to")
    )
