"""Hourly event volume forecasting from hour-of-day and day-of-week seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, median, weekday, when

from feedsieve.analytics.coverage import HOUR_COL, calendar_epoch_hour
from feedsieve.columns import INGEST_DATE_COL
from feedsieve.functions.numbers import safe_divide
from feedsieve.functions.timestamps import epoch_hour_to_timestamp

# Days below this fraction of their day type's baseline are outages and are excluded from training.
_MIN_HEALTHY_RATIO = 0.5


def forecast_hours(
    hours: DataFrame, is_holdout: Column, pooling: float = 16.0
) -> DataFrame:
    """Forecast hourly event counts for holdout days, training on the remaining healthy days.

    ``hours`` is the output of ``count_on_time_events_by_hour``. The forecast is the day-of-week
    volume times the hour's share of all events. Each day of the week is observed only once a week,
    so its median volume is shrunk towards the median for its day type (weekday or weekend), with
    ``pooling`` as the pseudo-count.
    """
    count = col("event_count")
    volume = col("volume")
    baseline = col("usual")
    hour_window = Window.partitionBy(HOUR_COL)
    day_type_window = Window.partitionBy(HOUR_COL, weekday(INGEST_DATE_COL) >= 5)
    day_of_week_window = Window.partitionBy(HOUR_COL, weekday(INGEST_DATE_COL))

    nonzero_median = median(when(volume > 0, volume))
    sample_size = F.count(volume).over(day_of_week_window)
    day_type_median = coalesce(median(volume).over(day_type_window), baseline)
    day_of_week_median = coalesce(
        median(volume).over(day_of_week_window), day_type_median
    )
    level = day_type_median + safe_divide(sample_size, sample_size + pooling) * (
        day_of_week_median - day_type_median
    )
    healthy_count = when(volume.isNotNull(), count)
    hourly_share = safe_divide(
        F.sum(healthy_count).over(hour_window), F.sum(volume).over(hour_window)
    )
    return (
        hours.withColumn(
            "volume",
            F.sum(when(~is_holdout, count)).over(Window.partitionBy(INGEST_DATE_COL)),
        )
        .withColumn(
            "usual",
            coalesce(
                nonzero_median.over(day_type_window), nonzero_median.over(hour_window)
            ),
        )
        .withColumn("volume", when(volume >= _MIN_HEALTHY_RATIO * baseline, volume))
        .withColumn("predicted", coalesce(level * hourly_share, lit(0.0)))
        .filter(is_holdout)
        .select(
            epoch_hour_to_timestamp(calendar_epoch_hour()).alias("hour_utc"),
            count.alias("actual"),
            "predicted",
        )
    )
