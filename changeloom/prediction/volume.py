"""Forecast hourly change record volume from weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    median,
    pmod,
    timestamp_micros,
    when,
    zeroifnull,
)

from changeloom.functions.clock import (
    HOUR,
    to_epoch_micros,
    timestamp_literal,
    to_micros,
    period_index,
    utc_date,
)
from changeloom.operators.records import build_offset_bitmaps

HOURS_PER_WEEK = 7 * 24
_SATURDAY = 5


def hourly_volume(records: DataFrame, start: datetime, n_hours: int) -> DataFrame:
    """Return ``hour_start`` and ``n_records`` per hour from ``start``, including empty hours."""
    first_hour = to_epoch_micros(start) // to_micros(HOUR)
    hours = records.sparkSession.range(
        first_hour, first_hour + n_hours, numPartitions=1
    ).toDF("hour_no")
    arrival_ts = col("arrival_ts")
    in_range = (arrival_ts >= timestamp_literal(start)) & (
        arrival_ts < timestamp_literal(start + n_hours * HOUR)
    )
    counts = (
        build_offset_bitmaps(
            records.filter(in_range), period_index(arrival_ts, HOUR).alias("hour_no")
        )
        .groupBy("hour_no")
        .agg(F.sum("n_records").alias("n_records"))
    )
    return hours.join(counts, "hour_no", "left").select(
        timestamp_micros(col("hour_no") * to_micros(HOUR)).alias("hour_start"),
        zeroifnull("n_records").alias("n_records"),
    )


def forecast_week(
    records: DataFrame, start: datetime, training_weeks: int
) -> DataFrame:
    """Return the actual and predicted hourly volume for the week beginning at ``start``.

    Training uses only the preceding ``training_weeks``. Two estimates are averaged: the median
    for the same hour of the week, which is unbiased but noisy, and the daily profile pooled over
    workdays or weekend days, scaled per day of the week. Medians make the forecast robust to a
    one-off outage or bulk load. Each prediction is clamped to that hour's historical range.
    """
    n_training_hours = training_weeks * HOURS_PER_WEEK
    hourly_counts = hourly_volume(
        records, start - n_training_hours * HOUR, n_training_hours + HOURS_PER_WEEK
    )
    is_training = col("hour_start") < timestamp_literal(start)
    weekday = F.weekday(utc_date("hour_start"))
    hour_of_day = pmod(period_index("hour_start", HOUR), lit(24))

    training_volume = when(is_training, col("n_records"))
    hour_of_week_window = Window.partitionBy(weekday, hour_of_day)
    estimates = hourly_counts.withColumns(
        {
            "least": F.min(training_volume).over(hour_of_week_window),
            "most": F.max(training_volume).over(hour_of_week_window),
            "own": median(training_volume).over(hour_of_week_window),
            "shared": median(training_volume).over(
                Window.partitionBy(weekday >= _SATURDAY, hour_of_day)
            ),
        }
    )
    hour_median = col("own")
    pooled_median = col("shared")
    scale = median((hour_median + 1) / (pooled_median + 1)).over(
        Window.partitionBy(weekday)
    )
    predicted = least(
        "most", greatest("least", (hour_median + scale * pooled_median) / 2)
    )
    return estimates.filter(~is_training).select(
        "hour_start", "n_records", predicted.alias("predicted_records")
    )
