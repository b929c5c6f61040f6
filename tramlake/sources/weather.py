"""Look up the latest unexpired city-wide weather observation at a point in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, lead, least, lower, trim

from tramlake.functions import bucket_start
from tramlake.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros
from tramlake.functions.text import empty_to_null
from tramlake.operators.joins import lookup

OBSERVATION_VALIDITY_MICROS = 6 * MICROS_PER_HOUR
WET_CONDITIONS = ["rain", "heavy rain", "snow"]


def with_weather(
    df: DataFrame, weather_df: DataFrame, epoch_second: Column
) -> DataFrame:
    """Add ``conditions`` and ``precipitation_mm`` as of each row's ``epoch_second``.

    An observation is valid until the next one, for less than six hours. Time is split into six-hour
    buckets, so an observation applies only to its own bucket and the next, and the as-of join
    becomes a lookup by bucket. Each input row is returned exactly once; both columns are null if
    no observation matches.
    """
    valid_from = col("_since")
    bucket = bucket_start(valid_from, OBSERVATION_VALIDITY_MICROS)
    next_observed_at = lead(valid_from).over(
        Window.partitionBy("_slot").orderBy(valid_from)
    )
    intervals_df = (
        weather_df.select(
            epoch_micros("observed_at").alias("_since"),
            empty_to_null(lower(trim("conditions"))).alias("conditions"),
            "precipitation_mm",
        )
        .distinct()
        .withColumn(
            "_slot", explode(array(bucket, bucket + OBSERVATION_VALIDITY_MICROS))
        )
        .withColumn(
            "_until", least(next_observed_at, valid_from + OBSERVATION_VALIDITY_MICROS)
        )
    )
    event_time = col("_moment")
    bucketed_df = df.withColumn("_moment", epoch_second * MICROS_PER_SECOND)
    bucketed_df = bucketed_df.withColumn(
        "_slot", bucket_start(event_time, OBSERVATION_VALIDITY_MICROS)
    )
    in_interval = (valid_from <= event_time) & (event_time < col("_until"))
    joined_df = lookup(bucketed_df, intervals_df, ["_slot"], condition=in_interval)
    return joined_df.drop("_moment", "_slot", "_since", "_until")


def with_wet_day(df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add ``wet_day``: whether any observation on the row's service date shows precipitation."""
    wet_df = weather_df.filter("precipitation_mm > 0")
    wet_days_df = wet_df.selectExpr(
        "DATE(observed_at) AS service_date", "TRUE AS wet_day"
    ).distinct()
    return lookup(df, wet_days_df, ["service_date"]).fillna(False, ["wet_day"])


def is_wet() -> Column:
    """Return whether the ``with_weather`` columns show rain or snow, treating unknown as dry."""
    has_precipitation = col("conditions").isin(WET_CONDITIONS) | (
        col("precipitation_mm") > 0
    )
    return has_precipitation.eqNullSafe(True)
