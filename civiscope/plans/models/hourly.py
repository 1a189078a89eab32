"""Time series features. Inputs have one row per key and ``hour_ms``, bounding partition size."""

from datetime import datetime

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, zeroifnull

from civiscope.functions.times import HOUR_MS, epoch_ms, floor_to, hour_of_day

# Prior weight, in days, for shrinking an hour-of-day mean toward the key's overall mean.
_PRIOR_DAYS = 2


def event_hour() -> Column:
    return floor_to("event_ms", HOUR_MS).alias("hour_ms")


def ends_by(cutoff: datetime) -> Column:
    """Return whether the hour ends at or before the cutoff, making it eligible for training."""
    return col("hour_ms") + HOUR_MS <= epoch_ms(cutoff)


def lag_by_hours(value_col: str, hours: int, key_col: str) -> Column:
    """Return the key's value exactly ``hours`` hours earlier, or null if that hour has no row."""
    offset_ms = -hours * HOUR_MS
    window = Window.partitionBy(key_col).orderBy("hour_ms")
    return F.max(value_col).over(window.rangeBetween(offset_ms, offset_ms))


def hour_of_day_mean(value_col: str, key_col: str, in_training: Column) -> Column:
    """Return the smoothed mean of ``value_col`` per key and hour of day over the training rows.

    Each training row is excluded from its own hour's mean (leave-one-out) to guard against
    target leakage. The result is null for keys without training rows.
    """
    training_value = when(in_training, col(value_col))
    hour_window = Window.partitionBy(key_col, hour_of_day("hour_ms"))
    loo_sum = zeroifnull(F.sum(training_value).over(hour_window)) - zeroifnull(
        training_value
    )
    loo_count = count(training_value).over(hour_window) - in_training.cast("int")
    prior = avg(training_value).over(Window.partitionBy(key_col)) * _PRIOR_DAYS
    return (loo_sum + prior) / (loo_count + _PRIOR_DAYS)
