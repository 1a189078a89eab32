"""Air quality models: next-hour AQI forecasting and imputation of missing PM2.5 values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
)

from civiscope.feeds import AIR
from civiscope.functions.columns import clamp, finite
from civiscope.functions.times import DAY_MS, epoch_ms, ms_to_timestamp
from civiscope.operators.frames import join_aggregate
from civiscope.plans.models.fitting import DEFAULT_CUTOFF, fit_linear
from civiscope.plans.models.hourly import (
    ends_by,
    event_hour,
    lag_by_hours,
    hour_of_day_mean,
)
from civiscope.rules import MAX_AQI, POLLUTANTS
from civiscope.sources.history import read_feed, read_valid
from civiscope.storage.workspace import materialize

MAX_CREDIBLE_LEVEL = 10_000

# Sensors drift, so calibration gives recent readings more weight.
_CALIBRATION_HALF_LIFE_MS = DAY_MS
# Prior weight, in summed PM2.5, that shrinks each sensor's gain toward 1 (the fleet-wide model).
_CALIBRATION_PRIOR = 100


def zone_aqi_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each zone's mean AQI one hour ahead, for the hours after a training cutoff.

    All zones share one linear model. Its features are the previous two hourly means, the latest
    reading, and the zone's hour-of-day means for the target hour and the hour before.
    """
    in_training = ends_by(cutoff)
    lag_features = {
        "last_mean": lag_by_hours("actual_aqi", 1, "zone_id"),
        "earlier_mean": lag_by_hours("actual_aqi", 2, "zone_id"),
        "last_reading": lag_by_hours("closing", 1, "zone_id"),
        "last_typical": lag_by_hours("typical", 1, "zone_id"),
    }
    examples = materialize(
        read_valid(spark, data_dir, AIR)
        .groupBy("zone_id", event_hour())
        .agg(
            avg("aqi").alias("actual_aqi"),
            max_by("aqi", struct("event_ms", "msg_id")).alias("closing"),
        )
        .withColumn("typical", hour_of_day_mean("actual_aqi", "zone_id", in_training))
        .withColumns(lag_features)
        .dropna(subset=["last_mean", "typical"])
        .withColumn("earlier_mean", coalesce("earlier_mean", "last_mean"))
    )
    predicted = fit_linear(
        examples.where(in_training),
        [*lag_features, "typical"],
        "actual_aqi",
        col("last_mean"),
    )
    return examples.where(~in_training).select(
        "zone_id",
        ms_to_timestamp("hour_ms").alias("hour_start"),
        clamp(predicted, 0, MAX_AQI).alias("predicted_aqi"),
        "actual_aqi",
    )


def pm25_imputation(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    max_level: float = MAX_CREDIBLE_LEVEL,
) -> DataFrame:
    """Estimate PM2.5 from PM10 and NO2 for readings that lack it or follow the training cutoff.

    A fleet-wide linear model is scaled by a per-sensor gain calibrated on pre-cutoff readings.
    Levels outside 0 to ``max_level`` are excluded from training as sensor faults, and the
    fleet-wide estimate is clamped to that range.
    """
    readings = (
        read_feed(spark, data_dir, AIR)
        .withColumns({name: finite(name) for name in POLLUTANTS})
        .dropna(subset=["event_ms", "pm10", "no2"])
    )
    age_ms = epoch_ms(cutoff) - col("event_ms").cast("double")
    in_training = isnotnull("pm25") & (age_ms > 0)
    is_in_range = (least(*POLLUTANTS) >= 0) & (greatest(*POLLUTANTS) <= max_level)
    training = readings.where(in_training & is_in_range)
    predicted = fit_linear(training, ["pm10", "no2"], "pm25", lit(0.0))
    fleet_estimate = clamp(predicted, 0, max_level)

    decay_weight = F.pow(0.5, age_ms / _CALIBRATION_HALF_LIFE_MS)
    measured = F.sum(decay_weight * col("pm25")) + _CALIBRATION_PRIOR
    modelled = F.sum(decay_weight * fleet_estimate) + _CALIBRATION_PRIOR
    gains = training.groupBy("sensor_id").agg(
        F.round(measured / modelled, 6).alias("gain")
    )
    return join_aggregate(
        readings.where(~in_training), gains, ["sensor_id"], "left"
    ).select(
        "msg_id",
        (fleet_estimate * coalesce("gain", lit(1.0))).alias("estimated_pm25"),
        col("pm25").alias("actual_pm25"),
    )
