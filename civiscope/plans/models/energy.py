"""Energy models: load forecasting per ward and clustering of meter load profiles."""

import math
from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    hypot,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from civiscope.concurrency import run_concurrently
from civiscope.functions.times import (
    HOUR_MS,
    epoch_ms,
    hour_of_day,
    ms_to_timestamp,
    is_weekend,
)
from civiscope.plans.energy.consumption import read_usage
from civiscope.plans.models.fitting import DEFAULT_CUTOFF
from civiscope.plans.models.hourly import ends_by, event_hour
from civiscope.storage.workspace import materialize

HORIZON_HOURS = 48
MIN_TRAINING_HOURS = 24
LOAD_TYPES = 4

# Prior weight, in days, for shrinking a weekday or weekend mean toward the overall mean.
_PRIOR_DAYS = 4
_CLUSTERING_SEEDS = (1, 2, 3)


def _smoothed_mean(condition: Column) -> Column:
    kwh = col("actual_kwh")
    total = F.sum(when(condition, kwh).otherwise(0.0)) + avg(kwh) * _PRIOR_DAYS
    return total / (count_if(condition) + _PRIOR_DAYS)


def ward_load_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each ward's hourly energy use for the two days after a training cutoff.

    The forecast is the ward's historical mean for the same hour of day and day type (weekday or
    weekend), shrunk toward the mean over all days. ``actual_kwh`` is included where available.
    """
    hourly = materialize(
        read_usage(spark, data_dir)
        .groupBy("ward_id", event_hour())
        .agg(F.sum("used_kwh").alias("actual_kwh"))
    )
    training = hourly.where(ends_by(cutoff))
    hour = hour_of_day("hour_ms")
    on_weekend = is_weekend("hour_ms")
    hourly_means = training.groupBy("ward_id", hour.alias("hour")).agg(
        _smoothed_mean(on_weekend).alias("weekend_kwh"),
        _smoothed_mean(~on_weekend).alias("weekday_kwh"),
    )
    forecast = when(on_weekend, col("weekend_kwh")).otherwise(col("weekday_kwh"))

    first_ms = math.ceil(epoch_ms(cutoff) / HOUR_MS) * HOUR_MS
    last_ms = first_ms + (HORIZON_HOURS - 1) * HOUR_MS
    horizon = sequence(lit(first_ms), lit(last_ms), lit(HOUR_MS))
    return (
        training.groupBy("ward_id")
        .count()
        .where(col("count") >= MIN_TRAINING_HOURS)
        .select("ward_id", explode(horizon).alias("hour_ms"))
        .withColumn("hour", hour)
        .join(hourly_means, ["ward_id", "hour"], "left")
        .join(hourly, ["ward_id", "hour_ms"], "left")
        .select(
            "ward_id",
            ms_to_timestamp("hour_ms").alias("hour_start"),
            zeroifnull(forecast).alias("forecast_kwh"),
            "actual_kwh",
        )
    )


def build_load_profiles(usage: DataFrame) -> DataFrame:
    """Compute the share of ``total_kwh`` by hour of day for meters with data for all 24 hours."""
    total_kwh = col("total_kwh")
    shares = transform(sort_array("hours"), lambda hour: hour["kwh"] / total_kwh)
    return (
        usage.groupBy("meter_id", hour_of_day("event_ms").alias("hour"))
        .agg(F.sum("used_kwh").alias("kwh"))
        .groupBy("meter_id")
        .agg(
            F.sum("kwh").alias("total_kwh"),
            collect_list(struct("hour", "kwh")).alias("hours"),
        )
        .where((size("hours") == 24) & (total_kwh > 0))
        .select("meter_id", total_kwh, shares.alias("profile"))
    )


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into four clusters by their normalized daily load profile.

    Uses the lowest-cost of several k-means fits. ``distance`` is the Euclidean distance to the
    cluster centroid, so larger values indicate less typical meters.
    """
    profiles = materialize(build_load_profiles(read_usage(spark, data_dir)))
    # MLlib's k-means fails unless there are at least two distinct points.
    if len(profiles.select("profile").distinct().take(2)) < 2:
        return profiles.drop("profile").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )
    points = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=LOAD_TYPES, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster")
        for seed in _CLUSTERING_SEEDS
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, points) for estimator in estimators)
    )
    assigned = min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(points)

    mean_profile = vector_to_array(Summarizer.mean(col("features")))
    centroids = assigned.groupBy("cluster").agg(mean_profile.alias("centre"))
    offsets = zip_with("profile", "centre", lambda share, mean: share - mean)
    distance = aggregate(offsets, lit(0.0), lambda acc, offset: hypot(acc, offset))
    return assigned.join(broadcast(centroids), "cluster").select(
        "meter_id", "total_kwh", "cluster", distance.alias("distance")
    )
