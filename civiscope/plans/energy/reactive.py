"""Reactive energy, which loads the grid without being counted by a meter's register."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, col, greatest, hypot, lit, tan, try_divide

from civiscope.functions.times import utc_month
from civiscope.plans.energy.consumption import read_usage

# Tariffs commonly base the reactive energy allowance on this power factor.
MIN_POWER_FACTOR = 0.9


def reactive_energy_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reactive energy per meter and the excess over a 0.9 power factor allowance.

    Each reading's power factor is applied to the energy used since the previous reading, so the
    result is weighted by consumption. Reactive energy cannot be estimated at a power factor of 0.
    That consumption is included in ``used_kwh`` and reported as ``unrated_kwh``, but is excluded
    from the other metrics.
    """
    power_factor, used_kwh, rated_kwh = map(
        col, ["power_factor", "used_kwh", "rated_kwh"]
    )
    rated_usage = used_kwh * (power_factor > 0).cast("int")
    allowed_kvarh = rated_kwh * math.tan(math.acos(MIN_POWER_FACTOR))
    return (
        read_usage(spark, data_dir)
        .groupBy("meter_id", utc_month("event_ms").alias("month_start"))
        .agg(
            F.sum(used_kwh).alias("used_kwh"),
            F.sum(used_kwh - rated_usage).alias("unrated_kwh"),
            F.sum(rated_usage).alias("rated_kwh"),
            F.sum(rated_usage * tan(acos(power_factor))).alias("reactive_kvarh"),
        )
        .select(
            "*",
            try_divide(rated_kwh, hypot(rated_kwh, "reactive_kvarh")).alias(
                "power_factor"
            ),
            greatest(col("reactive_kvarh") - allowed_kvarh, lit(0.0)).alias(
                "excess_kvarh"
            ),
        )
        .drop("rated_kwh")
    )
