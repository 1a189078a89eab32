"""Next-hour congestion risk model for junctions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
)

from civiscope.feeds import TRAFFIC
from civiscope.functions.columns import is_true
from civiscope.functions.times import ms_to_timestamp, is_weekend
from civiscope.plans.models.fitting import DEFAULT_CUTOFF, fit_logistic
from civiscope.plans.models.hourly import (
    ends_by,
    event_hour,
    lag_by_hours,
    hour_of_day_mean,
)
from civiscope.plans.traffic.junctions import is_long_wait
from civiscope.rules import LONG_WAIT_SEC
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

# Cap wait times so that outliers from faulty controllers do not dominate a feature.
MAX_CREDIBLE_WAIT_SEC = 2 * LONG_WAIT_SEC


def congestion_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    max_wait_sec: int = MAX_CREDIBLE_WAIT_SEC,
) -> DataFrame:
    """Predict each junction's probability of a long wait one hour ahead, after a training cutoff.

    All junctions share one logistic model. Its features are the previous hour's waits, the
    hour-of-day means for the previous and target hours, and a weekend flag. For junctions unseen
    in training, the means fall back to the previous hour's peak. Wait times in the features are
    capped at ``max_wait_sec``.
    """
    in_training = ends_by(cutoff)
    capped_wait_sec = least("avg_wait_sec", lit(max_wait_sec))
    lag_features = {
        f"last_{name}": lag_by_hours(name, 1, "junction_id")
        for name in ("congested", "peak", "closing", "typical")
    }
    examples = materialize(
        read_valid(spark, data_dir, TRAFFIC)
        .groupBy("junction_id", event_hour())
        .agg(
            bool_or(is_long_wait()).alias("congested"),
            F.max(capped_wait_sec).alias("peak"),
            max_by(capped_wait_sec, struct("event_ms", "msg_id")).alias("closing"),
        )
        .withColumn("typical", hour_of_day_mean("peak", "junction_id", in_training))
        .withColumns(lag_features)
        .where(isnotnull("last_peak"))
    )
    features = [
        "last_congested",
        "last_peak",
        "last_closing",
        coalesce("typical", "last_peak"),
        coalesce("last_typical", "last_peak"),
        is_true(is_weekend("hour_ms")),
    ]
    risk = fit_logistic(examples.where(in_training), features, "congested")
    return examples.where(~in_training).select(
        "junction_id",
        ms_to_timestamp("hour_ms").alias("hour_start"),
        risk.alias("risk"),
        "congested",
    )
