"""Validation failure counts for live messages, by topic and field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    size,
)

from civiscope.functions.columns import row_count
from civiscope.operators.validation import get_failed_fields
from civiscope.sources.history import MESSAGE_LOG, read_for_parsing, read_table


def validation_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per topic and field, to help prioritize fixes.

    The dead-letter report assigns each message one category by keyword, whereas this report counts
    it once per failed ``field``. ``sole_cause`` counts messages that fail only on that field and
    would pass once it is fixed. ``share`` is the fraction of all messages in the topic.
    """
    totals = read_table(spark, data_dir, MESSAGE_LOG).groupBy("topic").count()
    return (
        get_failed_fields(read_for_parsing(spark, data_dir))
        .withColumn("field", explode("failed"))
        .groupBy("topic", "field")
        .agg(
            row_count().alias("messages"),
            count_if(size("failed") == 1).alias("sole_cause"),
            count_distinct(nullif("device_id", lit(""))).alias("devices"),
        )
        .join(totals, "topic")
        .withColumn("share", col("messages") / col("count"))
        .drop("count")
    )
