"""Read the manually maintained route schedule and zone profile from CSV or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from civiscope.sources.history import ROUTE_SCHEDULE, SCHEMAS, ZONE_FIELDS, ZONE_PROFILE
from civiscope.storage import files

SCHEDULE_COLUMNS = ("route_id", "route_name", "terminal", "scheduled_arrival_time")

# RFC 4180 quoting. multiLine makes a file non-splittable, so its rows are numbered in file order.
_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}


def _require_path(spark: SparkSession, path: str, description: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The {description} is missing: {path}")


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_line_numbers(df: DataFrame) -> DataFrame:
    return df.select((monotonically_increasing_id() + 1).alias("line_no"), "*")


def read_schedule_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw schedule rows with ``line_no``. CSV columns are matched by header name."""
    _require_path(spark, path, "route schedule")
    if _is_parquet(path):
        return spark.read.schema(SCHEMAS[ROUTE_SCHEDULE]).parquet(path)
    return _with_line_numbers(
        spark.read.csv(path, **_CSV_OPTIONS).select(*SCHEDULE_COLUMNS)
    )


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw zone profile rows with ``line_no``. CSV columns must be in ``ZONE_FIELDS`` order."""
    _require_path(spark, path, "zone profile")
    if _is_parquet(path):
        return spark.read.schema(SCHEMAS[ZONE_PROFILE]).parquet(path)
    return _with_line_numbers(spark.read.csv(path, schema=ZONE_FIELDS, **_CSV_OPTIONS))
