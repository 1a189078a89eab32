"""Top-N selection and deduplication per key.

Spark also applies window group limits on the map side, so each group shuffles at most ``n`` rows
per input partition, regardless of its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from civiscope.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_arrival(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last row to arrive per key, so resends and corrections replace earlier rows."""
    return first_per_key(df, keys, desc("msg_id"))
