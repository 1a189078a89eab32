"""Partitioned Parquet tables that support idempotent writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from civiscope.operators.frames import empty_df
from civiscope.storage import files
from civiscope.storage.workspace import RunFolder, materialize, resolve_output_folder


class WriteLayout(Enum):
    """How rows are distributed across write tasks."""

    #: Rebalance: split large partitions across tasks and coalesce small ones.
    BALANCED = auto()
    #: For partitions with few rows. Opening files is the main cost, so spread it across all cores.
    TINY = auto()
    #: No shuffle, for input in arrival order written to a table partitioned by arrival time.
    AS_READ = auto()


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet folder with Hive-style partitions. ``schema`` includes the partition columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str]
    layout: WriteLayout = WriteLayout.BALANCED

    @classmethod
    def like(
        cls,
        df: DataFrame,
        path: str,
        *partition_cols: str,
        layout: WriteLayout = WriteLayout.BALANCED,
    ) -> "PartitionedTable":
        return cls(df.sparkSession, path, df.schema, partition_cols, layout)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_df(self.spark, self.schema)
        return self._read(self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        if self.exists():
            df = materialize(df)
            df = df.join(self.around(df), list(key_cols), "left_anti")
        self.append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace_or_empty_partitions(self, df: DataFrame, marks_empty: Column) -> None:
        """Overwrite partitions, truncating those for which ``df`` has only marker rows.

        Dynamic overwrite only affects partitions that receive rows. Marker rows are written to
        trigger it, and the marker files from this call are then replaced with empty ones.
        """
        df = materialize(df)
        self.replace_partitions(df)
        empty_partition = empty_df(self.spark, self.schema).drop(*self.partitions)
        for folder in self._folders(df.where(marks_empty)):
            empty_partition.write.mode("overwrite").parquet(folder)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows that were read from this same table.

        Spark swaps partitions one by one, so a crash could lose rows that exist only in the table.
        The rows are staged first so that :meth:`finish_swaps` can recover an interrupted swap.
        """
        staging = RunFolder(self.spark, self.path, "_swap")
        df.write.parquet(f"{staging.path}/rows")
        files.write_text(self.spark, f"{staging.path}/_STAGED", "")
        self._swap_in(staging.path)
        staging.remove("_STAGED")
        staging.remove()

    def finish_swaps(self) -> None:
        for marker in files.glob_paths(self.spark, f"{self.path}/_swap-*/_STAGED"):
            self._swap_in(marker.removesuffix("/_STAGED"))

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert or replace rows by key, preserving the other rows in the affected partitions."""
        if not self.exists():
            self.replace_partitions(df)
            return
        self.finish_swaps()
        df = materialize(df)
        self.rewrite_partitions(
            df.unionByName(self.around(df).join(df, list(key_cols), "left_anti"))
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Read the table partitions present in ``df`` without listing any other folder."""
        folders = [
            folder for folder in self._folders(df) if files.exists(self.spark, folder)
        ]
        if not folders:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _folders(self, df: DataFrame) -> list[str]:
        """Return the partition paths for ``df``. Partition values must be dates or plain names."""
        path_parts = (
            concat(lit(f"{key}="), col(key).cast("string")) for key in self.partitions
        )
        folders = df.select(concat_ws("/", lit(self.path), *path_parts)).distinct()
        return [folder for (folder,) in folders.collect()]

    def _swap_in(self, staging_path: str) -> None:
        if not files.exists(self.spark, f"{staging_path}/_SWAPPED"):
            self.replace_partitions(self._read(f"{staging_path}/rows"))
            files.write_text(self.spark, f"{staging_path}/_SWAPPED", "")

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.layout is WriteLayout.BALANCED:
            df = df.hint("rebalance", *self.partitions)
        elif self.layout is WriteLayout.TINY:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partitions
            )
        return df.write.partitionBy(*self.partitions)


def save_report(
    df: DataFrame, name: str, output: str | None, *partition_cols: str
) -> DataFrame:
    """Write ``df`` as table ``name`` under ``output`` and return the table's contents.

    A rerun overwrites only the partitions present in ``df``.
    """
    folder = resolve_output_folder(df.sparkSession, name, output)
    table = PartitionedTable.like(df, f"{folder}/{name}", *partition_cols)
    table.replace_partitions(df)
    return table.read()
