"""Checkpoint and staging storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from civiscope.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that lasts for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="civiscope-", ignore_cleanup_errors=True)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder().name


def resolve_output_folder(
    spark: SparkSession, label: str, output: str | None = None
) -> str:
    """Return ``output`` if set, otherwise a unique path under the checkpoint folder."""
    return output or f"{get_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage to truncate lineage and avoid recomputation."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark))
    return df.checkpoint()


class RunFolder:
    """A uniquely named staging folder for this run. It only moves or deletes its own files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "run"):
        self.spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._committed: set[str] = set()

    def _child(self, child: str) -> str:
        if ".." in child.split("/"):
            raise ValueError(f"{child!r} lies outside {self.path}")
        return f"{self.path}/{child}"

    def commit(self, child: str, target: str) -> bool:
        """Move a staged child path to ``target`` unless that exists. Return whether it was moved.

        Object stores implement a move as a copy, so a crash can leave a partial target. A marker
        file next to the target records the source path during the move, so :func:`is_committed`
        can complete it.
        """
        if is_committed(self.spark, target):
            return False
        marker = _move_marker(target)
        files.write_text(self.spark, marker, self._child(child))
        files.move(self.spark, self._child(child), target)
        self._delete(marker)
        self._committed.add(target)
        return True

    def withdraw(self, target: str) -> None:
        """Roll back a commit from this folder by deleting its ``target``."""
        if target not in self._committed:
            raise ValueError(f"{target!r} did not come from {self.path}")
        self._delete(target)

    def remove(self, child: str = "") -> None:
        """Delete a child path, or the whole folder if none is given."""
        self._delete(self._child(child))

    def _delete(self, path: str) -> None:
        file_system, hadoop_path = files.resolve_path(self.spark, path)
        file_system.delete(hadoop_path, True)


def is_committed(spark: SparkSession, target: str) -> bool:
    """Return whether ``target`` has been committed, first completing any interrupted commit."""
    if not files.exists(spark, target):
        return False
    if files.exists(spark, _move_marker(target)):
        _copy_missing(spark, files.read_text(spark, _move_marker(target)), target)
    return True


def _move_marker(target: str) -> str:
    parent, _, name = target.rpartition("/")
    return f"{parent}/.moving-{name}"


def _copy_missing(spark: SparkSession, source: str, target: str) -> None:
    for source_path in files.glob_paths(spark, f"{source}/*"):
        target_path = f"{target}/{files.name_of(source_path)}"
        if files.exists(spark, target_path):
            _copy_missing(spark, source_path, target_path)
        else:
            files.copy(spark, source_path, target_path)
