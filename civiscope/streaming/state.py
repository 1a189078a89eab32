"""Table-backed state that a streaming job persists between micro-batches.

Spark's arbitrary stateful operators send all of a key's rows to one Python task, so a hot route or
junction would bottleneck the job. Keeping the state in a table lets each micro-batch go through
the same skew-safe operators as a replay. Plain aggregates use Spark's own state store instead.
"""

import json
import math
from collections.abc import Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, lit, spark_partition_id

from civiscope.operators.frames import empty_df
from civiscope.operators.skew import get_shuffle_partitions
from civiscope.storage import files
from civiscope.storage.workspace import RunFolder

_SNAPSHOT_PREFIX = "after-batch-"
_INDEX_FILE = "_index"
_TASKS_PER_FILE = 8


class StateTable:
    """State stored as immutable Parquet files, with an index of the current files per micro-batch.

    A batch reads from the previous batch's index and commits its own last, so a retry after a crash
    starts from the same state. Given a ``part`` partition expression, a batch only needs to read
    and write the affected partitions. A run deletes its own files once they are unreferenced.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, part: Column | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._part = part
        self._own: RunFolder | None = None
        self._written: set[str] = set()

    def before(self, batch_no: float, partitions: Set[str] | None = None) -> DataFrame:
        """Read the state as of the start of the batch, optionally limited to ``partitions``."""
        partition_paths = self._index_before(batch_no)["parts"]
        selected = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & partitions
        )
        paths = [f"{self._folder}/{partition_paths[name]}" for name in sorted(selected)]
        if not paths:
            return empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def latest(self, partitions: Set[str] | None = None) -> DataFrame:
        return self.before(math.inf, partitions)

    def parts(self, before: float = math.inf) -> set[str]:
        """Return the names of the non-empty partitions, currently or before a given batch."""
        return set(self._index_before(before)["parts"])

    def clock_before(self, batch_no: int) -> int | None:
        """Return the event time saved with the snapshot that :meth:`before` reads."""
        return self._index_before(batch_no)["clock_ms"]

    def arranged(self, df: DataFrame, *range_cols: str) -> DataFrame:
        """Add the ``part`` column and range-partition by it and ``range_cols``.

        Each task then holds few table partitions, so :meth:`save` skips its shuffle if ``part`` is
        still present. An intermediate step that groups by the same columns needs no shuffle either.
        """
        return df.withColumn("part", self._part).repartitionByRange("part", *range_cols)

    def save(
        self,
        df: DataFrame,
        batch_no: int,
        clock_ms: int | None = None,
        replacing: Set[str] | None = None,
    ) -> None:
        """Overwrite all state, or only the ``replacing`` partitions, which must cover ``df``."""
        run_folder = self._own = self._own or self._next_run_folder()
        snapshot = f"{files.name_of(run_folder.path)}/{_SNAPSHOT_PREFIX}{batch_no:012d}"
        written_paths = self._write(df, snapshot)
        previous_index = self._index_before(batch_no)
        retained = (
            () if replacing is None else previous_index["parts"].keys() - replacing
        )
        partition_paths = {
            name: previous_index["parts"][name] for name in retained
        } | written_paths
        index = {"snapshot": snapshot, "clock_ms": clock_ms, "parts": partition_paths}
        path = f"{self._folder}/{snapshot}/{_INDEX_FILE}"
        files.write_text(self._spark, f"{path}-draft", json.dumps(index))
        files.move(self._spark, f"{path}-draft", path)

        referenced = {*partition_paths.values(), *previous_index["parts"].values()}
        referenced |= {
            snapshot,
            previous_index["snapshot"],
            *(path.rpartition("/")[0] for path in referenced),
        }
        for path in self._written - referenced:
            run_folder.remove(path.partition("/")[2])
        self._written = (self._written & referenced) | {
            snapshot,
            *written_paths.values(),
        }

    def _write(self, df: DataFrame, snapshot: str) -> dict[str, str]:
        """Write ``df`` and return the relative path of each non-empty partition, keyed by name."""
        folder = f"{self._folder}/{snapshot}"
        if self._part is None:
            df = df.withColumn("part", lit("all"))
        elif "part" not in df.columns:
            # Spread small partitions across all cores; large ones get one file per few input tasks.
            file_no = floor(spark_partition_id() / _TASKS_PER_FILE)
            df = df.withColumns({"part": self._part, "file_no": file_no})
            df = df.repartition(
                get_shuffle_partitions(self._spark), "part", "file_no"
            ).drop("file_no")
        df.write.partitionBy("part").parquet(folder)
        names = map(files.name_of, files.glob_paths(self._spark, f"{folder}/part=*"))
        return {name.removeprefix("part="): f"{snapshot}/{name}" for name in names}

    def _next_run_folder(self) -> RunFolder:
        """Return the next run folder, numbered so that a later run's snapshots sort last."""
        run_paths = files.glob_paths(self._spark, f"{self._folder}/run-*")
        run_no = int(files.name_of(run_paths[-1]).split("-")[1]) + 1 if run_paths else 0
        return RunFolder(self._spark, self._folder, f"run-{run_no:06d}")

    def _index_before(self, batch_no: float) -> dict:
        index_paths = files.glob_paths(
            self._spark, f"{self._folder}/*/{_SNAPSHOT_PREFIX}*/{_INDEX_FILE}"
        )
        for path in reversed(index_paths):
            if int(path.split("/")[-2].removeprefix(_SNAPSHOT_PREFIX)) < batch_no:
                return json.loads(files.read_text(self._spark, path))
        return {"snapshot": None, "clock_ms": None, "parts": {}}
