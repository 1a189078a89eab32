"""Topics stored as folders of Parquet segments, which other jobs can consume as a message log."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from civiscope.functions.text import safe_folder_name
from civiscope.operators.frames import empty_df
from civiscope.storage import files
from civiscope.storage.workspace import RunFolder


@dataclass(frozen=True)
class Segment:
    """A published segment. ``origin`` is its staging folder, set only if this run wrote it."""

    topic: str
    path: str
    origin: RunFolder | None


@dataclass(frozen=True)
class TopicFolders:
    """Stores messages under ``<output>/topics/<topic>/<segment>``."""

    spark: SparkSession
    output: str

    def path(self, topic: str | None = None) -> str:
        """Return a topic's folder, or the root folder of all topics if none is given."""
        return f"{self.output}/topics/{topic}" if topic else f"{self.output}/topics"

    def create(self, topic: str) -> str:
        """Create and return a topic's folder so consumers can start before it has messages."""
        files.make_folder(self.spark, self.path(topic))
        return self.path(topic)

    def append(
        self, messages: DataFrame, segment: str | Column | None = None
    ) -> list[Segment]:
        """Append one segment per topic, or one per topic and value if ``segment`` is a column.

        Existing segments are skipped, or completed if their move was interrupted, so retrying an
        append with the same segment name delivers each message exactly once.
        """
        segment_name = lit(
            f"segment-{uuid.uuid4().hex}" if segment is None else segment
        )
        staging = RunFolder(self.spark, self.output, "_staging")
        segments = []
        routed = messages.withColumns(
            {"folder": safe_folder_name("topic"), "segment": segment_name}
        )
        routed.write.partitionBy("folder", "segment").parquet(staging.path)
        for path in files.glob_paths(self.spark, f"{staging.path}/folder=*/segment=*"):
            path_parts = path.split("/")[-2:]
            topic, segment_name = (part.partition("=")[2] for part in path_parts)
            target = f"{self.path(topic)}/{segment_name}"
            is_new = staging.commit("/".join(path_parts), target)
            segments.append(Segment(topic, target, staging if is_new else None))
        staging.remove()
        return segments

    def read(self, schema: str, topic: str | None = None) -> DataFrame:
        """Read messages with ``schema`` from one topic, or from all topics if none is given."""
        if not files.exists(self.spark, self.path(topic)):
            return empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path(topic), recursiveFileLookup=True
        )
