"""Test harness that feeds a streaming job one batch at a time, restarting it between batches."""

from collections.abc import Callable, Iterable
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from civiscope.sources.history import MESSAGE_LOG
from civiscope.storage.topics import TopicFolders
from civiscope.streaming.runner import StreamJob
from tests.support import to_records, write_rows


class LiveRun:
    """Run a streaming job against a dedicated source directory with the schema of ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        start: Callable,
        table=MESSAGE_LOG,
        **options,
    ):
        self._spark = spark
        self._start = start
        self._table = table
        self._source, self._next_id = folder / "source", 1
        self._source.mkdir()
        self.output = str(folder / "output")
        checkpoint_dir = str(folder / "restart")
        is_decoded = table != MESSAGE_LOG
        self.job = StreamJob(
            str(self._source), self.output, checkpoint_dir, is_decoded, **options
        )

    def append(self, rows: Iterable[dict]) -> Path:
        """Add a source file atomically by renaming a hidden temp file, which Spark ignores."""
        rows = list(rows)
        temp_path = self._source / ".draft"
        write_rows(temp_path, self._table, rows, self._next_id)
        path = temp_path.rename(self._source / f"{self._next_id:09d}.parquet")
        self._next_id += len(rows)
        return path

    def catch_up(self) -> None:
        self._start(self._spark, self.job).awaitTermination()

    def deliver(self, rows: Iterable[dict]) -> None:
        self.append(rows)
        self.catch_up()

    def deliver_through_crash(
        self, rows: Iterable[dict], after_batches: int = 1
    ) -> None:
        """Append rows, inject a failure between a batch's write and its commit, then restart."""
        original_foreach_batch = DataStreamWriter.foreachBatch
        batch_counter = count(1)

        def failing_foreach_batch(
            writer: DataStreamWriter, handler: Callable
        ) -> DataStreamWriter:
            def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
                handler(batch_df, batch_id)
                if next(batch_counter) == after_batches:
                    raise RuntimeError("planned crash")

            return original_foreach_batch(writer, process_then_fail)

        self.append(rows)
        with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
            with pytest.raises(StreamingQueryException, match="planned crash"):
                self.catch_up()
        self.catch_up()

    def published(self, topic: str) -> list[dict]:
        """Return the messages published to a topic, in batch order."""
        schema = "batch_no BIGINT, msg_id BIGINT, msg_key STRING, payload STRING"
        messages_df = TopicFolders(self._spark, self.output).read(schema, topic)
        return to_records(messages_df.orderBy("batch_no", "msg_id", "payload"))
