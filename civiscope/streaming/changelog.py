"""Changelog topics, where the latest version of a key supersedes earlier ones.

Each message has an ``active`` flag. An inactive message retracts the previous result for its key,
for example when late readings bring an average back below its threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, unix_millis

from civiscope.functions import json_values
from civiscope.operators.ranking import first_per_key
from civiscope.storage.topics import TopicFolders
from civiscope.streaming.lateness import get_cutoff_ms, newest_ms
from civiscope.streaming.parts import (
    day_partition,
    get_expired_partitions,
    collect_partitions,
)
from civiscope.streaming.runner import StreamJob, to_topic_messages
from civiscope.streaming.state import StateTable


def to_messages(changes: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Serialize rows with an ``active`` flag as JSON messages keyed by ``key_col``."""
    return to_topic_messages(
        changes, topic, key_col, json_values.to_json_object(*changes.columns)
    )


def read_current_state(
    spark: SparkSession, output: str, topic: str, schema: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the latest version of each key, excluding retracted keys."""
    versions = TopicFolders(spark, output).read(
        f"{schema}, active BOOLEAN, batch_no BIGINT", topic
    )
    latest = first_per_key(versions, key_cols, desc("batch_no"))
    return latest.where("active").drop("active", "batch_no")


class FlaggedWindows:
    """Tracks the currently flagged zone windows so that only those are retracted.

    State is partitioned by window start day. A batch reads and writes only the days it updates.
    With an allowed lateness, a day expires without being read once none of its windows can change.
    """

    def __init__(self, spark: SparkSession, job: StreamJob, window_ms: int):
        schema = "zone_id STRING, window STRUCT<start: TIMESTAMP, end: TIMESTAMP>"
        self._start_ms = unix_millis("window.start")
        self._day = day_partition(lit("zones"), self._start_ms)
        self._flagged = StateTable(
            spark, f"{job.restart}/flagged_windows", schema, self._day
        )
        self._keep_ms = job.keep_ms(window_ms)

    def changes(self, windows: DataFrame, batch_no: int) -> DataFrame:
        """Update the state and return the ``windows`` that are ``active`` or newly inactive."""
        join_keys = ["zone_id", "window"]
        stored_partitions = self._flagged.parts(batch_no)
        clock_ms = self._flagged.clock_before(batch_no)
        affected_partitions = (
            collect_partitions(windows, self._day) if stored_partitions else set()
        )
        expired_partitions = get_expired_partitions(
            stored_partitions, get_cutoff_ms(clock_ms, self._keep_ms)
        )
        if self._keep_ms is not None:
            clock_ms = newest_ms(windows, self._start_ms, clock_ms)

        previous_state = self._flagged.before(batch_no, affected_partitions)
        active = windows.where("active")
        inactive = windows.where(~col("active"))
        new_state = previous_state.join(windows, join_keys, "left_anti").unionByName(
            active.select(*join_keys)
        )
        self._flagged.save(
            new_state,
            batch_no,
            clock_ms,
            replacing=affected_partitions | expired_partitions,
        )
        return active.unionByName(inactive.join(previous_state, join_keys, "left_semi"))
