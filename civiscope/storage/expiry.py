"""Enforce retention on published topics. Only segments written by the current run are covered."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.functions import col

from civiscope.storage import files
from civiscope.storage.topics import Segment, TopicFolders


@dataclass(frozen=True)
class _TimestampStats:
    segment: Segment
    oldest_ms: int
    newest_ms: int


class TopicExpiry:
    """Removes records older than their topic's retention period, if one is configured."""

    def __init__(self, topics: TopicFolders, retention_ms: Mapping[str, int]):
        self._topics = topics
        self._retention_ms = retention_ms
        self._watched: set[_TimestampStats] = set()

    def watch(
        self, segments: Iterable[Segment], oldest_ms: int, newest_ms: int
    ) -> None:
        """Track segments for expiry, given the range of their record timestamps.

        If the timestamps differ, each record must carry its own in ``stamp_ms``.
        """
        self._watched.update(
            _TimestampStats(segment, oldest_ms, newest_ms)
            for segment in segments
            if segment.origin and segment.topic in self._retention_ms
        )

    def sweep(self, now_ms: int) -> None:
        """Drop fully expired segments without reading them and rewrite partially expired ones.

        This operation is idempotent.
        """
        for stats in list(self._watched):
            cutoff_ms = now_ms - self._retention_ms[stats.segment.topic]
            if stats.oldest_ms >= cutoff_ms:
                continue
            if stats.newest_ms < cutoff_ms or self._has_successor(stats, cutoff_ms):
                stats.segment.origin.withdraw(stats.segment.path)
                self._watched.remove(stats)

    def _has_successor(self, stats: _TimestampStats, cutoff_ms: int) -> bool:
        """If a segment has expired records, republish the unexpired ones and return True.

        The replacement's name is deterministic, so a retry reuses it.
        """
        records = self._topics.spark.read.parquet(stats.segment.path)
        is_expired = col("stamp_ms") < cutoff_ms
        if records.where(is_expired).isEmpty():
            return False
        replacement_name = (
            f"{files.name_of(stats.segment.path).partition('~')[0]}~{cutoff_ms}"
        )
        replacement_segments = self._topics.append(
            records.where(~is_expired), replacement_name
        )
        self.watch(replacement_segments, cutoff_ms, stats.newest_ms)
        return True
