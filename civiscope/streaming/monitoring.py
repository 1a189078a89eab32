"""Monitor streaming queries and log one progress line per micro-batch."""

import logging
import math
import time
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

_POLL_SEC = 0.5

logger = logging.getLogger(__name__)


def _log_batch(progress: StreamingQueryProgress) -> None:
    logger.info(
        "%s: batch %d took %d ms and leaves %d rows in Spark's state store",
        progress.name,
        progress.batchId,
        progress.batchDuration,
        sum(state.numRowsTotal for state in progress.stateOperators),
    )
    if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
        watermark = progress.eventTime["watermark"]
        logger.warning(
            "%s dropped readings that lie behind %s", progress.name, watermark
        )


class _QueryMonitor:
    def __init__(self, query: StreamingQuery):
        self.query = query
        self._logged_until = -1

    def is_running(self) -> bool:
        """Poll for termination, log completed batches, and raise the query's error if it failed."""
        has_terminated = self.query.awaitTermination(_POLL_SEC)
        last_progress = self.query.lastProgress
        if has_terminated or (last_progress and self._is_new(last_progress)):
            for progress in filter(self._is_new, self.query.recentProgress):
                _log_batch(progress)
                self._logged_until = progress.batchId
        return not has_terminated

    def _is_new(self, progress: StreamingQueryProgress) -> bool:
        """Check for an unlogged batch that ran. Idle queries also report batches not yet run."""
        return (
            progress.batchId > self._logged_until and "addBatch" in progress.durationMs
        )


def await_all(
    queries: Sequence[StreamingQuery], timeout_sec: float | None = None
) -> None:
    """Wait for all queries to terminate, or stop them after ``timeout_sec``.

    If one fails, the others are stopped and its error is raised.
    """
    active_monitors, deadline = list(map(_QueryMonitor, queries)), time.monotonic() + (
        timeout_sec or math.inf
    )
    try:
        while active_monitors and time.monotonic() < deadline:
            active_monitors = [
                monitor for monitor in active_monitors if monitor.is_running()
            ]
    finally:
        for monitor in active_monitors:
            monitor.query.stop()
