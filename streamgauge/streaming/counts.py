"""Track how many messages a streaming query has read and rejected."""

import logging
import threading
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

# Observation name for a query's counts of read and rejected messages.
DECODING_METRICS = "decoding"

_TIMEOUT_SECONDS = 60

log = logging.getLogger(__name__)


class MessageCountListener(StreamingQueryListener):
    """Listens to the query called `name` until it terminates, and logs each batch's reject counts.

    Spark retains only a query's most recent progress updates, so counts are accumulated as they arrive.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._streams, self._name = spark.streams, name
        self._run_id = None
        self._counts: Counter[str] = Counter()
        self._last_batch = -1
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            progress.name != self._name
            or DECODING_METRICS not in progress.observedMetrics
        ):
            return
        counts = progress.observedMetrics[DECODING_METRICS].asDict()
        rejects = {
            reason: count for reason, count in counts.items() if reason != "messages"
        }
        if any(rejects.values()):
            log.warning(
                "%s, batch %d of %d messages: %s",
                self._name,
                progress.batchId,
                counts["messages"],
                rejects,
            )
        with self._changed:
            self._counts.update(counts)
            self._last_batch = progress.batchId
            self._changed.notify_all()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)

    def so_far(self, query: StreamingQuery) -> Counter[str]:
        """Return the totals for all completed batches of `query`, waiting for the latest asynchronous progress event."""
        batch_ids = (
            progress.batchId
            for progress in query.recentProgress
            if DECODING_METRICS in progress.observedMetrics
        )
        latest_batch_id = max(batch_ids, default=-1)
        with self._changed:
            if not self._changed.wait_for(
                lambda: self._last_batch >= latest_batch_id, _TIMEOUT_SECONDS
            ):
                log.error(
                    "%s: the counts after batch %d have not arrived",
                    self._name,
                    self._last_batch,
                )
            return self._counts.copy()
