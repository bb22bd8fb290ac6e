"""Starting, naming and finishing streaming queries.

Jobs return the :class:`StreamingQuery` they start, so a caller can keep it
running as a service or run it until it has caught up with its inputs:

* ``CATCH_UP`` (``availableNow``) processes everything available when the
  query starts, in as many micro-batches as the sources' rate limits ask for,
  including the final no-data batch that lets watermarks evict state, and
  then stops.
* A processing-time trigger keeps running; :func:`run_until_caught_up` waits
  until all available input is processed and stops it cleanly.

Progress lives in each query's own checkpoint folder, so a stopped query
restarted on the same checkpoint continues exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CATCH_UP: Mapping[str, object] = {"availableNow": True}
EVERY_MINUTE: Mapping[str, object] = {"processingTime": "1 minute"}


def run_until_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Block until ``query`` has processed all available input, then stop it.

    Raises the query's own error if it failed.
    """
    try:
        if query.isActive:
            query.processAllAvailable()
        query.stop()
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
    finally:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def finish(query: StreamingQuery) -> None:
    """Wait for a catch-up (``availableNow``) query to end; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def stamp_arrival(df: DataFrame, column: str = "arrived_at") -> DataFrame:
    """Add the processing time of the micro-batch that reads each row.

    All rows of one batch share the stamp, and stamps never decrease from one
    batch to the next.
    """
    return df.withColumn(column, F.current_timestamp())

