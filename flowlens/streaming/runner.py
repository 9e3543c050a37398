"""Shared streaming utilities: checkpoints, triggers and event time."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.times import timestamp_literal, micros_between, to_timestamp_ntz
from flowlens.session import get_single_machine_defaults, temporary_defaults
from flowlens.storage.scratch import materialize
from flowlens.storage.tables import Store

# Returns a snapshot of a table as of the time of the call.
Lookup = Callable[[], DataFrame]

STATE_DEFAULTS = {
    # State grows with the number of tasks, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The watermark starts at the Unix epoch and drops earlier rows, such as those from a server whose clock was reset.
# Event time is therefore measured from this origin instead.
CLOCK_ORIGIN = "0001-01-01"

_QUERY_START_LOCK = threading.Lock()


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    handle_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "update",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `handle_batch` with each batch and its tag. The last batch may be retried on restart.

    With an `interval` such as "1 minute", the query runs until it is stopped. Otherwise it terminates after
    processing all available data.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, batch_id: handle_batch(batch, f"batch {batch_id}"))
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on startup and opens one state store per shuffle partition.
    defaults = {
        **STATE_DEFAULTS,
        **get_single_machine_defaults(store.spark),
        **(settings or {}),
    }
    with _QUERY_START_LOCK, temporary_defaults(store.spark, defaults):
        return triggered_writer.start()


def make_static_lookup(lookup: Lookup, interval: str | None) -> Lookup:
    """Return the lookup for a stream-static join: reloaded per batch if `interval` is set, else materialized once."""
    if interval:
        return lookup
    snapshot = materialize(lookup())
    return lambda: snapshot


@contextmanager
def computed(batch: DataFrame) -> Iterator[None]:
    """Fully materialize a batch once and keep it cached for the duration of the context.

    Spark only commits a batch's state when the batch is consumed, which a skipped write or a join with an empty
    table would not do.
    """
    batch.persist()
    try:
        batch.count()
        yield
    finally:
        batch.unpersist()


def event_time(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` column to an event-time column that supports watermarks."""
    return F.timestamp_micros(
        micros_between(timestamp_literal(CLOCK_ORIGIN), timestamp)
    )


def from_event_time(timestamp: Column | str) -> Column:
    """Convert a column produced by `event_time` back to `timestamp_ntz`."""
    return to_timestamp_ntz(timestamp, CLOCK_ORIGIN)
