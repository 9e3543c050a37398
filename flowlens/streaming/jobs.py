"""Streaming jobs: each runs a query over a feed directory or a replay of the source and returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.session import run_in_parallel
from flowlens.sources.feeds import Feed, open_feed
from flowlens.sources.fingerprints import fingerprint
from flowlens.sources.history import Source, read_table
from flowlens.sources.replays import Backlog, ReplayFeed
from flowlens.storage.tables import Store
from flowlens.streaming.commands import CommandOutcomeSink
from flowlens.streaming.events import LatestUserEventsSink
from flowlens.streaming.fleet import InventorySink, LogLevelsSink
from flowlens.streaming.requests import (
    DEFAULT_SPREAD,
    UNBOUNDED_WATERMARK_DELAY,
    EventVariableJoin,
    RequestActivitySink,
    VariableEventsSink,
)
from flowlens.streaming.tasks import OpenTasksSink, OverdueAlertsSink
from flowlens.streaming.variables import LatestVariablesSink

DEFAULT_LIFETIME = "366 days"


def stream_latest_variables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest value of every task and process variable as writes arrive."""
    store = Store(spark, output)
    sink = LatestVariablesSink(store)
    inputs = [
        open_feed(store, source, table, feeds)
        for table in ("task_variable", "variable_log")
    ]
    _run_query(store, "latest_variables", sink.start, inputs, interval)
    return sink.read()


def stream_variable_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
    delay: str | None = None,
    lifetime: str | None = None,
    spread: int = DEFAULT_SPREAD,
) -> DataFrame:
    """Emit deduplicated task lifecycle events, joined to their request ids, as they arrive.

    A request id may arrive before or after its task's events. Variables are read from the source if they have no feed.
    """
    join_limits = _resolve_join_limits(delay, lifetime, interval)
    store = Store(spark, output)
    events, writes = (
        open_feed(store, source, table, feeds)
        for table in ("task_event", "task_variable")
    )
    if fixed_writes := feeds is None or not writes.exists():
        writes = ReplayFeed(spark, source, "task_variable", deliveries=1)
    sink = VariableEventsSink(
        store, EventVariableJoin(*join_limits, spread, fixed_writes)
    )
    _run_query(store, "variable_events", sink.start, [events, writes], interval)
    return sink.read()


def stream_request_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
    delay: str | None = None,
    lifetime: str | None = None,
    spread: int = DEFAULT_SPREAD,
) -> DataFrame:
    """Track each user's latest activity per business request. Events and request ids may arrive in any order."""
    join_limits = _resolve_join_limits(delay, lifetime, interval)
    store = Store(spark, output)
    sink = RequestActivitySink(store, EventVariableJoin(*join_limits, spread))
    inputs = [
        open_feed(store, source, table, feeds)
        for table in ("task_event", "task_variable")
    ]
    _run_query(store, "request_activity", sink.start, inputs, interval)
    return sink.read()


def stream_latest_events_per_user(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
    limit: int = 2,
) -> DataFrame:
    """Maintain each user's latest task events, with their current request ids, as events arrive."""
    store = Store(spark, output)
    sink = LatestUserEventsSink(
        store, partial(read_table, spark, source, "task_variable"), limit
    )
    _run_query(
        store,
        "newest_user_events",
        sink.start,
        [open_feed(store, source, "task_event", feeds)],
        interval,
    )
    return sink.read()


def stream_open_tasks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of open tasks and their business keys from the event and variable streams."""
    store = Store(spark, output)
    sink = OpenTasksSink(store)
    inputs = [
        open_feed(store, source, table, feeds)
        for table in ("task_event", "task_variable")
    ]
    _run_query(store, "open_tasks", sink.start, inputs, interval)
    return sink.read()


def stream_overdue_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise an alert when a task is still open past its due date, and retract it if a late event clears the task."""
    store = Store(spark, output)
    sink = OverdueAlertsSink(store)
    get_version = partial(fingerprint, spark, source, ["audit_task"])
    start = partial(
        sink.start,
        audit_task=partial(read_table, spark, source, "audit_task"),
        version=get_version,
    )
    _run_query(
        store,
        "overdue_alerts",
        start,
        [open_feed(store, source, "task_event", feeds)],
        interval,
    )
    return sink.read()


def stream_task_commands(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Process start, complete and skip commands as they arrive, tracking each task's status across batches."""
    store = Store(spark, output)
    lookups = (
        partial(read_table, spark, source, table)
        for table in ("task", "potential_owner", "membership")
    )
    sink = CommandOutcomeSink(store, *lookups)
    _run_query(
        store,
        "task_commands",
        sink.start,
        [open_feed(store, source, "task_command", feeds)],
        interval,
    )
    return sink.read()


def stream_log_levels(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
    window: str = "5 minutes",
    delay: str | None = None,
) -> DataFrame:
    """Count log records, warnings, errors and failed commits per server and time window as logs arrive."""
    delay = _resolve_watermark_delay(delay, interval)
    store = Store(spark, output)
    sink = LogLevelsSink(store)
    start = partial(sink.start, window=window, delay=delay)
    _run_query(
        store,
        "log_levels",
        start,
        [open_feed(store, source, "log_line", feeds)],
        interval,
    )
    return sink.read()


def stream_inventory(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the table of deployed containers as the servers are polled."""
    store = Store(spark, output)
    sink = InventorySink(store)
    _run_query(
        store,
        "inventory",
        sink.start,
        [open_feed(store, source, "http_response", feeds)],
        interval,
    )
    return sink.read()


def _run_query(
    store: Store,
    name: str,
    start: Callable[..., StreamingQuery],
    inputs: list[Feed | ReplayFeed],
    interval: str | None,
) -> None:
    """Run a query until all available input is processed or, if `interval` is set, until it is stopped."""
    if interval and (
        missing_feeds := [feed.table for feed in inputs if isinstance(feed, ReplayFeed)]
    ):
        raise ValueError(
            f"a live query needs a feed of {' and '.join(missing_feeds)}; to follow a source, run the job again"
        )

    def resolve_source(feed: Feed | ReplayFeed) -> Feed | Backlog:
        return (
            feed.backlog(store.path(f"replays/{name}"))
            if isinstance(feed, ReplayFeed)
            else feed
        )

    sources = run_in_parallel(store.spark, resolve_source, inputs)
    start(
        *(source.stream() for source in sources), interval=interval
    ).awaitTermination()
    for source in sources:
        if isinstance(source, Backlog):
            source.finish()


def _resolve_join_limits(
    delay: str | None, lifetime: str | None, interval: str | None
) -> tuple[str, str | None]:
    return _resolve_watermark_delay(delay, interval), lifetime or (
        DEFAULT_LIFETIME if delay else None
    )


def _resolve_watermark_delay(delay: str | None, interval: str | None) -> str:
    if interval and not delay:
        raise ValueError(
            'a live query needs a delay, such as "30 days", after which it may forget its state'
        )
    return delay or UNBOUNDED_WATERMARK_DELAY
