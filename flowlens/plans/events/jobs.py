"""Task event jobs: business key enrichment, lifecycle analysis and handovers."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.mappers import TASK_EVENT_RECORD, parse_records, record_lines
from flowlens.operators.pagerank import pagerank
from flowlens.plans.events import lifecycle, tracking
from flowlens.plans.events.archive import EventArchive
from flowlens.plans.vocabulary import REQUEST_ID
from flowlens.sources.feeds import open_feed
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.storage.tables import Store


def variable_events(
    spark: SparkSession, source: Source, variable: str = REQUEST_ID
) -> DataFrame:
    """Join each lifecycle event with every stored write of its task's request id."""
    return tracking.join_variable_events(
        *read_tables(spark, source, "task_event", "task_variable"), variable
    )


def variable_events_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    variable: str = REQUEST_ID,
) -> DataFrame:
    """Export all lifecycle events with their request ids as JSON records, and return the parsed export."""
    events = variable_events(spark, source, variable)
    lines = Store(spark, output).export(
        "variable_event_records", record_lines(events, TASK_EVENT_RECORD)
    )
    return parse_records(lines, TASK_EVENT_RECORD).toDF(*events.columns)


def latest_events_per_user(
    spark: SparkSession, source: Source, limit: int = 2
) -> DataFrame:
    """Return each user's latest task events with their request ids."""
    return tracking.get_latest_events_per_user(
        *read_tables(spark, source, "task_event", "task_variable"), limit
    )


def events_with_value_at_time(
    spark: SparkSession, source: Source, variable: str = REQUEST_ID
) -> DataFrame:
    """Return each lifecycle event with its task's request id as of the event time."""
    return tracking.join_values_as_of_event(
        *read_tables(spark, source, "task_event", "task_variable"), variable
    )


def request_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each business request across its tasks, process instances and events."""
    return tracking.summarize_requests(
        *read_tables(spark, source, "task", "task_variable", "task_event")
    )


def task_cycle_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each task's waiting time, working time and number of attempts."""
    return lifecycle.compute_cycle_times(read_table(spark, source, "task_event"))


def lifecycle_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events that violate the task lifecycle."""
    return lifecycle.find_violations(read_table(spark, source, "task_event"))


def handover_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the handover graph to identify the users that processes depend on most."""
    handovers = lifecycle.count_handovers(
        *read_tables(spark, source, "task_event", "task")
    )
    return pagerank(handovers, damping).toDF(
        "user_id", "handed_out", "handed_in", "score"
    )


def task_event_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Merge unread event feed batches into the deduplicated archive and return its daily summary."""
    store = Store(spark, output)
    archive = EventArchive(store)
    for batch in open_feed(store, source, "task_event", feeds).unread(archive.table):
        archive.merge(batch)
    return archive.daily_summary()
