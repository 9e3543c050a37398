"""Enrichment of task events with a business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.operators.paging import top_per_key
from flowlens.operators.sequences import max_as_of
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.variables.values import pivot_task_variables
from flowlens.plans.vocabulary import ACTIVE_STATUSES, REQUEST_ID, TRACKED_EVENTS


def deduplicate_events(
    task_event: DataFrame, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct events of the given types. Redeliveries are exact copies, so they are dropped before the shuffle."""
    return (
        task_event
        if event_types is None
        else task_event.filter(F.col("type").isin(list(event_types)))
    ).distinct()


def newest_first() -> list[Column]:
    return [F.desc("log_time"), F.desc("id")]


def join_variable_events(
    task_event: DataFrame,
    task_variable: DataFrame,
    variable_name: str = REQUEST_ID,
    event_types: Sequence[str] = TRACKED_EVENTS,
    first_values: int | None = None,
) -> DataFrame:
    """Join each event with every stored write of its task's variable, including overwritten values.

    Pass the latest values as `task_variable` to get one row per event. If only the top k joined rows are needed,
    with ties within an event broken by value, `first_values=k` gives the same rows at much lower cost
    for tasks with many writes.
    """
    writes = get_variable_writes(task_variable, variable_name)
    if first_values is not None:
        writes = top_per_key(
            writes, ["task_id"], [F.asc_nulls_last("value")], first_values
        ).drop("position")
    return join_events_with_writes(deduplicate_events(task_event, event_types), writes)


def get_variable_writes(task_variable: DataFrame, variable_name: str) -> DataFrame:
    return task_variable.filter(F.col("name") == variable_name).select(
        "task_id", "value"
    )


def join_events_with_writes(events: DataFrame, writes: DataFrame) -> DataFrame:
    return skew_join(writes, events, "task_id").select(
        "task_id", "id", "log_time", "type", "value", "user_id"
    )


def get_latest_events_per_user(
    task_event: DataFrame, task_variable: DataFrame, limit: int
) -> DataFrame:
    """Return the latest `limit` rows of `join_variable_events` for each user."""
    joined = join_variable_events(
        task_event.filter(F.col("user_id").isNotNull()),
        task_variable,
        first_values=limit,
    )
    latest_events = top_per_key(
        joined, ["user_id"], [*newest_first(), F.asc_nulls_last("value")], limit
    )
    return latest_events.select(
        "user_id", "position", "task_id", "id", "log_time", "type", "value"
    )


def join_values_as_of_event(
    task_event: DataFrame, task_variable: DataFrame, variable_name: str
) -> DataFrame:
    """Join each tracked event with the latest write of its task's variable at or before the event time."""
    writes = task_variable.filter(F.col("name") == variable_name).select(
        "task_id",
        F.col("modification_date").alias("log_time"),
        F.struct("id", "value").alias("write"),
    )
    events = max_as_of(
        deduplicate_events(task_event, TRACKED_EVENTS),
        writes,
        ["task_id"],
        "log_time",
        "write",
    )
    return events.select(
        "id",
        "task_id",
        "log_time",
        "type",
        "user_id",
        F.col("write.id").alias("variable_row_id"),
        "write.value",
    )


def summarize_requests(
    task: DataFrame, task_variable: DataFrame, task_event: DataFrame
) -> DataFrame:
    """Aggregate task, process instance, event and user statistics by current request id."""
    requests = pivot_task_variables(task_variable, {REQUEST_ID: "request_id"}).filter(
        F.col("request_id").isNotNull()
    )
    tasks = rename_task_key(task).join(requests, "task_id")
    task_stats = tasks.groupBy("request_id").agg(
        F.count("*").alias("tasks"),
        F.count_if(F.col("status").isin(ACTIVE_STATUSES)).alias("active_tasks"),
        F.count_distinct("process_instance_id").alias("instances"),
    )
    events = skew_join(
        deduplicate_events(task_event), tasks.select("task_id", "request_id"), "task_id"
    )
    event_stats = events.groupBy("request_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.min("log_time").alias("first_event_at"),
        F.max("log_time").alias("last_event_at"),
        F.max_by("type", "id").alias("last_type"),
    )
    return task_stats.join(event_stats, "request_id", "left").fillna(
        {"events": 0, "users": 0}
    )
