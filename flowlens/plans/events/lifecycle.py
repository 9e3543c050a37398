"""Task lifecycle analysis from events: cycle times, invalid transitions and handovers between users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import micros_between
from flowlens.operators.joins import skew_join
from flowlens.operators.timelines import Timeline, lag, running_max, running_min
from flowlens.plans.events.tracking import deduplicate_events
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.vocabulary import CLOSING_EVENTS, READY, STARTED

CREATED = "Created"
# Valid source states for each event type's transition.
ALLOWED_SOURCE_STATES = {
    "ACTIVATED": [CREATED],
    "STARTED": [READY],
    "RELEASED": [STARTED],
    "COMPLETED": [STARTED],
    "SKIPPED": [READY, STARTED],
    "ABORTED": [READY, STARTED],
}


def _when_event_type(event_type: str, column: str) -> Column:
    return F.when(F.col("type") == event_type, F.col(column))


def compute_cycle_times(task_event: DataFrame) -> DataFrame:
    """Compute each task's first activation, start and close times, the durations between them, and its start count."""
    closing_event = F.when(
        F.col("type").isin(CLOSING_EVENTS),
        F.struct("log_time", "id", "type", "user_id"),
    )
    milestones = (
        deduplicate_events(task_event)
        .groupBy("task_id")
        .agg(
            F.min(_when_event_type("ACTIVATED", "log_time")).alias("activated_at"),
            F.min(_when_event_type("STARTED", "log_time")).alias("started_at"),
            F.min(closing_event).alias("closing"),
            F.count(_when_event_type("STARTED", "id")).alias("starts"),
        )
    )
    return milestones.select(
        "task_id",
        "activated_at",
        "started_at",
        F.col("closing.log_time").alias("closed_at"),
        F.col("closing.type").alias("closed_as"),
        F.col("closing.user_id").alias("closed_by"),
        micros_between("activated_at", "started_at").alias("wait_micros"),
        micros_between("started_at", "closing.log_time").alias("work_micros"),
        "starts",
    )


def find_violations(task_event: DataFrame) -> DataFrame:
    """Replay events in id order and return the invalid transitions, each with the task's preceding state.

    Invalid events leave the state unchanged. The replay needs no loop: after its first activation, a task is
    Started if and only if its latest start follows its latest release, whether or not those were valid. The
    first closing event that is valid in that open state is terminal.
    """
    timeline = Timeline(task_event, ["task_id"], ["id"])
    replayed = timeline.annotate(
        deduplicate_events(task_event, list(ALLOWED_SOURCE_STATES)),
        activation=running_min(_when_event_type("ACTIVATED", "id"), include_row=False),
        start=running_max(_when_event_type("STARTED", "id"), include_row=False),
        release=running_max(_when_event_type("RELEASED", "id"), include_row=False),
    )
    open_state = (
        F.when(F.col("activation").isNull(), CREATED)
        .when(F.col("start") > F.greatest("activation", "release"), STARTED)
        .otherwise(READY)
    )
    is_valid_close = F.col("type").isin(CLOSING_EVENTS) & _is_valid_transition(
        open_state
    )
    with_closing = timeline.annotate(
        replayed,
        closing=running_min(
            F.when(is_valid_close, F.struct("id", "type")), include_row=False
        ),
    )
    # A closed task's state is named after the event that closed it.
    events = with_closing.withColumn(
        "state_before", F.coalesce(F.initcap("closing.type"), open_state)
    )
    return events.filter(~_is_valid_transition(F.col("state_before"))).select(
        "id", "task_id", "type", "user_id", "state_before"
    )


def _is_valid_transition(state: Column) -> Column:
    transitions = [
        f"{event_type} {source_state}"
        for event_type, source_states in ALLOWED_SOURCE_STATES.items()
        for source_state in source_states
    ]
    return F.concat_ws(" ", "type", state).isin(transitions)


def count_handovers(task_event: DataFrame, task: DataFrame) -> DataFrame:
    """Count consecutive completions by different users in a process instance, as `(source, target, weight)` edges."""
    completions = deduplicate_events(
        task_event.filter(F.col("user_id").isNotNull()), ["COMPLETED"]
    )
    task_instances = (
        rename_task_key(task).select("task_id", "process_instance_id").dropna()
    )
    instance_completions = skew_join(completions, task_instances, "task_id").select(
        "process_instance_id", "id", "user_id"
    )
    with_previous = Timeline(
        instance_completions, ["process_instance_id"], ["id"]
    ).annotate(instance_completions, before=lag("user_id"))
    edges = with_previous.select(
        F.col("before.user_id").alias("source"), F.col("user_id").alias("target")
    )
    return (
        edges.filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
