"""Detect tasks whose stored status is inconsistent with their history, for example after a partially failed commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.vocabulary import (
    ACTIVE_STATUSES,
    CLOSED_STATUSES,
    NODE_LEFT,
    STATUS_AFTER_EVENT,
    SUSPENDED,
)


def find_state_conflicts(
    task: DataFrame,
    task_event: DataFrame,
    node_instance_log: DataFrame,
    process_instance: DataFrame,
) -> DataFrame:
    """Return tasks with at least one conflict, along with the compared states and a flag per conflict type.

    - `event_conflict`: the latest status-setting event implies a different status. Suspending a task emits no event.
    - `step_conflict`: the task is closed but its step was never exited, or it is open but its step was exited.
    - `instance_conflict`: the task is open but its process instance has ended.

    Missing history is not treated as a conflict.
    """
    status_by_event = F.create_map(
        *(F.lit(item) for pair in STATUS_AFTER_EVENT.items() for item in pair)
    )
    status_events = task_event.filter(F.col("type").isin(list(STATUS_AFTER_EVENT)))
    latest_statuses = status_events.groupBy("task_id").agg(
        status_by_event[F.max_by("type", "id")].alias("event_status")
    )
    steps = node_instance_log.groupBy("work_item_id").agg(
        F.bool_or(F.col("type") == NODE_LEFT).alias("step_left")
    )
    instances = process_instance.selectExpr(
        "id AS process_instance_id", "active AS instance_active"
    )
    tasks = skew_join(
        rename_task_key(task).join(latest_statuses, "task_id", "left"),
        steps,
        "work_item_id",
        "left",
    )
    task_states = skew_join(tasks, instances, "process_instance_id", "left")

    status = F.col("status")
    event_status = F.col("event_status")
    is_closed = status.isin(CLOSED_STATUSES)
    is_valid_suspension = (status == SUSPENDED) & event_status.isin(ACTIVE_STATUSES)
    conflicts = {
        "event_conflict": (event_status != status) & ~is_valid_suspension,
        "step_conflict": F.col("step_left") != is_closed,
        "instance_conflict": ~is_closed & ~F.col("instance_active"),
    }
    flags = [
        condition.eqNullSafe(True).alias(name) for name, condition in conflicts.items()
    ]
    flagged_tasks = task_states.select(
        "task_id", status, event_status, "step_left", "instance_active", *flags
    )
    return flagged_tasks.filter(" OR ".join(conflicts))
