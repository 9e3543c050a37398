"""Evaluation of start, complete and skip commands in `seq` order.

`start` transitions Ready to Started, `complete` Started to Completed, and `skip` Ready or Started to Skipped.
Rejected commands have no effect. The state machine is acyclic, so two commands determine a task's history: its
first valid start and its first valid terminal command. Both are running minimums, so no per-task loop is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.operators.timelines import Timeline, running_min
from flowlens.plans.tasks.access import is_permitted, add_offered_flag
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.vocabulary import (
    ACTIVE_STATUSES,
    COMPLETED,
    READY,
    SKIPPED,
    STARTED,
)

START = "start"
COMPLETE = "complete"
SKIP = "skip"
ACTIONS = [START, COMPLETE, SKIP]
OK = "ok"
NOT_FOUND = "not_found"
DENIED = "denied"
NOT_SKIPPABLE = "not_skippable"
BAD_STATUS = "bad_status"


def evaluate_commands(
    commands: DataFrame,
    task: DataFrame,
    potential_owner: DataFrame,
    membership: DataFrame,
) -> DataFrame:
    """Add `outcome` and `new_status` to each start, complete and skip command; other commands are dropped.

    `outcome` is the first failed check, in the order `not_found`, `denied`, `not_skippable`, `bad_status`,
    or `ok` if all pass. `new_status` is the task's status after the command, or null if the task was not found.
    """
    action = F.col("action")
    status = F.col("status")
    seq = F.col("seq")
    commands = commands.filter(action.isin(ACTIONS))
    timeline = Timeline(commands, ["task_id"], ["seq"])
    prechecked = timeline.prepare(
        _precheck_commands(commands, task, potential_owner, membership)
    )

    passes_precheck = F.col("refusal").isNull()
    is_valid_start = passes_precheck & (action == START) & (status == READY)
    with_start = timeline.annotate(
        prechecked, start_seq=running_min(F.when(is_valid_start, seq))
    )
    is_started = (status == STARTED) | F.col("start_seq").isNotNull()
    is_valid_end = passes_precheck & (
        (action == SKIP) | ((action == COMPLETE) & is_started)
    )
    with_end = timeline.annotate(
        with_start, ending=running_min(F.when(is_valid_end, F.struct(seq, action)))
    )

    is_accepted = seq == F.coalesce("ending.seq", "start_seq")
    new_status = (
        F.when(status.isNull(), None)
        .when(F.col("ending.action") == SKIP, SKIPPED)
        .when(F.col("ending.action") == COMPLETE, COMPLETED)
        .when(is_started, STARTED)
        .otherwise(status)
    )
    outcome = F.coalesce("refusal", F.when(is_accepted, OK).otherwise(BAD_STATUS))
    return with_end.select(
        *commands.columns, outcome.alias("outcome"), new_status.alias("new_status")
    )


def http_status(outcome: Column) -> Column:
    """Map an outcome to the HTTP status code returned by a server's task endpoint."""
    return F.when(outcome == OK, 201).when(outcome == NOT_FOUND, 404).otherwise(500)


def _precheck_commands(
    commands: DataFrame,
    task: DataFrame,
    potential_owner: DataFrame,
    membership: DataFrame,
) -> DataFrame:
    """Add the task's initial `status` and any rejection reason (`refusal`) that is independent of earlier commands."""
    tasks = rename_task_key(task).select(
        "task_id", "container_id", "status", "skippable", "actual_owner_id"
    )
    joined = skew_join(
        add_offered_flag(commands, potential_owner, membership),
        tasks,
        ["task_id", "container_id"],
        "left",
    )
    rejection_reason = (
        F.when(F.col("status").isNull(), NOT_FOUND)
        .when(~is_permitted(), DENIED)
        .when((F.col("action") == SKIP) & ~F.col("skippable"), NOT_SKIPPABLE)
        .when(~F.col("status").isin(ACTIVE_STATUSES), BAD_STATUS)
    )
    return joined.select(*commands.columns, "status", rejection_reason.alias("refusal"))
