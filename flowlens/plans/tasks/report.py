"""Build the task report by joining tasks to their dates, latest variable values and owners."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.plans.variables.values import add_process_variables, add_task_variables
from flowlens.plans.vocabulary import (
    ACTIVE_STATUSES,
    REPORT_PROCESS_VARIABLES,
    REPORT_TASK_VARIABLES,
    REQUEST_ID,
)

REPORT_INPUTS = (
    "task",
    "audit_task",
    "node_instance_log",
    "task_variable",
    "variable_log",
    "potential_owner",
)
# Clients read columns by position, so the standard variables must keep this order. Additional variables follow them.
STANDARD_VARIABLE_ORDER = (
    "task_type",
    "request_id",
    "facility_id",
    "party_id",
    "stage",
    "overview",
    "counter",
)


def rename_task_key(task: DataFrame) -> DataFrame:
    """Rename the task table's `id` to `task_id` to match the join key in the other tables."""
    return task.withColumnRenamed("id", "task_id")


def get_active_tasks(task: DataFrame) -> DataFrame:
    return rename_task_key(task).filter(F.col("status").isin(ACTIVE_STATUSES))


def get_latest_audit_dates(audit_task: DataFrame) -> DataFrame:
    """Return the latest `due_date` and the latest `last_modification_date` for each `task_id`."""
    return audit_task.groupBy("task_id").agg(
        F.max("due_date").alias("due_date"),
        F.max("last_modification_date").alias("last_modification_date"),
    )


def get_latest_sla_dates(node_instance_log: DataFrame) -> DataFrame:
    """Return the latest `sla_due_date` for each `work_item_id`."""
    work_item_nodes = node_instance_log.filter(F.col("work_item_id").isNotNull())
    return work_item_nodes.groupBy("work_item_id").agg(
        F.max("sla_due_date").alias("sla_due_date")
    )


def collect_owner_lists(potential_owner: DataFrame) -> DataFrame:
    """Collect a sorted `potential_owners` array for each `task_id`, preserving duplicates."""
    return potential_owner.groupBy("task_id").agg(
        F.sort_array(F.collect_list("entity_id")).alias("potential_owners")
    )


def concat_owners(potential_owner: DataFrame) -> DataFrame:
    """Concatenate each array from `collect_owner_lists` into a comma-separated string."""
    return collect_owner_lists(potential_owner).withColumn(
        "potential_owners", F.array_join("potential_owners", ", ")
    )


def get_report_columns(
    task_variables: Mapping[str, str] = REPORT_TASK_VARIABLES,
    process_variables: Mapping[str, str] = REPORT_PROCESS_VARIABLES,
) -> list[str]:
    variable_columns = [*task_variables.values(), *process_variables.values()]
    return [
        "task_id",
        "description",
        *(column for column in STANDARD_VARIABLE_ORDER if column in variable_columns),
        *(
            column
            for column in variable_columns
            if column not in STANDARD_VARIABLE_ORDER
        ),
        "sla_due_date",
        "due_date",
        "last_modification_date",
        "status",
        "actual_owner",
        "potential_owners",
    ]


def task_report(
    task: DataFrame,
    audit_task: DataFrame,
    node_instance_log: DataFrame,
    task_variable: DataFrame,
    variable_log: DataFrame,
    potential_owner: DataFrame,
    task_variables: Mapping[str, str] = REPORT_TASK_VARIABLES,
    process_variables: Mapping[str, str] = REPORT_PROCESS_VARIABLES,
    one_row_per_task: bool = False,
) -> DataFrame:
    """Build the report with one row per combination of task, audit row and node row.

    Tasks with no audit rows or no node rows are dropped. With `one_row_per_task`, each task appears once with its
    latest dates. Each history table is read and shuffled once, regardless of how many variables are requested.
    """
    audits = get_latest_audit_dates(audit_task) if one_row_per_task else audit_task
    nodes = (
        get_latest_sla_dates(node_instance_log)
        if one_row_per_task
        else node_instance_log
    )
    variable_mappings = task_variables, process_variables
    report_df = join_report_inputs(
        task,
        audits,
        nodes,
        task_variable,
        variable_log,
        potential_owner,
        *variable_mappings
    )
    return report_df.select(get_report_columns(*variable_mappings))


def build_report_options(
    task_variables: Mapping[str, str] = REPORT_TASK_VARIABLES,
    process_variables: Mapping[str, str] = REPORT_PROCESS_VARIABLES,
    one_row_per_task: bool = False,
) -> dict:
    """Return the `task_report` options in the format stored with the published report."""
    return {
        "task_variables": dict(task_variables),
        "process_variables": dict(process_variables),
        "one_row_per_task": one_row_per_task,
    }


def join_report_inputs(
    task: DataFrame,
    audit_task: DataFrame,
    node_instance_log: DataFrame,
    task_variable: DataFrame,
    variable_log: DataFrame,
    potential_owner: DataFrame | None,
    task_variables: Mapping[str, str],
    process_variables: Mapping[str, str],
) -> DataFrame:
    """Join the report's input tables. All joins on `task_id` run first so that they share one shuffle."""
    tasks = rename_task_key(task).withColumnRenamed("actual_owner_id", "actual_owner")
    if task_variables:
        tasks = add_task_variables(tasks, task_variable, task_variables)
    if potential_owner is not None:
        tasks = tasks.join(concat_owners(potential_owner), "task_id", "left")
    tasks = tasks.join(audit_task, "task_id")
    if process_variables:
        tasks = add_process_variables(tasks, variable_log, process_variables)
    return skew_join(
        tasks, node_instance_log.select("work_item_id", "sla_due_date"), "work_item_id"
    )


def compute_deadlines(
    task: DataFrame, audit_task: DataFrame, node_instance_log: DataFrame
) -> DataFrame:
    """Return one row per task that has audit and node rows, with its dates and the earlier of its two deadlines."""
    tasks_with_dates = rename_task_key(task).join(
        get_latest_audit_dates(audit_task), "task_id"
    )
    return skew_join(
        tasks_with_dates, get_latest_sla_dates(node_instance_log), "work_item_id"
    ).select(
        "task_id",
        "status",
        "due_date",
        "last_modification_date",
        "sla_due_date",
        F.least("due_date", "sla_due_date").alias("first_deadline"),
    )


def build_work_list(
    task: DataFrame,
    audit_task: DataFrame,
    task_variable: DataFrame,
    variable_log: DataFrame,
    potential_owner: DataFrame,
) -> DataFrame:
    """Return one row per active task with its request id, stage, last modification date and owners."""
    active_tasks = get_active_tasks(task)
    # Few tasks are active, so filter with semi-joins before the more expensive aggregations.
    tasks = add_task_variables(
        active_tasks,
        skew_join(task_variable, active_tasks, "task_id", "left_semi"),
        {REQUEST_ID: "request_id"},
    )
    tasks = tasks.join(
        concat_owners(skew_join(potential_owner, active_tasks, "task_id", "left_semi")),
        "task_id",
        "left",
    )
    tasks = tasks.join(get_latest_audit_dates(audit_task), "task_id", "left")
    return add_process_variables(tasks, variable_log, {"stage": "stage"}).select(
        "task_id",
        "status",
        "request_id",
        "stage",
        "last_modification_date",
        F.col("actual_owner_id").alias("actual_owner"),
        "potential_owners",
    )
