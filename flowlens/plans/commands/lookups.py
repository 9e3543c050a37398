"""Batch lookups for get-task requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.plans.tasks.report import rename_task_key, collect_owner_lists
from flowlens.plans.variables.values import get_latest_task_values

TASK_FIELDS = (
    "description",
    "status",
    "actual_owner_id",
    "process_instance_id",
    "skippable",
)


def look_up_tasks(
    requests: DataFrame,
    task: DataFrame,
    task_variable: DataFrame,
    potential_owner: DataFrame,
) -> DataFrame:
    """Return the task's fields, latest variables and potential owners for each `(seq, container_id, task_id)`.

    A task is `found` only if its container also matches. Responses are built only for requested tasks, and only
    once per task regardless of the number of requests.
    """
    join_keys = ["task_id", "container_id"]
    requested_tasks = rename_task_key(task).join(
        requests.select(join_keys).distinct(), join_keys, "left_semi"
    )
    variables = (
        get_latest_task_values(
            skew_join(task_variable, requested_tasks, "task_id", "left_semi")
        )
        .groupBy("task_id")
        .agg(F.sort_array(F.collect_list(F.struct("name", "value"))).alias("variables"))
    )
    owners = collect_owner_lists(
        skew_join(potential_owner, requested_tasks, "task_id", "left_semi")
    )
    task_details = (
        requested_tasks.join(variables, "task_id", "left")
        .join(owners, "task_id", "left")
        .select(
            *join_keys,
            F.lit(True).alias("found"),
            *TASK_FIELDS,
            F.coalesce("variables", F.array()).alias("variables"),
            F.coalesce("potential_owners", F.array()).alias("potential_owners"),
        )
    )
    responses = skew_join(
        requests.select("seq", *join_keys), task_details, join_keys, "left"
    )
    return responses.drop("container_id").fillna({"found": False})
