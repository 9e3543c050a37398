"""Latest values of task and process variables.

A variable's latest write is the one with the highest id, regardless of its timestamp. If that write is null, the
variable is null, with no fallback to an older value. Apply value filters after these functions, not before.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.operators.latest import latest_rows, pivot_latest_variables

TASK_VARIABLE_KEY = ["task_id", "name"]
PROCESS_VARIABLE_KEY = ["process_instance_id", "variable_id"]


def get_latest_task_values(task_variable: DataFrame) -> DataFrame:
    """Return `(task_id, name, id, value)` for the latest write of each task variable."""
    return latest_rows(
        task_variable.select(*TASK_VARIABLE_KEY, "id", "value"), TASK_VARIABLE_KEY
    )


def get_latest_process_writes(variable_log: DataFrame) -> DataFrame:
    """Return the full row for the latest write of each process variable."""
    return latest_rows(variable_log, PROCESS_VARIABLE_KEY)


def get_latest_process_values(variable_log: DataFrame) -> DataFrame:
    """`(process_instance_id, variable_id, value)` of the latest write of every process variable."""
    return get_latest_process_writes(variable_log).select(
        *PROCESS_VARIABLE_KEY, "value"
    )


def pivot_task_variables(
    task_variable: DataFrame, columns: Mapping[str, str], id_suffix: str | None = None
) -> DataFrame:
    """Pivot the latest values to one row per `task_id`, with a column for each variable in `columns`."""
    return pivot_latest_variables(task_variable, "task_id", "name", columns, id_suffix)


def pivot_process_variables(
    variable_log: DataFrame, columns: Mapping[str, str], id_suffix: str | None = None
) -> DataFrame:
    """One row per `process_instance_id`, with a column for each variable in `columns`."""
    return pivot_latest_variables(
        variable_log, "process_instance_id", "variable_id", columns, id_suffix
    )


def add_task_variables(
    tasks: DataFrame, task_variable: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add task variables as columns, null where missing. `tasks` must be unique on `task_id`."""
    return tasks.join(pivot_task_variables(task_variable, columns), "task_id", "left")


def add_process_variables(
    tasks: DataFrame, variable_log: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add the variables of each row's own `process_instance_id`, null where absent."""
    return skew_join(
        tasks,
        pivot_process_variables(variable_log, columns),
        "process_instance_id",
        "left",
    )


def union_variable_writes(
    task_variable: DataFrame, variable_log: DataFrame
) -> DataFrame:
    """Union task and process variable writes as `(scope, holder_id, name, id, value)`. Supports streaming inputs."""
    task_writes = task_variable.selectExpr(
        "'task' AS scope", "task_id AS holder_id", "name", "id", "value"
    )
    process_writes = variable_log.selectExpr(
        "'process' AS scope",
        "process_instance_id AS holder_id",
        "variable_id AS name",
        "id",
        "value",
    )
    return task_writes.unionByName(process_writes)


def instance_variables(latest_writes: DataFrame) -> DataFrame:
    """Result mapper that returns one row per instance, with its variables in an array sorted by name."""
    variable = F.struct(F.col("variable_id").alias("name"), "value")
    return latest_writes.groupBy("process_instance_id").agg(
        F.max_by("process_id", "id").alias("process_id"),
        F.max("id").alias("last_id"),
        F.sort_array(F.collect_list(variable)).alias("variables"),
    )
