"""Chronological audit trails for process instances."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.operators.timelines import Timeline, row_number
from flowlens.plans.events.tracking import deduplicate_events
from flowlens.plans.processes.instances import INSTANCE_ID, rename_instance_key
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.vocabulary import NODE_ENTERED, NODE_LEFT
from flowlens.storage.scratch import materialize

TRAIL_INPUTS = (
    "process_instance",
    "task",
    "node_instance_log",
    "variable_log",
    "task_event",
    "task_variable",
)
SORT_COLUMNS = ["logged_at", "source", "source_id"]


def build_audit_trails(
    process_instance: DataFrame,
    task: DataFrame,
    node_instance_log: DataFrame,
    variable_log: DataFrame,
    task_event: DataFrame,
    task_variable: DataFrame,
) -> DataFrame:
    """Return one row per step entry, step exit, task event and variable write of a known instance.

    `source` and `source_id` identify the source table and row. `position` is the zero-based index within the
    instance, ordered by timestamp, `source` and `source_id`. Redelivered task events are deduplicated.
    """
    event_label = F.when(F.col("type") == NODE_ENTERED, "entered").when(
        F.col("type") == NODE_LEFT, "left"
    )
    task_entries = _union_all(
        _to_trail_entries(
            task_variable,
            "task_variable",
            "modification_date",
            "name",
            "task_id",
            "value",
        ),
        _to_trail_entries(
            deduplicate_events(task_event),
            "task_event",
            "log_time",
            "type",
            "task_id",
            "user_id",
        ),
    )
    steps = node_instance_log.withColumn("value", event_label)
    entries = _union_all(
        _to_trail_entries(
            steps, "node_instance_log", "log_date", "node_name", INSTANCE_ID, "value"
        ),
        _to_trail_entries(
            variable_log,
            "variable_log",
            "log_date",
            "variable_id",
            INSTANCE_ID,
            "value",
        ),
        materialize(
            skew_join(
                task_entries,
                rename_task_key(task).select("task_id", INSTANCE_ID).dropna(),
                "task_id",
            )
        ),
    )
    numbered = Timeline(entries, [INSTANCE_ID], SORT_COLUMNS).annotate(
        entries, number=row_number()
    )
    matched = skew_join(
        numbered,
        rename_instance_key(process_instance).select(INSTANCE_ID),
        INSTANCE_ID,
        "left_semi",
    )
    position = (F.col("number") - 1).alias("position")
    return matched.select(
        INSTANCE_ID, position, *SORT_COLUMNS, "task_id", "name", "value", "user_id"
    )


def _to_trail_entries(
    df: DataFrame, source: str, time_col: str, name_col: str, *extra_cols: str
) -> DataFrame:
    source_exprs = f"'{source}' AS source", "id AS source_id"
    return df.selectExpr(
        f"{time_col} AS logged_at", *source_exprs, f"{name_col} AS name", *extra_cols
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
