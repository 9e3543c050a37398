"""Variable jobs: latest values, pivots and change history."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import latest, projection
from flowlens.operators.mappers import MAPPERS
from flowlens.plans import periods
from flowlens.plans.variables import history, values
from flowlens.plans.variables.refresh import ReportVariablesTable
from flowlens.plans.vocabulary import (
    REPORT_PROCESS_VARIABLES,
    REPORT_TASK_VARIABLES,
    REQUEST_ID,
)
from flowlens.sources.feeds import open_feed
from flowlens.sources.fingerprints import fingerprint
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.storage.tables import Store

DECISION_VARIABLES = {**REPORT_TASK_VARIABLES, "decision": "decision"}
APPLICATION_VARIABLES = {
    "amount": "amount",
    "riskScore": "risk_score",
    "wantedBy": "wanted_by",
    "channel": "channel",
}
APPLICATION_TYPES = {
    "processInstanceId": "NUMBER",
    "amount": "NUMBER",
    "riskScore": "NUMBER",
    "wantedBy": "DATE",
    "channel": "LABEL",
}

MAPPERS.register("InstanceVariables", values.instance_variables)


def latest_task_variables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Upsert batches of task variable writes into a stored table of latest values.

    The write with the highest id is kept, so batches may arrive out of order or more than once.
    """
    store = Store(spark, output)
    table = store.upsert_table(
        "latest_task_variables",
        partial(latest.latest_rows, keys=values.TASK_VARIABLE_KEY),
    )
    for batch in open_feed(store, source, "task_variable", feeds).unread(table):
        table.upsert(values.get_latest_task_values(batch))
    return table.read()


def latest_process_variables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store the latest value of every process variable, and publish it as `latest_process_variables`."""
    input_fingerprint = fingerprint(spark, source, ["variable_log"])
    latest_values = values.get_latest_process_values(
        read_table(spark, source, "variable_log")
    )
    return Store(spark, output).publish(
        "latest_process_variables", latest_values, input_fingerprint
    )


def latest_variable_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full history row for the latest write of each process variable."""
    return values.get_latest_process_writes(read_table(spark, source, "variable_log"))


def variables_to_columns(
    spark: SparkSession,
    source: Source,
    variables: Mapping[str, str] = DECISION_VARIABLES,
) -> DataFrame:
    """Pivot the requested variables into columns, with one row per task that has at least one of them."""
    return values.pivot_task_variables(
        read_table(spark, source, "task_variable"), variables
    )


def with_task_variables(
    spark: SparkSession,
    source: Source,
    variables: Mapping[str, str] = REPORT_TASK_VARIABLES,
) -> DataFrame:
    """Return every task with the latest values of its task variables."""
    task, task_variable = read_tables(spark, source, "task", "task_variable")
    return values.add_task_variables(
        task.select(F.col("id").alias("task_id"), "status"), task_variable, variables
    )


def with_process_variables(
    spark: SparkSession,
    source: Source,
    variables: Mapping[str, str] = REPORT_PROCESS_VARIABLES,
) -> DataFrame:
    """Return every task with the latest values of its process instance's variables."""
    task, variable_log = read_tables(spark, source, "task", "variable_log")
    tasks = task.select(F.col("id").alias("task_id"), "process_instance_id")
    return values.add_process_variables(tasks, variable_log, variables)


def typed_projection(
    spark: SparkSession,
    source: Source,
    variables: Mapping[str, str] = APPLICATION_VARIABLES,
    types: Mapping[str, str] = APPLICATION_TYPES,
) -> DataFrame:
    """Return every instance in the variable history with the requested variables cast to their declared types."""
    variable_log = read_table(spark, source, "variable_log")
    pivoted = latest.pivot_latest_variables(
        variable_log, *values.PROCESS_VARIABLE_KEY, variables, all_keys=True
    )
    return projection.typed_projection(pivoted, types)


def map_result(
    spark: SparkSession, source: Source, mapper: str = "InstanceVariables"
) -> DataFrame:
    """Apply the named result mapper to the latest process variables."""
    return MAPPERS.apply(mapper, latest_variable_rows(spark, source))


def task_view_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str = periods.LAST_MONTH_START,
) -> DataFrame:
    """Merge new variable writes into the report's stored variable columns, and return the tasks that changed."""
    return ReportVariablesTable(Store(spark, output)).refresh(source, since)


def request_id_changes(
    spark: SparkSession, source: Source, variable: str = REQUEST_ID
) -> DataFrame:
    """Return every change to a task's request id, with the old and new values."""
    return history.find_value_changes(
        read_table(spark, source, "task_variable"), variable
    )


def variable_value_periods(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compact the process variable history into a stored table of validity periods."""
    validity_periods = history.build_validity_periods(
        read_table(spark, source, "variable_log")
    )
    return Store(spark, output).save("variable_value_periods", validity_periods)


def stage_durations(
    spark: SparkSession, source: Source, variable: str = "stage"
) -> DataFrame:
    """Summarize how long instances spend in each process stage and how many are currently in it."""
    return history.summarize_value_durations(
        read_table(spark, source, "variable_log"), variable
    )


def variable_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile all task and process variables to help choose a report's columns and types."""
    return history.profile_variables(
        values.union_variable_writes(
            *read_tables(spark, source, "task_variable", "variable_log")
        )
    )
