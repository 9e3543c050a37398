"""An incrementally refreshed table of each task's report variables. Only changed rows are rewritten.

Each value is stored with the id of the write that produced it and is replaced only by a write with a higher id, so
late, duplicate and arbitrarily dated writes are safe. A refresh consumes only writes it has not yet processed.
"""

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import timestamp_literal
from flowlens.operators.joins import skew_join
from flowlens.operators.latest import latest_rows
from flowlens.plans.variables.values import (
    pivot_process_variables,
    pivot_task_variables,
)
from flowlens.plans.vocabulary import REPORT_PROCESS_VARIABLES, REPORT_TASK_VARIABLES
from flowlens.session import run_in_parallel
from flowlens.sources.history import Source, read_table
from flowlens.sources.replays import ReplayFeed
from flowlens.storage.scratch import Workspace
from flowlens.storage.tables import TOMBSTONE_COLUMN, WRITTEN_IN_COLUMN, Store

WRITE_ID_SUFFIX = "_write_id"
# Maps each variable history table to its (task or instance key column, timestamp column).
VARIABLE_HISTORY_COLUMNS = {
    "task_variable": ("task_id", "modification_date"),
    "variable_log": ("process_instance_id", "log_date"),
}


class ReportVariablesTable:
    """Maintains the `report_variables` table (one row per task) and its change log, `report_variable_changes`."""

    def __init__(
        self,
        store: Store,
        task_variables: Mapping[str, str] = REPORT_TASK_VARIABLES,
        process_variables: Mapping[str, str] = REPORT_PROCESS_VARIABLES,
    ):
        self.table = store.upsert_table(
            "report_variables",
            partial(latest_rows, keys=["task_id"], order=WRITTEN_IN_COLUMN),
        )
        self._changes = store.upsert_table(
            "report_variable_changes", _compute_net_changes
        )
        self._task_variables = task_variables
        self._process_variables = process_variables
        self._columns = [*task_variables.values(), *process_variables.values()]

    def refresh(self, source: Source, since: str) -> DataFrame:
        """Merge unprocessed tasks and writes from the source, and return the tasks whose values have changed.

        `since` is the start of the reporting period: changes accumulate across refreshes with the same `since`.
        Tasks missing from the table (all of them on the initial load) are first inserted with their values from
        before `since`.
        """
        spark = self.table.spark
        checkpoint_path = f"{self.table.path}/replays"
        replays = [
            ReplayFeed(spark, source, table, deliveries=1)
            for table in ("task", *VARIABLE_HISTORY_COLUMNS)
        ]
        backlogs = run_in_parallel(
            spark, lambda replay: replay.backlog(checkpoint_path), replays
        )
        task, *new_writes = (backlog.rows() for backlog in backlogs)
        tasks = task.select(F.col("id").alias("task_id"), "process_instance_id")
        baseline_filters = [
            F.col(time_col) < timestamp_literal(since)
            for _, time_col in VARIABLE_HISTORY_COLUMNS.values()
        ]
        with Workspace() as workspace:
            if is_initial_load := not self.table.exists():
                new_task_histories, missing_tasks = new_writes, tasks
                pending_writes = [
                    writes.filter(~is_baseline)
                    for writes, is_baseline in zip(new_writes, baseline_filters)
                ]
            else:
                # Materialize the new rows so Spark knows how few there are and filters the scans by their join keys.
                tasks = workspace.store(tasks)
                new_task_histories = [
                    skew_join(
                        read_table(spark, source, table),
                        tasks.select(join_key).distinct(),
                        join_key,
                        "left_semi",
                    )
                    for table, (join_key, _) in VARIABLE_HISTORY_COLUMNS.items()
                ]
                missing_tasks = tasks.join(
                    self.table.read(among=tasks.select("task_id")),
                    "task_id",
                    "left_anti",
                )
                pending_writes = [
                    workspace.store(new.union(history))
                    for new, history in zip(new_writes, new_task_histories)
                ]
            baseline_writes = (
                writes.filter(is_baseline)
                for writes, is_baseline in zip(new_task_histories, baseline_filters)
            )
            self.table.upsert(
                self._with_writes(missing_tasks, *baseline_writes, prefix="")
            )
            stored = (
                self.table.read()
                if is_initial_load
                else self._holders_of(*pending_writes)
            )
            self._apply(workspace.store(self._updates(stored, *pending_writes)), since)
        for backlog in backlogs:
            backlog.finish()
        return self.changed_tasks(since)

    def changed_tasks(self, since: str) -> DataFrame:
        """Return the tasks whose values changed in the reporting period, reading only the change log."""
        changes = self._changes.read().filter(
            F.col("since") == timestamp_literal(since)
        )
        num_changed = sum(
            (~F.col("after")[name].eqNullSafe(F.col("before")[name])).cast("int")
            for name in self._columns
        )
        return changes.select(
            "task_id", "after.*", num_changed.alias("changed_columns")
        ).filter("changed_columns > 0")

    def _holders_of(
        self, task_variable: DataFrame, variable_log: DataFrame
    ) -> DataFrame:
        """Return the stored tasks affected by the writes, directly or through their process instance."""
        direct_matches = self.table.read(
            among=task_variable.select("task_id").distinct()
        )
        return direct_matches.union(
            self.table.read(among=variable_log.select("process_instance_id").distinct())
        ).distinct()

    def _apply(self, updates: DataFrame, since: str) -> None:
        """Upsert the updates, writing the change log first so that an interrupted run cannot lose changes."""
        after = F.struct(self._columns).alias("after")
        self._changes.upsert(
            updates.select(
                timestamp_literal(since).alias("since"), "task_id", "before", after
            )
        )
        self.table.upsert(updates.drop("before"))

    def _with_writes(
        self,
        tasks: DataFrame,
        task_variable: DataFrame,
        variable_log: DataFrame,
        prefix: str,
    ) -> DataFrame:
        def add_prefix(variables: Mapping[str, str]) -> dict[str, str]:
            return {name: prefix + column for name, column in variables.items()}

        enriched_tasks = tasks.join(
            pivot_task_variables(
                task_variable, add_prefix(self._task_variables), WRITE_ID_SUFFIX
            ),
            "task_id",
            "left",
        )
        process_values = pivot_process_variables(
            variable_log, add_prefix(self._process_variables), WRITE_ID_SUFFIX
        )
        return skew_join(enriched_tasks, process_values, "process_instance_id", "left")

    def _updates(
        self, stored: DataFrame, task_variable: DataFrame, variable_log: DataFrame
    ) -> DataFrame:
        """Return the stored rows that have newer writes, with those writes applied and the old values in `before`."""
        stored = stored.withColumn("before", F.struct(self._columns))
        is_newer = {}
        for column in self._columns:
            stored_id = F.col(column + WRITE_ID_SUFFIX)
            incoming = F.col(f"new_{column}{WRITE_ID_SUFFIX}")
            is_newer[column] = F.coalesce(incoming > stored_id, incoming.isNotNull())
        update_exprs = {
            name: F.when(condition, F.col(f"new_{name}")).otherwise(F.col(name))
            for column, condition in is_newer.items()
            for name in (column, column + WRITE_ID_SUFFIX)
        }
        incoming = self._with_writes(stored, task_variable, variable_log, prefix="new_")
        return (
            incoming.filter(reduce(operator.or_, is_newer.values()))
            .withColumns(update_exprs)
            .select(stored.columns)
        )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Collapse each task's changes within a period into one row with the earliest `before` and the latest `after`."""
    return changes.groupBy("since", "task_id", TOMBSTONE_COLUMN).agg(
        F.min_by("before", WRITTEN_IN_COLUMN).alias("before"),
        F.max_by("after", WRITTEN_IN_COLUMN).alias("after"),
        F.max(WRITTEN_IN_COLUMN).alias(WRITTEN_IN_COLUMN),
    )
