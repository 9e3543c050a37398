"""Streaming sinks for open and overdue tasks.

Both queries keep one small state row per task and have no watermark, so late events are never dropped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.latest import latest_rows
from flowlens.plans.tasks.report import get_latest_audit_dates
from flowlens.plans.vocabulary import BUSINESS_KEYS, CLOSING_EVENTS, READY, STARTED
from flowlens.storage.scratch import Workspace
from flowlens.storage.tables import WRITTEN_IN_COLUMN, Store
from flowlens.streaming import runner
from flowlens.streaming.runner import Lookup

READY_EVENTS = ["ACTIVATED", "RELEASED"]


class OpenTasksSink:
    """Sink for `open_tasks`: tasks that are open as of their highest-id event, with their business keys.

    Events and variable writes feed a single aggregation, so they may arrive in any order.
    """

    def __init__(self, store: Store):
        self._store = store
        self._table = store.upsert_table(
            "open_tasks",
            partial(latest_rows, keys=["task_id"], order=WRITTEN_IN_COLUMN),
        )

    def start(
        self, events: DataFrame, task_variables: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        event_type = F.col("type")
        variable_name = F.col("name")
        status_events = events.filter(
            event_type.isin(*READY_EVENTS, "STARTED", *CLOSING_EVENTS)
        )
        updates = status_events.unionByName(
            task_variables.filter(variable_name.isin(list(BUSINESS_KEYS))),
            allowMissingColumns=True,
        )

        event_id = F.when(event_type.isNotNull(), F.col("id"))
        status = F.when(event_type.isin(READY_EVENTS), READY).when(
            event_type == "STARTED", STARTED
        )
        tasks = updates.groupBy("task_id").agg(
            F.max_by(status, event_id).alias("status"),
            F.max_by("log_time", event_id).alias("changed_at"),
            F.max_by("user_id", event_id).alias("changed_by"),
            *(
                F.max_by("value", F.when(variable_name == key, F.col("id"))).alias(
                    column
                )
                for key, column in BUSINESS_KEYS.items()
            ),
        )
        return runner.start(tasks, self._store, "open_tasks", self._upsert, interval)

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, updated_tasks: DataFrame, batch_tag: str) -> None:
        self._table.upsert(updated_tasks, remove_if=F.col("status").isNull())


class OverdueAlertsSink:
    """Sink for `overdue_alerts`: tasks that were not closed by their due date.

    Due dates are compared to a high-water mark, the maximum event time seen (stored as `clock`). A second table,
    `overdue_watch`, lists all known tasks by due date. When the high-water mark advances, only the newly elapsed due
    dates are read from that table, so a task triggers an alert even if it receives no further events.
    """

    def __init__(self, store: Store):
        # Including the due date in the key lets filters on it be pushed down through the merge to the file scan.
        merge = partial(
            latest_rows, keys=["task_id", "due_date"], order=WRITTEN_IN_COLUMN
        )
        self._store = store
        self._watch = store.upsert_table("overdue_watch", merge)
        self._alerts = store.upsert_table("overdue_alerts", merge)

    def start(
        self,
        events: DataFrame,
        audit_task: Lookup,
        interval: str | None = None,
        version: Callable[[], str | None] = lambda: None,
    ) -> StreamingQuery:
        """Start the query, refreshing all due dates on startup and a task's due date on each of its events.

        A live query also refreshes them all before each batch, unless the `version` of `audit_task` is known and unchanged.
        """
        last_version = version() if interval else None

        def handle_batch(updated_tasks: DataFrame, batch_tag: str) -> None:
            nonlocal last_version
            if interval:
                current_version = version()
                if self._watch.exists() and (
                    current_version is None or current_version != last_version
                ):
                    self._follow_due_dates(load_due_dates())
                last_version = current_version
            self._advance(load_due_dates, updated_tasks)

        load_due_dates = runner.make_static_lookup(
            lambda: get_latest_audit_dates(audit_task()).select("task_id", "due_date"),
            interval,
        )
        if self._watch.exists():
            self._follow_due_dates(load_due_dates())
        tasks = events.groupBy("task_id").agg(
            F.min(F.when(F.col("type").isin(CLOSING_EVENTS), F.col("log_time"))).alias(
                "closed_at"
            ),
            F.max("log_time").alias("last_seen"),
        )
        return runner.start(
            tasks, self._store, "overdue_alerts", handle_batch, interval
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _advance(self, load_due_dates: Lookup, updated_tasks: DataFrame) -> None:
        with runner.computed(updated_tasks):
            high_water_mark = updated_tasks.agg(
                F.greatest(F.max("last_seen"), _timestamp_literal(self._clock())).cast(
                    "string"
                )
            ).first()[0]
            self._take_in(
                updated_tasks.drop("last_seen").join(
                    load_due_dates(), "task_id", "left"
                ),
                high_water_mark,
            )

    def _follow_due_dates(self, due_dates: DataFrame) -> None:
        watched_tasks = (
            self._watch.read()
            .withColumnRenamed("due_date", "was_due")
            .join(due_dates, "task_id", "left")
        )
        rescheduled_tasks = watched_tasks.filter(
            ~F.col("due_date").eqNullSafe(F.col("was_due"))
        )
        if not rescheduled_tasks.isEmpty():
            self._take_in(rescheduled_tasks, self._clock())

    def _clock(self) -> str | None:
        return self._watch.manifest().notes.get("clock")

    def _take_in(self, updates: DataFrame, high_water_mark: str | None) -> None:
        """Upsert task updates into both tables. The high-water mark is committed last, so retries are idempotent."""
        due_date = F.col("due_date")
        closed_at = F.col("closed_at")
        is_outdated = F.col("outdated")
        with Workspace() as workspace:
            changes = candidates = workspace.store(
                self._with_outdated(updates.select("task_id", due_date, closed_at))
            )
            if self._watch.exists():
                newly_due = self._watch.read().filter(
                    (due_date >= _timestamp_literal(self._clock()))
                    & (due_date < _timestamp_literal(high_water_mark))
                )
                candidates = changes.union(
                    newly_due.join(changes, "task_id", "left_anti").select(
                        "*", F.lit(False)
                    )
                )
            overdue = candidates.filter(due_date < _timestamp_literal(high_water_mark))
            alerts = overdue.withColumn(
                "state", F.when(closed_at.isNull(), "open").otherwise("closed_late")
            )
            self._alerts.upsert(
                alerts,
                remove_if=is_outdated | (closed_at <= due_date),
                helpers=["outdated"],
            )
            sorted_changes = changes.sortWithinPartitions("due_date")
            self._watch.upsert(
                sorted_changes,
                remove_if=is_outdated,
                helpers=["outdated"],
                notes={"clock": high_water_mark},
            )

    def _with_outdated(self, updates: DataFrame) -> DataFrame:
        """Return the updates, plus an `outdated` row for each stored entry of those tasks with a different due date."""
        incoming = updates.withColumn("outdated", F.lit(False))
        if not self._watch.exists():
            return incoming
        existing = self._watch.read(among=updates.select("task_id")).withColumn(
            "outdated", F.lit(True)
        )
        grouped = incoming.union(existing).groupBy("task_id", "due_date")
        return grouped.agg(
            F.min_by("closed_at", "outdated").alias("closed_at"),
            F.min("outdated").alias("outdated"),
        )


def _timestamp_literal(timestamp: str | None) -> Column:
    return F.lit(timestamp).cast("timestamp_ntz")
