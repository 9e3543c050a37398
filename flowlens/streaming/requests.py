"""Stream-stream join of task events to their request ids, regardless of arrival order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.joins import skew_join
from flowlens.plans.vocabulary import REQUEST_ID, TRACKED_EVENTS
from flowlens.storage.scratch import Workspace
from flowlens.storage.tables import TOMBSTONE_COLUMN, WRITTEN_IN_COLUMN, Store
from flowlens.streaming import runner
from flowlens.streaming.arrivals import DeduplicatedTable, prefilter_by_batch_keys

# Long enough that no row is ever dropped as late.
UNBOUNDED_WATERMARK_DELAY = "10000 years"
DEFAULT_SPREAD = 4
VARIABLE_EVENT_COLUMNS = ["task_id", "id", "log_time", "type", "value", "user_id"]
REQUEST_USER_KEY = ["request_id", "user_id"]


@dataclass(frozen=True)
class EventVariableJoin:
    """Stream-stream join of task events and variable writes. Its settings must not change between runs.

    `delay` is the watermark delay: a row may lag the slower stream by that much, and its id is retained that long for
    deduplication. An event and a write match if their timestamps are at most `lifetime` apart; each is evicted from
    the join state once no further match can arrive. Without `lifetime` the join has no time bound and the state grows
    indefinitely. A task's events are salted across `spread` partitions and its writes are replicated to each, so
    increase `spread` if the events are heavily skewed toward one task.

    With `fixed_writes`, all writes arrive in the first batch of a run, so only the events advance the watermark.

    With `UNBOUNDED_WATERMARK_DELAY` nothing expires, so the state holds the full history. A state store reads and
    writes row by row, which is too slow at that size. The state is instead kept in two tables that each batch joins in
    bulk, and adaptive query execution handles the skew.
    """

    delay: str
    lifetime: str | None = None
    spread: int = DEFAULT_SPREAD
    fixed_writes: bool = False

    def start(
        self,
        events: DataFrame,
        task_variables: DataFrame,
        store: Store,
        name: str,
        handle_batch: Callable[[DataFrame, str], object],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Call `handle_batch` with each batch's newly joined rows and its tag. A retried batch yields the same rows."""
        if self.delay != UNBOUNDED_WATERMARK_DELAY:
            joined = self.pairs(events, task_variables)
            return runner.start(
                joined, store, name, handle_batch, interval, "append", self.settings()
            )

        tracked_events = _filter_tracked_events(events).select(
            "id", "task_id", "log_time", "type", "user_id"
        )
        writes = _filter_request_id_writes(task_variables).select(
            "id", "task_id", "value", "modification_date"
        )
        event_state, write_state = (
            DeduplicatedTable(store.table(f"state/{name}/{side}"))
            for side in ("events", "writes")
        )

        def join_batch(batch: DataFrame, batch_tag: str) -> None:
            with Workspace() as workspace:
                incoming = workspace.store(batch)
                event_state.add(
                    incoming.filter("is_event").select(tracked_events.columns),
                    batch_tag,
                )
                write_state.add(
                    incoming.filter("NOT is_event").select(writes.columns), batch_tag
                )
            new_events = event_state.of(batch_tag)
            new_writes = write_state.of(batch_tag)
            new_event_matches = self._joined(
                new_events,
                prefilter_by_batch_keys(write_state.read(), new_events, "task_id"),
            )
            prior_event_matches = self._joined(
                prefilter_by_batch_keys(
                    event_state.before(batch_tag), new_writes, "task_id"
                ),
                new_writes,
            )
            handle_batch(new_event_matches.union(prior_event_matches), batch_tag)

        combined = tracked_events.withColumn("is_event", F.lit(True)).unionByName(
            writes.withColumn("is_event", F.lit(False)), allowMissingColumns=True
        )
        return runner.start(combined, store, name, join_batch, interval, "append")

    def pairs(self, events: DataFrame, task_variables: DataFrame) -> DataFrame:
        """Join each deduplicated tracked event to the `value` of every request id write for its task."""
        tracked_events = self._once(_filter_tracked_events(events), "log_time")
        writes = self._once(
            _filter_request_id_writes(task_variables), "modification_date"
        )
        salted_writes = writes.select(
            F.col("task_id").alias("written_for"),
            F.col("event_time").alias("write_time"),
            "value",
            F.explode(F.sequence(F.lit(0), F.lit(self.spread - 1))).alias("share"),
        )
        join_condition = self._is_pair(F.col("event_time")) & (
            F.pmod(F.hash("id"), self.spread) == F.col("share")
        )
        return tracked_events.join(salted_writes, join_condition).select(
            VARIABLE_EVENT_COLUMNS
        )

    def settings(self) -> dict[str, str]:
        return (
            {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
            if self.fixed_writes
            else {}
        )

    def _once(self, df: DataFrame, time_column: str) -> DataFrame:
        watermarked = df.withColumn(
            "event_time", runner.event_time(time_column)
        ).withWatermark("event_time", self.delay)
        return watermarked.dropDuplicatesWithinWatermark(["id"])

    def _joined(self, events: DataFrame, writes: DataFrame) -> DataFrame:
        aliased_writes = writes.select(
            F.col("task_id").alias("written_for"),
            runner.event_time("modification_date").alias("write_time"),
            "value",
        )
        return events.join(
            aliased_writes, self._is_pair(runner.event_time("log_time"))
        ).select(VARIABLE_EVENT_COLUMNS)

    def _is_pair(self, event_time: Column) -> Column:
        join_condition = F.col("task_id") == F.col("written_for")
        if self.lifetime:
            max_gap = F.expr(f"INTERVAL '{self.lifetime}'")
            write_time = F.col("write_time")
            join_condition &= event_time.between(
                write_time - max_gap, write_time + max_gap
            )
        return join_condition


class VariableEventsSink:
    """Sink for `variable_events`: deduplicated tracked events, joined to every request id write for their task."""

    def __init__(self, store: Store, stream_join: EventVariableJoin):
        self._store = store
        self._pairing = stream_join
        self._table = store.table("variable_events")

    def start(
        self, events: DataFrame, task_variables: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return self._pairing.start(
            events,
            task_variables,
            self._store,
            "variable_events",
            self._append,
            interval,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _append(self, batch: DataFrame, batch_tag: str) -> None:
        with runner.computed(batch):
            self._table.append(batch, batch_tag)


class RequestActivitySink:
    """Sink for `request_activity`: event and task counts and the latest event per request and user.

    Each batch writes only deltas to the counts, which are summed on read. The `request_events` table records the
    events already counted, so that writing the same value again does not double-count them.
    """

    def __init__(self, store: Store, stream_join: EventVariableJoin):
        self._store = store
        self._pairing = stream_join
        self._activity = store.upsert_table("request_activity", _aggregate_deltas)
        self._counted = store.table("request_events")

    def start(
        self, events: DataFrame, task_variables: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        writes = task_variables.dropna(subset="value")
        return self._pairing.start(
            events, writes, self._store, "request_activity", self._count, interval
        )

    def read(self) -> DataFrame:
        last_event_exprs = (
            "last.id AS last_event_id",
            "last.type AS last_type",
            "last.log_time AS last_time",
        )
        return self._activity.read().selectExpr(
            *REQUEST_USER_KEY, "events", "tasks", *last_event_exprs
        )

    def _count(self, batch: DataFrame, batch_tag: str) -> None:
        """Upsert the deltas before marking events as counted, so retrying a failed upsert sees the same new events."""
        # These aggregations are sort-based, so they are fastest with a high-cardinality leading key.
        event_key = ["id", "task_id", *REQUEST_USER_KEY]
        request_events = batch.withColumnRenamed("value", "request_id")
        with Workspace() as workspace:
            incoming = workspace.store(
                request_events.select(
                    *event_key, F.struct("log_time", "id", "type").alias("last")
                )
            )
            combined = incoming.withColumn("is_new", F.lit(True))
            if self._counted.exists():
                already_counted = self._counted_for(incoming).withColumn(
                    "is_new", F.lit(False)
                )
                combined = combined.unionByName(
                    already_counted, allowMissingColumns=True
                )
            agg_exprs = F.bool_and("is_new").alias("is_new"), F.max("last").alias(
                "last"
            )
            events = workspace.store(combined.groupBy(event_key).agg(*agg_exprs))
            tasks = events.groupBy("task_id", *REQUEST_USER_KEY).agg(
                F.count_if("is_new").alias("events"), *agg_exprs
            )
            deltas = tasks.groupBy(REQUEST_USER_KEY).agg(
                F.sum("events").alias("events"),
                F.count_if("is_new").alias("tasks"),
                F.max("last").alias("last"),
            )
            self._activity.upsert(deltas.filter(F.col("events") > 0), batch_tag)
            self._counted.append(
                events.filter("is_new")
                .select(event_key)
                .sortWithinPartitions("task_id"),
                batch_tag,
            )

    def _counted_for(self, incoming: DataFrame) -> DataFrame:
        # Old tasks have low ids, so the lower bound lets the scan skip their files.
        min_task_id = incoming.agg(F.min("task_id")).first()[0]
        recent_events = self._counted.read().filter(
            F.col("task_id") >= F.lit(min_task_id)
        )
        return skew_join(
            recent_events, incoming.select("task_id").distinct(), "task_id", "left_semi"
        )


def _filter_tracked_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("type").isin(TRACKED_EVENTS))


def _filter_request_id_writes(task_variables: DataFrame) -> DataFrame:
    return task_variables.filter(F.col("name") == REQUEST_ID)


def _aggregate_deltas(additions: DataFrame) -> DataFrame:
    return additions.groupBy(*REQUEST_USER_KEY, TOMBSTONE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in ("events", "tasks")),
        *(F.max(name).alias(name) for name in ("last", WRITTEN_IN_COLUMN)),
    )
