"""Maintain each user's latest task events from a stream, enriched with request ids.

A request id may be written after its task's events, so the table also retains events that do not have one yet.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.joins import flag_matches, skew_join
from flowlens.operators.paging import top_per_key
from flowlens.plans.events.tracking import newest_first
from flowlens.plans.variables.values import pivot_task_variables
from flowlens.plans.vocabulary import REQUEST_ID, TRACKED_EVENTS
from flowlens.storage.tables import Store
from flowlens.streaming import runner
from flowlens.streaming.runner import Lookup


class LatestUserEventsSink:
    """Maintains `newest_user_events`: each user's latest tracked events, joined to current request ids on read."""

    def __init__(self, store: Store, task_variable: Lookup, limit: int):
        self._store = store
        self._task_variable = task_variable
        self._limit = limit
        self._table = store.upsert_table("newest_user_events", self._contenders)

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        request_lookup = runner.make_static_lookup(
            lambda: self._request_ids().select("task_id"), interval
        )

        def upsert_batch(batch: DataFrame, tag: str) -> None:
            self._table.upsert(
                self._contenders(
                    flag_matches(batch, request_lookup(), "task_id", "has_request")
                ),
                tag,
            )

        tracked_events = events.filter(
            F.col("type").isin(TRACKED_EVENTS) & F.col("user_id").isNotNull()
        )
        return runner.start(
            tracked_events, self._store, "newest_user_events", upsert_batch, interval
        )

    def read(self) -> DataFrame:
        latest_events = self._newest(
            skew_join(self._table.read(), self._request_ids(), "task_id")
        )
        return latest_events.select(
            "user_id", "position", "id", "task_id", "log_time", "type", "request_id"
        )

    def _request_ids(self) -> DataFrame:
        return pivot_task_variables(self._task_variable(), {REQUEST_ID: "request_id"})

    def _newest(self, events: DataFrame) -> DataFrame:
        return top_per_key(
            events.dropDuplicates(["id"]), ["user_id"], newest_first(), self._limit
        )

    def _contenders(self, events: DataFrame) -> DataFrame:
        """Return each user's latest events with a request id, plus any that would rank among them once given one."""
        latest_events = self._newest(events.filter("has_request"))
        sort_key = F.struct("log_time", "id")
        cutoffs = latest_events.filter(F.col("position") == self._limit - 1).select(
            "user_id", sort_key.alias("last")
        )
        pending = skew_join(
            events.filter(~F.col("has_request")).dropDuplicates(["id"]),
            cutoffs,
            "user_id",
            "left",
        )
        candidates = pending.filter(F.col("last").isNull() | (sort_key > F.col("last")))
        return latest_events.select(events.columns).union(
            candidates.select(events.columns)
        )
