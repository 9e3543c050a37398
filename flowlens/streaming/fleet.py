"""Streaming sinks for per-server log level counts and container inventory."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.latest import latest_rows
from flowlens.plans.inventory.listings import (
    RELEASE_FIELDS,
    SERVER,
    SERVER_KEY,
    parse_listings,
    filter_readable,
    unreadable,
)
from flowlens.plans.logs.records import parse_headers
from flowlens.storage.tables import WRITTEN_IN_COLUMN, Store
from flowlens.streaming import runner

get_latest_listings = partial(latest_rows, keys=SERVER_KEY, order="response_id")


class LogLevelsSink:
    """Maintains `log_levels`: counts of records, warnings, errors and failed commits per server and time window."""

    def __init__(self, store: Store):
        self._store = store
        merge = partial(
            latest_rows, keys=["server_id", "window_start"], order=WRITTEN_IN_COLUMN
        )
        self._table = store.upsert_table("log_levels", merge)

    def start(
        self, lines: DataFrame, window: str, delay: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Each window is updated until the watermark (latest event time minus `delay`) passes it."""
        counts = (
            parse_headers(lines)
            .dropna(subset="ts")
            .withColumn("event_time", runner.event_time("ts"))
            .withWatermark("event_time", delay)
            .groupBy("server_id", F.window("event_time", window))
            .agg(
                F.count("*").alias("records"),
                F.count_if(F.col("level") == "WARN").alias("warnings"),
                F.count_if(F.col("level").isin("ERROR", "FATAL")).alias("errors"),
                F.count_if(F.col("message").startswith("Could not commit")).alias(
                    "failed_commits"
                ),
            )
        )
        window_counts = counts.withColumn(
            "window", runner.from_event_time("window.start")
        ).withColumnRenamed("window", "window_start")
        return runner.start(
            window_counts,
            self._store,
            "log_levels",
            lambda batch, tag: self._table.upsert(batch),
            interval,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class InventorySink:
    """Maintains `inventory`: each server's latest readable listing. Unreadable ones go to `unreadable_responses`.

    A server with an empty listing keeps its row, so that an older response cannot restore stale containers.
    """

    def __init__(self, store: Store):
        self._store = store
        self._table = store.upsert_table("inventory", get_latest_listings)
        self.unreadable = store.table("unreadable_responses")

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return runner.start(
            responses.filter(F.col("kind") == SERVER),
            self._store,
            "inventory",
            self._upsert,
            interval,
        )

    def read(self) -> DataFrame:
        """Return one row per server and release."""
        return self._table.read().select(
            *SERVER_KEY, F.inline("releases"), "response_id", "fetched_at"
        )

    def _upsert(self, responses: DataFrame, tag: str) -> None:
        listings = parse_listings(responses, SERVER)
        releases = F.transform(
            "entries",
            lambda entry: F.struct(
                *(entry[name].alias(name) for name in RELEASE_FIELDS)
            ),
        )
        with runner.computed(listings):
            server_listings = filter_readable(listings).select(
                *SERVER_KEY,
                "response_id",
                "fetched_at",
                F.array_distinct(releases).alias("releases")
            )
            self._table.upsert(get_latest_listings(server_listings), tag)
            self.unreadable.append(unreadable(listings), tag)
