"""Incrementally ingest server logs into a table of records, handling appends and log rotation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.joins import skew_join
from flowlens.operators.latest import latest_rows
from flowlens.plans.logs.records import (
    HEADER_FIELDS,
    assemble_records,
    extract_server_id,
)
from flowlens.session import apply_defaults
from flowlens.sources.tails import ACTIVE_LOG_NAME, read_appended_lines
from flowlens.storage.scratch import Workspace
from flowlens.storage.tables import WRITTEN_IN_COLUMN, Store
from flowlens.streaming import runner

RECORD_COLUMNS = ["line_no", *HEADER_FIELDS, "message", "line_count"]


class LogFollower:
    """Ingest log records of the given `levels` (default: all) into table `name`, tracking progress in a bookmark table.

    Records are keyed by file id and line number, so renaming a file requires no rewrites. A file's last record is
    written immediately and also saved with the bookmark, so it can be upserted again if continuation lines arrive.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        folder: str,
        levels: Sequence[str] | None = None,
        live_name: str = ACTIVE_LOG_NAME,
    ):
        self._store = store
        self._name = name
        self._folder = folder
        self._live_name = live_name
        self._levels = None if levels is None else sorted(levels)
        self._records = store.upsert_table(
            name,
            partial(latest_rows, keys=["file_id", "line_no"], order=WRITTEN_IN_COLUMN),
        )
        self.bookmarks = store.upsert_table(
            f"{name}_files",
            partial(latest_rows, keys=["file_id"], order=WRITTEN_IN_COLUMN),
        )
        if self.bookmarks.manifest().notes.get("levels", self._levels) != self._levels:
            raise ValueError(
                f"{store.path(name)} follows other levels; use a new output folder"
            )

    def catch_up(self) -> "LogFollower":
        """Ingest the lines appended since the last call.

        Bookmarks are committed last. After an interruption, the same lines are reprocessed and upserted idempotently.
        """
        spark = apply_defaults(self._store.spark)
        previous_bookmarks = self.bookmarks.read() if self.bookmarks.exists() else None
        with Workspace() as workspace:
            lines, updated_bookmarks = read_appended_lines(
                spark, workspace, self._folder, previous_bookmarks, self._live_name
            )
            if previous_bookmarks is not None and updated_bookmarks.isEmpty():
                return self
            records = assemble_records(
                lines.withColumnRenamed("file_id", "file")
            ).selectExpr("file AS file_id", *RECORD_COLUMNS)
            if previous_bookmarks is not None:
                records = _merge_open_records(
                    records,
                    previous_bookmarks.join(updated_bookmarks, "file_id", "left_semi"),
                )
            filtered = workspace.store(
                records
                if self._levels is None
                else records.filter(F.col("level").isin(self._levels))
            )
            last_records = filtered.groupBy("file_id").agg(
                F.max_by(F.struct(RECORD_COLUMNS), "line_no").alias("open")
            )
            is_open = F.col("open.line_no") + F.col("open.line_count") > F.col("lines")
            bookmarks = updated_bookmarks.join(
                last_records, "file_id", "left"
            ).withColumn("open", F.when(is_open, F.col("open")))
            self._records.upsert(filtered)
            self.bookmarks.upsert(bookmarks, notes={"levels": self._levels})
        return self

    def start(self, interval: str) -> StreamingQuery:
        """Start a streaming query that calls `catch_up` every `interval` until it is stopped."""
        rate_stream = self._store.spark.readStream.format("rate").load()
        return runner.start(
            rate_stream,
            self._store,
            self._name,
            lambda *batch: self.catch_up(),
            interval,
        )

    def read(self) -> DataFrame:
        """Return the stored records in the `assemble_records` schema, using each file's current name."""
        file_names = self.bookmarks.read().select("file_id", "file")
        records = skew_join(self._records.read(), file_names, "file_id")
        return records.select(
            "file", "line_no", extract_server_id(), *RECORD_COLUMNS[1:]
        )


def _merge_open_records(records: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Append each file's leading continuation lines to its bookmarked open record, and union with the new records."""
    continuations = records.filter(F.col("level").isNull())
    with_header = records.filter(F.col("level").isNotNull())
    fragments = continuations.union(
        bookmarks.filter(F.col("open").isNotNull()).select("file_id", "open.*")
    )
    merged = fragments.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"),
        *(F.max(name).alias(name) for name in HEADER_FIELDS),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("line_no", "message")))["message"],
            "\n",
        ).alias("message"),
        F.sum("line_count").alias("line_count"),
    )
    return with_header.union(merged)
