"""Incremental tests for streaming jobs. Each job call restarts its query from the checkpoint."""

import json
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowlens.plans.statements import get_job_sql
from flowlens.registry import discover_jobs
from flowlens.sources.feeds import open_feed
from flowlens.streaming import jobs, runner
from flowlens.streaming.fleet import LogLevelsSink
from flowlens.streaming.requests import (
    EventVariableJoin,
    RequestActivitySink,
    VariableEventsSink,
)
from flowlens.streaming.tasks import OverdueAlertsSink
from flowlens.streaming.variables import LatestVariablesSink
from tests.support import (
    assert_same_table,
    time_at,
    append_to_feed,
    make_records,
    run_sql,
    get_sample_folder,
    count_shuffled_rows,
    collect_tuples,
    write_source,
)


@pytest.fixture
def feed(spark, store, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that appends rows to each table's feed, then runs a job until it has caught up."""

    def append_and_run(
        job: Callable,
        source: str = "",
        options: dict | None = None,
        **tables: list[dict],
    ) -> DataFrame:
        for table, rows in tables.items():
            append_to_feed(tmp_path / "feeds", table, rows)
        return job(
            spark, source, store.folder, str(tmp_path / "feeds"), **(options or {})
        )

    return append_and_run


def make_events(*rows: tuple) -> list[dict]:
    return make_records("id task_id type log_time", *rows)


@pytest.mark.parametrize("job", discover_jobs(jobs).values())
def test_failure_between_write_and_checkpoint_causes_no_data_loss_or_duplicates(
    spark, store, monkeypatch, job
):
    source = get_sample_folder("sf0.001")
    original_start = runner.start

    def start_with_failure(stream, store, name, handle_batch, *args, **kwargs):
        def write_then_fail(batch_df: DataFrame, tag: str) -> None:
            handle_batch(batch_df, tag)
            if tag == "batch 1":
                raise RuntimeError("stopped for the test")

        return original_start(stream, store, name, write_then_fail, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(runner, "start", start_with_failure)
        job(spark, source, store.folder)
    assert_same_table(
        job(spark, source, store.folder).toArrow(), run_sql(source, get_job_sql(job))
    )


def test_running_query_keeps_table_readable_between_batches(store, tmp_path):
    append_to_feed(
        tmp_path,
        "task_variable",
        make_records("id task_id name value", (5, 1, "partyId", "P1")),
    )
    append_to_feed(tmp_path, "variable_log", [])
    streams = [
        open_feed(store, "", table, str(tmp_path)).stream()
        for table in ("task_variable", "variable_log")
    ]
    sink = LatestVariablesSink(store)
    query = sink.start(*streams, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(sink.read()) == [("task", 1, "partyId", 5, "P1")]
        append_to_feed(
            tmp_path,
            "task_variable",
            make_records("id task_id name value", (4, 1, "partyId", "late")),
        )
        append_to_feed(
            tmp_path,
            "variable_log",
            make_records(
                "id process_instance_id variable_id value", (9, 1, "partyId", None)
            ),
        )
        # The first call may return after a trigger that listed the feeds before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_tuples(sink.read()) == [
            ("process", 1, "partyId", 9, None),
            ("task", 1, "partyId", 5, "P1"),
        ]
    finally:
        query.stop()


def test_reading_latest_variables_shuffles_only_rows_of_updated_tasks(feed):
    initial_rows = [
        (row_id, row_id // 20, f"name {row_id % 20}", "first") for row_id in range(2000)
    ]
    feed(
        jobs.stream_latest_variables,
        task_variable=make_records("id task_id name value", *initial_rows),
        variable_log=[],
    )
    updates = make_records(
        "id task_id name value",
        (2000, 0, "name 0", None),
        (-1, 1, "name 0", "late"),
        initial_rows[-1],
    )
    latest_df = feed(jobs.stream_latest_variables, task_variable=updates)
    unchanged_rows = [
        ("task", task_id, name, row_id, value)
        for row_id, task_id, name, value in initial_rows[1:]
    ]
    assert count_shuffled_rows(latest_df) < len(initial_rows) / 2
    assert collect_tuples(latest_df) == [
        ("task", 0, "name 0", 2000, None),
        *sorted(unchanged_rows),
    ]


def test_live_query_joins_in_either_arrival_order_and_evicts_expired_state(
    store, tmp_path
):
    def append_and_collect(**tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            append_to_feed(tmp_path, table, rows)
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_tuples(sink.read(), "task_id", "value")

    def make_request_variable(task_id: int, modified_at: datetime) -> list[dict]:
        row = task_id, task_id, "requestId", f"R{task_id}", modified_at
        return make_records("id task_id name value modification_date", row)

    append_to_feed(tmp_path, "task_event", [])
    append_to_feed(tmp_path, "task_variable", [])
    streams = [
        open_feed(store, "", table, str(tmp_path)).stream()
        for table in ("task_event", "task_variable")
    ]
    sink = VariableEventsSink(
        store, EventVariableJoin(delay="1 day", lifetime="10 days", spread=2)
    )
    query = sink.start(*streams, "100 milliseconds")
    try:
        start_events = make_events(
            (1, 7, "STARTED", time_at()), (2, 8, "STARTED", time_at())
        )
        assert append_and_collect(
            task_variable=make_request_variable(7, time_at()), task_event=start_events
        ) == [(7, "R7")]
        assert append_and_collect(
            task_variable=make_request_variable(8, time_at(days=5))
        ) == [(7, "R7"), (8, "R8")]
        final_rows = append_and_collect(
            task_variable=make_request_variable(9, time_at(days=99)),
            task_event=make_events((3, 9, "STARTED", time_at(days=99))),
        )
        assert final_rows == [(7, "R7"), (8, "R8"), (9, "R9")]
        assert sorted(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        ) == [1, 1, 3]
    finally:
        query.stop()


def test_request_activity_counts_each_event_once_despite_repeated_request_id_writes(
    feed,
):
    def run_request_activity(
        events: list[tuple], variable_rows: list[tuple]
    ) -> list[tuple]:
        task_variable = [
            {"name": "requestId", **row}
            for row in make_records("id task_id value", *variable_rows)
        ]
        task_event = make_records("id task_id type log_time user_id", *events)
        activity_df = feed(
            jobs.stream_request_activity,
            task_event=task_event,
            task_variable=task_variable,
        )
        return collect_tuples(
            activity_df, "request_id", "user_id", "events", "tasks", "last_event_id"
        )

    start_event = (5, 1, "STARTED", time_at(days=1), "ann")
    first_result = run_request_activity(
        [
            start_event,
            (1, 1, "ACTIVATED", time_at(), None),
            (6, 2, "STARTED", time_at(), "ann"),
        ],
        [(1, 1, "R")],
    )
    assert first_result == [("R", None, 1, 1, 1), ("R", "ann", 1, 1, 5)]
    updates = [(2, 1, "R"), (3, 2, "R"), (4, 2, ""), (5, 2, None)]
    second_result = run_request_activity(
        [start_event, (4, 1, "ABORTED", time_at(days=1), "ann")], updates
    )
    assert second_result == [
        ("", "ann", 1, 1, 6),
        ("R", None, 1, 1, 1),
        ("R", "ann", 3, 2, 5),
    ]


@pytest.mark.parametrize(
    "stream, column",
    [(RequestActivitySink, "request_id"), (VariableEventsSink, "value")],
)
def test_unbounded_watermark_uses_batch_join_without_duplicates(
    store, tmp_path, stream, column
):
    def append_and_collect(**tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            append_to_feed(tmp_path, table, rows)
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_tuples(sink.read(), column)

    def make_request_variables(*rows: tuple) -> list[dict]:
        return [
            {"name": "requestId", **row}
            for row in make_records("id task_id value modification_date", *rows)
        ]

    start_event = (1, 7, "STARTED", time_at())
    variable_row = (1, 7, "R7", time_at())
    append_to_feed(
        tmp_path,
        "task_event",
        make_events(start_event, start_event, (2, 8, "STARTED", time_at())),
    )
    append_to_feed(
        tmp_path,
        "task_variable",
        make_request_variables(variable_row, (2, 9, "R9", time_at())),
    )
    streams = [
        open_feed(store, "", table, str(tmp_path)).stream()
        for table in ("task_event", "task_variable")
    ]
    sink = stream(
        store, EventVariableJoin(jobs.UNBOUNDED_WATERMARK_DELAY, lifetime="10 days")
    )
    query = sink.start(*streams, "100 milliseconds")
    try:
        assert append_and_collect() == [("R7",)]
        late_variables = make_request_variables(
            variable_row,
            (3, 8, "R8", time_at(days=10)),
            (4, 8, "too far apart", time_at(days=11)),
        )
        assert append_and_collect(task_variable=late_variables) == [("R7",), ("R8",)]
        assert append_and_collect(
            task_event=make_events(start_event, (0, 9, "STARTED", time_at()))
        ) == [("R7",), ("R8",), ("R9",)]
        assert query.lastProgress.stateOperators == []
    finally:
        query.stop()


def test_live_query_requires_feeds(spark):
    with pytest.raises(
        ValueError, match="needs a feed of task_variable and variable_log"
    ):
        jobs.stream_latest_variables(spark, "", interval="1 minute")


@pytest.mark.parametrize(
    "job",
    [jobs.stream_variable_events, jobs.stream_request_activity, jobs.stream_log_levels],
)
def test_stateful_live_query_requires_watermark_delay(spark, job):
    with pytest.raises(ValueError, match="needs a delay"):
        job(spark, "", interval="1 minute")


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, store, tmp_path
):
    append_to_feed(
        tmp_path,
        "log_line",
        make_records(
            "file line_no line", ("a/log", 1, "2023-06-30 10:04:59,999 WARN  [a] (b) c")
        ),
    )
    sink = LogLevelsSink(store)
    query = sink.start(
        open_feed(store, "", "log_line", str(tmp_path)).stream(),
        "5 minutes",
        delay="1 hour",
    )
    query.awaitTermination()
    assert collect_tuples(sink.read()) == [("a", datetime(2023, 6, 30, 10), 1, 1, 0, 0)]
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_DEFAULTS)


def test_open_tasks_track_status_changes_and_ignore_stale_updates(feed):
    def make_variables(*rows: tuple) -> list[dict]:
        return make_records("id task_id name value", *rows)

    def run_open_tasks(**tables: list[dict]) -> list[tuple]:
        return collect_tuples(
            feed(jobs.stream_open_tasks, **tables), "task_id", "status", "request_id"
        )

    first_result = run_open_tasks(
        task_event=make_events((1, 1, "ACTIVATED", time_at())),
        task_variable=make_variables((9, 2, "requestId", "R2")),
    )
    assert first_result == [(1, "Ready", None)]
    assert run_open_tasks(
        task_event=make_events(
            (5, 1, "COMPLETED", time_at()), (6, 2, "STARTED", time_at())
        )
    ) == [(2, "Started", "R2")]
    after_late_data = run_open_tasks(
        task_event=make_events((2, 1, "STARTED", time_at())),
        task_variable=make_variables((8, 2, "requestId", "old")),
    )
    assert after_late_data == [(2, "Started", "R2")]


def test_alerts_are_raised_as_event_time_advances_and_retracted_by_late_events(
    feed, tmp_path
):
    source = write_source(
        tmp_path / "source",
        audit_task=make_records(
            "task_id due_date", (1, time_at(days=1)), (2, time_at(days=2))
        ),
    )

    def run_alerts(*rows: tuple) -> list[tuple]:
        return collect_tuples(
            feed(jobs.stream_overdue_alerts, source, task_event=make_events(*rows)),
            "task_id",
            "state",
        )

    assert (
        run_alerts((1, 1, "ACTIVATED", time_at()), (2, 2, "ACTIVATED", time_at(days=1)))
        == []
    )
    assert run_alerts((9, 3, "UPDATED", time_at(days=5))) == [(1, "open"), (2, "open")]
    assert run_alerts(
        (3, 1, "COMPLETED", time_at(days=1)), (4, 2, "ABORTED", time_at(days=3))
    ) == [(2, "closed_late")]


def test_live_alerts_pick_up_due_date_changes_without_restart(
    spark, store, tmp_path, monkeypatch
):
    def set_due_dates(*rows: tuple) -> str:
        return write_source(
            tmp_path / "source", audit_task=make_records("task_id due_date", *rows)
        )

    def run_live(query: StreamingQuery) -> None:
        try:
            query.processAllAvailable()
            assert collect_tuples(OverdueAlertsSink(store).read(), "task_id") == [(1,)]
            set_due_dates((1, time_at(days=9)), (2, time_at(days=2)))
            append_to_feed(
                feeds_dir, "task_event", make_events((3, 3, "UPDATED", time_at(days=6)))
            )
            query.processAllAvailable()
        finally:
            query.stop()

    source = set_due_dates((1, time_at(days=1)))
    feeds_dir = tmp_path / "feeds"
    append_to_feed(
        feeds_dir,
        "task_event",
        make_events(
            (1, 1, "ACTIVATED", time_at()), (2, 2, "ACTIVATED", time_at(days=5))
        ),
    )
    monkeypatch.setattr(StreamingQuery, "awaitTermination", run_live)
    alerts_df = jobs.stream_overdue_alerts(
        spark, source, store.folder, str(feeds_dir), "1 second"
    )
    assert collect_tuples(alerts_df, "task_id", "due_date") == [(2, time_at(days=2))]


def test_events_older_than_watermark_are_dropped(feed, tmp_path):
    source = write_source(
        tmp_path / "source",
        task_variable=make_records("id task_id name value", (1, 1, "requestId", "R1")),
    )
    latest_event = (1, 1, "STARTED", time_at(days=9))
    for rows in (
        [latest_event],
        [
            latest_event,
            (2, 1, "STARTED", time_at(days=8)),
            (3, 1, "STARTED", time_at()),
        ],
    ):
        result_df = feed(
            jobs.stream_variable_events,
            source,
            {"delay": "2 days"},
            task_event=make_events(*rows),
        )
    assert collect_tuples(result_df, "id") == [(1,), (2,)]


def test_empty_server_inventory_is_not_overwritten_by_stale_responses(feed, store):
    def ingest_response(
        response_id: int, *versions: str, truncated: bool = False
    ) -> list[tuple]:
        containers = [
            {
                "release-id": {
                    "group-id": "org",
                    "artifact-id": "app",
                    "version": version,
                }
            }
            for version in versions
        ]
        body = json.dumps({"result": {"kie-containers": {"kie-container": containers}}})
        response = {
            "response_id": response_id,
            "kind": "server",
            "body": body[:-1] if truncated else body,
        }
        return collect_tuples(
            feed(jobs.stream_inventory, http_response=[response]), "version"
        )

    assert ingest_response(1, "1.0", "1.0") == [("1.0",)]
    assert ingest_response(9, "2.0", truncated=True) == [("1.0",)]
    assert ingest_response(5) == []
    assert ingest_response(3, "1.1") == []
    assert collect_tuples(
        store.table("unreadable_responses").read(), "response_id"
    ) == [(9,)]
