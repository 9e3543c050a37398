"""Tests for rerunning jobs that persist tables to the same output folder."""

import json

from flowlens.plans.events.jobs import task_event_merge
from flowlens.plans.logs.jobs import read_server_log
from flowlens.plans.upkeep.jobs import (
    archive_finished_instances,
    history_integrity_audit,
)
from flowlens.plans.upkeep.links import LINKED_TABLES
from flowlens.plans.variables.jobs import latest_task_variables, task_view_refresh
from flowlens.plans.variables.refresh import ReportVariablesTable
from flowlens.sources.history import read_table
from tests.support import (
    time_at,
    append_to_feed,
    make_records,
    collect_tuples,
    write_source,
)
from tests.unruly import generate_edge_case_tables


def test_late_or_duplicate_write_does_not_overwrite_newer_value(spark, store, tmp_path):
    newer_batch = make_records(
        "id task_id name value", (5, 1, "a", None), (6, 1, "b", "kept")
    )
    for batch in (
        newer_batch,
        make_records(
            "id task_id name value", (4, 1, "a", "late"), (7, 1, "b", "newest")
        ),
        newer_batch,
    ):
        append_to_feed(tmp_path, "task_variable", batch)
        latest_df = latest_task_variables(spark, "", store.folder, feeds=str(tmp_path))
    assert collect_tuples(latest_df) == [(1, "a", 5, None), (1, "b", 7, "newest")]


def test_event_merge_adds_late_events_to_existing_days_and_deduplicates(
    spark, store, tmp_path
):
    def make_events(*rows: tuple) -> list[dict]:
        return [
            {"task_id": 1, "type": "STARTED", **row}
            for row in make_records("id log_time", *rows)
        ]

    append_to_feed(
        tmp_path,
        "task_event",
        make_events((2, time_at()), (2, time_at()), (3, time_at(days=40))),
    )
    task_event_merge(spark, "", store.folder, feeds=str(tmp_path))
    append_to_feed(
        tmp_path, "task_event", make_events((1, time_at(hours=1)), (2, time_at()))
    )
    summary_df = task_event_merge(spark, "", store.folder, feeds=str(tmp_path))
    assert collect_tuples(summary_df, "log_day", "events", "first_id") == [
        (time_at().date(), 2, 1),
        (time_at(days=40).date(), 1, 3),
    ]
    assert collect_tuples(store.table("merged_events").read(), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_refresh_is_idempotent_and_picks_up_new_tasks(spark, store, tmp_path):
    tasks = make_records("id process_instance_id", (1, 10), (2, 11), (3, 10))
    history = {
        "task_variable": make_records(
            "id task_id name value modification_date",
            (5, 1, "requestId", "R1", time_at()),
            (4, 1, "requestId", "late", time_at(days=10)),
            (6, 2, "requestId", "R2", time_at(days=10)),
            (7, 3, "requestId", "R3", time_at(days=20)),
        ),
        "variable_log": make_records(
            "id process_instance_id variable_id value", (1, 10, "stage", "intake")
        ),
    }
    source = write_source(tmp_path / "first", task=tasks[:2], **history)
    for _ in range(2):
        changes_df = task_view_refresh(spark, source, store.folder, since="2023-01-10")
        assert collect_tuples(
            changes_df, "task_id", "request_id", "changed_columns"
        ) == [(2, "R2", 1)]

    source = write_source(tmp_path / "second", task=tasks, **history)
    assert collect_tuples(
        task_view_refresh(spark, source, store.folder, since="2023-01-20"), "task_id"
    ) == [(3,)]
    stored_rows = collect_tuples(
        ReportVariablesTable(store).table.read(), "task_id", "request_id", "stage"
    )
    assert stored_rows == [(1, "R1", "intake"), (2, "R2", None), (3, "R3", "intake")]


def test_refresh_merges_late_write_regardless_of_modification_date(
    spark, store, tmp_path
):
    writes = make_records(
        "id task_id name value modification_date",
        (1, 1, "partyId", "old", time_at(days=1)),
    )
    late_writes = make_records(
        "id task_id name value modification_date", (2, 1, "partyId", "late", time_at())
    )
    for run_index, (history, expected) in enumerate(
        [(writes, []), *[(writes + late_writes, [(1, "late", 1)])] * 2]
    ):
        source = write_source(
            tmp_path / str(run_index), task=[{"id": 1}], task_variable=history
        )
        changes_df = task_view_refresh(spark, source, store.folder)
        assert (
            collect_tuples(changes_df, "task_id", "party_id", "changed_columns")
            == expected
        )
    assert collect_tuples(ReportVariablesTable(store).table.read(), "party_id") == [
        ("late",)
    ]
    assert not [
        file
        for file in task_view_refresh(spark, source, store.folder).inputFiles()
        if "changes" not in file
    ]


def test_reloading_log_file_replaces_only_its_records(spark, store, tmp_path):
    header = "2023-06-30 10:00:00,000 INFO  [app] (main) "
    loads = [
        {"a": f"tail\n{header}one\n\tat frame\n", "b": f"{header}other\n"},
        {"a": f"{header}rewritten\n\n"},
    ]
    for run_index, files in enumerate(loads):
        for server, text in files.items():
            (tmp_path / str(run_index) / server).mkdir(parents=True)
            (tmp_path / str(run_index) / server / "server.log").write_text(text)
        logs_df = read_server_log(
            spark, "", store.folder, log_folder=str(tmp_path / str(run_index))
        )
    assert collect_tuples(logs_df, "server_id", "line_no", "message") == [
        ("a", 1, "rewritten\n"),
        ("b", 1, "other"),
    ]


def test_archive_rerun_does_not_lose_or_duplicate_rows(spark, store, tmp_path):
    source = write_source(tmp_path / "source", **generate_edge_case_tables(seed=5))
    for _ in range(2):
        counts_df = archive_finished_instances(spark, source, store.folder)
    assert counts_df.filter("archived_rows > 0 AND kept_rows > 0").count() == len(
        LINKED_TABLES
    )
    for table in LINKED_TABLES:
        assert collect_tuples(
            store.table(f"split/{table}").read().drop("archived")
        ) == collect_tuples(read_table(spark, source, table))


def test_integrity_audit_stores_violating_rows_with_rule_name(spark, store, tmp_path):
    source = write_source(
        tmp_path / "source",
        audit_task=[{"task_id": 9, "due_date": time_at(microseconds=1)}],
    )
    history_integrity_audit(spark, source, store.folder)
    ((rule, record),) = collect_tuples(store.table("integrity_violations").read())
    assert rule == "audit_task.task_id"
    assert json.loads(record) == {
        "task_id": 9,
        "due_date": "2023-01-02T00:00:00.000001",
        "last_modification_date": None,
    }
