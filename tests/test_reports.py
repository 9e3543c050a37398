"""End-to-end report tests on small datasets with hand-computed results."""

import json

from flowlens.registry import JOBS
from tests.support import time_at, make_records, collect_tuples, write_source


def make_listing_json(*container_ids: str) -> str:
    releases = (
        dict(zip(("artifact-id", "version"), container_id.split("_")))
        for container_id in container_ids
    )
    containers = [
        {"release-id": {"group-id": "org", **release}} for release in releases
    ]
    return json.dumps({"result": {"kie-containers": {"kie-container": containers}}})


def test_instances_are_stranded_when_container_is_missing_from_current_listings(
    spark, tmp_path
):
    responses = make_records(
        "response_id server_id fetched_at body",
        (1, "a", time_at(), make_listing_json("app_1", "app_2")),
        (2, "a", time_at(days=1), make_listing_json()),
        (3, "b", time_at(), make_listing_json("app_2")),
        (4, "b", time_at(days=1), "<html>"),
    )
    source = write_source(
        tmp_path,
        http_response=[{**response, "kind": "server"} for response in responses],
        process_instance=make_records(
            "id container_id active",
            (1, "app_1", True),
            (2, "app_2", True),
            (3, "app_3", True),
            (4, "app_1", False),
        ),
        task=make_records(
            "id process_instance_id status",
            (1, 1, "Ready"),
            (2, 1, "Started"),
            (3, 1, "Completed"),
        ),
    )
    expected = [(1, "lending", "app_1", 2, time_at()), (3, "lending", "app_3", 0, None)]
    assert collect_tuples(JOBS["stranded_instances"](spark, source)) == expected


def test_replica_without_readable_listing_is_missing_all_instances(spark, tmp_path):
    def make_instances_json(*ids: object) -> str:
        return json.dumps(
            {
                "process-instance": [
                    {"process-instance-id": instance_id} for instance_id in ids
                ]
            }
        )

    rows = [
        (1, "instances", "a", make_instances_json(1, 1, 2)),
        (2, "instances", "b", make_instances_json(1, "2")),
        (3, "items", "c", ""),
    ]
    responses = make_records("response_id kind server_id body", *rows)
    source = write_source(
        tmp_path, http_response=responses, process_instance=[{"id": 1, "active": True}]
    )
    expected = [
        ("pool", "b", 2, 1, None),
        ("pool", "c", 1, 2, True),
        ("pool", "c", 2, 1, None),
    ]
    assert collect_tuples(JOBS["replica_drift_instances"](spark, source)) == expected


def test_owner_backlog_and_unclaimable_tasks_match_names_case_sensitively(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        task=make_records(
            "id status",
            (1, "Ready"),
            (2, "Started"),
            (3, "Ready"),
            (4, "Ready"),
            (5, "Completed"),
        ),
        potential_owner=make_records(
            "task_id entity_id",
            (1, "desk"),
            (1, "desk"),
            (2, "desk"),
            (3, "Desk"),
            (5, "desk"),
        ),
        membership=make_records(
            "user_id group_id", ("ann", "desk"), ("ann", "desk"), ("bob", "desk")
        ),
        audit_task=make_records(
            "task_id due_date", (1, time_at()), (2, time_at()), (2, time_at(days=400))
        ),
    )
    assert collect_tuples(JOBS["owner_backlog"](spark, source)) == [
        ("Desk", 1, 0, 0, time_at(), 0),
        ("desk", 1, 1, 1, time_at(), 2),
    ]
    unclaimable = collect_tuples(
        JOBS["unclaimable_tasks"](spark, source),
        "task_id",
        "potential_owner_count",
        "reason",
    )
    assert unclaimable == [(3, 1, "unknown_owners"), (4, 0, "no_owner")]


def test_reports_handle_task_started_twice_and_closed_twice(spark, tmp_path):
    events = [
        (1, "ACTIVATED", time_at(), None),
        *[(2, "STARTED", time_at(seconds=5), "ann")] * 2,
        (3, "STARTED", time_at(hours=1), "bob"),
        (4, "COMPLETED", time_at(days=2), "bob"),
        (5, "ABORTED", time_at(days=1, seconds=5), "ann"),
    ]
    source = write_source(
        tmp_path,
        process_instance=[{"id": 1}],
        task=make_records(
            "id status process_instance_id", (1, "Completed", 1), (2, "Ready", 1)
        ),
        task_event=[
            {**event, "task_id": 1}
            for event in make_records("id type log_time user_id", *events)
        ],
        task_variable=[
            {"id": task_id, "task_id": task_id, "name": "requestId", "value": "R"}
            for task_id in (1, 2, 3)
        ],
    )
    expected_cycle = (
        1,
        time_at(),
        time_at(seconds=5),
        time_at(days=1, seconds=5),
        "ABORTED",
        "ann",
        5 * 10**6,
        86_400 * 10**6,
        2,
    )
    assert collect_tuples(JOBS["task_cycle_times"](spark, source)) == [expected_cycle]
    assert collect_tuples(JOBS["request_summary"](spark, source)) == [
        ("R", 2, 1, 1, 5, 2, time_at(), time_at(days=2), "ABORTED")
    ]
    daily_counts = collect_tuples(
        JOBS["daily_backlog"](spark, source, "2023-01-01", "2023-01-04")
    )
    assert [row[2:] for row in daily_counts] == [
        (0, 0, 0),
        (2, 0, 2),
        (0, 1, 1),
        (0, 0, 1),
    ]


def test_stage_interval_ends_only_when_stage_changes(spark, tmp_path):
    stages = [("intake", 0), ("intake", 4), (None, 10), ("intake", 20), ("review", 15)]
    writes = [
        (log_id, 1, "stage", stage, time_at(seconds=offset))
        for log_id, (stage, offset) in enumerate(stages)
    ]
    source = write_source(
        tmp_path,
        variable_log=make_records(
            "id process_instance_id variable_id value log_date", *writes
        ),
    )
    expected = [
        ("lending", "intake", 2, 0, 5.0, 5.0, 10.0),
        ("lending", "review", 0, 1, None, None, None),
    ]
    assert collect_tuples(JOBS["stage_durations"](spark, source)) == expected


def test_releases_are_ordered_by_first_use_not_version(spark, tmp_path):
    instances = [
        (1, "my_app_9", time_at(), time_at(seconds=8)),
        (2, "my_app_9", time_at(days=2), time_at()),
        (3, "my_app_1", time_at(days=1), None),
    ]
    source = write_source(
        tmp_path,
        process_instance=make_records(
            "id container_id start_date end_date", *instances
        ),
        task=make_records(
            "id process_instance_id status", (1, 1, "Aborted"), (2, 1, "Aborted")
        ),
    )
    assert collect_tuples(JOBS["release_comparison"](spark, source)) == [
        ("my_app_1", "my_app", 1, 0.0, None, "my_app_9", 0.5, 8.0),
        ("my_app_9", "my_app", 2, 0.5, 8.0, None, None, None),
    ]
