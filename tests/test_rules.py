"""Tests for business rules against hand-computed results, with a row covering each branch."""

import json
from datetime import date, datetime

from flowlens.plans.inventory.jobs import controller_drift, reconcile_versions
from flowlens.plans.processes.jobs import instance_audit_trail
from flowlens.plans.tasks.jobs import sla_compliance, task_state_conflicts
from tests.support import time_at, make_records, collect_tuples, write_source


def make_poll_responses(*responses: tuple[str, str, str | None]) -> list[dict]:
    """Build response records from (kind, server, comma-separated `artifact:version` entries) tuples, oldest first."""

    def build_body(kind: str, artifacts: str) -> dict:
        entries = [entry.split(":") for entry in artifacts.split(",") if entry]
        if kind == "manifest":
            return {
                "artifacts": [
                    {"group_id": "org", "artifact_id": a, "version": v}
                    for a, v in entries
                ]
            }
        containers = [
            {"release-id": {"group-id": "org", "artifact-id": a, "version": v}}
            for a, v in entries
        ]
        if kind == "controller":
            return {"container-spec": containers}
        return {"result": {"kie-containers": {"kie-container": containers}}}

    return [
        {
            "response_id": n,
            "kind": kind,
            "server_id": server,
            "body": artifacts and json.dumps(build_body(kind, artifacts)),
        }
        for n, (kind, server, artifacts) in enumerate(responses)
    ]


def test_reconcile_versions_plans_deploy_replace_upgrade_and_blocked_actions(
    spark, tmp_path
):
    responses = make_poll_responses(
        ("manifest", "a", "outdated:1"),
        ("manifest", "a", "new:1,same: 1-rc ,older:9,older:1,busy:2"),
        ("controller", "a", "same:1-RC,older:3,older:2,busy:1,unwanted:1"),
        ("controller", "a", None),
        ("server", "unmanaged", "busy:1"),
    )
    instances = make_records(
        "id container_id active",
        (1, "busy_1", True),
        (2, "older_2", False),
        (3, "same_1-RC", True),
    )
    plan_df = reconcile_versions(
        spark,
        write_source(tmp_path, http_response=responses, process_instance=instances),
    )
    assert collect_tuples(
        plan_df.drop("pool_id", "group_id", "artifact_id", "wanted_version")
    ) == [
        ("a", "", "deploy", "new_1", None, False),
        ("a", "1", "upgrade", "busy_2", "busy_1", True),
        ("a", "1-RC", "replace", "same_ 1-rc ", None, False),
        ("a", "2", "upgrade", "older_1", "older_2", False),
    ]


def test_controller_drift_is_detected_in_both_directions(spark, tmp_path):
    responses = make_poll_responses(
        ("server", "a", "gone:1"),
        ("server", "a", "both:1,app:1,app:1"),
        ("controller", "a", "both:1,app:2"),
        ("server", "emptied", ","),
        ("controller", "emptied", "app:1"),
        ("server", "unmanaged", "app:1"),
        ("server", "unreadable", None),
        ("controller", "unreadable", "app:1"),
    )
    assert collect_tuples(
        controller_drift(spark, write_source(tmp_path, http_response=responses)).drop(
            "pool_id"
        )
    ) == [
        ("a", "org:app:1", "not_managed"),
        ("a", "org:app:2", "not_running"),
        ("emptied", "org:app:1", "not_running"),
    ]


def test_sla_compliance_counts_met_breached_and_pending_tasks(spark, tmp_path):
    july = datetime(2023, 7, 1)
    deadlines = [
        (1, time_at()),
        (1, time_at(days=2)),
        (2, time_at()),
        (3, time_at()),
        (4, july),
        (5, None),
    ]
    source = write_source(
        tmp_path,
        process_instance=[{"id": 1}],
        task=[
            {
                "id": n,
                "name": "Sign",
                "work_item_id": n,
                "process_instance_id": 1 + (n == 4),
            }
            for n in range(1, 6)
        ],
        node_instance_log=make_records(
            "id work_item_id sla_due_date",
            *((n, *row) for n, row in enumerate(deadlines))
        ),
        task_event=make_records(
            "id task_id type log_time",
            (1, 1, "SKIPPED", time_at(days=2)),
            (2, 1, "COMPLETED", time_at(days=9)),
            (3, 2, "COMPLETED", time_at(microseconds=1)),
            (4, 3, "STARTED", time_at()),
        ),
    )
    assert collect_tuples(sla_compliance(spark, source)) == [
        (None, "Sign", date(2023, 7, 1), 0, 0, 1, None),
        ("lending", "Sign", date(2023, 1, 1), 1, 2, 0, 2 / 3),
    ]


def test_detects_task_status_conflicts_with_events_nodes_and_instance(spark, tmp_path):
    statuses = [
        "Completed",
        "Suspended",
        "Suspended",
        "Completed",
        "Ready",
        "Ready",
        "Skipped",
    ]
    source = write_source(
        tmp_path,
        task=make_records(
            "id work_item_id process_instance_id status",
            *((n, n, n, status) for n, status in enumerate(statuses))
        ),
        task_event=make_records(
            "id task_id type",
            (1, 0, "COMPLETED"),
            (2, 0, "STARTED"),
            (3, 0, "UPDATED"),
            (4, 1, "RELEASED"),
            (5, 2, "ABORTED"),
        ),
        node_instance_log=make_records(
            "id work_item_id type", (1, 3, 0), (2, 4, 0), (3, 4, 1), (4, 6, 1)
        ),
        process_instance=make_records("id active", (5, False), (6, False), (1, True)),
    )
    assert collect_tuples(task_state_conflicts(spark, source)) == [
        (0, "Completed", "Started", None, None, True, False, False),
        (2, "Suspended", "Aborted", None, None, True, False, False),
        (3, "Completed", None, False, None, False, True, False),
        (4, "Ready", None, True, None, False, True, False),
        (5, "Ready", None, None, False, False, False, True),
    ]


def test_audit_trail_is_ordered_by_timestamp_then_source(spark, tmp_path):
    source = write_source(
        tmp_path,
        process_instance=[{"id": 1}],
        task=make_records("id process_instance_id", (5, 1), (6, 2), (7, None)),
        node_instance_log=make_records(
            "id node_name type log_date",
            (1, "Sign", 1, time_at(days=1)),
            (2, "Sign", 0, time_at()),
        ),
        variable_log=make_records(
            "id process_instance_id variable_id value",
            (1, 1, "stage", None),
            (2, 2, "stage", "x"),
        ),
        task_variable=make_records(
            "id task_id name value", (3, 5, "partyId", "P"), (4, 7, "partyId", "Q")
        ),
        task_event=make_records(
            "id task_id type user_id",
            *[(9, 5, "STARTED", "ann")] * 2,
            (8, 6, "STARTED", "bob")
        ),
    )
    assert collect_tuples(
        instance_audit_trail(spark, source).drop("process_instance_id", "logged_at")
    ) == [
        (0, "node_instance_log", 2, None, "Sign", "entered", None),
        (1, "task_event", 9, 5, "STARTED", None, "ann"),
        (2, "task_variable", 3, 5, "partyId", "P", None),
        (3, "variable_log", 1, None, "stage", None, None),
        (4, "node_instance_log", 1, None, "Sign", "left", None),
    ]
