"""The log analyses against rows worked out by hand. All log lines are made up."""

from datetime import datetime
from pathlib import Path

import pytest

from flowlens.plans.logs import jobs
from flowlens.registry import discover_jobs
from tests.support import make_records, collect_tuples, write_source

ENDPOINT = "app.api.TaskResource"
BOOT = "app.boot.Main"


def header(
    time: str,
    category: str,
    message: str,
    level: str = "INFO",
    thread: str = "worker-1",
) -> str:
    return f"2021-07-29 {time}{'00:00:00,000'[len(time) :]} {level:5} [{category}] ({thread}) {message}"


def parse_log_time(time: str) -> datetime:
    return datetime.fromisoformat(f"2021-07-29 {time}")


def log_folder(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (folder / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / "logs" / name).write_text("\n".join(lines) + "\n")
    return str(folder / "logs")


def test_every_job_reads_log_files():
    assert all(
        "log_folder" in job.__annotations__ for job in discover_jobs(jobs).values()
    )


def test_latencies_under_a_sites_own_category(spark, tmp_path):
    lines = [
        header("14:42:16,189", "site.Tasks", "Getting task 1 of container app_1.0 "),
        header("14:42:16,243", "site.Tasks", "Returning task content '{ "),
        header("14:42:27,737", "site.Tasks", "Skipping task 1 of container app_1.0"),
        header("14:42:27,800", "site.Tasks", "Task skipped"),
    ]
    logs = log_folder(tmp_path, {"a/server.log": lines})
    calls = jobs.request_latency(spark, "", logs, {"endpoint_category": "site.Tasks"})
    assert collect_tuples(calls, "operation", "outcome", "latency_ms") == [
        ("get", "ok", 54),
        ("skip", "ok", 63),
    ]
    with pytest.raises(ValueError, match="unknown log patterns"):
        jobs.request_latency(spark, "", logs, {"category": "site.Tasks"})


def test_each_outcome_of_a_call_and_the_health_that_follows(spark, tmp_path):
    lines = [
        header("10:00:00,000", ENDPOINT, "Getting task 1"),
        header("10:00:00,001", ENDPOINT, "Getting task 2", thread="worker-2"),
        header("10:00:00,005", "app.Other", "Returning task content"),
        header("10:00:00,010", ENDPOINT, "Returning task content"),
        header(
            "10:00:00,901", ENDPOINT, "Returning Failure response", thread="worker-2"
        ),
        header("10:00:01,000", ENDPOINT, "Getting task 3"),
        header("10:00:02,003", ENDPOINT, "Getting task 4"),
        header("10:00:02,000", ENDPOINT, "Returning task content"),
        header("10:00:03,000", ENDPOINT, "Skipping task 5"),
        header("10:00:04,000", ENDPOINT, "Returning task content"),
        header("25:00:00,000", ENDPOINT, "Skipping task 6"),
        header("10:00:05,000", ENDPOINT, "Task skipped"),
        header("10:00:06,000", ENDPOINT, "Skipping task 7"),
    ]
    logs = log_folder(
        tmp_path,
        {"a/1.log": lines, "a/2.log": [header("10:00:07", ENDPOINT, "Task skipped")]},
    )
    assert collect_tuples(
        jobs.request_latency(spark, "", logs), "line_no", "outcome", "latency_ms"
    ) == [
        (1, "ok", 10),
        (2, "failed", 900),
        (6, "unanswered", None),
        (7, "ok", -3),
        (9, "unanswered", None),
        (11, "ok", None),
        (13, "unanswered", None),
    ]
    assert collect_tuples(jobs.endpoint_health(spark, "", logs)) == [
        ("a", "get", 4, 1, 1, 3.5, 10),
        ("a", "skip", 3, 0, 2, None, None),
    ]


def test_stops_and_crashes_are_outages(spark, tmp_path, sliced):
    files = {
        "a/1.log": [
            header("08:00", BOOT, "Server up"),
            header("09:00", "app.Work", "busy"),
        ],
        "a/2.log": [
            header("10:59", BOOT, "Loading modules"),
            header("11:00", BOOT, "Server up after 9 ms"),
            header("12:00", BOOT, "Server stopping"),
            header("12:01", BOOT, "Server stopping"),
            header("12:02", BOOT, "Server up"),
            header("13:00", BOOT, "Server stopping"),
        ],
    }
    assert collect_tuples(
        jobs.server_outages(spark, "", log_folder(tmp_path, files))
    ) == [
        ("a", parse_log_time("09:00"), parse_log_time("11:00"), 7200.0, 0, False),
        ("a", parse_log_time("12:00"), parse_log_time("12:02"), 120.0, 2, True),
        ("a", parse_log_time("13:00"), None, None, 1, True),
    ]


def test_peers_cover_for_a_starting_server(spark, tmp_path, sliced):
    def request(time: str) -> str:
        return header(time, ENDPOINT, "Getting task 1")

    files = {
        "a/1": [request("09:00"), header("09:30", "x", "own", "ERROR")],
        "a/2": [header("10:00", BOOT, "Server up"), request("11:00")],
        "b/log": [
            *map(request, ("09:00", "10:30", "10:30", "11:00")),
            header("11:00", "x", "late", "FATAL"),
        ],
        "c/log": [header("12:00", BOOT, "Server up"), request("12:00")],
        "d/log": [header("12:00", BOOT, "Server up")],
    }
    pools = [
        ("one", "a"),
        ("one", "b"),
        ("two", "a"),
        ("two", "b"),
        ("three", "b"),
        ("three", "c"),
    ]
    polls = [
        {"response_id": n, "kind": "server", **row}
        for n, row in enumerate(make_records("pool_id server_id", *pools))
    ]
    checked = jobs.failover_check(
        spark, write_source(tmp_path, http_response=polls), log_folder(tmp_path, files)
    )
    assert collect_tuples(checked.drop("file", "line_no", "up_at")) == [
        ("a", parse_log_time("09:00"), parse_log_time("11:00"), 1, 2, 0, "covered"),
        ("c", None, parse_log_time("12:00"), 1, 4, 1, "errors"),
        ("d", None, None, 0, 0, 0, "unproven"),
    ]


def test_triage_takes_the_first_known_issue_and_keeps_the_rest_whole(
    spark, store, tmp_path
):
    lines = [
        "disk full before any header",
        header("10:00", "db", "write failed"),
        "disk full",
        header("10:01", "net", "write failed", "ERROR"),
        header("10:02", "net", "strange", "WARN"),
        "\tthe disk full?",
        header("10:03", "net", "strange"),
    ]
    catalog = [
        {"name": "database", "pattern": "^disk full", "category": "db"},
        {"name": "write", "pattern": "write failed$"},
        {"name": "disk", "pattern": "^disk"},
    ]
    report = jobs.log_triage(
        spark, "", store.folder, catalog, log_folder(tmp_path, {"a/log": lines})
    )
    assert collect_tuples(report, "issue", "first_line_no") == [
        ("database", 2),
        ("unexplained", 5),
        ("write", 4),
    ]
    set_aside = collect_tuples(
        store.table("unexplained_records").read(), "file", "line_no", "message"
    )
    assert set_aside == [("a/log", 5, "strange\n\tthe disk full?")]


def test_failures_are_found_by_a_sites_own_messages(spark, tmp_path):
    lines = [
        header("10:00", "x", "Commit of 7 rolled back", "ERROR"),
        "Caused by: site.StaleRow: session <3>",
        header("10:01", "x", "[ann] cannot Skip on 7", "WARN"),
        header("10:02", "x", "No such unit: app_2", "ERROR"),
    ]
    patterns = {
        "failed_commit": r"Commit of (\d+)",
        "lock_conflict": "StaleRow",
        "locked_session": r"<(\d+)>",
        "denial": r"\[(\w+)\] cannot (\w+) on (\d+)",
        "missing_container": r"unit: (.+)",
    }
    source = write_source(
        tmp_path, task=[{"id": 7, "status": "Completed", "actual_owner_id": "ann"}]
    )
    site = {"log_folder": log_folder(tmp_path, {"a/log": lines}), "patterns": patterns}
    assert collect_tuples(
        jobs.failed_commit_tasks(spark, source, **site), "task_id", "suspect"
    ) == [(7, True)]
    assert collect_tuples(
        jobs.lock_conflicts(spark, source, **site), "session_id", "failures"
    ) == [("3", 1)]
    assert collect_tuples(
        jobs.permission_denials(spark, source, **site), "user_id", "verdict"
    ) == [("ann", "permitted_now")]
    assert collect_tuples(
        jobs.missing_container_errors(spark, source, **site), "container_id"
    ) == [("app_2",)]


def test_one_off_messages_and_new_causes_are_rare(spark, tmp_path):
    one_offs = [
        f"Pool is healthy {tail}"
        for tail in ("but disk is corrupt", "again", "for now")
    ]
    lines = [
        header("10:00", "pool", message)
        for message in ["Pool is healthy"] * 2000 + one_offs
    ]
    lines.insert(1, "Caused by: site.Surprise: never seen")
    rare = jobs.log_templates(
        spark, "", log_folder=log_folder(tmp_path, {"a/log": lines})
    ).filter("is_rare")
    expected = [
        ("Pool is healthy", "site.Surprise"),
        *((message, "") for message in one_offs),
    ]
    assert collect_tuples(rare, "template", "root_cause") == sorted(expected)
