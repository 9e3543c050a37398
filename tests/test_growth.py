"""Tests for incremental jobs rerun into the same output folder after the source gains new and late-arriving rows."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from flowlens.plans.statements import get_job_sql
from flowlens.registry import JOBS
from tests.support import assert_same_table, run_sql, write_source
from tests.unruly import generate_edge_case_tables

INCREMENTAL_JOBS = [
    *(name for name in JOBS if name.startswith("stream_")),
    "latest_task_variables",
    "task_event_merge",
    "skip_tasks",
    "apply_task_commands",
    "log_triage",
    "instance_audit_trail",
]
# Commands are not re-evaluated when these lookup tables change, so keep them constant across runs.
STATIC_TABLES = ("task", "potential_owner", "membership")


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> tuple[str, str]:
    """Return a partial source (a random half of the rows, the earlier half of the commands) and the full source."""
    full = generate_edge_case_tables(seed=11)
    rng = random.Random(0)
    partial = {
        name: [row for row in rows if rng.random() < 0.5] for name, rows in full.items()
    }
    partial |= {name: full[name] for name in STATIC_TABLES}
    commands = sorted(full["task_command"], key=lambda row: row["seq"])
    partial["task_command"] = commands[: len(commands) // 2]
    return write_source(tmp_path_factory.mktemp("half"), **partial), write_source(
        tmp_path_factory.mktemp("all"), **full
    )


@pytest.fixture(scope="module")
def reruns(request, spark, sources, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job with the results of two full-source runs after an initial partial-source run."""

    def run_incrementally(name: str, output: str) -> list:
        JOBS[name](spark, sources[0], output)
        return [JOBS[name](spark, sources[1], output).toArrow() for _ in range(2)]

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reruns" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_incrementally, name, str(tmp_path_factory.mktemp(name)))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_rerun_processes_new_rows_and_is_idempotent(name, sources, reruns):
    for result in reruns[name].result():
        assert_same_table(result, run_sql(sources[1], get_job_sql(JOBS[name])))
