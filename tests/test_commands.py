"""Tests for task command evaluation against a sequential replay, and for ledger consistency across reruns."""

import random
from itertools import product

import pytest

from flowlens.plans.commands import jobs
from flowlens.plans.commands.decisions import evaluate_commands
from flowlens.plans.commands.ledger import CommandLedger, get_task_copy_table
from flowlens.storage.tables import Store
from flowlens.streaming.jobs import stream_task_commands
from tests.support import (
    append_to_feed,
    make_df,
    make_records,
    collect_tuples,
    write_source,
)

STATUS_TRANSITIONS = {
    ("Ready", "start"): "Started",
    ("Started", "complete"): "Completed",
    ("Ready", "skip"): "Skipped",
    ("Started", "skip"): "Skipped",
}


def test_command_sequences_match_sequential_replay(spark, sliced):
    scenarios = [
        *product(
            ["Ready", "Started", "Suspended"],
            product(["start", "complete", "skip"], repeat=3),
        )
    ]
    scenarios.append(
        (
            "Ready",
            ["complete"] * 80 + ["start"] * 80 + ["complete"] * 80 + ["skip"] * 80,
        )
    )
    tasks, commands, expected = [], [], []
    for task_id, (status, actions) in enumerate(scenarios):
        tasks.append({"id": task_id, "status": status, "actual_owner_id": "ann"})
        for action in actions:
            outcome = "ok" if (status, action) in STATUS_TRANSITIONS else "bad_status"
            status = STATUS_TRANSITIONS.get((status, action), status)
            expected.append((len(commands), outcome, status))
            commands.append(
                {
                    "seq": len(commands),
                    "task_id": task_id,
                    "action": action,
                    "user_id": "ann",
                }
            )

    inputs = {
        "task_command": commands,
        "task": tasks,
        "potential_owner": [],
        "membership": [],
    }
    outcomes_df = evaluate_commands(
        *(make_df(spark, table, rows) for table, rows in inputs.items())
    )
    assert collect_tuples(outcomes_df, "seq", "outcome", "new_status") == expected


def test_first_failed_check_determines_outcome(spark, store, tmp_path):
    source = write_source(
        tmp_path / "source",
        task=make_records("id skippable", (1, True), (2, False)),
        potential_owner=make_records(
            "task_id entity_id", (1, "desk"), (1, "desk"), (2, "ann")
        ),
        membership=make_records("user_id group_id", ("ann", "desk"), ("bob", "Desk")),
        task_command=make_records(
            "seq action task_id container_id user_id",
            (1, "skip", 9, "app_1", "ann"),
            (2, "skip", 1, "other", "ann"),
            (3, "skip", 1, "app_1", "bob"),
            (4, "skip", 2, "app_1", None),
            (5, "skip", 2, "app_1", "ann"),
            (6, "skip", 1, "app_1", "ann"),
            (7, "skip", 1, "app_1", "ann"),
        ),
    )
    assert collect_tuples(
        jobs.skip_tasks(spark, source, store.folder),
        "seq",
        "outcome",
        "new_status",
        "http_status",
    ) == [
        (1, "not_found", None, 404),
        (2, "not_found", None, 404),
        (3, "denied", "Ready", 500),
        (4, "denied", "Ready", 500),
        (5, "not_skippable", "Ready", 500),
        (6, "ok", "Skipped", 201),
        (7, "bad_status", "Skipped", 500),
    ]
    assert collect_tuples(store.table("tasks_after_skips").read(), "id", "status") == [
        (1, "Skipped"),
        (2, "Ready"),
    ]


def test_no_command_is_applied_twice(spark, store, tmp_path):
    def make_commands(*rows: tuple) -> list[dict]:
        return [
            {"task_id": 1, "user_id": "ann", **row}
            for row in make_records("seq action", *rows)
        ]

    # If reapplied, the rejected `complete` would succeed because `start` has since changed the task's status.
    initial_commands = make_commands((1, "complete"), (2, "start"))
    source = write_source(
        tmp_path / "source",
        task=[{"id": 1, "actual_owner_id": "ann"}],
        task_command=initial_commands,
    )
    for _ in range(2):
        assert collect_tuples(
            jobs.apply_task_commands(spark, source, store.folder)
        ) == [(1, "Ready", "Started", 1, 1)]

    append_to_feed(
        tmp_path, "task_command", initial_commands + make_commands((3, "complete"))
    )
    summary_df = jobs.apply_task_commands(
        spark, source, store.folder, commands=str(tmp_path / "task_command" / "0000")
    )
    assert collect_tuples(summary_df) == [(1, "Ready", "Completed", 2, 1)]
    ledger = CommandLedger(store, "command_outcomes")
    assert collect_tuples(ledger.rejected(), "seq", "outcome") == [(1, "bad_status")]

    append_to_feed(tmp_path, "task_command", make_commands((0, "skip"), (4, "skip")))
    revised_df = jobs.apply_task_commands(
        spark, source, store.folder, commands=str(tmp_path / "task_command" / "0001")
    )
    assert collect_tuples(revised_df) == [(1, "Ready", "Skipped", 1, 4)]
    expected_retractions = [
        (1, "bad_status", "Ready"),
        (2, "ok", "Started"),
        (3, "ok", "Completed"),
    ]
    assert (
        collect_tuples(ledger.retractions(), "seq", "outcome", "new_status")
        == expected_retractions
    )


def test_out_of_order_commands_match_single_run_and_rewrite_only_affected_tasks(
    spark, store, tmp_path
):
    rng = random.Random(0)
    tasks = [
        {"id": task_id, "actual_owner_id": "ann", "skippable": task_id % 3 > 0}
        for task_id in range(100)
    ]
    choices = {
        "task_id": range(30),
        "action": ["start", "complete", "skip"],
        "user_id": ["ann", "ann", "bob"],
    }
    commands = [
        {"seq": seq, **{name: rng.choice(values) for name, values in choices.items()}}
        for seq in range(120)
    ]
    source = write_source(tmp_path / "source", task=tasks, task_command=commands)
    rng.shuffle(commands)
    for batch_id in range(3):
        append_to_feed(tmp_path, "task_command", commands[batch_id::3])
        summary_df = jobs.apply_task_commands(
            spark, source, store.folder, f"{tmp_path}/task_command/{batch_id:04d}"
        )

    baseline_store = Store(spark)
    assert collect_tuples(summary_df) == collect_tuples(
        jobs.apply_task_commands(spark, source, baseline_store.folder)
    )
    ledger, baseline_ledger = (
        CommandLedger(run_store, "command_outcomes")
        for run_store in (store, baseline_store)
    )
    assert collect_tuples(ledger.outcomes().drop("revision")) == collect_tuples(
        baseline_ledger.outcomes().drop("revision")
    )
    assert not ledger.retractions().isEmpty()
    task_table = get_task_copy_table(store, "current_tasks")
    assert collect_tuples(task_table.read()) == collect_tuples(
        get_task_copy_table(baseline_store, "current_tasks").read()
    )
    assert [
        spark.read.parquet(folder).count() <= 30 for folder in task_table.folders()
    ] == [False, True, True]


@pytest.mark.parametrize("step", [1, -1])
def test_command_jobs_share_output_folder_in_any_order(spark, store, tmp_path, step):
    commands = make_records("seq action", (1, "start"), (2, "complete"), (3, "skip"))
    source = write_source(
        tmp_path / "source",
        task=[{"id": 1, "actual_owner_id": "ann"}],
        task_command=[{"task_id": 1, "user_id": "ann", **row} for row in commands],
    )
    stream_rows = [
        ("start", "ok", "Started"),
        ("complete", "ok", "Completed"),
        ("skip", "bad_status", "Completed"),
    ]
    runs = [
        (jobs.skip_tasks, [(3, 1, "ok", "Skipped", 201)]),
        (jobs.apply_task_commands, [(1, "Ready", "Completed", 2, 1)]),
        (
            stream_task_commands,
            [(seq, 1, *row) for seq, row in enumerate(stream_rows, start=1)],
        ),
    ]
    for job, expected in runs[::step]:
        assert collect_tuples(job(spark, source, store.folder)) == expected
