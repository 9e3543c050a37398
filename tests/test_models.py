"""Tests for model accuracy on held-out data against simple baselines, and for detection of injected patterns."""

import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from flowlens.plans.logs.jobs import log_templates
from flowlens.plans.models import jobs
from flowlens.plans.models.features import StoredModel
from flowlens.plans.processes.jobs import unusual_instances
from flowlens.sources.schemas import SCHEMAS
from tests.support import (
    time_at,
    run_sql,
    get_sample_folder,
    collect_tuples,
    write_source,
)
from tests.unruly import generate_edge_case_tables

SPLIT_DATE = datetime(2023, 5, 1)
OUTCOMES_SQL = """
    SELECT id AS task_id, name, created_on, actual_owner_id AS owner, deadline,
           (SELECT min(log_time) FROM task_event WHERE task_id = t.id AND type = 'COMPLETED') AS completed,
           NOT EXISTS (FROM task_event WHERE task_id = t.id AND log_time <= n.deadline
                                         AND type IN ('COMPLETED', 'SKIPPED', 'ABORTED')) AS missed
    FROM task t
    LEFT JOIN (SELECT work_item_id, max(sla_due_date) AS deadline FROM node_instance_log GROUP BY ALL) n
        USING (work_item_id)
"""
CANDIDATES_SQL = "SELECT DISTINCT task_id, user_id FROM potential_owner JOIN membership ON entity_id IN (user_id, group_id)"


@pytest.fixture(scope="module")
def source() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def tasks(source) -> pd.DataFrame:
    return run_sql(source, OUTCOMES_SQL).to_pandas()


@pytest.fixture(scope="module")
def before_any_work(source, tmp_path_factory) -> str:
    """Copy the sample tables, resetting held-out tasks to their initial state and dropping their events."""
    tables = {
        table: pq.read_table(f"{source}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    held_out_tasks = [
        task for task in tables["task"] if task["created_on"] >= SPLIT_DATE
    ]
    for task in held_out_tasks:
        task.update(status="Ready", actual_owner_id=None)
    held_out_ids = {task["id"] for task in held_out_tasks}
    tables["task_event"] = [
        event for event in tables["task_event"] if event["task_id"] not in held_out_ids
    ]
    return write_source(tmp_path_factory.mktemp("unworked"), **tables)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_sla_breach_model_beats_per_task_name_rate_baseline(
    spark, source, store, tasks
):
    scored = jobs.sla_breach_model(spark, source, store.folder).toPandas().merge(tasks)
    train_tasks = tasks[(tasks.created_on < SPLIT_DATE) & (tasks.deadline < SPLIT_DATE)]
    baseline = scored.name.map(train_tasks.groupby("name").missed.mean()).fillna(
        train_tasks.missed.mean()
    )

    due_tasks = tasks[
        (tasks.created_on >= SPLIT_DATE) & (tasks.deadline < datetime(2023, 7, 1))
    ]
    assert sorted(scored.task_id) == sorted(due_tasks.task_id)
    assert (scored.breached == scored.missed).all() and scored.risk.between(0, 1).all()
    assert roc_auc(scored.missed, scored.risk) > roc_auc(scored.missed, baseline) + 0.02
    metrics = store.table("sla_breach_quality").read().first()
    assert metrics.roc_auc == pytest.approx(
        roc_auc(scored.missed, scored.risk), abs=1e-3
    )
    assert (
        0
        < metrics.iterations
        < StoredModel(store, "sla_breach_model").load().stages[-1].getMaxIter()
    )


def test_duration_model_beats_per_task_name_median_baseline(
    spark, source, store, tasks
):
    tasks = tasks.assign(
        hours=((tasks.completed - tasks.created_on) / pd.Timedelta(hours=1)).clip(
            lower=0
        )
    )
    scored = (
        jobs.task_duration_model(spark, source, store.folder).toPandas().merge(tasks)
    )
    train_tasks = tasks[
        (tasks.created_on < SPLIT_DATE) & (tasks.completed < SPLIT_DATE)
    ]
    baseline = scored.name.map(train_tasks.groupby("name").hours.median()).fillna(
        train_tasks.hours.median()
    )

    def mean_abs_log_error(predicted: pd.Series) -> float:
        return (np.log1p(predicted) - np.log1p(scored.hours)).abs().mean()

    assert sorted(scored.task_id) == sorted(
        tasks[tasks.created_on >= SPLIT_DATE].task_id
    )
    np.testing.assert_allclose(scored.actual_hours, scored.hours)
    assert mean_abs_log_error(scored.predicted_hours) < 0.95 * mean_abs_log_error(
        baseline
    )
    metrics = store.table("task_duration_quality").read().first()
    assert metrics.mean_log_error == pytest.approx(
        mean_abs_log_error(scored.predicted_hours)
    )


def test_suggested_owners_are_eligible_and_beat_busiest_candidate_baseline(
    spark, source, store, tasks
):
    suggestions = jobs.owner_recommendation(spark, source, store.folder).collect()
    candidates = (
        run_sql(source, CANDIDATES_SQL).to_pandas().groupby("task_id").user_id.agg(set)
    )
    tasks_per_owner = Counter(tasks[tasks.created_on < SPLIT_DATE].owner)

    assert sorted(row.task_id for row in suggestions) == sorted(
        tasks[tasks.created_on >= SPLIT_DATE].task_id
    )
    assert all(row.has_candidates == (row.task_id in candidates) for row in suggestions)
    assert all(
        row.suggested_user in candidates.get(row.task_id, {None}) for row in suggestions
    )
    eval_rows = [
        row
        for row in suggestions
        if row.has_candidates and row.actual_owner_id is not None
    ]
    hit_rate = np.mean([row.suggested_user == row.actual_owner_id for row in eval_rows])
    baseline_hit_rate = np.mean(
        [
            max(sorted(candidates[row.task_id]), key=tasks_per_owner.__getitem__)
            == row.actual_owner_id
            for row in eval_rows
        ]
    )
    assert hit_rate > baseline_hit_rate + 0.05
    assert store.table("owner_quality").read().first().hit_rate == pytest.approx(
        hit_rate
    )


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (jobs.sla_breach_model, "risk"),
        (jobs.task_duration_model, "predicted_hours"),
        (jobs.owner_recommendation, "suggested_user"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, source, before_any_work, job, prediction
):
    with_outcomes, without_outcomes = (
        dict(collect_tuples(job(spark, folder), "task_id", prediction))
        for folder in (source, before_any_work)
    )
    assert without_outcomes == pytest.approx(with_outcomes)


def test_new_tasks_are_scored_with_stored_model(spark, source, store, tmp_path):
    new_tasks = [
        {"id": n, "name": name, "created_on": SPLIT_DATE}
        for n, name in enumerate(["Open account", "Investigate"])
    ]
    new_source = write_source(tmp_path / "source", task=new_tasks)
    with pytest.raises(FileNotFoundError):
        jobs.task_duration_model(spark, new_source, store.folder, retrain=False)
    jobs.task_duration_model(spark, source, store.folder)
    (_, _, short_hours), (_, _, long_hours) = collect_tuples(
        jobs.task_duration_model(spark, new_source, store.folder, retrain=False)
    )
    assert long_hours > 5 * short_hours > 0


def test_predictions_are_valid_without_training_data(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    tables["task"] = [
        task for task in tables["task"] if task["created_on"] >= SPLIT_DATE
    ]
    source = write_source(tmp_path, **tables)
    risks = [row.risk for row in jobs.sla_breach_model(spark, source).collect()]
    hours = [
        row.predicted_hours for row in jobs.task_duration_model(spark, source).collect()
    ]
    suggestions = collect_tuples(
        jobs.owner_recommendation(spark, source).where("has_candidates"),
        "task_id",
        "suggested_user",
    )
    candidates = {
        tuple(row.values()) for row in run_sql(source, CANDIDATES_SQL).to_pylist()
    }
    assert risks and all(0 <= risk <= 1 for risk in risks)
    assert len(hours) == len(tables["task"]) and all(
        0 <= value < math.inf for value in hours
    )
    assert suggestions and set(suggestions) <= candidates


def test_log_templates_are_extracted_from_messages(spark, tmp_path):
    rng = random.Random(4)
    users = ["ann", "bob", "cy", "dee", "eve"]
    message_factories = {
        "Getting task <*> of container <*>": lambda: f"Getting task {rng.randrange(999)} of container app_1.0",
        "Token for <*> was renewed": lambda: f"Token for {rng.choice(users)} was renewed",
        "User <*> can't log in: name=<*>": lambda: f"User '{rng.choice(users)} x' can't log in: name=box-7",
        "Server is up": lambda: "Server is up",
        "Server is down": lambda: "Server is down",
    }
    records = [
        (template, "28", message_factories[template]())
        for template in message_factories
        for _ in range(60)
    ]
    records += [("Disk is full", "30", "Disk is full"), ("", "28", "")]
    records += [
        (message, "28", message)
        for message in ("Server is up again", "Server is up by hand")
    ]
    lines = [
        f"2023-06-{day} 10:00:00,000 INFO  [app] (main) {message}"
        for _, day, message in records
    ] + ["\tat frame"]
    source = write_source(
        tmp_path,
        log_line=[
            {"file": "a/log", "line_no": n, "line": line}
            for n, line in enumerate(lines)
        ],
    )

    templates_df = log_templates(spark, source, rare_share=0.01)
    assert collect_tuples(templates_df, "line_no", "template") == [
        (n, template) for n, (template, _, _) in enumerate(records)
    ]
    flagged = collect_tuples(
        templates_df.where("is_new OR is_rare"),
        "template",
        "template_records",
        "is_new",
        "is_rare",
    )
    assert flagged == [
        ("", 1, False, True),
        ("Disk is full", 1, True, True),
        ("Server is up again", 1, False, True),
        ("Server is up by hand", 1, False, True),
    ]


def test_unusual_instances_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(8)
    normal_path = ["Start", "Check", "Sign", "End"]
    anomalous_paths = {
        1: ["Start", "Sign", "End"],
        2: ["Start", *["Check", "Sign"] * 30, "End"],
    }
    instances, steps, writes = [], [], []
    for instance_id in range(400):
        hours = 2000 if instance_id == 3 else rng.uniform(20, 30)
        instances.append({"id": instance_id, "end_date": time_at(hours=hours)})
        for name in anomalous_paths.get(instance_id, normal_path):
            steps.append(
                {
                    "id": len(steps),
                    "process_instance_id": instance_id,
                    "node_instance_id": len(steps),
                    "node_name": name,
                }
            )
        for _ in range(500 if instance_id == 4 else rng.randint(4, 6)):
            writes.append(
                {
                    "id": len(writes),
                    "process_instance_id": instance_id,
                    "variable_id": "stage",
                }
            )
    instances.append(
        {"id": 400, "active": True, "start_date": datetime(2023, 6, 30, 23)}
    )
    instances += [
        {"id": 500 + day, "active": True, "start_date": time_at(days=day)}
        for day in range(0, 150, 10)
    ]
    instances.append(
        {"id": 401, "process_id": "slow by nature", "end_date": time_at(hours=2000)}
    )
    source = write_source(
        tmp_path,
        process_instance=instances,
        node_instance_log=steps,
        variable_log=writes,
    )

    anomalies = collect_tuples(
        unusual_instances(spark, source).where("is_unusual"),
        "process_instance_id",
        "reason",
    )
    assert anomalies == [(1, "path"), (2, "length"), (3, "timing"), (4, "activity")]


def test_all_edge_case_instances_get_scores_and_records_get_templates(spark, tmp_path):
    tables = generate_edge_case_tables(seed=9)
    source = write_source(tmp_path, **tables)
    scores = dict(
        collect_tuples(unusual_instances(spark, source), "process_instance_id", "score")
    )
    assert scores.keys() == {instance["id"] for instance in tables["process_instance"]}
    assert all(0 <= score < math.inf for score in scores.values())

    headers = [
        row
        for row in tables["log_line"]
        if row["line"][:4].isdigit() and "[cut]" not in row["line"]
    ]
    templated_records = collect_tuples(
        log_templates(spark, source).dropna(subset="template"), "file", "line_no"
    )
    assert templated_records == sorted((row["file"], row["line_no"]) for row in headers)
