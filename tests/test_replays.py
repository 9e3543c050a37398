"""Tests for incremental replay: exactly-once delivery, no copy of the source, and cost proportional to new data."""

import json
import random
from collections.abc import Callable, Iterable

import pytest

from flowlens.operators import joins
from flowlens.sources import id_sets, replays
from flowlens.sources.replays import Backlog, ReplayFeed
from flowlens.streaming import runner
from tests.support import (
    get_final_plan,
    make_records,
    count_shuffled_rows,
    collect_tuples,
    write_source,
)


@pytest.fixture
def backlog(spark, tmp_path) -> Callable[[Iterable[int]], Backlog]:
    """Return a factory that writes the given IDs to the source and gets the same reader's backlog on each call."""

    def make_backlog(ids: Iterable[int]) -> Backlog:
        rows = [
            {"id": row_id, "task_id": 1, "name": "note", "value": f"value {row_id}"}
            for row_id in ids
        ]
        source = write_source(tmp_path / "source", task_variable=rows)
        return ReplayFeed(spark, source, "task_variable").backlog(
            str(tmp_path / "reader")
        )

    return make_backlog


def collect_ids(batches: Iterable) -> list[int]:
    return [row_id for df in batches for (row_id,) in collect_tuples(df, "id")]


def test_merge_intervals_and_find_gaps():
    assert id_sets.merge_intervals([(7, 9), (1, 2), (3, 4), (8, 8)]) == [(1, 4), (7, 9)]
    assert id_sets.find_gaps([(id_sets.LOWEST_ID, 4), (7, 9)]) == [
        (5, 6),
        (10, id_sets.HIGHEST_ID),
    ]


def test_sparse_extreme_and_late_ids_are_delivered_exactly_once(backlog, monkeypatch):
    monkeypatch.setattr(replays, "MAX_INTERVALS", 2)
    rng = random.Random(0)
    sparse_ids = [
        id_sets.LOWEST_ID,
        id_sets.HIGHEST_ID,
        *range(-700, 700),
        *rng.sample(range(2**20, 2**60), 200),
    ]
    rng.shuffle(sparse_ids)
    ids_per_run = [
        [*sparse_ids[:800], *range(5000, 9000)],
        sparse_ids[800:1590],
        sparse_ids[1590:],
        [],
    ]
    for run, new_ids in enumerate(ids_per_run):
        assert collect_ids(backlog(sum(ids_per_run[: run + 1], []))) == sorted(new_ids)


def test_rerun_skips_loaded_ids_without_shuffling_or_copying_rows(
    backlog, configure, tmp_path
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9000",
        }
    )
    backlog(set(range(20_000)) - {777, 779}).finish()
    new_df = backlog(range(20_200)).rows()
    assert collect_ids([new_df]) == [777, 779, *range(20_000, 20_200)]
    assert "GreaterThanOrEqual(id,20000)" in get_final_plan(
        new_df
    ) and "hashpartitioning" not in get_final_plan(new_df)
    progress = json.loads(
        max(
            (tmp_path / "reader" / "task_variable" / "progress").glob("*.json")
        ).read_text()
    )
    assert sum(high - low for low, high in progress["loaded"]) > 19_000
    assert (
        sum(file.stat().st_size for file in (tmp_path / "reader").rglob("*.parquet"))
        < 20_000
    )


def test_interrupted_batch_is_redelivered_unchanged_after_source_grows(backlog):
    batch_iter = iter(backlog(range(0, 600, 2)))
    committed_ids = collect_ids([next(batch_iter)])
    interrupted_ids = collect_ids([next(batch_iter)])
    resumed_batches = [collect_ids([df]) for df in backlog(range(600))]
    assert resumed_batches[0] == interrupted_ids
    assert sorted(sum(resumed_batches, committed_ids)) == list(range(600))


@pytest.mark.parametrize("is_resumed", [False, True])
def test_batch_shuffles_at_most_its_own_rows_when_masks_exceed_broadcast_limit(
    backlog, configure, store, monkeypatch, is_resumed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    configure({"spark.sql.adaptive.enabled": "false"})
    ids, batches = range(0, 18_000, 2), []
    if is_resumed:
        backlog(ids)
    query = runner.start(
        backlog(ids).stream(),
        store,
        "replay",
        lambda df, _: batches.append(collect_ids([df])),
    )
    query.awaitTermination()
    assert sorted(sum(batches, [])) == list(ids)
    assert count_shuffled_rows(query) < len(ids) / 2
    assert (count_shuffled_rows(query) > 0) == is_resumed


def test_stream_delivers_rows_exactly_once_when_plan_intervals_overlap(backlog, store):
    backlog([*range(3000), *range(3000, 6000, 2)])
    stream = backlog(range(9000)).stream()
    batches = []
    runner.start(
        stream, store, "replay", lambda df, _: batches.append(collect_ids([df]))
    ).awaitTermination()
    assert len(batches) == 2 * replays.NUM_DELIVERIES
    assert sorted(sum(batches, [])) == list(range(9000))


def test_failure_during_planning_causes_no_data_loss(backlog, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(id_sets, "spans", None)
        backlog(range(0, 200, 3))
    assert collect_ids(backlog(range(200))) == list(range(200))


def test_line_numbers_are_tracked_per_file(spark, tmp_path):
    lines = [
        (file, line_no, "text") for file in ("a/log", "b/log") for line_no in range(100)
    ]
    for count in (100, 200):
        source = write_source(
            tmp_path / "source",
            log_line=make_records("file line_no line", *lines[:count]),
        )
        batches = ReplayFeed(spark, source, "log_line").backlog(
            str(tmp_path / "reader")
        )
        assert [row for df in batches for row in collect_tuples(df)] == lines[
            count - 100 : count
        ]
