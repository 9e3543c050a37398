"""Compare order-dependent operators with plain Python results, with and without hot key slicing."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from flowlens.operators import timelines
from flowlens.operators.sequences import (
    collapse_runs,
    exact_median,
    max_as_of,
    mark_bursts,
)
from flowlens.operators.slicing import HOT_KEY_ROWS_SETTING, build_slice_id
from flowlens.operators.timelines import SLICE, Timeline
from tests.support import time_at, collect_tuples


@pytest.fixture(scope="module")
def writes() -> list[tuple]:
    """Return `(key, id, value)` rows with two hot keys, a null key, long runs of nulls and sparse ids."""
    rng = random.Random(5)
    ids = sorted(rng.sample(range(-(2**61), 2**61), 600))
    keys = rng.choices(
        ["hot", "warm", "a", "b", None], weights=[45, 35, 5, 5, 10], k=len(ids)
    )
    values = [
        rng.choice([1, 1, 1, 2, 9, None]) if index // 100 in (1, 3, 4) else None
        for index in range(len(ids))
    ]
    return list(zip(keys, ids, values))


def group_by_key(rows: list[tuple]) -> dict[object, list[tuple]]:
    grouped = {}
    for row in rows:
        grouped.setdefault(row[0], []).append(row)
    return grouped


def test_window_functions_match_python_reference(spark, writes, sliced):
    df = spark.createDataFrame(writes, "key string, id long, value long")
    timeline = Timeline(df, ["key"], ["id"])
    value_col = F.col("value")
    annotated_df = timeline.annotate(
        df,
        before=timelines.lag("id"),
        after=timelines.lead("id"),
        place=timelines.row_number(),
        so_far=timelines.running_sum(value_col),
        highest=timelines.running_max(value_col),
        lowest_before=timelines.running_min(value_col, include_row=False),
        overall=timelines.total(value_col),
    )

    expected = []
    for key_rows in group_by_key(writes).values():
        ids = [None, *(row[1] for row in key_rows), None]
        values = [row[2] for row in key_rows]
        for row_num in range(1, len(key_rows) + 1):
            preceding, cumulative, all_values = (
                [v for v in frame if v]
                for frame in (values[: row_num - 1], values[:row_num], values)
            )
            aggregates = (
                sum(cumulative) or None,
                max(cumulative, default=None),
                min(preceding, default=None),
                sum(all_values),
            )
            expected.append(
                (ids[row_num], ids[row_num - 1], ids[row_num + 1], row_num, *aggregates)
            )
    assert timeline.is_sliced == sliced
    columns = (
        "id",
        "before.id",
        "after.id",
        "place",
        "so_far",
        "highest",
        "lowest_before",
        "overall",
    )
    assert collect_tuples(annotated_df, *columns) == sorted(expected)


def test_hot_key_is_sliced_evenly_despite_skewed_ids(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: "1000", "spark.sql.shuffle.partitions": "12"})
    df = spark.range(60_000).select(
        F.when(F.col("id") < 20_000, -1).otherwise(F.col("id")).alias("key"),
        (F.col("id") ** 4).alias("place"),
    )
    annotated_df = Timeline(df, ["key"], ["place"]).annotate(
        df, number=timelines.row_number()
    )
    slice_sizes = dict(
        collect_tuples(annotated_df.filter("key = -1").groupBy(SLICE).count())
    )
    assert sum(slice_sizes.values()) == 20_000
    assert max(slice_sizes.values()) < 60_000 / 12
    assert annotated_df.filter(f"key <> -1 AND {SLICE} <> 0").isEmpty()


def test_slices_start_only_at_allowed_boundaries(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: "100"})
    df = spark.range(3000).selectExpr("explode(array(7, 11)) AS key", "id")
    slice_id = build_slice_id(
        df, ["key"], ["id"], cut_before=F.col("id") % F.col("key") == 0
    )
    slice_starts = collect_tuples(
        df.groupBy("key", slice_id).agg(F.min("id").alias("start")), "key", "start"
    )
    assert len(slice_starts) > 10
    assert all(start % key == 0 for key, start in slice_starts)


def test_join_text_concatenates_in_order(spark, writes, sliced):
    df = spark.createDataFrame(writes, "key string, id long, value long").withColumn(
        "text", F.hex("id")
    )
    actual = dict(
        collect_tuples(Timeline(df, ["key"], ["id"]).join_text(df, "text", "+"))
    )
    text_by_id = dict(collect_tuples(df, "id", "text"))
    assert actual == {
        key: "+".join(text_by_id[row[1]] for row in key_rows)
        for key, key_rows in group_by_key(writes).items()
    }


def test_collapse_runs_merges_across_slices(spark, writes, sliced):
    df = spark.createDataFrame(writes, "key string, id long, value long").withColumn(
        "time", -F.col("id")
    )
    expected = []
    for key_rows in group_by_key(writes).values():
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            expected.append(
                (run[0][1], run[0][2], len(run), next_run and -next_run[0][1])
            )
    runs = collapse_runs(df, ["key"], "id", "value", "time")
    assert collect_tuples(runs, "id", "value", "run_length", "next_time") == sorted(
        expected
    )


def test_new_burst_starts_when_gap_exceeds_limit(spark, sliced):
    seconds = [0, 60, 120, 180.000001, 181, 500]
    df = spark.createDataFrame(
        [("row", time_at(seconds=second)) for second in seconds],
        "key string, ts timestamp_ntz",
    )
    burst_starts = [
        start
        for _, start in collect_tuples(
            mark_bursts(df, ["key"], ["ts"], 60), "ts", "burst_start"
        )
    ]
    assert burst_starts == [
        time_at(seconds=second) for second in (0, 0, 0, 180.000001, 180.000001, 500)
    ]


def test_max_as_of_returns_max_value_at_or_before_lookup_time(spark, sliced):
    rng = random.Random(1)
    lookups = [
        (rng.choice("aaaabc"), rng.choice([None, 5, 5, 5, *range(9)]), index)
        for index in range(150)
    ]
    facts = [
        (rng.choice("aaabd"), rng.choice([None, 5, 5, *range(2, 9)]), index)
        for index in range(150)
    ]
    result_df = max_as_of(
        spark.createDataFrame(lookups, "key string, time long, ask long"),
        spark.createDataFrame(facts, "key string, time long, fact long"),
        ["key"],
        "time",
        "fact",
    )

    def get_expected_max(key: str, time: int | None) -> int | None:
        return max(
            (
                f
                for k, t, f in facts
                if k == key and None not in (t, time) and t <= time
            ),
            default=None,
        )

    assert collect_tuples(result_df, "ask", "fact") == [
        (lookup_id, get_expected_max(key, time)) for key, time, lookup_id in lookups
    ]


def test_median_is_exact(spark, sliced):
    samples = {
        "odd": [1, 7, 7, 9, 100],
        "even": [1, 1, 2, 2],
        "one": [4],
        "long": [n * n // 7 for n in range(200)],
    }
    counts = [
        (key, value, count)
        for key, values in samples.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_median(
        spark.createDataFrame(counts, "key string, value long, n long"),
        ["key"],
        "value",
        "n",
    )
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(values) for key, values in samples.items()
    }
