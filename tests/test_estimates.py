"""Tests that compare sketch-based estimates with exact results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowlens.plans.processes.flow import PERCENTILES, compute_step_percentiles
from flowlens.plans.tasks.jobs import approx_distinct_parties
from flowlens.plans.tasks.workload import estimate_distinct_parties
from flowlens.plans.upkeep.census import find_hot_keys
from flowlens.plans.upkeep.jobs import HOT_KEY_COLUMNS, approx_hot_keys
from tests.support import time_at, make_df, make_records, collect_tuples, write_source
from tests.unruly import generate_edge_case_tables


def test_distinct_party_estimates_are_within_tolerance_for_monthly_and_merged_sketches(
    spark, store, tmp_path
):
    rng = random.Random(1)
    parties = [
        rng.choice([str(rng.randrange(9000))] * 20 + ["", None]) for _ in range(30_000)
    ]
    created_dates = [time_at(days=rng.randrange(85)) for _ in parties]
    parties[0], created_dates[0] = "", time_at(days=200)
    source = write_source(
        tmp_path / "source",
        process_instance=[{"id": 1}],
        task=[
            {"id": i, "process_instance_id": 1, "created_on": day}
            for i, day in enumerate(created_dates)
        ],
        task_variable=[
            {"id": i, "task_id": i, "name": "partyId", "value": party}
            for i, party in enumerate(parties)
        ],
    )
    parties_by_period = {}
    for party, day in zip(parties, created_dates):
        for period in (f"{day:%Y-%m}", "all") if party is not None else ():
            parties_by_period.setdefault(period, []).append(party)
    parties_by_period["winter"] = (
        parties_by_period["2023-01"] + parties_by_period["2023-02"]
    )

    estimates_df = approx_distinct_parties(spark, source, store.folder)
    winter_df = estimate_distinct_parties(
        store.table("party_sketches").read().filter("period <= '2023-02'"), "winter"
    )
    assert collect_tuples(
        estimates_df.union(winter_df), "period", "tasks", "parties"
    ) == [
        (period, len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for period, ids in sorted(parties_by_period.items())
    ]


def test_step_percentiles_are_within_rank_error(spark):
    rng = random.Random(2)
    durations = [int(rng.lognormvariate(10, 2)) - 500 for _ in range(8000)]
    rows = []
    for visit, micros in enumerate(durations):
        rows += [
            (visit, "Check", 0, time_at()),
            (visit, None, 1, time_at(microseconds=micros)),
            (visit, "Check", 1, time_at(days=9)),
        ]
    rows += [
        (-1, "Check", 0, time_at()),
        (-2, "Check", 1, time_at()),
        (-3, None, 0, time_at()),
        (-3, "Check", 1, time_at()),
    ]
    node_log = make_records(
        "id node_instance_id node_name type log_date",
        *((i, *row) for i, row in enumerate(rows)),
    )

    (result,) = compute_step_percentiles(
        make_df(spark, "node_instance_log", node_log),
        make_df(spark, "process_instance", [{"id": 1}]),
    ).collect()
    sorted_durations = sorted(max(0, micros) for micros in durations)
    assert result.visits == len(sorted_durations)
    for column, quantile in PERCENTILES.items():
        min_rank, max_rank = (
            math.floor((quantile + error) * len(sorted_durations))
            for error in (-0.002, 0.002)
        )
        assert (
            sorted_durations[min_rank] <= result[column] <= sorted_durations[max_rank]
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_counts = {
        "": 60_000,
        "at the limit": 2_000,
        "below half of it": 990,
        None: 50_000,
    }
    df = spark.range(137_010).select(F.col("id").cast("string").alias("key"))
    for key, count in key_counts.items():
        df = df.union(spark.range(count).select(F.lit(key).cast("string")))
    hot_keys = collect_tuples(
        find_hot_keys("events", df.repartition(7), "key", share=0.01),
        "hot_key",
        "estimated_rows",
        "source_rows",
    )
    assert hot_keys == [
        (key, pytest.approx(key_counts[key], abs=500), 200_000)
        for key in ("", "at the limit")
    ]


@pytest.mark.parametrize(
    "tables", [generate_edge_case_tables(seed=6), {}], ids=["unruly", "empty"]
)
def test_reports_hot_keys_for_every_monitored_table(spark, tmp_path, tables):
    hot_keys = approx_hot_keys(spark, write_source(tmp_path, **tables)).collect()
    for table, key_column in HOT_KEY_COLUMNS.items():
        exact_counts = Counter(
            str(row[key_column])
            for row in tables.get(table, ())
            if row[key_column] is not None
        )
        reported = {
            row.hot_key: (row.estimated_rows, row.source_rows)
            for row in hot_keys
            if row.source == table
        }
        assert all(
            counts == (exact_counts[key], exact_counts.total())
            for key, counts in reported.items()
        )
        assert all(
            exact_counts[key] >= 0.005 * exact_counts.total() for key in reported
        )
        assert all(
            key in reported
            for key, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        )
