"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from flowlens.operators.joins import fan_out, skew_join
from flowlens.operators.paging import top_per_key
from flowlens.operators.slicing import HOT_KEY_ROWS_SETTING
from flowlens.plans.logs.records import assemble_records
from flowlens.plans.tasks.report import REPORT_INPUTS, task_report
from flowlens.plans.variables.history import profile_variables
from flowlens.registry import JOBS
from flowlens.sources.history import read_tables
from tests.support import (
    get_final_plan,
    get_sample_folder,
    count_shuffled_rows,
    collect_tuples,
)

# Disable auto-broadcast and lower the AQE thresholds so Spark plans small tables like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, configure):
    configure(LARGE_SCALE_CONF)
    skewed_df = spark.range(30_000).select(
        F.when(F.rand(1) < 1 / 3, 0).otherwise(F.col("id")).alias("key"), F.rand(2)
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key", "left"))
    assert "skew=true" in get_final_plan(skew_join(skewed_df, counts_df, "key", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = spark.createDataFrame(
        [(None, "a"), (0, "b"), (1, "c"), (1, "d")], "key long, one string"
    )
    right_df = spark.createDataFrame(
        [(None, "w"), (1, "x"), (1, "y"), (2, "z")], "key long, other string"
    )
    assert collect_tuples(skew_join(left_df, right_df, "key", how)) == collect_tuples(
        left_df.join(right_df, "key", how)
    )


def test_fan_out_distributes_large_group_across_partitions(spark, configure):
    configure(LARGE_SCALE_CONF)
    df, members_df = (
        spark.range(400).select(F.lit("big").alias("pool"), F.col("id").alias(name))
        for name in "ab"
    )
    partition_sizes = [
        count
        for _, count in collect_tuples(
            fan_out(df, members_df, "pool").groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 400 * 400
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_report_scans_each_table_once_with_pushdown_and_column_pruning(
    spark, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        task_report(*read_tables(spark, get_sample_folder("sf0.001"), *REPORT_INPUTS))
    )
    assert sorted(re.findall(r"(\w+)\.parquet", plan)) == sorted(REPORT_INPUTS)
    assert "In(variable_id, [count,stage])" in plan
    assert "ReadSchema: struct<work_item_id:bigint,sla_due_date:timestamp_ntz>" in plan
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_report_rows_are_shuffled_once_per_join_key(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(
        task_report(*read_tables(spark, get_sample_folder("sf0.001"), *REPORT_INPUTS))
    )
    # One shuffle per table, two for the report's other join keys, and one so a join skewed on an instance can be split.
    assert plan.count("Exchange") == len(REPORT_INPUTS) + 3


def test_imported_history_joins_on_task_id_without_shuffle(spark, configure, store):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    JOBS["history_import"](spark, get_sample_folder("sf0.001"), store.folder)
    report_df = task_report(*read_tables(spark, store.folder, *REPORT_INPUTS))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", get_final_plan(report_df)
    )
    assert {key.removeprefix("_right_") for key in shuffle_keys} == {
        "process_instance_id",
        "work_item_id",
    }
    assert collect_tuples(report_df) == collect_tuples(
        task_report(*read_tables(spark, get_sample_folder("sf0.001"), *REPORT_INPUTS))
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_import_skips_bucketing_for_table_with_hot_key(spark, configure, store):
    configure({HOT_KEY_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "16"})
    JOBS["history_import"](
        spark,
        get_sample_folder("sf0.001"),
        store.folder,
        ["task", "variable_log"],
        buckets=2,
    )
    bucket_specs = [
        store.table(name).manifest().buckets for name in ("task", "variable_log")
    ]
    assert bucket_specs == [{"column": "id", "count": 2}, None]


def test_numbered_rows_stay_ordered_without_second_sort(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_df = JOBS["sort_rows"](spark, get_sample_folder("sf0.001"))
    assert "rangepartitioning" not in get_final_plan(sorted_df)
    assert sorted_df.rdd.getNumPartitions() > 1
    assert [row.row_no for row in sorted_df.collect()] == list(range(sorted_df.count()))


def test_top_per_key_splits_hot_key_for_large_limit(spark):
    top_df = top_per_key(
        spark.range(9000).withColumn("key", F.lit(1)), ["key"], [F.desc("id")], 1500
    )
    assert "_share" in get_final_plan(top_df)
    assert collect_tuples(top_df, "position", "id") == [
        (position, 8999 - position) for position in range(1500)
    ]


def test_profile_counts_distinct_holders_exactly_without_shuffling_every_id(spark):
    sparse_ids_df = spark.createDataFrame(
        [(-(2**63),), (2**63 - 1,), (2**40,), (63,)], "id long"
    )
    holders_df = spark.range(-10_000, 10_000).union(sparse_ids_df)
    writes_df = holders_df.selectExpr(
        "'task' scope", "id holder_id", "explode(array('a', NULL)) name", "'7' value"
    )
    assert collect_tuples(profile_variables(writes_df)) == [
        ("task", name, 20_004, 20_003, 0, 20_004, 1, 1, "7") for name in (None, "a")
    ]
    assert count_shuffled_rows(profile_variables(writes_df)) < 2_000


def test_log_text_is_shuffled_once_even_with_skewed_file(spark, sliced):
    plan = get_final_plan(
        assemble_records(*read_tables(spark, get_sample_folder("sf0.001"), "log_line"))
    )
    assert plan.count("Exchange") == 1
    assert ("_slice" in plan) == sliced
    assert "from_json" not in plan


def test_queries_and_log_searches_push_down_filters(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(JOBS["filtered_query"](spark, get_sample_folder("sf0.001")))
    assert "In(status, [Ready,Started]), GreaterThanOrEqual(priority,5)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "StringContains(line,Could not commit" in get_final_plan(
        JOBS["failed_commit_tasks"](spark, get_sample_folder("sf0.001"))
    )


@pytest.mark.parametrize("name", ["latest_events_per_user", "user_inbox"])
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(JOBS[name](spark, get_sample_folder("sf0.001"))),
    )


@pytest.mark.parametrize(
    "name", ["explode_items", "blocked_upgrades", "inventory_changes"]
)
def test_each_body_is_parsed_once(spark, name):
    assert (
        get_final_plan(JOBS[name](spark, get_sample_folder("sf0.001"))).count(
            "parseJson"
        )
        == 1
    )
