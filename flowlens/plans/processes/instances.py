"""Process instance listings and release comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from flowlens.operators.joins import skew_join
from flowlens.operators.paging import page_and_position
from flowlens.operators.timelines import Timeline, lag, row_number, total
from flowlens.plans.tasks.report import get_active_tasks, rename_task_key
from flowlens.plans.vocabulary import ABORTED, NODE_ENTERED, NODE_LEFT

INSTANCE_ID = "process_instance_id"


def rename_instance_key(process_instance: DataFrame) -> DataFrame:
    """Rename `id` to `process_instance_id`, the join key used by the other tables."""
    return process_instance.withColumnRenamed("id", INSTANCE_ID)


def extract_artifact_id(container_id: Column | str) -> Column:
    """Strip the version suffix (from the last underscore onward) from a container id, if present."""
    return F.regexp_replace(container_id, r"_[^_]*\z", "")


def paginate_active_instances(
    process_instance: DataFrame, container_ids: Sequence[str] | None, page_size: int
) -> DataFrame:
    """Paginate active instances per container in id order, optionally filtered to `container_ids`."""
    active = rename_instance_key(process_instance).filter("active")
    if container_ids is not None:
        active = active.filter(F.col("container_id").isin(list(container_ids)))
    numbered = Timeline(active, ["container_id"], [INSTANCE_ID]).annotate(
        active, place=row_number(), container_total=total(F.lit(1))
    )
    page_cols = page_and_position(F.col("place") - 1, page_size)
    return numbered.select(
        "container_id",
        *page_cols,
        INSTANCE_ID,
        "process_id",
        "start_date",
        "container_total",
    )


def with_active_tasks(process_instance: DataFrame, task: DataFrame) -> DataFrame:
    """Return each instance with an array of its active tasks sorted by id, empty if it has none."""
    summary = F.struct("task_id", "name", "status", "actual_owner_id")
    matched_tasks = skew_join(
        get_active_tasks(task),
        rename_instance_key(process_instance),
        INSTANCE_ID,
        "left_semi",
    )
    task_lists = matched_tasks.groupBy(INSTANCE_ID).agg(
        F.sort_array(F.collect_list(summary)).alias("active_tasks")
    )
    instances = rename_instance_key(process_instance).select(
        INSTANCE_ID, "process_id", "container_id", "active"
    )
    return instances.join(task_lists, INSTANCE_ID, "left").withColumn(
        "active_tasks", F.coalesce("active_tasks", F.array())
    )


def find_stalled_instances(
    process_instance: DataFrame,
    node_instance_log: DataFrame,
    variable_log: DataFrame,
    task: DataFrame,
    task_event: DataFrame,
    idle_since: str,
) -> DataFrame:
    """Find active instances with no step, variable write or task event since `idle_since`, and their current step."""
    cutoff = timestamp_literal(idle_since)
    candidates = rename_instance_key(process_instance).filter(
        F.col("active") & (F.col("start_date") < cutoff)
    )
    latest_events = task_event.groupBy("task_id").agg(
        F.max("log_time").alias("log_date")
    )
    activity = variable_log.select(INSTANCE_ID, "log_date").unionByName(
        rename_task_key(task)
        .join(latest_events, "task_id")
        .select(INSTANCE_ID, "log_date")
    )
    latest_activity = activity.groupBy(INSTANCE_ID).agg(
        F.max("log_date").alias("last_sign")
    )

    visits = (
        skew_join(node_instance_log, candidates, INSTANCE_ID, "left_semi")
        .groupBy(INSTANCE_ID, "node_instance_id")
        .agg(
            F.max("log_date").alias("log_date"),
            F.max(
                F.when(F.col("type") == NODE_ENTERED, F.struct("id", "node_name"))
            ).alias("entry"),
            F.bool_or(F.col("type") == NODE_LEFT).alias("has_left"),
        )
    )
    open_entry = F.when(~F.col("has_left"), F.col("entry"))
    visit_summary = visits.groupBy(INSTANCE_ID).agg(
        F.max("log_date").alias("last_step"),
        F.count(open_entry).alias("open_visits"),
        F.max(open_entry)["node_name"].alias("waiting_at"),
    )
    return (
        candidates.join(latest_activity, INSTANCE_ID, "left")
        .join(visit_summary, INSTANCE_ID, "left")
        .select(
            INSTANCE_ID,
            "container_id",
            F.greatest("start_date", "last_sign", "last_step").alias("last_activity"),
            F.zeroifnull("open_visits").alias("open_visits"),
            "waiting_at",
        )
        .filter(F.col("last_activity") < cutoff)
    )


def compare_releases(process_instance: DataFrame, task: DataFrame) -> DataFrame:
    """Compare each container's abort rate and mean run time with the artifact's previous container by first start."""
    abort_counts = (
        task.filter(F.col("status") == ABORTED)
        .groupBy(INSTANCE_ID)
        .agg(F.count("*").alias("aborts"))
    )
    run_micros = micros_between("start_date", "end_date")
    run_seconds = F.when(
        ~F.col("active") & (run_micros >= 0), run_micros / MICROS_PER_SECOND
    )
    releases = (
        rename_instance_key(process_instance)
        .join(abort_counts, INSTANCE_ID, "left")
        .groupBy("container_id")
        .agg(
            F.count("*").alias("instances"),
            (F.count("aborts") / F.count("*")).alias("abort_rate"),
            F.avg(run_seconds).alias("mean_run_seconds"),
            F.min("start_date").alias("first_start"),
        )
        .withColumn("artifact_id", extract_artifact_id("container_id"))
    )
    metric_cols = ["abort_rate", "mean_run_seconds"]
    with_previous = Timeline(
        releases, ["artifact_id"], ["first_start", "container_id"]
    ).annotate(releases, before=lag("container_id", *metric_cols))
    previous_cols = [
        F.col("before")[name].alias(f"previous_{name}")
        for name in ("container_id", *metric_cols)
    ]
    return with_previous.select(
        "container_id", "artifact_id", "instances", *metric_cols, *previous_cols
    )
