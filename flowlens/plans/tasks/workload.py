"""Workload metrics: SLA compliance, backlog and customers served. Task closure is derived from events, not statuses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.times import as_utc, timestamp_literal
from flowlens.operators.joins import skew_join
from flowlens.plans.tasks.report import rename_task_key, get_latest_sla_dates
from flowlens.plans.variables.values import pivot_task_variables
from flowlens.plans.vocabulary import CLOSING_EVENTS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def get_closing_times(task_event: DataFrame) -> DataFrame:
    """Return `(task_id, closed_at)` with the timestamp of each task's earliest closing event."""
    closing_events = task_event.filter(F.col("type").isin(CLOSING_EVENTS))
    return closing_events.groupBy("task_id").agg(F.min("log_time").alias("closed_at"))


def with_process_id(
    df: DataFrame, process_instance: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `process_id` of each row's `process_instance_id`."""
    processes = process_instance.select(
        F.col("id").alias("process_instance_id"), "process_id"
    )
    return skew_join(df, processes, "process_instance_id", how)


def compute_sla_outcomes(
    task: DataFrame, node_instance_log: DataFrame, task_event: DataFrame
) -> DataFrame:
    """Return the tasks that have an `sla_due_date`, with `closed_at` and a `met` flag for SLA compliance."""
    tasks = rename_task_key(task).join(get_closing_times(task_event), "task_id", "left")
    due_dates = get_latest_sla_dates(
        node_instance_log.filter(F.col("sla_due_date").isNotNull())
    )
    is_sla_met = F.coalesce(F.col("closed_at") <= F.col("sla_due_date"), F.lit(False))
    return skew_join(tasks, due_dates, "work_item_id").withColumn("met", is_sla_met)


def summarize_sla_by_month(
    task: DataFrame,
    node_instance_log: DataFrame,
    task_event: DataFrame,
    process_instance: DataFrame,
    as_of: str,
) -> DataFrame:
    """Count tasks whose SLA is met, breached or still pending at `as_of`, by process, task name and due month."""
    tasks = with_process_id(
        compute_sla_outcomes(task, node_instance_log, task_event),
        process_instance,
        "left",
    )
    is_pending = F.col("closed_at").isNull() & (
        F.col("sla_due_date") >= timestamp_literal(as_of)
    )
    due_month = F.trunc(F.to_date("sla_due_date"), "month")
    counts = tasks.groupBy(
        "process_id", F.col("name").alias("task_name"), due_month.alias("due_month")
    ).agg(
        F.count_if("met").alias("met"),
        F.count_if(~F.col("met") & ~is_pending).alias("breached"),
        F.count_if(is_pending).alias("pending"),
    )
    return counts.withColumn(
        "breach_rate", F.try_divide("breached", F.col("met") + F.col("breached"))
    )


def compute_daily_backlog(
    task: DataFrame,
    task_event: DataFrame,
    process_instance: DataFrame,
    first_day: str,
    last_day: str,
) -> DataFrame:
    """Count opened, closed and still-open tasks per process for each day in the inclusive date range."""
    if as_utc(first_day) > as_utc(last_day):
        raise ValueError(
            f"the period from {first_day} to {last_day} ends before it begins"
        )
    start_date = F.to_date(timestamp_literal(first_day))
    end_date = F.to_date(timestamp_literal(last_day))
    tasks = with_process_id(
        rename_task_key(task).join(get_closing_times(task_event), "task_id", "left"),
        process_instance,
    )
    closed_at = F.when(
        F.col("closed_at").isNotNull(), F.greatest("closed_at", "created_on")
    )
    transitions = tasks.withColumn("closed_at", closed_at).selectExpr(
        "process_id",
        "stack(2, created_on, 1, 0, closed_at, 0, 1) AS (moment, opened, closed)",
    )
    # Clamp out-of-range dates to the day before or after the range to bound the size of the window below.
    report_day = F.least(
        F.greatest(F.to_date("moment"), start_date - 1), end_date + 1
    ).alias("report_day")
    daily_counts = (
        transitions.filter(F.col("moment").isNotNull())
        .groupBy("process_id", report_day)
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )

    window = Window.partitionBy("process_id").orderBy("report_day")
    date_ranges = daily_counts.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("closed")).over(window),
            "from_day": F.when(
                F.row_number().over(window) == 1, start_date - 1
            ).otherwise(F.col("report_day")),
            "to_day": F.coalesce(F.lead("report_day").over(window) - 1, end_date + 1),
        }
    )
    day = F.col("day")
    return (
        date_ranges.withColumn("day", F.explode(F.sequence("from_day", "to_day")))
        .filter(day.between(start_date, end_date))
        .select(
            "process_id",
            day.alias("report_day"),
            F.when(day == F.col("report_day"), F.col("opened"))
            .otherwise(0)
            .alias("opened"),
            F.when(day == F.col("report_day"), F.col("closed"))
            .otherwise(0)
            .alias("closed"),
            F.when(day >= F.col("report_day"), F.col("backlog"))
            .otherwise(0)
            .alias("backlog"),
        )
    )


def build_monthly_party_sketches(
    task: DataFrame, task_variable: DataFrame, process_instance: DataFrame
) -> DataFrame:
    """Count tasks with a party and build a mergeable HLL sketch of party ids, per process and month (`period`)."""
    parties = pivot_task_variables(task_variable, {"partyId": "party_id"}).filter(
        F.col("party_id").isNotNull()
    )
    tasks = with_process_id(
        rename_task_key(task).join(parties, "task_id"), process_instance
    )
    # Hash the ids first because the sketch ignores the empty string, which is a valid party id.
    sketch = F.hll_sketch_agg(F.xxhash64("party_id"), SKETCH_PRECISION)
    month = F.date_format(F.to_date("created_on"), "yyyy-MM")
    return tasks.groupBy("process_id", month.alias("period")).agg(
        F.count("*").alias("tasks"), sketch.alias("sketch")
    )


def estimate_distinct_parties(
    sketches: DataFrame, period_label: str | None = None
) -> DataFrame:
    """Estimate distinct parties per process and month, or across all input months if `period_label` is given."""
    period = F.col("period") if period_label is None else F.lit(period_label)
    return sketches.groupBy("process_id", period.alias("period")).agg(
        F.sum("tasks").alias("tasks"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("parties"),
    )
