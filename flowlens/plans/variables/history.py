"""Variable change history. Writes are ordered by id because of clock drift between servers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import is_number
from flowlens.functions.times import MICROS_PER_SECOND, elapsed_micros
from flowlens.operators.sequences import collapse_runs, exact_median
from flowlens.operators.timelines import Timeline, lag, row_number, total
from flowlens.plans.variables.values import PROCESS_VARIABLE_KEY
from flowlens.sources import id_sets
from flowlens.storage.scratch import materialize


def find_value_changes(task_variable: DataFrame, variable_name: str) -> DataFrame:
    """Return the writes that changed a task variable's value, excluding initial writes and repeats of the same value."""
    writes = task_variable.filter(F.col("name") == variable_name)
    timeline = Timeline(writes, ["task_id"], ["id"])
    changes = timeline.annotate(writes, before=lag("value")).filter(
        F.col("before").isNotNull() & ~F.col("before.value").eqNullSafe(F.col("value"))
    )
    return timeline.annotate(
        changes, change_no=row_number(), changes=total(F.lit(1))
    ).select(
        "id",
        "task_id",
        "change_no",
        F.col("before.value").alias("old_value"),
        F.col("value").alias("new_value"),
        "modification_date",
        (F.col("change_no") == F.col("changes")).alias("is_last"),
    )


def build_validity_periods(variable_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each process variable. `valid_to` is null for the current period."""
    return collapse_runs(
        variable_log, PROCESS_VARIABLE_KEY, "id", "value", "log_date"
    ).select(
        F.col("id").alias("first_id"),
        *PROCESS_VARIABLE_KEY,
        "value",
        F.col("log_date").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("run_length").alias("writes"),
    )


def summarize_value_durations(variable_log: DataFrame, variable_name: str) -> DataFrame:
    """Summarize, per process, how long instances held each value of a variable and how many currently hold it."""
    keys = ["process_id", "stage"]
    writes = variable_log.filter(F.col("variable_id") == variable_name)
    periods = collapse_runs(
        writes, ["process_instance_id"], "id", "value", "log_date"
    ).filter(F.col("value").isNotNull())
    micros = elapsed_micros("log_date", "next_time").alias("micros")
    duration_counts = materialize(
        periods.groupBy("process_id", F.col("value").alias("stage"), micros).count()
    )

    has_ended = F.col("micros").isNotNull()
    summary = duration_counts.groupBy(keys).agg(
        F.sum(F.when(has_ended, F.col("count")).otherwise(0)).alias("ended_stays"),
        F.sum(F.when(has_ended, 0).otherwise(F.col("count"))).alias("open_stays"),
        F.sum(F.col("micros").cast("double") * F.col("count")).alias("all_micros"),
        F.max("micros").alias("max_micros"),
    )
    return summary.join(
        exact_median(duration_counts.filter(has_ended), keys, "micros", "count"),
        keys,
        "left",
    ).select(
        *keys,
        "ended_stays",
        "open_stays",
        (F.try_divide("all_micros", "ended_stays") / MICROS_PER_SECOND).alias(
            "mean_seconds"
        ),
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
        (F.col("max_micros") / MICROS_PER_SECOND).alias("max_seconds"),
    )


def profile_variables(writes: DataFrame) -> DataFrame:
    """Profile each variable over all of its writes, given the output of `union_variable_writes`.

    Finding the most frequent value sorts the distinct values. Holder ids (tasks and instances) have much higher
    cardinality, so they are counted outside that sort, using exact bitmasks of 64 consecutive ids.
    """
    keys = ["scope", "name"]
    value, count = F.col("value"), F.col("count")
    value_stats = (
        writes.groupBy(*keys, "value")
        .count()
        .groupBy(keys)
        .agg(
            F.sum(count).alias("writes"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_writes"),
            F.sum(F.when(is_number(value), count).otherwise(0)).alias("numeric_writes"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), F.struct(-count, value)))["value"].alias(
                "top_value"
            ),
        )
    )
    bitmasks = id_sets.build_new_bitmasks(writes, [*keys, "holder_id"], known=None)
    holder_counts = bitmasks.groupBy(keys).agg(
        F.sum(F.bit_count("bits")).alias("holders")
    )
    join_key = F.struct(*keys).alias("variable")
    return (
        value_stats.select("*", join_key)
        .join(holder_counts.select(join_key, "holders"), "variable")
        .select(*keys, "writes", "holders", *value_stats.drop(*keys, "writes").columns)
    )
