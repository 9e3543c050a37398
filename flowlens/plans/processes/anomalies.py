"""Anomaly scoring for process instances, relative to other instances of the same process."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import MICROS_PER_HOUR, elapsed_micros, timestamp_literal
from flowlens.operators.joins import skew_join
from flowlens.plans.processes.flow import transitions
from flowlens.plans.processes.instances import INSTANCE_ID, rename_instance_key
from flowlens.plans.tasks.workload import with_process_id
from flowlens.storage.scratch import materialize

# Maps each scoring dimension to its metric column.
MEASURES = {
    "length": "transitions",
    "timing": "run_hours",
    "activity": "variable_writes",
}
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Minimum spread on the log scale. Without it, any deviation in a low-variance process would get an extreme score.
MIN_SPREAD = 0.25


def score_instances(
    process_instance: DataFrame,
    node_instance_log: DataFrame,
    variable_log: DataFrame,
    as_of: str,
    threshold: float,
) -> DataFrame:
    """Return one row per instance with a score per dimension, the maximum score and its dimension as `reason`.

    Scores are comparable to z-scores. `path` reflects the instance's least likely transition. `length`, `timing`
    and `activity` are log-scale deviations from the process median, scaled by the interquartile range so that
    outliers do not shift the baseline. Instances still active at `as_of` are scored only on upward deviations,
    since their metrics can still grow. Hung instances accumulate among the active ones, so an active instance's
    age must also be an outlier within that group.
    """
    write_counts = variable_log.groupBy(INSTANCE_ID).agg(
        F.count("*").alias("variable_writes")
    )
    end_time = F.when(F.col("active"), timestamp_literal(as_of)).otherwise(
        F.col("end_date")
    )
    metrics = materialize(
        rename_instance_key(process_instance)
        .select(
            INSTANCE_ID,
            "process_id",
            "active",
            (elapsed_micros("start_date", end_time) / MICROS_PER_HOUR).alias(
                "run_hours"
            ),
        )
        .join(
            _compute_path_metrics(process_instance, node_instance_log),
            INSTANCE_ID,
            "left",
        )
        .join(write_counts, INSTANCE_ID, "left")
        .fillna({"transitions": 0, "variable_writes": 0, "likelihood": 1.0})
    )
    baselines = metrics.groupBy("process_id").agg(
        *(
            _quartiles(name, ~F.col("active")).alias(f"{name}_norm")
            for name in MEASURES.values()
        ),
        _quartiles("run_hours", F.col("active")).alias("age_norm"),
    )

    scores = {"path": F.sqrt(2 * F.log(1 / F.col("likelihood")))}
    scores |= {
        dimension: _deviation_score(name, f"{name}_norm")
        for dimension, name in MEASURES.items()
    }
    scores["timing"] = F.least(
        scores["timing"],
        F.when(F.col("active"), _deviation_score("run_hours", "age_norm")),
    )
    scored = skew_join(metrics, baselines, "process_id").select(
        INSTANCE_ID,
        "process_id",
        "active",
        "rarest_transition",
        *MEASURES.values(),
        *(score.alias(f"{dimension}_score") for dimension, score in scores.items()),
    )
    top_score = F.greatest(
        *(
            F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("aspect"))
            for name in scores
        )
    )
    return scored.withColumns(
        {
            "score": top_score["score"],
            "reason": top_score["aspect"],
            "is_unusual": top_score["score"] >= threshold,
        }
    )


def _compute_path_metrics(
    process_instance: DataFrame, node_instance_log: DataFrame
) -> DataFrame:
    """Return each instance's transition count and its least likely transition, conditional on the source step."""
    source_keys = ["process_id", "from_node"]
    edge_keys = ["process_id", "from_node", "to_node"]
    edges = materialize(
        with_process_id(transitions(node_instance_log), process_instance).select(
            INSTANCE_ID, *edge_keys
        )
    )
    # Count distinct instances so that a single infinite loop cannot make its own transitions look common.
    edge_counts = edges.groupBy(edge_keys).agg(
        F.count_distinct(INSTANCE_ID).alias("takers")
    )
    source_totals = edge_counts.groupBy(source_keys).agg(
        F.sum("takers").alias("leavers")
    )
    edge_probs = skew_join(edge_counts, source_totals, source_keys).withColumn(
        "likelihood", F.col("takers") / F.col("leavers")
    )
    rarest = F.min(
        F.struct("likelihood", F.concat_ws(" > ", "from_node", "to_node").alias("name"))
    )
    return (
        skew_join(edges, edge_probs, edge_keys)
        .groupBy(INSTANCE_ID)
        .agg(
            F.count("*").alias("transitions"),
            rarest["likelihood"].alias("likelihood"),
            rarest["name"].alias("rarest_transition"),
        )
    )


def _quartiles(metric_col: str, condition: Column) -> Column:
    """Return the log-scale quartiles of a metric over rows matching `condition`, or over all rows if none match."""
    log_value = F.log1p(metric_col)
    quantiles = [0.25, 0.5, 0.75]
    return F.coalesce(
        F.percentile_approx(F.when(condition, log_value), quantiles),
        F.percentile_approx(log_value, quantiles),
    )


def _deviation_score(metric_col: str, baseline_col: str) -> Column:
    q1, median, q3 = (F.col(baseline_col)[i] for i in range(3))
    z_score = (F.log1p(metric_col) - median) / F.greatest(
        (q3 - q1) / NORMAL_IQR, F.lit(MIN_SPREAD)
    )
    return F.greatest(
        F.when(F.col("active"), z_score).otherwise(F.abs(z_score)), F.lit(0.0)
    )
