"""Process mining over step entry and exit events: transitions, variants and step durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import MICROS_PER_SECOND, elapsed_micros
from flowlens.operators.joins import skew_join
from flowlens.operators.timelines import Timeline, lag
from flowlens.plans.processes.instances import INSTANCE_ID, rename_instance_key
from flowlens.plans.tasks.workload import with_process_id
from flowlens.plans.vocabulary import NODE_ENTERED, NODE_LEFT

VISIT_KEY = [INSTANCE_ID, "node_instance_id"]
PERCENTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _filter_named_entries(node_instance_log: DataFrame) -> DataFrame:
    return node_instance_log.filter(
        (F.col("type") == NODE_ENTERED) & F.col("node_name").isNotNull()
    )


def _step_timeline(node_instance_log: DataFrame) -> Timeline:
    return Timeline(_filter_named_entries(node_instance_log), [INSTANCE_ID], ["id"])


def extract_steps(node_instance_log: DataFrame) -> DataFrame:
    """Return the first entry event per visit to a named step, dropping gateways (unnamed) and duplicate rows."""
    return (
        _filter_named_entries(node_instance_log)
        .groupBy(VISIT_KEY)
        .agg(
            F.min("id").alias("id"),
            *(F.min_by(name, "id").alias(name) for name in ("node_name", "log_date"))
        )
    )


def transitions(node_instance_log: DataFrame) -> DataFrame:
    """`(process_instance_id, from_node, to_node, micros)` for every two consecutive steps of an instance."""
    with_previous = _step_timeline(node_instance_log).annotate(
        extract_steps(node_instance_log), before=lag("node_name", "log_date")
    )
    return with_previous.filter(F.col("before").isNotNull()).select(
        INSTANCE_ID,
        F.col("before.node_name").alias("from_node"),
        F.col("node_name").alias("to_node"),
        elapsed_micros("before.log_date", "log_date").alias("micros"),
    )


def summarize_transitions(
    process_instance: DataFrame, node_instance_log: DataFrame
) -> DataFrame:
    """Aggregate transition counts and durations by process, source step and target step."""
    return (
        with_process_id(transitions(node_instance_log), process_instance)
        .groupBy("process_id", "from_node", "to_node")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(INSTANCE_ID).alias("instances"),
            (F.avg("micros") / MICROS_PER_SECOND).alias("mean_seconds"),
            (F.max("micros") / MICROS_PER_SECOND).alias("max_seconds"),
        )
    )


def summarize_variants(
    process_instance: DataFrame, node_instance_log: DataFrame
) -> DataFrame:
    """Return each process's distinct end-to-end paths with their count and share of finished instances."""
    finished = rename_instance_key(process_instance).filter(~F.col("active"))
    # Filter to finished instances first to avoid building the path of an instance stuck in an infinite loop.
    finished_steps = extract_steps(
        skew_join(node_instance_log, finished, INSTANCE_ID, "left_semi")
    )
    paths = _step_timeline(node_instance_log).join_text(
        finished_steps, "node_name", " > "
    )
    counts = (
        finished.join(paths, INSTANCE_ID, "left")
        .groupBy("process_id", F.coalesce("node_name", F.lit("")).alias("path"))
        .agg(
            F.count("*").alias("instances"),
            F.min(INSTANCE_ID).alias("example_instance_id"),
        )
    )
    return skew_join(
        counts, finished.groupBy("process_id").count(), "process_id"
    ).select(
        "process_id",
        "path",
        "instances",
        (F.col("instances") / F.col("count")).alias("share"),
        "example_instance_id",
    )


def compute_step_percentiles(
    node_instance_log: DataFrame, process_instance: DataFrame
) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations of completed visits by process and step."""
    entry_id = F.when(F.col("type") == NODE_ENTERED, F.col("id"))
    exit_id = F.when(F.col("type") == NODE_LEFT, F.col("id"))
    visits = node_instance_log.groupBy(VISIT_KEY).agg(
        F.min_by("node_name", entry_id).alias("node_name"),
        elapsed_micros(
            F.min_by("log_date", entry_id), F.min_by("log_date", exit_id)
        ).alias("micros"),
    )
    estimates = F.percentile_approx(
        "micros", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_process_id(visits.dropna(), process_instance)
        .groupBy("process_id", "node_name")
        .agg(
            F.count("*").alias("visits"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES))
        )
    )
