"""Process instance jobs: listings, process mining, hierarchies and cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans import periods
from flowlens.plans.processes import anomalies, flow, instances, relations, trails
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.storage.tables import Store


def active_instances(
    spark: SparkSession,
    source: Source,
    container_ids: Sequence[str] | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Return paginated active process instances, optionally filtered to the given containers."""
    return instances.paginate_active_instances(
        read_table(spark, source, "process_instance"), container_ids, page_size
    )


def instance_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return each process instance with a nested array of its active tasks."""
    return instances.with_active_tasks(
        *read_tables(spark, source, "process_instance", "task")
    )


def instance_audit_trail(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and save a chronological audit trail of steps, task events and variable writes per process instance.

    Each file in the `audit_trails` table is sorted by instance, which enables data skipping on single-instance reads.
    """
    audit_trails = trails.build_audit_trails(
        *read_tables(spark, source, *trails.TRAIL_INPUTS)
    )
    return Store(spark, output).save(
        "audit_trails",
        audit_trails.sortWithinPartitions(instances.INSTANCE_ID, "position"),
    )


def stalled_instances(
    spark: SparkSession, source: Source, idle_since: str = periods.LAST_MONTH_START
) -> DataFrame:
    """Find active process instances with no activity since `idle_since`, and the step each is waiting at."""
    tables = read_tables(
        spark,
        source,
        "process_instance",
        "node_instance_log",
        "variable_log",
        "task",
        "task_event",
    )
    return instances.find_stalled_instances(*tables, idle_since)


def release_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each application release with the previous one to inform promotion or rollback."""
    return instances.compare_releases(
        *read_tables(spark, source, "process_instance", "task")
    )


def process_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct paths of finished instances and their frequencies for each process."""
    return flow.summarize_variants(
        *read_tables(spark, source, "process_instance", "node_instance_log")
    )


def node_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return step-to-step transition counts and durations for each process."""
    return flow.summarize_transitions(
        *read_tables(spark, source, "process_instance", "node_instance_log")
    )


def approx_node_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Find bottlenecks by estimating the median and tail durations of every process step."""
    return flow.compute_step_percentiles(
        *read_tables(spark, source, "node_instance_log", "process_instance")
    )


def instance_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each process instance's root ancestor and count the total and active instances in its hierarchy."""
    return relations.build_instance_hierarchy(
        read_table(spark, source, "process_instance")
    )


def linked_instances(spark: SparkSession, source: Source) -> DataFrame:
    """Group process instances into cases connected by shared request or facility ids."""
    return relations.group_into_cases(
        *read_tables(spark, source, "process_instance", "task", "task_variable")
    )


def unusual_instances(
    spark: SparkSession,
    source: Source,
    as_of: str = periods.AS_OF,
    threshold: float = 3.0,
) -> DataFrame:
    """Score process instances by how far their path, timing and variable activity deviate from the process baseline."""
    tables = read_tables(
        spark, source, "process_instance", "node_instance_log", "variable_log"
    )
    return anomalies.score_instances(*tables, as_of, threshold)
