"""History maintenance jobs: import, integrity audit, archiving and hot key detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.slicing import build_slice_id
from flowlens.plans import periods
from flowlens.plans.upkeep import census, links
from flowlens.session import run_in_parallel, get_shuffle_partitions
from flowlens.sources.history import Source, read_table
from flowlens.sources.schemas import HISTORY_TABLES, ROW_KEYS
from flowlens.storage.buckets import BucketSpec
from flowlens.storage.tables import Store

# The most common join and grouping key of each table.
BUCKET_KEYS = {
    "task": "id",
    "audit_task": "task_id",
    "task_variable": "task_id",
    "potential_owner": "task_id",
    "task_event": "task_id",
    "variable_log": "process_instance_id",
}
HOT_KEY_COLUMNS = {
    "variable_log": "process_instance_id",
    "task_event": "user_id",
    "task_command": "task_id",
}


def read_history(
    spark: SparkSession, source: Source, table: str = "variable_log"
) -> DataFrame:
    """Read a table from a database or a directory of extracts, after validating it against its declared schema."""
    return read_table(spark, source, table, verify=True)


def history_import(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = HISTORY_TABLES,
    run_id: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Import the history from a database or its extracts into stored tables, and return their column statistics.

    Nothing is written unless every table passes schema validation. The output directory can be the source of any
    other job. Restarting with the same `run_id` skips completed tables.

    Tables are bucketed by task or process instance, so downstream joins and aggregations avoid a shuffle. `buckets`
    defaults to the number of shuffle partitions, and 0 disables bucketing. A table with a hot key is not bucketed,
    since a single Spark task would have to write and read all rows for that key.
    """
    store = Store(spark, output)
    num_buckets = get_shuffle_partitions(spark) if buckets is None else buckets
    validated = dict(
        zip(
            tables,
            run_in_parallel(
                spark, lambda name: read_table(spark, source, name, verify=True), tables
            ),
        )
    )

    def import_table(name: str) -> DataFrame:
        table = store.table(name)
        df = validated[name]
        bucket_key = BUCKET_KEYS.get(name)
        if run_id is None or table.manifest().tag != run_id:
            id_columns = [
                column
                for column in ROW_KEYS.get(name, df.columns)
                if column != bucket_key
            ]
            should_bucket = (
                bucket_key
                and num_buckets
                and build_slice_id(df, [bucket_key], id_columns) is None
            )
            table.replace(
                df,
                run_id,
                buckets=BucketSpec(bucket_key, num_buckets) if should_bucket else None,
            )
        return census.compute_column_stats(name, table.read())

    return census.union_by_name(run_in_parallel(spark, import_table, tables))


def history_integrity_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Store and count the referential integrity violations that drop or duplicate tasks in the task report."""
    tables = {name: read_table(spark, source, name) for name in links.LINKED_TABLES}
    violations = Store(spark, output).save(
        "integrity_violations",
        links.find_integrity_violations(tables),
        partition_by=["rule"],
    )
    return links.summarize_violations(tables, violations)


def archive_finished_instances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    ended_before: str = periods.ARCHIVE_BEFORE,
    run_id: str | None = None,
) -> DataFrame:
    """Archive the history of process instances that ended before the cutoff, and count archived and retained rows.

    Each table is read once and written under `split`, in the partitions `archived=true` and `archived=false`.
    Restarting with the same `run_id` skips completed tables.
    """
    store = Store(spark, output)
    flagged = links.mark_archived(
        {name: read_table(spark, source, name) for name in links.LINKED_TABLES},
        ended_before,
    )
    tag = run_id and f"{run_id} {ended_before}"

    def archive_table(name: str) -> DataFrame:
        stored = (
            store.table(f"split/{name}", partition_by=["archived"])
            .replace(flagged[name], tag)
            .read()
        )
        return stored.agg(
            F.lit(name).alias("table_name"),
            F.count_if("archived").alias("archived_rows"),
            F.count_if(~F.col("archived")).alias("kept_rows"),
        )

    return census.union_by_name(run_in_parallel(spark, archive_table, flagged))


def approx_hot_keys(
    spark: SparkSession,
    source: Source,
    keys: Mapping[str, str] = HOT_KEY_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Estimate which process instances, users and tasks account for a large share of the history's rows."""
    return census.union_by_name(
        census.find_hot_keys(name, read_table(spark, source, name), key, share)
        for name, key in keys.items()
    )
