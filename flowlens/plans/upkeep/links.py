"""Foreign keys between the history tables, used for referential integrity checks and archiving."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import EXACT_JSON_TIMES, timestamp_literal
from flowlens.operators.joins import flag_matches, skew_join
from flowlens.plans.upkeep.census import union_by_name
from flowlens.storage.scratch import materialize

TASK_CHILD_TABLES = ("audit_task", "task_variable", "potential_owner", "task_event")
INSTANCE_CHILD_TABLES = ("task", "variable_log", "node_instance_log")
LINKED_TABLES = ("process_instance", *INSTANCE_CHILD_TABLES, *TASK_CHILD_TABLES)

# Each entry is (child table, foreign key column, parent table). The column references the parent's `id`.
FOREIGN_KEYS = [
    *((table, "task_id", "task") for table in TASK_CHILD_TABLES),
    *(
        (table, "process_instance_id", "process_instance")
        for table in INSTANCE_CHILD_TABLES
    ),
    ("process_instance", "parent_id", "process_instance"),
]
INTEGRITY_RULES = [
    *(f"{table}.{column}" for table, column, _ in FOREIGN_KEYS),
    "task.no_audit",
    "task.many_audits",
    "task.no_node",
]
RECORD_JSON_OPTIONS = {"ignoreNullFields": "false", **EXACT_JSON_TIMES}


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(rule, record)` for each violation of the `INTEGRITY_RULES`, with the row serialized as JSON.

    Rules named after a column detect orphaned foreign keys. The other three detect tasks that the task report
    drops or duplicates.
    """
    violations = {}
    for table, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col("id").alias(column))
        violations[f"{table}.{column}"] = skew_join(
            tables[table].dropna(subset=column), parent_keys, column, "left_anti"
        )

    task = tables["task"]
    audit_counts = tables["audit_task"].groupBy(F.col("task_id").alias("id")).count()
    work_items = tables["node_instance_log"].select("work_item_id").distinct()
    violations["task.no_audit"] = task.join(audit_counts, "id", "left_anti")
    violations["task.many_audits"] = task.join(
        audit_counts.filter("count > 1"), "id", "left_semi"
    )
    violations["task.no_node"] = skew_join(
        task, work_items, "work_item_id", "left_anti"
    )
    record = F.to_json(F.struct("*"), RECORD_JSON_OPTIONS).alias("record")
    return union_by_name(
        df.select(F.lit(rule).alias("rule"), record) for rule, df in violations.items()
    )


def summarize_violations(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Return the number of rows `checked` and the number of `violations` for each rule."""
    row_counts = []
    for table, df in tables.items():
        rules = F.array(
            [F.lit(rule) for rule in INTEGRITY_RULES if rule.startswith(f"{table}.")]
        )
        row_counts.append(
            df.agg(F.count("*").alias("checked")).select(
                F.explode(rules).alias("rule"), "checked"
            )
        )
    violation_counts = violations.groupBy("rule").agg(F.count("*").alias("violations"))
    return (
        union_by_name(row_counts)
        .join(violation_counts, "rule", "left")
        .fillna({"violations": 0})
    )


def mark_archived(
    tables: Mapping[str, DataFrame], ended_before: str
) -> dict[str, DataFrame]:
    """Add an `archived` flag to each of the `LINKED_TABLES`, true if the row's instance ended before the cutoff.

    Rows with null or orphaned foreign keys belong to no instance and are not archived.
    """
    is_archived = F.coalesce(
        ~F.col("active") & (F.col("end_date") < timestamp_literal(ended_before)),
        F.lit(False),
    )
    instance_ids = (
        tables["process_instance"]
        .filter(is_archived)
        .select(F.col("id").alias("process_instance_id"))
    )
    task_ids = materialize(
        skew_join(
            tables["task"], instance_ids, "process_instance_id", "left_semi"
        ).selectExpr("id AS task_id")
    )
    return {
        "process_instance": tables["process_instance"].withColumn(
            "archived", is_archived
        ),
        **{
            name: flag_matches(
                tables[name], instance_ids, "process_instance_id", "archived"
            )
            for name in INSTANCE_CHILD_TABLES
        },
        **{
            name: flag_matches(tables[name], task_ids, "task_id", "archived")
            for name in TASK_CHILD_TABLES
        },
    }
