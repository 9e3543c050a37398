"""Related process instances: parent-child hierarchies and cases linked by shared business keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.components import connected_components
from flowlens.operators.hierarchy import find_roots
from flowlens.operators.joins import skew_join
from flowlens.plans.processes.instances import INSTANCE_ID, rename_instance_key
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.variables.values import pivot_task_variables
from flowlens.storage.scratch import materialize

LINKING_KEYS = {"requestId": "request_id", "facilityId": "facility_id"}


def build_instance_hierarchy(process_instance: DataFrame) -> DataFrame:
    """Return each instance's root ancestor, depth and hierarchy size, or nulls if its ancestry has a cycle."""
    roots = find_roots(process_instance.select("id", "parent_id")).withColumn(
        "has_parent", F.lit(True)
    )
    is_root = F.col("has_parent").isNull()
    members = process_instance.join(roots, "id", "left").select(
        F.col("id").alias(INSTANCE_ID),
        F.when(is_root, F.col("id")).otherwise(F.col("root_id")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        "active",
    )
    sizes = members.groupBy("root_id").agg(
        F.count("*").alias("family_size"), F.count_if("active").alias("family_active")
    )
    return skew_join(members.drop("active"), sizes, "root_id", "left")


def group_into_cases(
    process_instance: DataFrame, task: DataFrame, task_variable: DataFrame
) -> DataFrame:
    """Group instances into connected components by the current request or facility ids of their tasks.

    Instances sharing a key link only to the one with the lowest id, so a hot key adds just one edge per instance.
    """
    instances = rename_instance_key(process_instance).select(INSTANCE_ID, "active")
    keyed_tasks = rename_task_key(task).join(
        pivot_task_variables(task_variable, LINKING_KEYS), "task_id"
    )
    instance_keys = materialize(
        skew_join(keyed_tasks, instances, INSTANCE_ID, "left_semi")
        .unpivot(INSTANCE_ID, list(LINKING_KEYS.values()), "name", "value")
        .filter(F.col("value") != "")
        .distinct()
    )
    hubs = instance_keys.groupBy("name", "value").agg(
        F.min(INSTANCE_ID).alias("hub"), F.count("*").alias("holders")
    )
    edges = skew_join(
        instance_keys, hubs.filter("holders > 1"), ["name", "value"]
    ).select(INSTANCE_ID, "hub")

    labelled = instances.join(
        connected_components(edges).toDF(INSTANCE_ID, "case_id"), INSTANCE_ID, "left"
    )
    members = labelled.withColumn("case_id", F.coalesce("case_id", INSTANCE_ID))
    sizes = members.groupBy("case_id").agg(
        F.count("*").alias("case_size"), F.bool_or("active").alias("case_active")
    )
    return skew_join(members.drop("active"), sizes, "case_id")
