"""Compare deployed versions with the desired versions in each pool's manifest. No deployments are performed.

If a listing contains an artifact more than once, its last entry is used rather than its highest version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import ascii_lower
from flowlens.operators.joins import fan_out, flag_matches, skew_join
from flowlens.plans.inventory.listings import (
    CONTROLLER,
    MANIFEST,
    SERVER_KEY,
    container_id,
    get_latest_listings,
    get_running_containers,
)
from flowlens.plans.tasks.report import get_active_tasks

ARTIFACT_KEY = ["group_id", "artifact_id"]


def join_desired_and_deployed(listings: DataFrame, kind: str) -> DataFrame:
    """Return one row per server and artifact in its pool's manifest, for servers that have a listing of `kind`.

    `deployed_version` is empty if the latest listing lacks the artifact, and `matches` counts its entries there.
    """
    last_version = F.max_by("version", "pos")
    desired = (
        get_latest_listings(listings, MANIFEST, per=["pool_id"])
        .select("pool_id", F.inline("entries"))
        .groupBy("pool_id", *ARTIFACT_KEY)
        .agg(last_version.alias("wanted_version"))
    )
    servers = get_latest_listings(listings, kind)
    deployed = (
        servers.select(*SERVER_KEY, F.inline("entries"))
        .groupBy(*SERVER_KEY, *ARTIFACT_KEY)
        .agg(last_version.alias("deployed_version"), F.count("*").alias("matches"))
    )
    expected = fan_out(desired, servers.select(SERVER_KEY), "pool_id")
    return expected.join(deployed, [*SERVER_KEY, *ARTIFACT_KEY], "left").fillna(
        {"deployed_version": "", "matches": 0}
    )


def build_rollout_plan(listings: DataFrame, process_instance: DataFrame) -> DataFrame:
    """Choose an action for each managed server and desired artifact.

    The action is `deploy` if the artifact is absent, `replace` if the versions match, and `upgrade` otherwise. An
    upgrade removes the old container, so it is `blocked` while that container has an active process instance.
    """
    deployed = _normalize_version("deployed_version")
    desired = _normalize_version("wanted_version")
    action = (
        F.when(deployed == "", "deploy")
        .when(deployed == desired, "replace")
        .otherwise("upgrade")
    )
    plan = join_desired_and_deployed(listings, CONTROLLER).select(
        *SERVER_KEY,
        *ARTIFACT_KEY,
        "wanted_version",
        "deployed_version",
        action.alias("action"),
        F.concat_ws("_", "artifact_id", "wanted_version").alias("container_id"),
        F.when(
            action == "upgrade", F.concat_ws("_", "artifact_id", "deployed_version")
        ).alias("old_container_id"),
    )
    containers_in_use = _summarize_active_instances(process_instance).withColumnRenamed(
        "container_id", "old_container_id"
    )
    return flag_matches(plan, containers_in_use, "old_container_id", "blocked")


def find_blocked_containers(
    listings: DataFrame, process_instance: DataFrame
) -> DataFrame:
    """Return running containers with active process instances. Instances are not tied to a server or pool."""
    return skew_join(
        get_running_containers(listings),
        _summarize_active_instances(process_instance),
        "container_id",
    )


def find_orphaned_instances(
    listings: DataFrame, process_instance: DataFrame, task: DataFrame
) -> DataFrame:
    """Return active instances with no running container, their open task count and when the container was last listed."""
    listed = listings.select(
        "fetched_at",
        F.explode(F.transform("entries", container_id)).alias("container_id"),
    )
    last_listed = listed.groupBy("container_id").agg(
        F.max("fetched_at").alias("last_listed_at")
    )
    running = get_running_containers(listings).select("container_id").distinct()
    containers = flag_matches(last_listed, running, "container_id", "is_running")
    instances = skew_join(
        process_instance.filter("active"), containers, "container_id", "left"
    )
    orphaned = instances.filter("is_running IS NOT TRUE").withColumnRenamed(
        "id", "process_instance_id"
    )
    open_tasks = (
        get_active_tasks(task)
        .groupBy("process_instance_id")
        .agg(F.count("*").alias("open_tasks"))
    )
    with_task_counts = orphaned.join(open_tasks, "process_instance_id", "left").fillna(
        {"open_tasks": 0}
    )
    return with_task_counts.select(
        "process_instance_id",
        "process_id",
        "container_id",
        "open_tasks",
        "last_listed_at",
    )


def _summarize_active_instances(process_instance: DataFrame) -> DataFrame:
    return (
        process_instance.filter("active")
        .groupBy("container_id")
        .agg(
            F.count("*").alias("active_instances"),
            F.min("start_date").alias("oldest_start"),
        )
    )


def _normalize_version(version: str) -> Column:
    return ascii_lower(F.trim(version))
