"""Deployment inventory: containers, drift and rollout plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.inventory import drift, listings, rollout
from flowlens.plans.inventory.listings import (
    CONTROLLER,
    INSTANCES,
    MANIFEST,
    SERVER,
    SERVER_KEY,
    parse_listings,
)
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.storage.scratch import materialize
from flowlens.storage.tables import Store


def flatten_inventory(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Flatten all server and controller listings into one containers table and quarantine unreadable responses."""
    store = Store(spark, output)
    parsed = parse_listings(
        read_table(spark, source, "http_response"), SERVER, CONTROLLER
    )
    return store.save(
        "containers",
        listings.flatten(
            listings.quarantine_unreadable(store, parsed, "container_responses")
        ),
    )


def deployed_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version that each server reports for every artifact in its pool's manifest."""
    parsed = materialize(
        listings.filter_readable(
            parse_listings(read_table(spark, source, "http_response"), SERVER, MANIFEST)
        )
    )
    versions = rollout.join_desired_and_deployed(parsed, SERVER)
    return versions.select(
        *SERVER_KEY,
        *rollout.ARTIFACT_KEY,
        F.col("deployed_version").alias("version"),
        "matches"
    )


def reconcile_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save a rollout plan of deploy, replace and upgrade actions per managed server, flagging blocked upgrades."""
    store = Store(spark, output)
    http_response, process_instance = read_tables(
        spark, source, "http_response", "process_instance"
    )
    parsed = listings.quarantine_unreadable(
        store, parse_listings(http_response, CONTROLLER, MANIFEST), "rollout_responses"
    )
    return store.save(
        "rollout_plan", rollout.build_rollout_plan(parsed, process_instance)
    )


def blocked_upgrades(spark: SparkSession, source: Source) -> DataFrame:
    """Find deployed containers that cannot be upgraded because they still have active process instances."""
    http_response, process_instance = read_tables(
        spark, source, "http_response", "process_instance"
    )
    return rollout.find_blocked_containers(
        listings.filter_readable(parse_listings(http_response, SERVER)),
        process_instance,
    )


def stranded_instances(spark: SparkSession, source: Source) -> DataFrame:
    """Find active process instances that cannot proceed because their container no longer runs on any server."""
    http_response, *history = read_tables(
        spark, source, "http_response", "process_instance", "task"
    )
    return rollout.find_orphaned_instances(
        materialize(listings.filter_readable(parse_listings(http_response, SERVER))),
        *history
    )


def replica_drift(spark: SparkSession, source: Source, kind: str = SERVER) -> DataFrame:
    """Find releases missing from a replica's server or controller listing but present elsewhere in its pool."""
    http_response = read_table(spark, source, "http_response")
    parsed = materialize(listings.filter_readable(parse_listings(http_response, kind)))
    return drift.find_release_drift(
        parsed, listings.get_pool_servers(http_response), kind
    )


def replica_drift_containers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check that all servers behind a load balancer run the same containers, and save those missing from each."""
    store = Store(spark, output)
    http_response = read_table(spark, source, "http_response")
    running = listings.get_running_containers(
        listings.quarantine_unreadable(
            store, parse_listings(http_response, SERVER), "server_responses"
        )
    )
    return store.save(
        "container_drift",
        drift.find_replica_drift(
            running, listings.get_pool_servers(http_response), "container_id"
        ),
    )


def replica_drift_instances(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check that all servers in a pool list the same active process instances, and save those missing from each."""
    store = Store(spark, output)
    http_response, process_instance = read_tables(
        spark, source, "http_response", "process_instance"
    )
    parsed = listings.quarantine_unreadable(
        store, parse_listings(http_response, INSTANCES), "instance_responses"
    )
    return store.save(
        "instance_drift",
        drift.find_instance_drift(
            parsed, listings.get_pool_servers(http_response), process_instance
        ),
    )


def controller_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find releases that a controller assigned to a server but are not running there, and vice versa."""
    parsed = parse_listings(
        read_table(spark, source, "http_response"), SERVER, CONTROLLER
    )
    return drift.find_controller_drift(listings.filter_readable(parsed))


def inventory_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each server's deployment history from its successive container listings."""
    return drift.build_deployment_history(read_table(spark, source, "http_response"))
