"""Inventory drift between replicas, between servers and their controllers, and across successive listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import fan_out, skew_join
from flowlens.operators.timelines import Timeline, lag
from flowlens.plans.inventory.listings import (
    CONTROLLER,
    INSTANCES,
    SERVER,
    SERVER_KEY,
    get_latest_listings,
    parse_listings,
    filter_readable,
    release_id,
)


def find_replica_drift(entries: DataFrame, replicas: DataFrame, key: str) -> DataFrame:
    """Return each `key` value that is missing from a replica but listed by another replica in its pool.

    `entries` must be unique on `(pool_id, server_id, key)`. `replicas` must contain all servers, so that those with
    no entries are also reported. Keys present on every replica in a pool are filtered out first, which keeps the
    cost proportional to the input size plus the number of missing entries.
    """
    key_counts = entries.groupBy("pool_id", key).agg(F.count("*").alias("listed_by"))
    expected = fan_out(
        key_counts,
        replicas,
        "pool_id",
        size="replicas",
        only_if=F.col("listed_by") < F.col("replicas"),
    )
    return expected.join(entries, [*SERVER_KEY, key], "left_anti").select(
        *SERVER_KEY, key, "listed_by", "replicas"
    )


def find_instance_drift(
    listings: DataFrame, replicas: DataFrame, process_instance: DataFrame
) -> DataFrame:
    """Return the process instances missing from each replica, with their `active` flag from the history."""
    key = "process_instance_id"
    entries = get_latest_listings(listings, INSTANCES).select(
        *SERVER_KEY, F.explode(F.array_distinct("entries")).alias(key)
    )
    missing = find_replica_drift(entries, replicas, key).drop("replicas")
    return skew_join(
        missing, process_instance.select(F.col("id").alias(key), "active"), key, "left"
    )


def find_release_drift(
    listings: DataFrame, replicas: DataFrame, kind: str
) -> DataFrame:
    """Find replica drift by full release id, which also detects containers that differ only in group id."""
    releases = F.explode(F.array_distinct(F.transform("entries", release_id))).alias(
        "release_id"
    )
    return find_replica_drift(
        get_latest_listings(listings, kind).select(*SERVER_KEY, releases),
        replicas,
        "release_id",
    )


def find_controller_drift(listings: DataFrame) -> DataFrame:
    """Return the releases that differ between the latest server and controller listings, where both exist.

    A release is `not_running` if only the controller lists it, and `not_managed` if only the server does.
    """
    releases = F.transform("entries", release_id)
    latest_releases = listings.groupBy(SERVER_KEY).agg(
        *(
            F.max_by(
                releases, F.when(F.col("kind") == kind, F.col("response_id"))
            ).alias(kind)
            for kind in (SERVER, CONTROLLER)
        )
    )
    differences = _diff_release_lists(
        latest_releases, "difference", not_running=CONTROLLER, not_managed=SERVER
    )
    return differences.select(*SERVER_KEY, "release_id", "difference")


def build_deployment_history(http_response: DataFrame) -> DataFrame:
    """Return the releases deployed or undeployed between consecutive readable listings of each server."""
    polls = filter_readable(parse_listings(http_response, SERVER)).withColumn(
        "releases", F.transform("entries", release_id)
    )
    timeline = Timeline(
        http_response.filter(F.col("kind") == SERVER), SERVER_KEY, ["response_id"]
    )
    with_previous = timeline.annotate(polls.drop("entries"), before=lag("releases"))
    changes = _diff_release_lists(
        with_previous, "change", deployed="releases", undeployed="before.releases"
    )
    return changes.select(
        "response_id", "release_id", *SERVER_KEY, "fetched_at", "change"
    )


def _diff_release_lists(df: DataFrame, label_col: str, **array_cols: str) -> DataFrame:
    """Return one row per `release_id` in the symmetric difference of two array columns.

    `label_col` is set to the keyword of the array column that contains the release.
    """
    (left_label, left), (right_label, right) = array_cols.items()
    differences = F.stack(
        F.lit(2),
        F.lit(left_label),
        F.array_except(left, right),
        F.lit(right_label),
        F.array_except(right, left),
    )
    return df.select("*", differences.alias(label_col, "only_here")).withColumn(
        "release_id", F.explode("only_here")
    )
