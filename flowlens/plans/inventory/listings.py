"""Parse saved server, controller and manifest responses that list releases or process instances.

A response is readable if its body is valid JSON with an array (possibly empty) at the JSON path for its kind. An
entry is an element of that array whose fields have the expected JSON types. A server's latest listing is its
readable response with the highest id, so a failed poll does not clear the server's inventory.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.documents import (
    extract_json_array,
    json_integer,
    json_string,
    parse_json_document,
)
from flowlens.functions.evaluation import evaluate_once
from flowlens.functions.oversized import (
    field_of,
    parse_with_oversized_fallback,
    split_json_array,
)
from flowlens.operators.latest import latest_rows
from flowlens.storage.tables import Store

SERVER = "server"
CONTROLLER = "controller"
MANIFEST = "manifest"
INSTANCES = "instances"
SERVER_KEY = ["pool_id", "server_id"]
RELEASE_FIELDS = ["group_id", "artifact_id", "version"]

# Wire format of each response kind: the JSON path of its array and the schema used to read each element.
CONTAINER_ELEMENT = "struct<`release-id`: struct<`group-id`: variant, `artifact-id`: variant, version: variant>>"
FORMATS = {
    SERVER: ("$.result.kie-containers.kie-container", CONTAINER_ELEMENT),
    CONTROLLER: ("$.container-spec", CONTAINER_ELEMENT),
    MANIFEST: (
        "$.artifacts",
        "struct<group_id: variant, artifact_id: variant, version: variant>",
    ),
    INSTANCES: ("$.process-instance", "struct<`process-instance-id`: variant>"),
}


def parse_listings(http_response: DataFrame, *kinds: str) -> DataFrame:
    """Parse responses of the given kinds into an `entries` column, which is null for unreadable responses.

    Entries of kind `instances` are plain ids, so that kind must be parsed separately. All other entries are structs
    of the array index `pos` and the `RELEASE_FIELDS`.
    """

    def dispatch_by_kind(build_expr: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("kind") == kind, build_expr(kind)) for kind in kinds)
        )

    def parse(df: DataFrame) -> DataFrame:
        entries = dispatch_by_kind(
            lambda kind: _entries(
                kind,
                extract_json_array(parse_json_document(F.col("body")), *FORMATS[kind]),
                _field,
            )
        )
        return df.withColumn("entries", evaluate_once(entries))

    def parse_oversized(df: DataFrame) -> DataFrame:
        with_elements = df.withColumn(
            "entries",
            split_json_array(
                F.col("body"), dispatch_by_kind(lambda kind: F.lit(FORMATS[kind][0]))
            ),
        )
        return with_elements.withColumn(
            "entries",
            evaluate_once(
                dispatch_by_kind(
                    lambda kind: _entries(kind, F.col("entries"), field_of)
                )
            ),
        )

    responses = http_response.filter(F.col("kind").isin(*kinds))
    projected = responses.select(
        "response_id", "kind", *SERVER_KEY, "fetched_at", "body"
    )
    return parse_with_oversized_fallback(projected, "body", parse, parse_oversized)


def _field(element: Column, json_type: str, *keys: str) -> Column:
    value = reduce(operator.getitem, keys, element)
    return json_integer(value) if json_type == "integer" else json_string(value)


def _entries(kind: str, elements: Column, get_field: Callable[..., Column]) -> Column:
    if kind == INSTANCES:
        return F.array_compact(
            F.transform(
                elements,
                lambda element: get_field(element, "integer", "process-instance-id"),
            )
        )

    def parse_release(element: Column, pos: Column) -> Column:
        if kind == MANIFEST:
            values = [get_field(element, "string", name) for name in RELEASE_FIELDS]
        else:
            values = [
                get_field(element, "string", "release-id", name)
                for name in ("group-id", "artifact-id", "version")
            ]
        return F.struct(
            pos.alias("pos"),
            *(value.alias(name) for name, value in zip(RELEASE_FIELDS, values)),
        )

    return F.filter(
        F.transform(elements, parse_release),
        lambda entry: release_id(entry).isNotNull(),
    )


def release_id(entry: Column) -> Column:
    """Return `group:artifact:version`, or null if any component is null."""
    return F.concat(
        entry["group_id"],
        F.lit(":"),
        entry["artifact_id"],
        F.lit(":"),
        entry["version"],
    )


def container_id(entry: Column) -> Column:
    """Return `artifact_version`, the container id used in the history. The name in a listing may be an alias."""
    return F.concat(entry["artifact_id"], F.lit("_"), entry["version"])


def filter_readable(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("entries").isNotNull()).drop("body")


def unreadable(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("entries").isNull()).drop("entries")


def quarantine_unreadable(
    store: Store, listings: DataFrame, table_name: str
) -> DataFrame:
    """Save parsed responses to `table_name` so that each body is parsed only once, and return the readable ones.

    Unreadable responses are written to the `readable=false` partition, and only they retain the raw body.
    """
    is_readable = F.col("entries").isNotNull()
    flagged = listings.withColumns(
        {"readable": is_readable, "body": F.when(~is_readable, F.col("body"))}
    )
    return (
        store.save(table_name, flagged, partition_by=["readable"])
        .filter("readable")
        .drop("readable", "body")
    )


def get_latest_listings(
    listings: DataFrame, kind: str, per: Sequence[str] = SERVER_KEY
) -> DataFrame:
    """Given readable listings, return the `entries` of the latest one of `kind` per server or per pool."""
    filtered = listings.filter(F.col("kind") == kind).select(
        *per, "response_id", "entries"
    )
    return latest_rows(filtered, per, "response_id").drop("response_id")


def get_running_containers(listings: DataFrame) -> DataFrame:
    """Return `(pool_id, server_id, container_id)` for each container in a server's latest listing."""
    containers = F.array_distinct(F.transform("entries", container_id))
    return get_latest_listings(listings, SERVER).select(
        *SERVER_KEY, F.explode(containers).alias("container_id")
    )


def flatten(listings: DataFrame) -> DataFrame:
    """Explode readable responses into one row per entry."""
    entry = F.col("entry")
    return listings.withColumn("entry", F.explode("entries")).select(
        "response_id",
        "entry.pos",
        "kind",
        *SERVER_KEY,
        *(f"entry.{name}" for name in RELEASE_FIELDS),
        release_id(entry).alias("release_id"),
        container_id(entry).alias("container_id"),
    )


def get_pool_servers(http_response: DataFrame) -> DataFrame:
    """Return every distinct `(pool_id, server_id)` that was polled, regardless of its response."""
    return http_response.select(SERVER_KEY).distinct()
