"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score `-ln(u) / weight`, where `u` is a hash of the
document's key and the child's path. The lowest score wins, with probability proportional to the weight, and only the
winner's children are scored next. Scores are independent across nodes, so when weights change, documents move only
into, out of or within the affected subtrees.

A shard can be *vacant*: planned but not yet active, or decommissioned. Its weight still counts, so base scores do not
change, but its rack and region are penalised by its margin over the runner-up. The exponential distribution is
memoryless, which keeps all proportions exact. Activating a shard therefore moves documents only into it, and
deactivating one moves only its own.

Everything here is a Spark expression; no Python runs on the executors.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import get_shuffle_partitions

LEVELS = ("region", "rack", "number")
SHARDS_PER_RACK, RACKS_PER_REGION = 4, 2
RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int,
    shards_per_rack: int = SHARDS_PER_RACK,
    racks_per_region: int = RACKS_PER_REGION,
) -> list[Shard]:
    """Build equal-weight shards that fill racks and regions in order, padding the last region with vacant shards.

    For any `n_shards`, adding one more shard moves only the documents assigned to the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            number,
            vacant=number >= n_shards,
        )
        for number in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def compute_placement(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the `region`, `rack` and `shard` for a key. Keys are hashed as strings, and null is a valid key."""
    _validate_layout(layout)
    root = F.from_json(
        F.lit(json.dumps(_build_subtree(layout, ()))), _node_schema(len(LEVELS))
    )
    state = F.struct(F.xxhash64(key.cast("string")).alias("seed"), root.alias("node"))
    for height in reversed(range(len(LEVELS))):
        state = _descend(state, height)
    return state["node"]["place"]


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    shuffle_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return the `region`, `rack`, `shard` and `slot` of each row of `docs`, with the original row as `document`.

    The shard depends only on the `key` column, so `key="text"` co-locates duplicates. Slots are consecutive from 0 in
    each shard, ordered by a hash of the `shuffle_by` columns. The hash space is split into ranges that are numbered
    independently, so no task holds a whole shard or all rows of a hot key.

    Rows with a null key share a shard. Null, empty and very long texts get no special handling. Duplicate rows are
    kept, and rows that tie on `shuffle_by` get adjacent slots in arbitrary order. Other columns are passed through,
    regardless of their names. Empty input returns an empty result.
    """
    placement = compute_placement(F.col(key), layout).alias("place")
    weights = [shard.weight for shard in layout if not shard.vacant]
    n_ranges = math.ceil(
        RANGES_PER_TASK
        * get_shuffle_partitions(docs.sparkSession)
        * max(weights)
        / sum(weights)
    )
    sort_hash = F.shiftrightunsigned(F.xxhash64(*shuffle_by), 1).alias("draw")
    assigned = docs.select(
        placement, sort_hash, F.struct("*").alias("document")
    ).select(
        "place.*",
        F.floor(F.col("draw") / 2.0**63 * n_ranges).alias("range"),
        "draw",
        "document",
    )
    range_counts = assigned.groupBy("shard", "range").count()
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("count")
    # One row per shard and range, regardless of the number of documents.
    offsets = range_counts.select("shard", "range", range_offset.alias("offset"))
    rank = F.row_number().over(Window.partitionBy("shard", "range").orderBy("draw"))
    ranked = assigned.withColumn("rank", rank).join(offsets, ["shard", "range"], "left")
    return ranked.select(
        "region",
        "rack",
        "shard",
        (F.col("offset") + F.col("rank") - 1).alias("slot"),
        "document",
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned as `region=.../rack=.../shard=...`.

    Each shard is written by multiple tasks, and the rows in every file are sorted by slot.
    """
    partition_columns = ["region", "rack", "shard"]
    assigned.sortWithinPartitions(*partition_columns, "slot").write.partitionBy(
        partition_columns
    ).parquet(output_dir)


def find_shard_moves(
    docs: DataFrame,
    old_layout: Sequence[Shard],
    new_layout: Sequence[Shard],
    key: str = "doc_id",
) -> DataFrame:
    """Return the `doc_id` and the `old` and `new` placement of each row that moves between two layouts.

    `crosses` is the highest level at which the placements differ: `region`, `rack` or `shard`. There is no shuffle, and
    only the id and the key are read. Edge cases are handled as in `assign_shards`, and duplicate rows move together.
    """
    placements = F.struct(
        compute_placement(F.col(key), old_layout).alias("old"),
        compute_placement(F.col(key), new_layout).alias("new"),
    )
    # The generator blocks pushdown of the filter below, which would repeat the tree traversals.
    assigned = docs.select("doc_id", F.inline(F.array(placements)))
    changed_levels = (
        F.when(F.col("old")[level] != F.col("new")[level], level)
        for level in ("region", "rack", "shard")
    )
    return assigned.withColumn("crosses", F.coalesce(*changed_levels)).filter(
        F.col("crosses").isNotNull()
    )


def _validate_layout(layout: Sequence[Shard]) -> None:
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("two shards have the same number")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError(
            "a shard's weight must be positive; mark it vacant to keep it empty"
        )
    if all(shard.vacant for shard in layout):
        raise ValueError("at least one shard must be open")


def _build_subtree(shards: Sequence[Shard], path: tuple) -> dict:
    node = {
        "path": json.dumps(path),
        "weight": math.fsum(shard.weight for shard in shards),
        "has_vacancy": any(shard.vacant for shard in shards),
    }
    if len(path) == len(LEVELS):
        return {**node, "place": dict(zip(("region", "rack", "shard"), path))}

    def get_level_key(shard: Shard) -> str | int:
        return getattr(shard, LEVELS[len(path)])

    children = groupby(sorted(shards, key=get_level_key), get_level_key)
    return {
        **node,
        "children": [
            _build_subtree(list(members), (*path, child)) for child, members in children
        ],
    }


def _node_schema(height: int) -> str:
    leaf_field = "place: struct<region: string, rack: string, shard: int>"
    nested_field = (
        f"children: array<{_node_schema(height - 1)}>" if height else leaf_field
    )
    return f"struct<path: string, weight: double, has_vacancy: boolean, {nested_field}>"


def _descend(state: Column, height: int) -> Column:
    """Advance a `(seed, node)` struct to the node's lowest-scoring child. `height` is the height of that child."""

    def select_child(current: Column) -> Column:
        seed = current["seed"]
        children = current["node"]["children"]
        scores = F.transform(
            children,
            lambda child, index: F.struct(
                _vacancy_adjusted_score(seed, child, height), index.alias("lane")
            ),
        )
        return F.struct(
            seed.alias("seed"),
            F.get(children, F.array_min(scores)["lane"]).alias("node"),
        )

    # Bind `state` to a lambda variable so that it is evaluated once, however often `select_child` references it.
    return F.transform(F.array(state), select_child)[0]


def _rendezvous_score(seed: Column, node: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(seed, node["path"]), 12) + 0.5) / 2.0**52
    return -F.ln(uniform) / node["weight"]


def _vacancy_adjusted_score(seed: Column, node: Column, height: int) -> Column:
    """Return a node's rendezvous score plus the penalty for vacant shards in its subtree."""
    if height:
        min_adjusted_score = F.array_min(
            F.transform(
                node["children"],
                lambda child: _vacancy_adjusted_score(seed, child, height - 1),
            )
        )
        penalty = min_adjusted_score - F.array_min(
            F.transform(node["children"], lambda child: _rendezvous_score(seed, child))
        )
    else:
        penalty = F.lit(math.inf)
    return _rendezvous_score(seed, node) + F.when(
        node["has_vacancy"], penalty
    ).otherwise(0.0)
