"""Resolve roots and depths in a parent-child hierarchy using pointer jumping."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.storage.scratch import Workspace

JUMPS_PER_PASS = 3


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return `(id, root_id, depth)` for each `(id, parent_id)` row whose parent exists in `nodes_df`.

    All other nodes are roots and are omitted. Nodes in or descending from a cycle get nulls. Each pass multiplies
    the distance that a pointer covers by `JUMPS_PER_PASS + 1` and advances only unresolved nodes.
    """
    with Workspace() as workspace:
        return workspace.keep(workspace.store(_resolve_roots(nodes_df, workspace)))


def _resolve_roots(nodes_df: DataFrame, workspace: Workspace) -> DataFrame:
    children_df = skew_join(
        nodes_df,
        nodes_df.select(F.col("id").alias("parent_id")),
        "parent_id",
        "left_semi",
    )
    pending_df = workspace.store(
        children_df.select(
            "id",
            F.col("parent_id").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("done"),
        )
    )
    resolved_df = pending_df.limit(0)
    while True:
        metrics = Observation()
        next_df = pending_df
        for _ in range(JUMPS_PER_PASS):
            next_df = _jump_pointers(next_df, pending_df.unionByName(resolved_df))
        next_df = workspace.store(
            next_df.observe(
                metrics, F.count_if("done").alias("done"), F.count("*").alias("all")
            )
        )
        resolved_df = resolved_df.unionByName(next_df.filter("done"))
        pending_df = next_df.filter(~F.col("done"))
        # Each pass resolves at least the pending node closest to a root, so no progress means only cycles remain.
        if metrics.get["done"] in (0, metrics.get["all"]):
            result_df = resolved_df.select(
                "id", F.col("ancestor").alias("root_id"), "depth"
            )
            return result_df.unionByName(
                pending_df.select("id"), allowMissingColumns=True
            )


def _jump_pointers(pending_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor. An ancestor without a pointer is a root."""
    lookup_df = pointers_df.select(
        F.col("id").alias("ancestor"),
        F.struct("ancestor", "depth", "done").alias("onward"),
    )
    return skew_join(pending_df, lookup_df, "ancestor", "left").select(
        "id",
        F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.done", F.lit(True)).alias("done"),
    )
