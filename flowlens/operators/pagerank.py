"""Weighted PageRank with a configurable convergence tolerance.

The scores are proportional to the solution of `rank = 1 + damping * (incoming rank)`, which also accounts
for dangling nodes. Power iteration needs over a hundred shuffles to reach nine digits of precision. Instead, the
residual is propagated along the edges for a few steps, and the linear combination of those steps that minimizes
the residual is applied in a single update (restarted GMRES; Saad and Schultz, 1986).
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.storage.scratch import Workspace

STEPS_PER_CYCLE = 10
EDGES_PER_PART = 100_000
TERMS = [f"term_{step}" for step in range(STEPS_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute `(node, weight_out, weight_in, score)` from `(source, target, weight)` edges. The scores sum to 1.

    Iteration stops once no node's residual exceeds `tolerance`, which bounds the relative error of every score
    at about twice the tolerance.
    """
    if not 0 <= damping < 1 or not 0 < tolerance < 1:
        raise ValueError("damping must lie in [0, 1) and tolerance in (0, 1)")
    with Workspace() as workspace:
        edges = workspace.store(edges)
        nodes = workspace.store(_build_nodes(edges))
        has_hubs = not nodes.filter(F.col("parts") > 1).isEmpty()
        # Partition the links once and cache them. Lost partitions are recomputed from the stored tables.
        links = (
            _build_links(edges, nodes, damping)
            .repartition(*_get_join_keys(has_hubs))
            .persist()
        )
        try:
            state_df = nodes.select(
                "node", "parts", F.lit(0.0).alias("rank"), F.lit(1.0).alias("residual")
            )
            max_residual, rank_sum, stale_dfs = (1.0 if links.count() else 0.0), 1.0, []
            while max_residual > tolerance:
                terms_df, dot_products = _store_terms(
                    _push_residuals(state_df, links, has_hubs), workspace
                )
                workspace.release(*stale_dfs)
                (state_df, max_residual, rank_sum), stale_dfs = _update_ranks(
                    terms_df, dot_products
                ), [terms_df]
        finally:
            links.unpersist()
        score = (F.col("rank") / rank_sum).alias("score")
        return workspace.keep(
            workspace.store(
                nodes.join(state_df, "node").select(
                    "node", "weight_out", "weight_in", score
                )
            )
        )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's total weights and the number of salt buckets (`parts`) for its outgoing edges."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, weight * 0, target, weight * 0, weight) AS (node, sent, got)"
    )
    num_salts = (F.floor(F.count_if(F.col("sent") != 0) / EDGES_PER_PART) + 1).alias(
        "parts"
    )
    return endpoints.groupBy("node").agg(
        F.sum("sent").alias("weight_out"), F.sum("got").alias("weight_in"), num_salts
    )


def _build_links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return edges with damped, normalized weights (`share`), plus a self-loop (`stays`) to carry each node's state."""
    outgoing = skew_join(edges.withColumnRenamed("source", "node"), nodes, "node")
    share = damping * F.col("weight") / F.col("weight_out")
    salt = F.pmod(F.xxhash64("target"), F.col("parts"))
    links = outgoing.select(
        "node",
        salt.alias("part"),
        "target",
        share.alias("share"),
        F.lit(False).alias("stays"),
    )
    return links.union(nodes.selectExpr("node", "0", "node AS target", "0D", "true"))


def _get_join_keys(has_hubs: bool) -> list[str]:
    """Return the join keys. Without salted hub nodes, each step's output is already partitioned for the next join."""
    return ["node", "part"] if has_hubs else ["node"]


def _push_residuals(state_df: DataFrame, links: DataFrame, has_hubs: bool) -> DataFrame:
    """Return each node's rank and `TERMS`: its residual, followed by its incoming contributions at each step.

    Only the latest term is propagated along the edges. Self-loops carry the remaining state, so every step has a
    single input besides the links, and a whole cycle runs as one query plan.
    """
    state_df = state_df.withColumnRenamed("residual", TERMS[0])
    for step in range(1, len(TERMS)):
        if has_hubs:
            state_df = state_df.selectExpr(
                "*", "explode(sequence(0, parts - 1)) AS part"
            )
        state_exprs = [
            F.expr(f"max(if(stays, {name}, NULL)) AS {name}")
            for name in ("parts", "rank", *TERMS[:step])
        ]
        next_term = F.expr(f"sum(share * {TERMS[step - 1]}) AS {TERMS[step]}")
        contributions_df = links.join(
            state_df.hint("shuffle_hash"), _get_join_keys(has_hubs)
        )
        state_df = contributions_df.groupBy(F.col("target").alias("node")).agg(
            *state_exprs, next_term
        )
    return state_df


def _store_terms(
    terms_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, list[float]]:
    """Materialize the terms and return them with their pairwise dot products."""
    products_sql = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(TERMS, 2)
    )
    metrics = Observation()
    return (
        workspace.store(
            terms_df.observe(metrics, F.expr(f"array({products_sql}) AS upper_half"))
        ),
        metrics.get["upper_half"],
    )


def _update_ranks(
    terms_df: DataFrame, dot_products: Sequence[float]
) -> tuple[DataFrame, float, float]:
    """Return the updated state after a cycle, its maximum absolute residual and the sum of its ranks."""
    # Power iteration (all weights 1) always reduces the L1 residual, so fall back to it if least squares does worse.
    candidates = [
        _build_update_exprs(TERMS, weights)
        for weights in (
            _solve_least_squares_weights(dot_products),
            np.ones(STEPS_PER_CYCLE),
        )
    ]
    candidate_stats = terms_df.selectExpr(
        [
            f"array(sum(abs({residual})), max(abs({residual})), sum({rank}))"
            for rank, residual in candidates
        ]
    ).first()
    (_, max_residual, rank_sum), (rank, residual) = min(
        zip(candidate_stats, candidates)
    )
    return (
        terms_df.selectExpr(
            "node", "parts", f"{rank} AS rank", f"{residual} AS residual"
        ),
        max_residual,
        rank_sum,
    )


def _solve_least_squares_weights(dot_products: Sequence[float]) -> np.ndarray:
    """Solve for the term weights that minimize the squared residual, given the terms' dot products."""
    num_terms = STEPS_PER_CYCLE + 1
    row_indices, col_indices = np.triu_indices(num_terms)
    gram = np.zeros((num_terms, num_terms))
    gram[row_indices, col_indices] = gram[col_indices, row_indices] = dot_products
    # Adding a term to the rank subtracts that term from the residual and adds the next one.
    diff_matrix = np.eye(num_terms, num_terms - 1) - np.eye(
        num_terms, num_terms - 1, -1
    )
    return np.linalg.lstsq(
        diff_matrix.T @ gram @ diff_matrix, diff_matrix.T @ gram[0], rcond=None
    )[0]


def _build_update_exprs(terms: Sequence[str], weights: np.ndarray) -> tuple[str, str]:
    """Build SQL expressions for the rank and residual after adding the weighted terms to the rank."""
    steps = list(zip(weights.tolist(), terms, terms[1:]))
    rank_increment = " + ".join(f"{weight!r}D * {term}" for weight, term, _ in steps)
    residual_decrement = " + ".join(
        f"{weight!r}D * ({term} - {next_term})" for weight, term, next_term in steps
    )
    return f"rank + {rank_increment}", f"{terms[0]} - ({residual_decrement})"
