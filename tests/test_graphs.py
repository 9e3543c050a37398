"""Tests that compare graph operators with brute-force reference results."""

import random
from pathlib import Path

import numpy as np
import pytest

from flowlens.operators import components
from flowlens.operators.hierarchy import find_roots
from flowlens.operators.pagerank import pagerank
from tests.support import collect_tuples


def reference_connected_components(edges: list[tuple]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return {node: label for node, label in labels.items() if node != label}


@pytest.mark.parametrize("edges_in_memory", [components.EDGES_IN_MEMORY, 4])
def test_connected_components_handles_chains_hubs_and_cycles(
    spark, configure, monkeypatch, edges_in_memory
):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", edges_in_memory)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
            "spark.sql.execution.arrow.maxBytesPerBatch": "64",
        }
    )
    chain = random.Random(3).sample(range(-100, 100), 70)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(200, 260)),
        *[(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)],
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_tuples(components_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_find_roots_handles_deep_chains_orphans_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 501), (505, 504)]
    nodes_df = spark.createDataFrame(
        [*chain, *cycles, (600, None), (601, 600)], "id long, parent_id long"
    )
    assert collect_tuples(find_roots(nodes_df)) == [
        *((node, 1, node - 1) for node in range(2, 300)),
        *((node, None, None) for node, _ in cycles),
        (601, 600, 1),
    ]


def test_find_roots_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.rglob("rows"))
    roots_df = find_roots(spark.range(20).selectExpr("id", "id - 1 AS parent_id"))
    assert len(set(checkpoint_dir.rglob("rows")) - existing_paths) == 1
    assert collect_tuples(roots_df) == [(node, 0, node) for node in range(1, 20)]


@pytest.mark.parametrize("edges_per_part", [1000, 2], ids=["without hubs", "with hubs"])
def test_pagerank_matches_linear_system_solution(spark, monkeypatch, edges_per_part):
    monkeypatch.setattr("flowlens.operators.pagerank.EDGES_PER_PART", edges_per_part)
    rng = random.Random(2)
    ring = {(node, (node + 1) % 6): 1 for node in range(6)}
    weights = ring | {
        (rng.randrange(6, 20), rng.randrange(25)): rng.randint(1, 9) for _ in range(50)
    }
    nodes = sorted({node for edge in weights for node in edge})

    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transition_matrix[nodes.index(src), nodes.index(dst)] = weight
    out_weights = transition_matrix.sum(axis=1)
    in_weights = transition_matrix.sum(axis=0)
    transition_matrix[out_weights == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        ["source", "target", "weight"],
    )
    actual = collect_tuples(pagerank(edges_df))
    assert [row[:3] for row in actual] == list(zip(nodes, out_weights, in_weights))
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-8)
