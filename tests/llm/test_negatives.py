"""Test hard negative mining against brute force, and the score bounds used to prune most pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm import negatives
from flowlens.llm.angles import (
    angles_and_norms,
    bound_factors,
    fit_reference_directions,
    score_bounds,
)
from flowlens.llm.jobs import hard_negatives
from flowlens.llm.negatives import (
    MiningConfig,
    WindowSearch,
    build_angle_index,
    mine_hard_negatives,
)
from tests.llm.support import load_sample_rows, write_tables
from tests.support import get_sample_folder, collect_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def brute_force_triplets(
    rows: list[tuple], anchor_step: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = {key: [math.floor(256 * x) for x in vector] for key, vector, _ in rows}
    labels = {key: label for key, _, label in rows}
    triplets = []
    for anchor in (key for key in vectors if key % anchor_step == 0):
        scores = {
            key: sum(a * b for a, b in zip(vectors[anchor], vector))
            for key, vector in vectors.items()
        }
        ranked = sorted(set(vectors) - {anchor}, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if labels[key] == labels[anchor]][
            : config.positives
        ]:
            low, high = (
                percent * scores[positive]
                for percent in (config.min_percent, config.max_percent)
            )
            candidates = [
                key
                for key in ranked
                if labels[key] != labels[anchor] and low <= 100 * scores[key] <= high
            ]
            for rank, key in enumerate(candidates[: config.negatives], start=1):
                triplets.append(
                    (anchor, positive, rank, key, scores[positive], scores[key])
                )
    return sorted(triplets)


def make_embeddings_df(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def mine_triplets(
    df: DataFrame,
    anchor_step: int,
    config: MiningConfig = MiningConfig(),
    **options: int,
) -> list[tuple]:
    return collect_tuples(
        mine_hard_negatives(
            build_angle_index(df, **options), F.col("vec_id") % anchor_step == 0, config
        )
    )


def test_sample_triplets_match_brute_force(spark):
    rows = [
        tuple(row[name] for name in SCHEMA.names)
        for row in load_sample_rows("embeddings", "sf0.1")
    ]
    assert (
        collect_tuples(hard_negatives(spark, get_sample_folder("sf0.1")))
        == brute_force_triplets(rows, 50)
        != []
    )


def test_ties_and_duplicate_vectors_match_brute_force_across_blocks_and_stripes(
    spark, monkeypatch
):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK_COMPONENTS", 200)
    monkeypatch.setattr(negatives, "MIN_STRIPE_ROWS", 10)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (1500, 6)) / 256
    vectors[::3] = vectors[0]
    rows = [
        (key - 700, vector, int(rng.integers(4)))
        for key, vector in enumerate(vectors.tolist())
    ]
    config = MiningConfig(positives=4, negatives=6, min_percent=20, max_percent=100)
    assert (
        mine_triplets(make_embeddings_df(spark, rows), 20, config, max_references=2)
        == brute_force_triplets(rows, 20, config)
        != []
    )


def test_stored_index_is_reused_until_embeddings_change(spark, store, tmp_path):
    def mine_and_get_index_version(anchor_step: int) -> int:
        triplets_df = hard_negatives(
            spark, str(tmp_path), anchor_step, min_percent=10, index_folder=store.folder
        )
        assert (
            collect_tuples(triplets_df)
            == brute_force_triplets(rows, anchor_step, MiningConfig(min_percent=10))
            != []
        )
        return store.table(negatives.INDEX_TABLE).manifest().version

    rows = [
        (key, vector, key % 3)
        for key, vector in enumerate(
            np.random.default_rng(0).normal(size=(60, 4)).tolist()
        )
    ]
    write_tables(tmp_path, embeddings=make_embeddings_df(spark, rows))
    initial_version = mine_and_get_index_version(20)
    assert mine_and_get_index_version(25) == initial_version
    del rows[30:]
    write_tables(tmp_path, embeddings=make_embeddings_df(spark, rows))
    assert mine_and_get_index_version(25) > initial_version


def test_handles_edge_case_vectors_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [100 / 256, 7.0], 1),
        *(
            (key, [value / 256, 1.0], 2)
            for key, value in zip(range(2, 6), (49, 50, 95, 96))
        ),
        (6, [], 1),
        (7, [0.0, 0.0], 2),
        (8, [-1.0], 1),
        (9, [0.3, -0.001, *[0.5] * 3000], 3),
        *(
            (key, [value * 1e6, -1e6], key % 2)
            for key, value in zip(range(10, 16), (8, 7, 6, 5, 4, 3))
        ),
    ]
    invalid_rows = [(None, [0.3], 2), (20, None, 2), (21, [0.3], None), (0, [0.5], 2)]
    invalid_rows += [
        (key, [0.3, value], 2)
        for key, value in enumerate(
            [None, math.nan, math.inf, -math.inf, 1e30], start=30
        )
    ]
    clashing_columns = {
        name: F.lit("extra")
        for name in ("vector", "scaled", "norm", "angles", "score", "windows", "row")
    }
    embeddings_df = make_embeddings_df(
        spark, valid_rows * 2 + invalid_rows
    ).withColumns(clashing_columns)
    triplets = mine_triplets(embeddings_df, 1, MiningConfig(positives=9))
    assert triplets == brute_force_triplets(valid_rows, 1, MiningConfig(positives=9))
    assert [triplet[3] for triplet in triplets if triplet[:2] == (0, 1)] == [4, 9, 3]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [], 1), (1, [], 1)]])
def test_returns_no_rows_without_anchors_or_other_labels(spark, rows):
    assert mine_triplets(make_embeddings_df(spark, rows), 50) == []


@pytest.mark.parametrize("size", [2, 300, 2**27])
@pytest.mark.parametrize("n_references", [1, 3, 8])
def test_score_bounds_are_valid_and_as_tight_as_triangle_inequality(size, n_references):
    rng = np.random.default_rng(size)
    references = np.linalg.qr(rng.normal(size=(8, 8)))[0][:n_references]
    vectors = np.vstack(
        [
            rng.integers(-size, size, (100, 8)),
            np.round(size * references),
            np.zeros((1, 8)),
        ]
    )
    vectors = np.vstack([vectors, -vectors]).astype(np.int64)
    angles, norms = angles_and_norms(vectors, references)
    lower, upper = score_bounds(*[bound_factors(angles, norms)] * 2)
    scores = vectors @ vectors.T
    scale = np.outer(norms, norms)
    assert np.all(lower <= scores) and np.all(scores <= upper)
    assert np.all(
        upper <= scale * (np.cos(angles[:, None] - angles).min(axis=2) + 0.003)
    )
    assert np.all(
        lower >= scale * (np.cos(angles[:, None] + angles).max(axis=2) - 0.003)
    )


def test_nearly_planar_vectors_need_only_two_reference_directions():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 2)) @ rng.normal(size=(2, 64)) + rng.normal(
        0, 0.01, (500, 64)
    )
    assert len(fit_reference_directions(vectors, 128)) == 2


def test_search_prunes_most_pairs(spark):
    index = build_angle_index(
        spark.read.parquet(f"{get_sample_folder('sf0.1')}/embeddings.parquet")
    )
    windows = F.expr(
        "array(named_struct('id', 0L, 'score', 0L, 'low', 10000L, 'high', 19000L))"
    )
    anchors_df = (
        index.rows.filter("vec_id % 50 = 0")
        .withColumn("windows", windows)
        .orderBy("label")
    )
    anchor_batch, candidate_batch = (
        df.toArrow().combine_chunks().to_batches()[0] for df in (anchors_df, index.rows)
    )
    search = WindowSearch(anchor_batch, limit=3, same_label=False)
    search.meet(candidate_batch)
    assert len(search.hits()["score"]) == 3 * len(anchor_batch)
    assert search.n_scored < 0.15 * len(anchor_batch) * len(candidate_batch)
