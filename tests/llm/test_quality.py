import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.additive import BoostingConfig, fit_additive_model
from flowlens.llm.jobs import quality_scores
from flowlens.llm.quality import filter_by_quality, quality_score, train_quality_model
from flowlens.llm.tables import is_held_out, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    load_sample_rows,
    write_tables,
)
from tests.support import get_sample_folder, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_learn_interaction_that_main_effects_miss():
    rows = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (rows[:, 1] * rows[:, 3] > 0).astype(int)

    def compute_accuracy(model) -> float:
        return np.mean((model.probability(rows[3000:]) > 0.5) == labels[3000:])

    model = fit_additive_model(rows[:3000], labels[:3000], BoostingConfig(pairs=1))
    assert model.terms[-1].features == (1, 3)
    assert compute_accuracy(model) > 0.9
    assert (
        compute_accuracy(
            fit_additive_model(rows[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_model_learns_non_monotonic_shape_function():
    rows = np.random.default_rng(0).uniform(-1, 1, (2000, 2))
    model = fit_additive_model(rows, (np.abs(rows[:, 0]) < 0.5).astype(int))
    assert (
        model.probability(np.array([[-0.8, 0], [0, 0], [0.8, 0]])) > 0.5
    ).tolist() == [False, True, False]
    signal, noise, _ = model.contributions(rows)
    assert signal.std() > 10 * noise.std()


def test_held_out_documents_are_classified_accurately(spark):
    scores = by_id(quality_scores(spark, get_sample_folder("sf0.1")))
    assert len(scores) == len(load_sample_rows("documents", "sf0.1"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out_labels = [
        row
        for row in load_sample_rows("labels", "sf0.1")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        class_scores = [
            scores[row["doc_id"]] for row in held_out_labels if row["quality"] == label
        ]
        assert np.mean([row["predicted"] == label for row in class_scores]) > 0.97


def test_scores_are_independent_of_held_out_labels_and_extra_columns(spark, tmp_path):
    source = get_sample_folder("sf0.001")
    docs_df, labels_df = (
        read_corpus_table(spark, source, table) for table in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    modified_source = write_tables(
        tmp_path,
        documents=add_clashing_columns(
            docs_df.select("doc_id", "text").orderBy("text")
        ),
        labels=flipped_labels_df,
    )
    assert collect_tuples(quality_scores(spark, modified_source)) == collect_tuples(
        quality_scores(spark, source)
    )


def test_training_sample_is_capped_and_edge_case_rows_are_scored(spark):
    # Synthetic documents: the low-quality ones are uppercase and end in exclamation marks.
    rows = [
        (
            seed,
            (
                generate_text(seed, 60)
                if seed % 2
                else generate_text(seed, 60).upper() + "!!!"
            ),
        )
        for seed in range(200)
    ]
    rows += [
        *rows[:5],
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)], start=1000),
    ]
    label_rows = [
        *((seed, seed % 2) for seed in range(200)),
        (0, 1),
        (1, None),
        (1000, 7),
        (None, 1),
        (5000, 1),
    ]
    docs_df = add_clashing_columns(make_documents_df_from_rows(spark, rows))
    labels_df = add_clashing_columns(spark.createDataFrame(label_rows, LABEL_SCHEMA))
    assert train_quality_model(docs_df, labels_df).examples == 200
    model = train_quality_model(docs_df, labels_df, max_examples=50)
    assert model.examples == 50
    scores = collect_tuples(docs_df.select("doc_id", quality_score(model)))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1000] == dict(scores)[1001]
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df.filter("doc_id < 1000"), "doc_id") == sorted(
        (seed,) for seed in (1, 3, *range(1, 200, 2))
    )


def test_keeps_all_documents_without_labels(spark, tmp_path):
    docs_df = make_documents_df(spark, ["a", None])
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    model = train_quality_model(docs_df, labels_df)
    assert collect_tuples(docs_df.select(quality_score(model))) == [(0.5,), (0.5,)]
    assert filter_by_quality(docs_df, model).count() == 2
    assert (
        quality_scores(
            spark, write_tables(tmp_path, documents=docs_df.limit(0), labels=labels_df)
        ).collect()
        == []
    )


def brute_force_leaves(
    row_indices: list[int], bins: list[tuple], gain_fn, depth: int
) -> list[list[int]]:
    """Return each tree leaf's row indices by trying every split. A feature pair's first split uses one-step lookahead."""

    def enumerate_splits(groups: list[list[int]], axis: int) -> list[list[list[int]]]:
        return [
            [
                [row for row in group if (bins[row][axis] <= threshold) == is_left]
                for group in groups
                for is_left in (True, False)
            ]
            for threshold in sorted({bins[row][axis] for row in row_indices})
        ]

    candidates = []
    for axis in range(len(bins[0]) if depth else 0):
        for children in enumerate_splits([row_indices], axis)[:-1]:
            lookahead_splits = (
                enumerate_splits(children, 1 - axis)
                if len(bins[0]) == 2 and depth > 1
                else [children]
            )
            candidates.append(
                (max(sum(map(gain_fn, parts)) for parts in lookahead_splits), children)
            )
    best_gain, children = max(candidates, default=(0, None))
    if best_gain <= gain_fn(row_indices):
        return [row_indices]
    return [
        leaf
        for child in children
        for leaf in brute_force_leaves(child, bins, gain_fn, depth - 1)
    ]


def test_additive_model_matches_brute_force_boosting():
    rng = np.random.default_rng(4)
    config = BoostingConfig(bins=12, cycles=4, pairs=1, pair_bins=6, pair_cycles=3)
    rows = rng.uniform(-1, 1, (300, 3))
    labels = (
        rows[:, 0] + 3 * rows[:, 1] * rows[:, 2] + rng.normal(0, 0.3, 300) > 0
    ).astype(int)
    model = fit_additive_model(rows, labels, config)
    log_odds = [math.log((labels.sum() + 1) / (300 - labels.sum() + 1))] * 300

    def compute_gradient_and_hessian(row_indices: list[int]) -> tuple[float, float]:
        probs = {row: 1 / (1 + math.exp(-log_odds[row])) for row in row_indices}
        return (
            sum(labels[row] - p for row, p in probs.items()),
            sum(p - p * p for p in probs.values()) + config.penalty,
        )

    def compute_gain(row_indices: list[int]) -> float:
        gradient, hessian = compute_gradient_and_hessian(row_indices)
        return gradient**2 / hessian

    for term in model.terms[:3] * config.cycles + model.terms[3:] * config.pair_cycles:
        bins = [
            tuple(
                sum(edges < row[feature])
                for feature, edges in zip(term.features, term.edges)
            )
            for row in rows
        ]
        for leaf in brute_force_leaves(
            list(range(300)), bins, compute_gain, config.depth
        ):
            gradient, hessian = compute_gradient_and_hessian(leaf)
            for row in leaf:
                log_odds[row] += config.learning_rate * gradient / hessian
    assert model.probability(rows) == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds]
    )
