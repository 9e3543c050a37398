import random
from itertools import combinations

import pytest

from flowlens.llm import jaccard, overlaps, shingles
from flowlens.llm.jaccard import (
    count_links,
    deduplicate_by_class,
    find_similar_pairs,
    find_similarity_classes,
)
from flowlens.llm.jobs import near_duplicate_classes
from flowlens.llm.overlaps import SimilarityConfig, choose_prefix_boundary
from flowlens.plans.statements import get_job_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    run_corpus_sql,
    split_words,
)
from tests.support import assert_same_table, get_sample_folder, collect_tuples


def build_shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def reference_clusters(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingle_sets = [build_shingle_set(text, similarity.shingle_words) for text in texts]
    class_ids = list(range(len(texts)))
    for pair in reference_similar_pairs(shingle_sets, similarity.percent):
        min_id, max_id = sorted(class_ids[doc_id] for doc_id in pair)
        class_ids = [
            min_id if class_id == max_id else class_id for class_id in class_ids
        ]
    return [
        (doc_id, len(shingle_sets[doc_id]), class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]


def generate_near_duplicates(count: int, vocabulary: int) -> list[str]:
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(5)
    texts = [
        generate_text(seed, length, vocabulary).split()
        for seed, length in enumerate([2, 6, 12, 25, 50, 50, 90, 200])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randrange(3)] = generate_text(
                len(texts), rng.randrange(3), vocabulary
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_sample_corpus_classes_match_reference_sql(spark):
    source = get_sample_folder("sf0.01")
    expected = run_corpus_sql(source, get_job_sql(near_duplicate_classes))
    assert_same_table(near_duplicate_classes(spark, source).toArrow(), expected)


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [(SimilarityConfig(), 5000), (SimilarityConfig(2, 70, boundary=5), 12)],
)
def test_classes_match_all_pairs_reference(spark, monkeypatch, similarity, vocabulary):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 1000)
    texts = [
        *generate_near_duplicates(400, vocabulary),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    classes_df = find_similarity_classes(
        add_clashing_columns(make_documents_df(spark, texts)), similarity
    )
    assert collect_tuples(classes_df) == reference_clusters(texts, similarity)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(boundary=0),
        SimilarityConfig(boundary=10**6),
        SimilarityConfig(3, 60, boundary=6),
        SimilarityConfig(1, 40, boundary=4),
    ],
    ids=["all heavy", "all light", "mixed", "low threshold"],
)
def test_finds_all_similar_pairs_for_any_prefix_boundary(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(overlaps, "SETS_PER_SALT", 7)
    texts = generate_near_duplicates(250, vocabulary=300)
    shingle_sets = [build_shingle_set(text, similarity.shingle_words) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), similarity
    )
    assert collect_tuples(members_df) == list(enumerate(canonical_ids))
    assert collect_tuples(pairs_df, "one", "other", "overlap") == [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in reference_similar_pairs(shingle_sets, similarity.percent)
        if a in canonical_ids and b in canonical_ids
    ]


def test_link_counts_include_exact_duplicates(spark):
    texts = [*generate_near_duplicates(120, vocabulary=300), *EDGE_CASE_TEXTS] * 2
    endpoints = [
        doc_id
        for pair in reference_similar_pairs(
            [build_shingle_set(text, 5) for text in texts], 80
        )
        for doc_id in pair
    ]
    counts_df = count_links(*find_similar_pairs(make_documents_df(spark, texts)))
    assert collect_tuples(counts_df) == [
        (doc_id, endpoints.count(doc_id)) for doc_id in range(len(texts))
    ]


def test_threshold_is_inclusive_for_short_and_very_long_texts(spark):
    short = generate_text(1, 9).split()
    long = generate_text(2, 50_004).split()
    texts = [
        " ".join(words)
        for words in (short, short[:8], short[2:], long, long[:40_004], long[10_001:])
    ]
    assert [
        class_id
        for _, _, class_id in collect_tuples(
            find_similarity_classes(make_documents_df(spark, texts))
        )
    ] == [0, 0, 2, 3, 3, 5]


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each verification pass."""
    pair_counts, original_verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda df, *args: pair_counts.append(df.count()) or original_verify(df, *args),
    )
    return pair_counts


def test_sparse_cluster_without_hub_is_exact_and_avoids_all_pairs_verification(
    spark, verified
):
    words = generate_text(0, 150).split()
    rng = random.Random(0)
    texts = []
    for doc_id in range(700):
        edit_positions = rng.randrange(10, 70), rng.randrange(80, 140)
        texts.append(
            " ".join(
                f"edit{doc_id}" if index in edit_positions else word
                for index, word in enumerate(words)
            )
        )
    assert collect_tuples(
        find_similarity_classes(make_documents_df(spark, texts))
    ) == reference_clusters(texts, SimilarityConfig())
    assert sum(verified) < 5 * len(texts)


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, verified):
    words = generate_text(0, 120).split()
    boilerplate = generate_text(1, 15)
    near_duplicates = [
        " ".join([*words[: doc_id % 120], f"edit{doc_id}", *words[doc_id % 120 + 1 :]])
        for doc_id in range(1000)
    ]
    dissimilar_texts = [
        f"{boilerplate} {generate_text(seed, 30)}" for seed in range(2, 2002)
    ]
    class_ids = [
        class_id
        for _, _, class_id in collect_tuples(
            find_similarity_classes(
                make_documents_df(spark, near_duplicates + dissimilar_texts)
            )
        )
    ]
    assert class_ids == [0] * 1000 + list(range(1000, 3000))
    assert sum(verified) < 5000


def test_prefix_boundary_is_crossover_of_subset_and_scan_costs(spark):
    costs = [(2, 6.0), (4, 5.0), (8, 40.0), (40, 300.0), (400, 9000.0)]
    sets_df = spark.createDataFrame(costs, "prefix int, scan_cost double")
    assert choose_prefix_boundary(sets_df) == 8
    assert choose_prefix_boundary(sets_df.filter("prefix > 8")) == 0


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df_from_rows(
        spark,
        [(7, "a b"), (7, "a b"), (9, "A  B"), (None, "a b"), (None, "a b"), (-3, None)],
    )
    classes_df = find_similarity_classes(docs_df)
    assert collect_tuples(classes_df) == [(-3, 0, -3), (7, 1, 7), (9, 1, 7)]
    assert collect_tuples(deduplicate_by_class(docs_df, classes_df)) == [
        (None, "a b"),
        (None, "a b"),
        (-3, None),
        (7, "a b"),
    ]
    assert find_similarity_classes(make_documents_df(spark, [])).collect() == []


def test_duplicate_id_does_not_merge_unrelated_classes(spark):
    longer = generate_text(1, 42)
    shorter = generate_text(2, 40)
    docs_df = add_clashing_columns(
        make_documents_df_from_rows(
            spark, [(1, shorter), (2, longer), (2, shorter), (3, longer)]
        )
    )
    classes_df = find_similarity_classes(docs_df)
    assert collect_tuples(classes_df) == [(1, 36, 1), (2, 38, 2), (3, 38, 2)]
    deduplicated_df = deduplicate_by_class(docs_df, classes_df)
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sorted(
        [(1, shorter), (2, longer), (2, shorter)]
    )
