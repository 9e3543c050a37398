import random
import re

import pyarrow as pa
import pytest

from flowlens.llm.jobs import repeated_passages
from flowlens.llm.repeats import SuffixSampling, remove_repeats
from flowlens.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    load_sample_texts,
    split_words,
)
from tests.support import get_sample_folder, collect_tuples


def repeated_words(
    texts: dict[int, str | None], window_size: int
) -> dict[int, set[int]]:
    seen, repeated_positions = set(), {}
    for doc_id in sorted(texts):
        words, repeated_positions[doc_id] = split_words(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                repeated_positions[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return repeated_positions


def assert_removals_match_brute_force(
    actual: dict[int, dict], texts: dict[int, str | None], window_size: int
) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, repeated_positions in repeated_words(texts, window_size).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        span_positions = [
            span["first_word"] + offset
            for span in row["spans"]
            for offset in range(span["n_words"])
        ]
        assert span_positions == sorted(repeated_positions)
        assert (row["n_words"], row["removed_words"]) == (
            len(words),
            len(repeated_positions),
        )
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(words)
            if position not in repeated_positions
        ]
        assert repeated_positions or row["text"] == texts[doc_id]


def test_sample_corpus_removals_match_brute_force(spark):
    actual = by_id(repeated_passages(spark, get_sample_folder("sf0.01")))
    assert_removals_match_brute_force(actual, load_sample_texts(), 50)
    assert (
        0.05
        < sum(row["removed_words"] > 0 for row in actual.values()) / len(actual)
        < 0.4
    )


@pytest.mark.parametrize(
    "sampling",
    [SuffixSampling(9, 2, 1000), SuffixSampling(9, 3, 2), SuffixSampling(7, 7, 5)],
)
def test_overlapping_repeats_match_brute_force_regardless_of_suffix_bucketing(
    spark, sampling
):
    rng = random.Random(0)
    texts = {
        (-1) ** seed
        * seed
        * 2**33: generate_text(seed, rng.randrange(90), vocabulary=3)
        for seed in range(120)
    }
    assert_removals_match_brute_force(
        by_id(remove_repeats(make_documents_df(spark, texts), sampling)),
        texts,
        sampling.min_words,
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(-1, 50)
    short_passage = generate_text(-2, 49)
    texts = {
        seed: f"{generate_text(seed + 10, seed % 40)} only{seed} {short_passage if seed % 3 else passage} once{seed}"
        for seed in range(900)
    }
    actual = by_id(remove_repeats(make_documents_df(spark, texts)))
    assert {doc_id for doc_id, row in actual.items() if row["removed_words"]} == set(
        range(3, 900, 3)
    )
    assert_removals_match_brute_force(actual, texts, 50)


def test_handles_edge_cases_long_texts_and_extra_columns(spark):
    long_text = generate_text(7, 60_000)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, long_text, re.sub("w17 ", "changed\n", long_text)])
    )
    actual = by_id(
        remove_repeats(add_clashing_columns(make_documents_df(spark, texts)))
    )
    assert_removals_match_brute_force(actual, texts, 50)
    assert actual[0]["original"]["spans"] == "extra"


def test_removal_ignores_whitespace_differences_and_preserves_surrounding_bytes(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "é  a\tb\nc ü"),
        (2, "é  a\tb\nc ü"),
        (None, "a b c"),
        (3, "A b c"),
    ]
    trimmed_df = remove_repeats(
        make_documents_df_from_rows(spark, rows), SuffixSampling(3, 1)
    )
    assert collect_tuples(trimmed_df, "doc_id", "text") == [
        (None, "a b c"),
        *rows[:2],
        (2, "é   ü"),
        (2, "é   ü"),
        (3, "A b c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_removal_does_not_affect_other_texts_with_same_id(spark):
    passage = generate_text(1, 80)
    unique_text = generate_text(2, 60)
    docs_df = add_clashing_columns(
        make_documents_df_from_rows(
            spark,
            [(1, passage), (2, passage), (2, passage), (2, unique_text), (2, None)],
        )
    )
    trimmed_df = remove_repeats(docs_df)
    counts = collect_tuples(trimmed_df, "doc_id", "n_words", "removed_words")
    assert counts == [(1, 80, 0), (2, 0, 0), (2, 60, 0), (2, 80, 80), (2, 80, 80)]
    assert trimmed_df.filter("n_words = 60").first().text == unique_text


def test_distinguishes_words_with_colliding_upper_hash_bits(spark):
    colliding_words = ["k30991", "k269246"]
    assert len(set(Words(pa.array(colliding_words)).hashes >> 32)) == 1
    texts = [
        text
        for word in colliding_words
        for text in (f"{generate_text(1, 49)} {word}", f"{word} {generate_text(2, 49)}")
    ]
    assert collect_tuples(
        remove_repeats(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts))
