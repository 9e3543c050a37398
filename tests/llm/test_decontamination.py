import random

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm import decontamination
from flowlens.llm.decontamination import find_leaks, flag_contaminated
from flowlens.llm.jobs import benchmark_leaks
from flowlens.llm.tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    load_sample_rows,
    load_sample_texts,
)
from tests.support import get_sample_folder, collect_tuples


def reference_tiles(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                n = 0
                while (
                    p + n < len(pattern)
                    and t + n < len(text)
                    and pattern[p + n] == text[t + n] is not None
                ):
                    n += 1
                best = (p, t, n) if n > best[2] else best
        p, t, n = best
        if n < min_length:
            return tiles
        tiles.append(best)
        pattern[p : p + n] = text[t : t + n] = [None] * n


def items(spark, rows):
    return make_documents_df_from_rows(spark, rows).withColumnRenamed(
        "doc_id", "item_id"
    )


token_lists = st.lists(st.sampled_from([0, 0, 0, 0, 1, -5, None]), max_size=45)


@settings(max_examples=300, deadline=None, database=None)
@given(token_lists, token_lists, st.integers(1, 20))
def test_hash_based_tiling_matches_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_finds_all_pairs_even_with_saturated_filter(spark, monkeypatch):
    rng = random.Random(1)
    texts = [generate_text(seed, rng.randrange(40), vocabulary=4) for seed in range(60)]
    questions = [
        generate_text(100 + seed, rng.randrange(16), vocabulary=4) for seed in range(25)
    ]
    expected = [
        (doc_id, item_id, sorted(tiles))
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
        if (
            tiles := reference_tiles(
                question.split(), text.split(), min(3, len(question.split()) or 1)
            )
        )
        and 100 * sum(length for _, _, length in tiles) >= 60 * len(question.split())
    ]
    assert 50 < len(expected) < 1000
    for bits in (decontamination.MAX_FILTER_BITS, 64):
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", bits)
        leaks_df = find_leaks(
            make_documents_df(spark, texts),
            items(spark, enumerate(questions)),
            min_tile=3,
        )
        assert collect_tuples(leaks_df, "doc_id", "item_id", "tiles") == expected


def test_detects_reordered_and_reformatted_passages(spark):
    first = "Où est né le poète"
    second = generate_text(1, 8)
    third = generate_text(2, 7)
    texts = [
        f"{generate_text(3, 50)} {third}. {generate_text(4, 5)} «{first.upper()}»—{second}",
        f"{first} {generate_text(5, 50_000)} {second}",
        f"{second} {second} {second}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_clashing_columns(make_documents_df(spark, texts))
    benchmark_df = add_clashing_columns(
        items(
            spark,
            [(9, f"{first}? {second}, {third}"), (8, f"{first} {second} {third}")],
        )
    )
    flags = by_id(flag_contaminated(docs_df, find_leaks(docs_df, benchmark_df)))
    columns = ("contaminated", "n_items", "item_id", "coverage")
    actual = [
        tuple(flags[doc_id][name] for name in columns) for doc_id in sorted(flags)
    ]
    assert actual == [(True, 2, 8, 1.0), (True, 2, 8, 0.65)] + [
        (False, 0, None, 0.0)
    ] * (len(texts) - 2)
    assert [tuple(tile.values()) for tile in flags[0]["tiles"]] == [
        (0, 62, 13),
        (13, 50, 7),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    question = generate_text(1, 10)
    docs_df = make_documents_df_from_rows(
        spark, [(1, question), (1, question), (None, question), (2, "one two")]
    )
    benchmark_df = items(
        spark,
        [(None, question), (5, question), (5, question), (6, None), (7, "one two")],
    )
    assert collect_tuples(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == [
        (1, None),
        (1, 5),
        (2, 7),
    ]
    assert find_leaks(docs_df, benchmark_df.limit(0)).collect() == []
    assert find_leaks(docs_df.limit(0), benchmark_df).collect() == []


def test_detects_short_items_and_unsegmented_scripts(spark):
    question = "中国的首都是哪里？答案是北京。"
    texts = [
        f"今天的练习：{question}请回答",
        "Please name THREE primes.",
        "name three",
        "three primes name",
        "中国很大",
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        items(spark, [(1, question), (2, "Name three primes")]),
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id", "tiled_words", "coverage") == [
        (0, 1, 13, 1.0),
        (1, 2, 3, 1.0),
    ]


def test_tiling_handles_repetitive_text():
    assert greedy_tiles([7] * 400, [7] * 20_000, 4) == [(0, 0, 400)]


def test_searches_all_texts_with_duplicate_id(spark):
    first = generate_text(1, 10)
    second = generate_text(2, 10)
    first_prefix = " ".join(first.split()[:7])
    docs_df = make_documents_df_from_rows(
        spark, [(1, first_prefix), (1, first), (1, second), (2, first_prefix)]
    )
    leaks_df = find_leaks(docs_df, items(spark, [(5, first), (6, second)]))
    assert collect_tuples(leaks_df, "doc_id", "item_id", "tiled_words") == [
        (1, 5, 10),
        (1, 6, 10),
        (2, 5, 7),
    ]


def test_exact_duplicates_are_tiled_once(spark, monkeypatch):
    row_counts = []
    original_tile = decontamination._tile
    monkeypatch.setattr(
        decontamination,
        "_tile",
        lambda df, *args: row_counts.append(df.count()) or original_tile(df, *args),
    )
    question = generate_text(1, 10)
    leaks_df = find_leaks(
        make_documents_df(spark, [f"{generate_text(2, 3)} {question}"] * 500),
        items(spark, [(5, question)]),
    )
    assert collect_tuples(leaks_df, "doc_id", "tiles") == [
        (doc_id, [(0, 3, 10)]) for doc_id in range(500)
    ]
    assert row_counts == [1]


def test_flags_sample_corpus_leaks_without_false_positives(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    questions = [row["text"] for row in load_sample_rows("benchmark")]
    texts = load_sample_texts()
    benchmark_ngrams = set().union(*map(extract_ngrams, questions))
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(question in text for question in questions)
    }
    overlapping_ids = {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    }
    flags = by_id(benchmark_leaks(spark, get_sample_folder("sf0.01")))
    assert flags.keys() == texts.keys()
    assert (
        set()
        < exact_match_ids
        <= {doc_id for doc_id, row in flags.items() if row["contaminated"]}
        <= overlapping_ids
    )
