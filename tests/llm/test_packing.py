import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowlens.llm.bins import best_fit, improve_packing, lower_bound, pack_bins
from flowlens.llm.jobs import packing_plan
from flowlens.llm.packing import assemble_sequences, pack_pieces
from flowlens.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_clashing_columns,
    make_documents_df,
    generate_text,
    make_documents_df_from_rows,
    load_sample_texts,
    write_tables,
)
from tests.support import collect_tuples

LENGTH_SCHEMA = "doc_id long, piece int, length long"


def definition(name: str = DEFAULT_TOKENIZER) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def brute_force_min_bins(sizes: list[int], capacity: int) -> int:
    packings = {()}
    for size in sizes:
        packings = {
            tuple(
                sorted(
                    [
                        *loads[:index],
                        sum(loads[index : index + 1]) + size,
                        *loads[index + 1 :],
                    ]
                )
            )
            for loads in packings
            for index in range(len(loads) + 1)
            if sum(loads[index : index + 1]) + size <= capacity
        }
    return min(map(len, packings))


def validate_sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_by_distinct_words_matches_tokenizer_ids(name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "à",
        "'s",
        "'",
        "a",
        "the",
        "1",
        ".",
        "😀",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(12)))
        for _ in range(5000)
    ]
    blocks = [[""], texts, [text or "" for text in EDGE_CASE_TEXTS], ["", ""]]
    tokenizer = Tokenizer.from_str(definition(name))
    encoder = Encoder(definition(name))
    for batch in (blocks, blocks[:1]):
        for block, (ids, offsets) in zip(
            batch, encoder.encode(list(map(pa.array, batch))), strict=True
        ):
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in block
            ]
            assert [
                token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
            ] == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 21), max_size=9))
def test_packing_preserves_all_items_and_lower_bound_is_valid(sizes):
    bins = pack_bins(sizes, 21)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 21 for items in bins)
    assert (
        lower_bound(sizes, 21)
        <= brute_force_min_bins(sizes, 21)
        <= len(bins)
        <= brute_force_min_bins(sizes, 21) + 1
    )


@pytest.mark.parametrize(
    "bins",
    [
        [[7], [6], [3, 4]],
        [[6, 3], [4, 4], [3]],
        [[5, 2, 2], [5, 1], [5]],
        [[5, 4], [3, 3, 3], [2]],
    ],
    ids=["moves", "one for one", "two for one", "several swaps"],
)
def test_local_search_eliminates_a_bin(bins):
    assert [sum(items) for items in improve_packing(bins, 10)] == [10, 10]


def test_local_search_beats_best_fit_when_small_items_are_scarce():
    rng = random.Random(0)
    sizes = [rng.randrange(400, 1000) for _ in range(3000)]
    n_best_fit_bins = len(best_fit(sorted(sizes, reverse=True), 2048))
    min_bins = lower_bound(sizes, 2048)
    assert len(pack_bins(sizes, 2048)) - min_bins < 0.8 * (n_best_fit_bins - min_bins)


def test_plan_covers_every_token_once_with_near_minimal_sequence_count(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 2047,
        " a" * 2048,
        " a" * 4095,
        generate_text(1, 100_000),
        *load_sample_texts().values(),
    ]
    plan = packing_plan(
        spark,
        write_tables(
            tmp_path, documents=add_clashing_columns(make_documents_df(spark, texts))
        ),
    ).collect()
    tokenizer = Tokenizer.from_str(definition())
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        offsets = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        expected += [
            (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            for piece, (start, end) in enumerate(pairwise(offsets))
        ]
    assert (
        sorted(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in plan
        )
        == expected
    )
    lengths = validate_sequence_lengths(plan, 2048)
    assert len(lengths) <= -(-sum(lengths) // 2048) + 1


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, 1 + doc_id * 37 % 100) for doc_id in range(2000)], LENGTH_SCHEMA
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(
            add_clashing_columns(pieces_df.repartition(n)), 100, shard_pieces=500
        )
        for n in (1, 5)
    )
    assert collect_tuples(single_partition_df) == collect_tuples(multi_partition_df)
    assert (
        len(validate_sequence_lengths(single_partition_df.collect(), 100)) < 1.03 * 1010
    )


def test_underfilled_sequences_are_repacked_across_shards(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * 37 % 60 AS length"
    )
    packed_rows = pack_pieces(pieces_df, 100, shard_pieces=100).collect()
    assert len(packed_rows) == 2000
    assert (
        len(validate_sequence_lengths(packed_rows, 100))
        <= lower_bound([row.length for row in packed_rows], 100) + 1
    )


def test_swaps_produce_fewer_sequences_than_best_fit(spark):
    sizes = [5, 4, 3, 3, 3, 2]
    pieces_df = spark.createDataFrame(
        [(*pair, 0) for pair in enumerate(sizes)], "doc_id long, length long, piece int"
    )
    assert (
        len(validate_sequence_lengths(pack_pieces(pieces_df, 10).collect(), 10))
        == 2
        < len(best_fit(sizes, 10))
    )


def test_assembles_sequences_with_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df_from_rows(
        spark, [(1, "a b c"), (1, "a b c"), (None, "d e f g h i j k"), (2, None)]
    )
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, capacity=5), capacity=5)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(row.n_tokens for row in sequences.values()) == [4, 4, 5, 5]
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
            == piece.ids
        )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).collect() == []
    )
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], LENGTH_SCHEMA
            ),
            10,
        )
