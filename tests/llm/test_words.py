import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm.arrays import from_binaries, sort_order, to_binaries
from flowlens.llm.blocks import block_slices, rebatch_by_key
from flowlens.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, split_words

property_settings = settings(max_examples=200, deadline=None, database=None)
small_alphabet_texts = st.lists(st.text("ab\x00é \n", max_size=40), max_size=6)


@property_settings
@given(small_alphabet_texts, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, size):
    words = Words(pa.array(texts, pa.string()))
    expected = [
        tuple(row[start : start + size])
        for row in map(split_words, texts)
        for start in range(len(row) - size + 1)
    ]
    _, hashes = words.windows(size)
    assert len(hashes) == len(expected)
    assert (
        len(set(zip(hashes.tolist(), expected)))
        == len(set(expected))
        == len(set(hashes.tolist()))
    )


def test_words_respect_text_boundaries_in_sliced_array():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = Words(pa.array(["before", *texts, "after"])[1:-1])
    decoded_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.start, words.end)
    ]
    assert decoded_words == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_long_word_hash_depends_on_chunk_order():
    words = Words(
        pa.array(
            [
                "01234567aaaaaaaabbbbbbbb 01234567bbbbbbbbaaaaaaaa 01234567aaaaaaaabbbbbbbb"
            ]
        )
    )
    assert words.hashes[0] == words.hashes[2] != words.hashes[1]


@property_settings
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5))))
def test_two_key_sort_order_is_lexicographic(pairs):
    primary, secondary = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    assert [pairs[index] for index in sort_order(primary, secondary)] == sorted(pairs)


def test_lists_round_trip_through_binary_encoding():
    values, offsets = from_binaries(
        to_binaries(np.arange(5, dtype=np.uint32), np.array([0, 2, 2, 5]))[1:],
        np.uint32,
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_block_slices_limit_size_without_splitting_texts():
    slices = block_slices(pa.array(["aa", "bb", "c" * 9, "", "d"]), block_bytes=4)
    assert [(block.start, block.stop) for block in slices] == [(0, 2), (2, 3), (3, 5)]


def test_groups_are_not_split_between_batches():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 3], [4])
    )
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2],
        [3, 3, 4],
    ]
