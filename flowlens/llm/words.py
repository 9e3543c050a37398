"""Vectorized word splitting and n-gram hashing for a block of texts.

Words and n-grams are compared by their 64-bit hashes, with a collision probability of about 1 in 10^19
per comparison.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.arrays import (
    counts_to_bounds,
    count_per_list,
    from_binaries,
    duplicate_run_mask,
    mix64,
    run_start_mask,
    parent_indices,
    concat_ranges,
)

KARP_RABIN_BASE = np.uint64(0xD6E8FEB86659FD93)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
NOT_NEWLINE = byte_class(rb"[^\n]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
UTF8_START_BYTES = byte_class(rb"[^\x80-\xBF]")

WORD_CHARACTER = r"[\pL\pM\pN]"
# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), dtype=bool)


class Words:
    """The words in a block of non-null texts. A word is a maximal run of `word_bytes` within one text.

    `data` and `byte_bounds` hold the texts' UTF-8 bytes and offsets. `start`, `end`, `hashes` and `owner` hold each
    word's byte range, hash and text index. `bounds` holds the word offsets of each text.

    With `by_script`, non-ASCII whitespace, punctuation and symbols also act as delimiters, and each character of a
    script written without spaces counts as a word.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, by_script: bool = False
    ):
        self.data, self.byte_bounds = from_binaries(texts)
        word_mask = byte_class_mask(self.data, word_bytes)
        breaks = []
        if by_script:
            word_mask, breaks = _split_by_script(self.data, word_mask)
        continues_word = np.zeros(len(word_mask) + 1, dtype=bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.byte_bounds] = continues_word[breaks] = False
        self.start = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.end = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.start, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owner = parent_indices(self.bounds)
        self.hashes = hash_ranges(self.data, self.start, self.end)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start indices of all `size`-word windows that lie within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all `size`-word windows that lie within a single text."""
        starts = self.window_starts(size)
        return starts, rolling_hashes(self.hashes, size)[starts]

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. `selection` is an array of word indices or a boolean mask."""
        return np.bincount(self.owner[selection], minlength=len(self.counts))

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given byte class."""
        return count_per_list(byte_class_mask(self.data, table), self.byte_bounds)

    def repeated_windows(self, size: int, with_first: bool) -> np.ndarray:
        """Return the start indices of `size`-word windows that occur more than once in the same text.

        If `with_first` is false, one occurrence of each window is excluded.
        """
        starts, hashes = self.windows(size)
        keys = hashes + self.owner[starts].astype(np.uint64)
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        return starts[
            order[duplicate_run_mask(is_run_start) if with_first else ~is_run_start]
        ]


def _split_by_script(
    data: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `word_mask` with non-ASCII delimiters cleared, and the byte boundaries of unspaced-script characters."""
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    char_bytes = data.take(starts[:, None] + np.arange(4), mode="clip") * (
        np.arange(4) < sizes[:, None]
    )
    distinct, inverse = np.unique(
        char_bytes.view(np.uint32).ravel(), return_inverse=True
    )
    characters = pa.array(
        [encoded.decode(errors="replace") for encoded in distinct.view("S4")],
        pa.string(),
    )
    is_word_char, is_unspaced = (
        pc.match_substring_regex(characters, pattern).to_numpy(zero_copy_only=False)[
            inverse
        ]
        for pattern in (WORD_CHARACTER, UNSPACED_SCRIPTS)
    )
    word_mask = word_mask.copy()
    word_mask[concat_ranges(starts[~is_word_char], sizes[~is_word_char])] = False
    return word_mask, np.append(starts[is_unspaced], (starts + sizes)[is_unspaced])


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash `data[start:end]` for each range, processing eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(offset: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[offset] & LOW_BYTE_MASKS[np.minimum(stop - offset, 8)])

    length = end - start
    hashes = hash_chunk(start, end) + length.astype(np.uint64)
    long_rows = np.flatnonzero(length > 8)
    num_extra_chunks = (length[long_rows] - 1) // 8
    row = np.repeat(long_rows, num_extra_chunks)
    chunk_index = concat_ranges(1, num_extra_chunks)
    chunk_hashes = mix64(
        hash_chunk(start[row] + 8 * chunk_index, end[row])
        + chunk_index.astype(np.uint64)
    )
    hashes[long_rows] += np.add.reduceat(
        chunk_hashes, counts_to_bounds(num_extra_chunks)[:-1]
    )
    return hashes


def rolling_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of `size` tokens along the last axis."""
    num_windows = max(tokens.shape[-1] - size + 1, 0)
    hashes = tokens[..., :num_windows].astype(np.uint64)
    for shift in range(1, size):
        hashes *= KARP_RABIN_BASE
        hashes += tokens[..., shift : shift + num_windows]
    return mix64(hashes)
