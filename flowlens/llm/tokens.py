"""Tokenize a corpus with a `tokenizers` file and split its documents into pieces that fit the sequence length."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.arrays import (
    counts_to_bounds,
    from_binaries,
    concat_ranges,
    to_binaries,
    to_lists,
)
from flowlens.llm.blocks import (
    Columns,
    arrow_schema,
    block_slices,
    release_memory,
    text_or_empty,
    to_batch,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
TOKEN_DTYPE = "<u4"
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# With this pre-tokenizer, a space after a non-whitespace character always starts a new token.
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
ENCODE_BYTES = 2**12


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the ids into pieces of at most `capacity` tokens.

    Only documents that exceed `capacity` are split, and only the first piece may be shorter. The output columns are
    `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian uint32).
    The tokenizer file is only needed on the driver and is read from `$TOKENIZER_DIR` by default.

    A null or empty text yields one piece containing only `end_id`. Each row is treated as a separate document, even
    if it is a duplicate or has a null id. Other columns are ignored, and empty input produces an empty result.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize, definition, capacity, end_id, arrow_schema(PIECES_SCHEMA)),
        PIECES_SCHEMA,
    )


class Encoder:
    """A tokenizer wrapper that produces identical ids but, when safe, encodes each distinct word once per batch."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_spaces(json.loads(definition))
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, blocks: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each block of texts."""
        if not self._by_word:
            yield from (self._encode_whole(block.to_pylist()) for block in blocks)
            return
        words, text_bounds = zip(*map(_split_at_spaces, blocks))
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        distinct_words = (
            dict_encoded.chunk(0).dictionary
            if dict_encoded.num_chunks
            else pa.array([], pa.string())
        )
        ids_by_word = self._encode_words(distinct_words)
        offset = 0
        for bounds in text_bounds:
            word_indices = (
                dict_encoded.slice(offset, bounds[-1]).combine_chunks().indices
            )
            ids = ids_by_word.take(word_indices)
            offset += bounds[-1]
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[bounds].astype(np.int64)

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), counts_to_bounds(
            np.array([len(row) for row in ids])
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Words with a leading space and no trailing whitespace are concatenated before encoding, which is much faster
        than one tokenizer call per word.
        """
        data, bounds = from_binaries(words)
        can_concat = (data[bounds[:-1]] == ord(" ")) & ~_is_preceded_by_whitespace(
            data, bounds[1:]
        )
        concat_words = words.filter(can_concat)
        parts = [
            self._encode_strung(concat_words[block])
            for block in block_slices(concat_words, ENCODE_BYTES)
        ]
        parts.append(
            to_lists(*self._encode_whole(words.filter(~can_concat).to_pylist()))
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~can_concat, kind="stable"))
        )

    def _encode_strung(self, words: pa.Array) -> pa.ListArray:
        data, bounds = from_binaries(pa.concat_arrays([words]))
        ids, _ = self._encode_whole([data.tobytes().decode()])
        return to_lists(
            ids, np.searchsorted(counts_to_bounds(self._token_bytes[ids]), bounds)
        )


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether tokens map directly to input bytes and a space after non-whitespace always starts a token."""
    model = definition["model"]
    is_plain_model = not any(
        map(
            model.get,
            ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "unk_token"),
        )
    )
    added_tokens_safe = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = all(
        pre_tokenizer.get(key) == value
        for key, value in BYTE_LEVEL_PRE_TOKENIZER.items()
    )
    return (
        is_byte_level
        and model.get("type") == "BPE"
        and is_plain_model
        and added_tokens_safe
        and not definition["normalizer"]
    )


def _is_preceded_by_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each byte offset immediately follows a Unicode whitespace character."""
    padded = np.concatenate([np.zeros(4, dtype=np.uint8), data])
    preceding_bytes = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,))[
        offsets
    ].astype(np.uint32)
    is_whitespace = np.zeros(len(offsets), dtype=bool)
    for size in (1, 2, 3):
        codes = [int.from_bytes(space) for space in WHITE_SPACE if len(space) == size]
        is_whitespace |= np.isin(preceding_bytes & np.uint32(256**size - 1), codes)
    return is_whitespace


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows non-whitespace. Return the words and per-text word offsets."""
    data, bounds = from_binaries(texts)
    is_boundary = np.append(data == ord(" "), False)
    space_offsets = np.flatnonzero(is_boundary)
    is_boundary[space_offsets[_is_preceded_by_whitespace(data, space_offsets)]] = False
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return to_binaries(data, word_bounds).view(pa.string()), np.searchsorted(
        word_bounds, bounds
    )


def _tokenize(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        blocks = [batch[block] for block in block_slices(batch["text"])]
        for block, (ids, bounds) in zip(
            blocks, encoder.encode([block["text"] for block in blocks])
        ):
            ids_with_eos = np.insert(ids, bounds[1:], end_id)
            yield to_batch(
                _split_into_chunks(
                    block["doc_id"], ids_with_eos, np.diff(bounds) + 1, capacity
                ),
                schema,
            )
        release_memory()


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> Columns:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    length = np.minimum(end, capacity)
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices,
        "start": end - length,
        "length": length,
        "ids": to_binaries(
            ids.astype(TOKEN_DTYPE, copy=False), counts_to_bounds(length)
        ),
    }
