"""Text quality rules based on word statistics and compression ratio bands.

The compression ratio of prose falls in a narrow band that decreases with length. Text below that band is repetitive,
and text above it is noise, such as encoded data. Repetitive and noisy sections can average out to a normal ratio for
the document, so fixed-size chunks are checked too. The rules need one scan and no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import coverage_mask, concat_ranges
from flowlens.llm.blocks import Columns, make_text_udf
from flowlens.llm.words import NOT_NEWLINE, Words, byte_class

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = byte_class(rb"[#*$%&|<>]")
UTF8_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, min_ratio double, max_ratio double, n_chunks long, repetitive_chunks long, noisy_chunks long
"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ratios of compressed to uncompressed size, using zstandard at `level`.

    `limits` holds `(bytes, min ratio, max ratio)` in ascending order of length. Limits are interpolated over log
    length and clamped to the first or last entry outside that range.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (32, 0.50, 1.60),
        (128, 0.42, 1.12),
        (256, 0.38, 0.95),
        (512, 0.34, 0.82),
        (1024, 0.31, 0.75),
        (2048, 0.28, 0.70),
        (8192, 0.23, 0.66),
        (32768, 0.19, 0.63),
        (131072, 0.16, 0.62),
    )
    chunk_bytes: int = 2048
    max_bad_chunk_share: float = 0.3
    level: int = 3

    def band(self, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratios for texts of `length` bytes."""
        lengths, min_ratios, max_ratios = np.array(self.limits).T
        log_length = np.log(np.maximum(length, 1))
        return np.interp(log_length, np.log(lengths), min_ratios), np.interp(
            log_length, np.log(lengths), max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return `doc_id`, quality metrics, `base_failed`, `kept` and any rejection `reason` for each row of `docs`.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` the non-blank lines
    that duplicate an earlier line, and `n_repeat_words` the words in 8-grams that occur more than once.
    `base_failed` means fewer than 20 words, or more than 30% repeated words. Other texts are kept unless their
    compression ratio, or that of too many of their chunks, is outside the accepted band. A text's last chunk overlaps
    the previous one, and a text shorter than the chunk size has no chunks.

    A null text is treated as empty: its counts are 0, its ratio is null and it is rejected as too short. Duplicate
    rows and rows with a null id are evaluated like any other. Other columns are ignored, and empty input produces
    empty output. A very long text is measured in its own block, without truncation.
    """
    metrics_udf = make_text_udf(partial(_compute_metrics, bands), METRICS_SCHEMA)
    metrics = docs.select("doc_id", metrics_udf("text").alias("measures")).select(
        "doc_id", "measures.*"
    )
    too_short = F.col("n_words") < MIN_WORDS
    too_many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    n_bad_chunks = F.col("repetitive_chunks") + F.col("noisy_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            n_bad_chunks > bands.max_bad_chunk_share * F.col("n_chunks"), "bad_chunks"
        )
    )
    return metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def count_repeated_words(words: Words, window: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram of `window` words repeated within that text."""
    starts = words.repeated_windows(window, with_first=True)
    return words.per_text(coverage_mask(starts, starts + window, len(words.start)))


def count_repeated_lines(words: Words, lines: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    duplicates = lines.repeated_windows(1, with_first=False)
    has_word = np.searchsorted(words.start, lines.end[duplicates]) > np.searchsorted(
        words.start, lines.start[duplicates]
    )
    return lines.per_text(duplicates[has_word])


def compressed_sizes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, level: int
) -> np.ndarray:
    """Return the size in bytes of each range of `data` when compressed as a separate zstandard frame."""
    compress = zstandard.ZstdCompressor(level=level).compress
    view = memoryview(data)
    return np.array(
        [len(compress(view[a:b])) for a, b in zip(starts.tolist(), ends.tolist())],
        dtype=np.int64,
    )


def _compute_metrics(bands: CompressionBands, texts: pa.Array) -> Columns:
    words = Words(texts)
    word_bytes = np.bincount(words.owner, words.end - words.start, len(texts)).astype(
        np.int64
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - words.count_bytes(UTF8_CONTINUATION_BYTES),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": count_repeated_lines(words, Words(texts, NOT_NEWLINE)),
        "n_repeat_words": count_repeated_words(words, REPEAT_WINDOW),
        **_measure_document_compression(bands, words.data, words.byte_bounds),
        **_measure_chunk_compression(bands, words.data, words.byte_bounds),
    }


def _measure_document_compression(
    bands: CompressionBands, data: np.ndarray, offsets: np.ndarray
) -> Columns:
    lengths = np.diff(offsets)
    ratios = compressed_sizes(
        data, offsets[:-1], offsets[1:], bands.level
    ) / np.maximum(lengths, 1)
    min_ratios, max_ratios = bands.band(lengths)
    return {
        "ratio": pa.array(ratios, mask=lengths == 0),
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
    }


def _measure_chunk_compression(
    bands: CompressionBands, data: np.ndarray, offsets: np.ndarray
) -> Columns:
    chunk_size = bands.chunk_bytes
    lengths = np.diff(offsets)
    n_chunks = np.where(lengths >= chunk_size, -(-lengths // chunk_size), 0)
    doc_index = np.repeat(np.arange(len(lengths)), n_chunks)
    starts = np.minimum(
        offsets[doc_index] + chunk_size * concat_ranges(0, n_chunks),
        offsets[doc_index + 1] - chunk_size,
    )
    ratios = (
        compressed_sizes(data, starts, starts + chunk_size, bands.level) / chunk_size
    )
    min_ratio, max_ratio = bands.band(chunk_size)
    return {
        "n_chunks": n_chunks,
        "repetitive_chunks": np.bincount(
            doc_index[ratios < min_ratio], minlength=len(lengths)
        ),
        "noisy_chunks": np.bincount(
            doc_index[ratios > max_ratio], minlength=len(lengths)
        ),
    }
