"""Deduplicate repeated passages with a sparse suffix array.

A *window* is `min_words` consecutive words. It is a repeat if the same words occur earlier in the corpus, which is
ordered by `doc_id` and then by position. Every word in a repeated window is removed, so only the first occurrence of
a passage is kept.

Each window selects its *minimiser*: the position of its `head_words`-gram with the lowest hash (the *head*). The choice
depends only on content, so identical windows select the same offset, and adjacent windows usually share a minimiser.
Only suffixes that start at a minimiser are indexed:

1. Count the suffixes' heads. A head that occurs only once cannot match, so its suffix is dropped.
2. Sort the remaining suffixes. Each stores only the left and right context that its windows cover.
3. Compare adjacent suffixes to extend matches to the right, then extend runs of matching suffixes to the left.

Steps 2 and 3 first run within each block of documents, so co-located duplicates are never shuffled. A very
frequent head is salted across many buckets. Windows with no earlier match in their salted bucket are then compared
across buckets by fingerprint, so the result is exact however often a passage repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.evaluation import evaluate_once
from flowlens.llm.arrays import (
    counts_to_bounds,
    coverage_mask,
    from_binaries,
    mix64,
    run_start_mask,
    parent_indices,
    concat_ranges,
    run_bounds,
    sort_order,
    to_binaries,
    to_lists,
    to_structs,
)
from flowlens.llm.blocks import (
    Columns,
    arrow_schema,
    join_findings,
    map_blocks,
    select_corpus_without_id_conflicts,
    resolve_id_conflicts,
    make_text_udf,
    to_batch,
    rebatch_by_key,
)
from flowlens.llm.words import Words, rolling_hashes
from flowlens.operators.joins import skew_join
from flowlens.storage.scratch import Workspace

SUFFIXES_SCHEMA = "bucket long, buckets long, doc_id long, position int, before binary, after binary, start int, end int"
SPAN_COLUMNS = ["doc_id", "start", "end"]
FINDINGS_SCHEMA = "doc_id long, start int, end int, head long, fingerprint long"
DEDUPLICATED_TEXT_SCHEMA = "n_words long, removed_words long, spans array<struct<first_word: long, n_words: long>>, text string"


@dataclass(frozen=True)
class SuffixSampling:
    """`min_words` is the minimum length of a repeat. The other two settings only trade speed against memory."""

    min_words: int = 50
    head_words: int = 16
    bucket_suffixes: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.head_words <= self.min_words:
            raise ValueError("a head needs at least one word and must fit in a window")

    @property
    def offsets(self) -> int:
        """The number of positions in a window at which a head can start."""
        return self.min_words - self.head_words + 1


def remove_repeats(
    docs: DataFrame, sampling: SuffixSampling = SuffixSampling()
) -> DataFrame:
    """Remove repeated passages, returning one row per row of `docs`.

    The columns are `doc_id`, `n_words` (before removal), `removed_words`, the removed `spans`, the remaining `text`,
    and `original`, a struct of the whole input row. Words are split on ASCII whitespace and compared verbatim, by
    64-bit hash. A span is removed from the start of its first word to the end of its last word, and all other bytes
    are preserved. Very long texts are searched in full.

    Null text has no words and stays null. Rows with a null id are neither compared nor changed. Duplicate rows count
    as one document and all get its result. If different texts share an id, only the longest is compared and
    deduplicated. Empty input returns an empty result.
    """
    originals = docs.select(
        F.struct("*").alias("original"), F.col("doc_id").cast("long")
    )
    with_repeats = join_findings(
        resolve_id_conflicts(originals, "original.text"), find_repeats(docs, sampling)
    )
    deduplicated = with_repeats.withColumn(
        "cut",
        evaluate_once(
            make_text_udf(_remove_spans, DEDUPLICATED_TEXT_SCHEMA)(
                "original.text", "repeats"
            )
        ),
    )
    text = F.when(F.col("original.text").isNotNull(), F.col("cut.text")).alias("text")
    doc_id = F.col("original.doc_id").cast("long").alias("doc_id")
    return deduplicated.select(
        doc_id, "cut.n_words", "cut.removed_words", "cut.spans", text, "original"
    )


def find_repeats(
    docs: DataFrame, sampling: SuffixSampling = SuffixSampling()
) -> DataFrame:
    """Return `(doc_id, repeats)` for documents with a repeated window. `repeats` lists word ranges, which may overlap."""
    corpus = select_corpus_without_id_conflicts(docs)
    with Workspace() as workspace:
        heads = workspace.store(
            map_blocks(
                corpus,
                partial(_count_heads, sampling),
                "doc_id long, head long, uses int",
            )
        )
        shared_heads = workspace.store(_find_shared_heads(heads, sampling))
        workspace.release(heads)
        sampled = workspace.store(
            map_blocks(
                join_findings(corpus, shared_heads, "inner"),
                partial(_sample_suffixes, sampling),
                SUFFIXES_SCHEMA,
            )
        )
        suffixes = sampled.dropna(subset="bucket").drop("start", "end")
        suffix_array = suffixes.repartition("bucket").sortWithinPartitions(
            "bucket", "after"
        )
        findings = workspace.store(
            suffix_array.mapInArrow(
                partial(_scan_suffix_array, sampling, arrow_schema(FINDINGS_SCHEMA)),
                FINDINGS_SCHEMA,
            )
        )
        block_repeats = sampled.filter(F.col("bucket").isNull())
        bucket_repeats = findings.filter(F.col("fingerprint").isNull())
        cross_bucket_repeats = _find_cross_bucket_repeats(
            findings.dropna(subset="fingerprint")
        )
        repeats = (
            block_repeats.select(SPAN_COLUMNS)
            .union(bucket_repeats.select(SPAN_COLUMNS))
            .union(cross_bucket_repeats.select(SPAN_COLUMNS))
        )
        by_document = repeats.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("repeats")
        )
        return workspace.keep(workspace.store(by_document))


def _find_shared_heads(heads: DataFrame, sampling: SuffixSampling) -> DataFrame:
    """Return each document's heads that occur more than once in the corpus, with their salt bucket counts."""
    totals = (
        heads.groupBy("head")
        .agg(F.sum("uses").alias("total"))
        .filter(F.col("total") > 1)
    )
    bucket_counts = totals.select(
        "head", F.ceil(F.col("total") / sampling.bucket_suffixes).alias("buckets")
    )
    by_document = skew_join(heads, bucket_counts, "head").groupBy("doc_id")
    return by_document.agg(F.collect_list(F.struct("head", "buckets")).alias("heads"))


def _find_cross_bucket_repeats(windows: DataFrame) -> DataFrame:
    join_keys = ["head", "fingerprint"]
    position = F.struct("doc_id", "start")
    first_occurrences = windows.groupBy(*join_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("uses")
    )
    return skew_join(
        windows, first_occurrences.filter(F.col("uses") > 1), join_keys
    ).filter(position > F.col("first"))


class _Minimisers:
    """A block's minimisers: their positions (`places`), `heads`, and the `first` and `last` window to select each."""

    def __init__(self, words: Words, sampling: SuffixSampling):
        ngram_hashes = rolling_hashes(words.hashes, sampling.head_words)
        # Pack the position into the low bits so that ties between hashes resolve to the leftmost.
        window_min = ngram_hashes << np.uint64(32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width < sampling.offsets:
            step = min(width, sampling.offsets - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width += step
        windows = words.window_starts(sampling.min_words)
        positions = window_min[windows].astype(np.uint32)
        runs = run_bounds(positions)
        self.places = positions[runs[:-1]].astype(np.int64)
        self.heads = ngram_hashes[self.places].view(np.int64)
        self.first = windows[runs[:-1]]
        self.last = windows[runs[1:] - 1]


def _count_heads(sampling: SuffixSampling, block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    minimisers = _Minimisers(words, sampling)
    doc_indices = words.owner[minimisers.places]
    order = sort_order(minimisers.heads, doc_indices)
    runs = run_bounds(minimisers.heads[order], doc_indices[order])
    first_indices = order[runs[:-1]]
    return {
        "doc_id": block["doc_id"].take(doc_indices[first_indices]),
        "head": minimisers.heads[first_indices],
        "uses": np.diff(runs),
    }


def _sample_suffixes(sampling: SuffixSampling, block: pa.RecordBatch) -> Columns:
    """Deduplicate within a block. Return its unresolved suffixes, salted, followed by the spans of its local repeats."""
    suffix_array = _extract_shared_suffixes(sampling, block).sort_by(
        [("bucket", "ascending"), ("after", "ascending")]
    )
    suffixes = _SortedSuffixes(suffix_array, sampling)
    repeated = suffixes.repeated_windows()
    salt = mix64(
        mix64(suffixes.doc_id) + suffixes.position.astype(np.uint64)
    ) % suffixes.buckets.astype(np.uint64)
    salted = suffix_array.set_column(
        0, "bucket", pa.array(suffixes.bucket + salt.view(np.int64))
    )
    unresolved = salted.filter((suffixes.picks & ~repeated).any(axis=1))
    combined = pa.concat_tables(
        [pa.table(unresolved), pa.table(suffixes.spans(repeated))],
        promote_options="default",
    )
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _extract_shared_suffixes(
    sampling: SuffixSampling, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the suffixes whose head occurs more than once. `bucket` holds the head's hash until it is salted."""
    words = Words(block["text"])
    shared_heads = block["heads"].flatten()
    minimisers = _Minimisers(words, sampling)
    unique_heads, first_indices = np.unique(
        shared_heads.field("head").to_numpy(), return_index=True
    )
    is_shared = np.isin(minimisers.heads, unique_heads)
    positions = minimisers.places[is_shared]
    heads = minimisers.heads[is_shared]
    # Encode words as their hashes, reserving 0 for padding.
    tokens = np.maximum(words.hashes, np.uint64(1))
    n_before = positions - minimisers.first[is_shared]
    n_after = minimisers.last[is_shared] + sampling.min_words - positions
    return pa.record_batch(
        {
            "bucket": heads,
            "buckets": shared_heads.field("buckets").take(
                first_indices[np.searchsorted(unique_heads, heads)]
            ),
            "doc_id": block["doc_id"].take(words.owner[positions]),
            "position": positions - words.bounds[words.owner[positions]],
            "before": to_binaries(
                tokens[np.repeat(positions, n_before) - concat_ranges(1, n_before)],
                counts_to_bounds(n_before),
            ),
            "after": to_binaries(
                tokens[concat_ranges(positions, n_after)], counts_to_bounds(n_after)
            ),
        }
    )


def _scan_suffix_array(
    sampling: SuffixSampling, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within each bucket, and fingerprints of the windows to compare across salted buckets."""
    for batch in rebatch_by_key(batches, "bucket"):
        suffixes = _SortedSuffixes(batch, sampling)
        repeated = suffixes.repeated_windows()
        yield to_batch(suffixes.spans(repeated), schema)
        yield to_batch(
            suffixes.fingerprints(
                suffixes.picks & ~repeated & (suffixes.buckets > 1)[:, None]
            ),
            schema,
        )


class _SortedSuffixes:
    """Complete buckets of the suffix array. Window masks have one row per suffix and one column per offset."""

    def __init__(self, batch: pa.RecordBatch, sampling: SuffixSampling):
        self.sampling = sampling
        self.bucket, self.buckets, self.doc_id, self.position = (
            batch[name].to_numpy()
            for name in ("bucket", "buckets", "doc_id", "position")
        )
        self.before, n_before = _to_token_matrix(batch["before"], sampling.offsets - 1)
        self.after, n_after = _to_token_matrix(batch["after"], sampling.min_words)
        offset = np.arange(sampling.offsets)
        self.picks = (offset <= n_before[:, None]) & (
            sampling.min_words - offset <= n_after[:, None]
        )

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of each suffix's windows that duplicate an earlier window in the same bucket."""
        prefix_matches = np.logical_and.accumulate(
            self.after[1:] == self.after[:-1], axis=1
        )
        common_prefix = np.where(
            run_start_mask(self.bucket), 0, np.append(0, prefix_matches.sum(axis=1))
        )
        corpus_order = np.lexsort((self.position, self.doc_id))
        corpus_rank = np.empty_like(corpus_order)
        corpus_rank[corpus_order] = np.cumsum(
            run_start_mask(self.doc_id[corpus_order], self.position[corpus_order])
        )

        repeated = np.zeros_like(self.picks)
        left_context_hash = np.zeros(len(corpus_rank), dtype=np.uint64)
        for offset in range(self.sampling.offsets):
            if offset:
                left_context_hash = mix64(
                    left_context_hash + self.before[:, offset - 1]
                )
            right_run_id = np.cumsum(
                common_prefix < self.sampling.min_words - offset, dtype=np.uint64
            )
            rows = np.flatnonzero(self.picks[:, offset])
            window_keys = left_context_hash[rows] + right_run_id[rows]
            order = np.argsort(window_keys)
            rows = rows[order]
            group_bounds = run_bounds(window_keys[order])
            repeated[rows, offset] = (
                corpus_rank[rows]
                > np.minimum.reduceat(corpus_rank[rows], group_bounds[:-1])[
                    parent_indices(group_bounds)
                ]
            )
        return repeated

    def spans(self, window_mask: np.ndarray) -> Columns:
        """Return the word ranges covered by the selected windows.

        A suffix's windows all contain its head, so they form one contiguous range.
        """
        rows = np.flatnonzero(window_mask.any(axis=1))
        min_offset = window_mask[rows].argmax(axis=1)
        max_offset = self.sampling.offsets - 1 - window_mask[rows, ::-1].argmax(axis=1)
        start = self.position[rows] - max_offset
        end = self.position[rows] - min_offset + self.sampling.min_words
        doc_id, start, end = _merge_ranges(self.doc_id[rows], start, end)
        nulls = pa.nulls(len(doc_id), pa.int64())
        return {
            "doc_id": doc_id,
            "start": start,
            "end": end,
            "head": nulls,
            "fingerprint": nulls,
        }

    def fingerprints(self, window_mask: np.ndarray) -> Columns:
        """Return one row per selected window, with hashes of its head and of the full window."""
        rows = np.flatnonzero(window_mask.any(axis=1))
        row, offset = np.nonzero(window_mask[rows])
        context = np.hstack([self.before[rows, ::-1], self.after[rows]])
        heads = rolling_hashes(
            self.after[rows, : self.sampling.head_words], self.sampling.head_words
        )
        start = self.position[rows[row]] - offset
        return {
            "doc_id": self.doc_id[rows[row]],
            "start": start,
            "end": start + self.sampling.min_words,
            "head": heads[row, 0],
            "fingerprint": rolling_hashes(context, self.sampling.min_words)[:, ::-1][
                row, offset
            ],
        }


def _merge_ranges(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each document."""
    by_start = np.lexsort((start, doc_id))
    by_end = np.lexsort((end, doc_id))
    doc_id = doc_id[by_start]
    start = start[by_start]
    end = end[by_end]
    is_range_start = run_start_mask(doc_id) | (start > np.roll(end, 1))
    return (
        doc_id[is_range_start],
        start[is_range_start],
        end[np.roll(is_range_start, -1)],
    )


def _to_token_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode token lists into a zero-padded matrix, and return it with the unpadded row lengths."""
    tokens, bounds = from_binaries(column, np.uint64)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(column), width), dtype=np.uint64)
    matrix[np.arange(width) < lengths[:, None]] = tokens
    return matrix, lengths


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> Columns:
    words = Words(texts)
    doc_indices = np.repeat(
        np.arange(len(texts)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        words.bounds[doc_indices]
        + np.minimum(endpoint.to_numpy(), words.counts[doc_indices])
        for endpoint in repeats.flatten().flatten()
    )
    removed = np.flatnonzero(coverage_mask(start, end, len(words.start)))
    runs = run_bounds(removed - np.arange(len(removed)), words.owner[removed])
    first = removed[runs[:-1]]
    last = removed[runs[1:] - 1]
    spans = to_structs(
        first_word=first - words.bounds[words.owner[first]], n_words=np.diff(runs)
    )
    span_bounds = np.searchsorted(first, words.bounds)
    span_bytes = words.end[last] - words.start[first]
    remaining = np.delete(words.data, concat_ranges(words.start[first], span_bytes))
    return {
        "n_words": words.counts,
        "removed_words": words.per_text(removed),
        "spans": to_lists(spans, span_bounds),
        "text": to_binaries(
            remaining, words.byte_bounds - counts_to_bounds(span_bytes)[span_bounds]
        ).view(pa.string()),
    }
