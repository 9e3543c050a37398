"""Shingle set summaries and shared shingles for a similarity join over a corpus.

Most shingles occur in only one document, so they count towards its set size but can never match. They are
filtered out using packets of binary-packed hashes, which avoids joining on texts or full shingle sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from flowlens.llm.arrays import (
    from_binaries,
    duplicate_run_mask,
    mix64,
    run_start_mask,
    run_bounds,
    sort_order,
    to_binaries,
    to_lists,
)
from flowlens.llm.blocks import Columns, map_blocks
from flowlens.llm.words import Words, rolling_hashes
from flowlens.session import get_shuffle_partitions

BUCKET_SHINGLES = 1_000_000
PACKETS_SCHEMA = "bucket int, shingles binary, doc_ids binary"


def summarize_sets(corpus: DataFrame, width: int) -> DataFrame:
    """Return `(doc_id, size, digest_a, digest_b)`, where the last three columns fingerprint the shingle set."""
    return map_blocks(
        corpus,
        partial(_summarize_block, width),
        "doc_id long, size long, digest_a long, digest_b long",
    )


def find_shared_shingles(
    corpus: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `(doc_id, shingles)` with the shared shingles of each document that has any.

    `total_shingles` is the sum of all set sizes and determines the number of buckets. Postings are first
    partitioned by shingle, then the shared ones are repartitioned by document.
    """
    buckets = total_shingles // BUCKET_SHINGLES + 1

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        num_partitions = min(buckets, get_shuffle_partitions(corpus.sparkSession))
        return packets.repartitionById(num_partitions, "bucket").groupBy("bucket")

    postings_df = map_blocks(
        corpus,
        partial(_partition_postings, width, buckets),
        f"{PACKETS_SCHEMA}, known boolean",
    )
    shared_df = group_by_bucket(postings_df).applyInArrow(
        lambda packets: _filter_shared_postings(packets, buckets), PACKETS_SCHEMA
    )
    return group_by_bucket(shared_df).applyInArrow(
        _group_shingles_by_document, "doc_id long, shingles array<long>"
    )


def _build_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle, text index) pairs. A text shorter than `width` words is one shingle."""
    words = Words(pc.ascii_lower(texts))
    starts, shingles = words.windows(width)
    parts = [(shingles, words.owner[starts])]
    for length in range(1, width):
        short_indices = np.flatnonzero(words.counts == length)
        word_hashes = words.hashes[
            words.bounds[short_indices, None] + np.arange(length)
        ]
        parts.append((rolling_hashes(word_hashes, length)[:, 0], short_indices))
    shingles, text_indices = map(np.concatenate, zip(*parts))
    order = sort_order(shingles, text_indices)
    distinct = order[run_start_mask(shingles[order], text_indices[order])]
    return shingles[distinct], text_indices[distinct]


def _summarize_block(width: int, block: pa.RecordBatch) -> Columns:
    shingles, text_indices = _build_postings(block["text"], width)
    digest_a, digest_b = np.zeros((2, len(block)), dtype=np.uint64)
    np.add.at(digest_a, text_indices, shingles)
    np.add.at(digest_b, text_indices, mix64(shingles))
    size = np.bincount(text_indices, minlength=len(block))
    return {
        "doc_id": block["doc_id"],
        "size": size,
        "digest_a": digest_a,
        "digest_b": digest_b,
    }


def _partition_postings(width: int, buckets: int, block: pa.RecordBatch) -> Columns:
    """Partition a block's postings into buckets and serialize them as packets.

    A shingle that occurs in several documents of the block is flagged as `known` to be shared. Only its first
    posting is bucketed by shingle, for matching against other blocks. The rest are bucketed by document, so
    frequent shingles do not cause skew.
    """
    shingles, text_indices = _build_postings(block["text"], width)
    doc_ids = block["doc_id"].to_numpy()
    is_first = run_start_mask(shingles)
    bucket = np.where(is_first, shingles, mix64(doc_ids)[text_indices]) % np.uint64(
        buckets
    )
    packet_keys = 2 * bucket.view(np.int64) + duplicate_run_mask(is_first)
    order = np.argsort(packet_keys * len(block) + text_indices)
    bounds = run_bounds(packet_keys[order])
    distinct_keys = packet_keys[order[bounds[:-1]]]
    return {
        "bucket": distinct_keys // 2,
        "known": distinct_keys % 2 == 1,
        "shingles": to_binaries(shingles[order], bounds),
        "doc_ids": to_binaries(doc_ids[text_indices[order]], bounds),
    }


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize packets into shingles, document ids and the number of postings per packet."""
    shingles, bounds = from_binaries(packets["shingles"].combine_chunks(), np.int64)
    doc_ids, _ = from_binaries(packets["doc_ids"].combine_chunks(), np.int64)
    return shingles, doc_ids, np.diff(bounds)


def _filter_shared_postings(packets: pa.Table, buckets: int) -> pa.Table:
    shingles, doc_ids, sizes = _unpack_packets(packets)
    is_shared = np.repeat(packets["known"].to_numpy(), sizes)
    shingle_order = np.argsort(shingles)
    is_shared[
        shingle_order[duplicate_run_mask(run_start_mask(shingles[shingle_order]))]
    ] = True
    shingles = shingles[is_shared]
    doc_ids = doc_ids[is_shared]
    bucket = (mix64(doc_ids) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    packed = {
        "shingles": to_binaries(shingles[order], bounds),
        "doc_ids": to_binaries(doc_ids[order], bounds),
    }
    return pa.table({"bucket": bucket[order[bounds[:-1]]], **packed})


def _group_shingles_by_document(packets: pa.Table) -> pa.Table:
    shingles, doc_ids, _ = _unpack_packets(packets)
    order = np.lexsort((shingles, doc_ids))
    distinct = order[run_start_mask(doc_ids[order], shingles[order])]
    bounds = run_bounds(doc_ids[distinct])
    return pa.table(
        {
            "doc_id": doc_ids[distinct[bounds[:-1]]],
            "shingles": to_lists(shingles[distinct], bounds),
        }
    )
