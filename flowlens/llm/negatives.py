"""Hard negative mining: find rows with a different label that score almost as high against an anchor as its positives.

Scores are exact inner products of integer-quantized vectors. The index stores each row's norm and its angles to the
reference directions, which `angles` uses to bound scores. A search finds the top-k rows within score ranges called
*windows*, and scores a pair only if its bounds overlap a window. Once a window has k rows, its lower bound is raised
to the k-th best score, pruning more pairs as the search proceeds. Pruning never drops a pair from the result.

The search is partitioned as a grid: each task keeps one block of anchors in memory and streams one stripe of the index.
Both are hash-partitioned by id, so frequent labels or vectors cause no skew. Only the references are sent to all tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.angles import (
    ANGLE_DTYPE,
    angles_and_norms,
    bound_factors,
    fit_reference_directions,
    score_bounds,
)
from flowlens.llm.arrays import (
    from_binaries,
    parent_indices,
    concat_ranges,
    run_bounds,
    to_binaries,
)
from flowlens.llm.blocks import Columns, arrow_schema, release_memory, to_batch
from flowlens.operators.paging import top_per_key
from flowlens.session import get_shuffle_partitions
from flowlens.storage.scratch import Workspace
from flowlens.storage.tables import Store

INDEX_TABLE = "angle_index"
SCALE = 256
# The inner product of two vectors with norms below this limit fits in 63 bits.
MAX_NORM = 2**31
MAX_SAMPLE, MAX_REFERENCES = 4096, 128
ANCHOR_BLOCK_COMPONENTS = 2**22
# Each pass shuffles the index once per block and frees that disk space before the next pass.
BLOCKS_PER_PASS = 2
MIN_STRIPE_ROWS = 2048
TILE_SIDE = 256
SCORED_COMPONENTS = 2**20

INDEX_SCHEMA = "vec_id long, label long, vector binary, angles binary, norm double"
HITS_SCHEMA = (
    "anchor_id long, window_id long, window_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negative score range in percent of the positive's score."""

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "at least one positive and one negative are needed, within 0 to 100 percent"
            )


@dataclass(frozen=True)
class AngleIndex:
    """Materialized index `rows` matching `INDEX_SCHEMA`, with the row count and vector dimensionality."""

    rows: DataFrame
    size: int
    dimensions: int


def build_angle_index(
    embeddings: DataFrame,
    scale: int = SCALE,
    max_sample: int = MAX_SAMPLE,
    max_references: int = MAX_REFERENCES,
) -> AngleIndex:
    """Build an index of `(vec_id, embedding, label)` rows, quantizing each component `x` to `floor(scale * x)`.

    Reference directions are fitted on at most `max_sample` rows. They affect pruning efficiency, never search results.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its scaled
    norm is at least 2^31, where scores would overflow. Shorter vectors, including empty ones, are zero-padded. Rows
    are deduplicated by id, keeping the greatest vector and breaking ties by the greatest label. Other columns are
    ignored, and empty input produces an empty index.
    """
    with Workspace() as work:
        vectors = work.store(_quantize_embeddings(embeddings, scale))
        n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        dimensions = max_length or 1
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"))
            .limit(max_sample)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sample_matrix = (
            _pad_vectors(sample, dimensions) if n_rows else np.ones((1, dimensions))
        )
        build_rows = partial(
            _build_index_rows,
            fit_reference_directions(sample_matrix, max_references),
            arrow_schema(INDEX_SCHEMA),
        )
        return AngleIndex(
            work.keep(work.store(vectors.mapInArrow(build_rows, INDEX_SCHEMA))),
            n_rows,
            dimensions,
        )


def load_or_build_angle_index(
    embeddings: DataFrame, store: Store, version: str, scale: int = SCALE
) -> AngleIndex:
    """Load the stored index, rebuilding it first unless it matches this embeddings `version` and `scale`."""
    table = store.table(INDEX_TABLE)
    cache_key = {"version": version, "scale": scale}
    if table.manifest().notes.get("origin") != cache_key:
        index = build_angle_index(embeddings, scale)
        table.replace(
            index.rows,
            notes={
                "origin": cache_key,
                "size": index.size,
                "dimensions": index.dimensions,
            },
        )
    manifest = table.manifest()
    return AngleIndex(
        table.read(manifest.version),
        manifest.notes["size"],
        manifest.notes["dimensions"],
    )


def mine_hard_negatives(
    index: AngleIndex, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets.

    The columns are `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    `is_anchor` is a predicate on `vec_id`. An anchor's positives are the top-scoring other rows with the same label.
    A positive's negatives are the top-scoring rows with a different label whose score against the anchor is within the
    configured percentage range of the positive's score. Rows are ranked by descending score, then ascending id. If
    fewer rows qualify than requested, all are returned. Positives with no negatives are omitted.
    """
    full_window = _build_score_window(
        F.lit(0), F.lit(0), F.lit(-(MAX_NORM**2)), F.lit(MAX_NORM**2)
    )
    score = F.col("score").cast("decimal(25, 0)")
    low = F.ceil(score * config.min_percent / 100)
    high = F.floor(score * config.max_percent / 100)
    anchors = index.rows.filter(is_anchor)
    with Workspace() as work:
        search = partial(_search_windows, work, index, anchors.count())
        positives = search(
            anchors.withColumn("windows", F.array(full_window)),
            config.positives,
            same_label=True,
        )
        windows = F.collect_list(
            _build_score_window(F.col("vec_id"), F.col("score"), low, high)
        ).alias("windows")
        anchor_windows = (
            positives.filter(low <= high)
            .groupBy("anchor_id")
            .agg(windows)
            .toDF("vec_id", "windows")
        )
        negatives = search(
            work.store(anchors.join(anchor_windows, "vec_id")),
            config.negatives,
            same_label=False,
        )
        triplets = negatives.selectExpr(
            "anchor_id",
            "window_id AS positive_id",
            "position + 1 AS rank",
            "vec_id AS negative_id",
            "window_score AS positive_score",
            "score AS negative_score",
        )
        return work.keep(work.store(triplets))


class IndexRows:
    """A batch of index rows decoded into NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["vec_id"].to_numpy()
        self.labels = batch["label"].to_numpy()
        self.vectors = from_binaries(batch["vector"], np.int32)[0].reshape(
            len(batch), -1
        )
        angles = from_binaries(batch["angles"], ANGLE_DTYPE)[0].reshape(len(batch), -1)
        self.factors = bound_factors(angles, batch["norm"].to_numpy())


class WindowSearch:
    """Track the top `limit` rows per score window for a block of anchors, which must be sorted by label.

    `n_scored` counts the pairs that were not pruned by their score bounds.
    """

    def __init__(self, anchors: pa.RecordBatch, limit: int, same_label: bool):
        self._anchors = IndexRows(anchors)
        self._limit = limit
        self._same_label = same_label
        self._windows = anchors["windows"].flatten()
        self._bounds = np.append(
            0, np.cumsum(anchors["windows"].value_lengths().to_numpy())
        )
        self._floors, self._ceilings = (
            self._windows.field(name).to_numpy().copy() for name in ("low", "high")
        )
        self._filled = np.zeros((len(self._windows), limit), dtype=bool)
        self._ids, self._scores = np.zeros(
            (2, len(self._windows), limit), dtype=np.int64
        )
        self.n_scored = 0

    def meet(self, batch: pa.RecordBatch) -> None:
        for row_start in range(0, len(batch), TILE_SIDE):
            rows = IndexRows(batch[row_start : row_start + TILE_SIDE])
            anchor_start = 0
            anchor_end = len(self._anchors.ids)
            if self._same_label:
                anchor_start = np.searchsorted(self._anchors.labels, rows.labels.min())
                anchor_end = np.searchsorted(
                    self._anchors.labels, rows.labels.max(), side="right"
                )
            for tile_start in range(anchor_start, anchor_end, TILE_SIDE):
                self._meet_tile(
                    tile_start, min(tile_start + TILE_SIDE, anchor_end), rows
                )

    def hits(self) -> Columns:
        window = np.nonzero(self._filled)[0]
        return {
            "anchor_id": self._anchors.ids[parent_indices(self._bounds)[window]],
            "window_id": self._windows.field("id").take(window),
            "window_score": self._windows.field("score").take(window),
            "vec_id": self._ids[self._filled],
            "score": self._scores[self._filled],
        }

    def _meet_tile(self, start: int, end: int, rows: IndexRows) -> None:
        anchor, row, window = self._overlaps(start, end, rows)
        pair_bounds = run_bounds(anchor, row)
        scores = _inner_products(
            self._anchors.vectors,
            anchor[pair_bounds[:-1]],
            rows.vectors,
            row[pair_bounds[:-1]],
        )
        self.n_scored += len(scores)
        scores = np.repeat(scores, np.diff(pair_bounds))
        in_window = (self._floors[window] <= scores) & (
            scores <= self._ceilings[window]
        )
        self._admit(window[in_window], rows.ids[row[in_window]], scores[in_window])

    def _overlaps(
        self, start: int, end: int, rows: IndexRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (anchor, row, window) indices where the label filter passes and score bounds overlap the window."""
        anchors = self._anchors
        offsets = self._bounds[start : end + 1]
        lower, upper = score_bounds(anchors.factors[start:end], rows.factors)
        min_scores = np.minimum.reduceat(
            self._floors[: offsets[-1]], offsets[:-1]
        ).astype(np.float64)
        max_scores = np.maximum.reduceat(
            self._ceilings[: offsets[-1]], offsets[:-1]
        ).astype(np.float64)
        anchor, row = np.nonzero(
            (upper >= min_scores[:, None]) & (lower <= max_scores[:, None])
        )
        is_eligible = (
            anchors.labels[start + anchor] == rows.labels[row]
        ) == self._same_label
        is_eligible &= anchors.ids[start + anchor] != rows.ids[row]
        n_windows = np.diff(offsets)[anchor] * is_eligible
        window = concat_ranges(offsets[anchor], n_windows)
        anchor = np.repeat(anchor, n_windows)
        row = np.repeat(row, n_windows)
        overlaps = (upper[anchor, row] >= self._floors[window]) & (
            lower[anchor, row] <= self._ceilings[window]
        )
        return start + anchor[overlaps], row[overlaps], window[overlaps]

    def _admit(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected_windows = np.unique(window)
        window_idx, slot_idx = np.nonzero(self._filled[affected_windows])
        filled_slots = affected_windows[window_idx], slot_idx
        window = np.append(window, filled_slots[0])
        ids = np.append(ids, self._ids[filled_slots])
        scores = np.append(scores, self._scores[filled_slots])
        order = np.lexsort((ids, -scores, window))
        rank = concat_ranges(0, np.diff(run_bounds(window[order])))
        top_k = order[rank < self._limit]
        slots = window[top_k], rank[rank < self._limit]
        self._ids[slots], self._scores[slots], self._filled[slots] = (
            ids[top_k],
            scores[top_k],
            True,
        )
        full_windows = affected_windows[self._filled[affected_windows, -1]]
        self._floors[full_windows] = self._scores[full_windows, -1]


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale).alias(
        "scaled"
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", scaled).dropna()
    # This also drops vectors with null or NaN components: a null makes the sum null, and Spark orders NaN highest.
    valid_rows = rows.filter(
        F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
        < float(MAX_NORM) ** 2
    )
    vector = F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector")
    deduplicated = valid_rows.groupBy("vec_id").agg(
        F.max(F.struct(vector, "label")).alias("row")
    )
    return deduplicated.select(
        "vec_id", F.xxhash64("row.label").alias("label"), "row.vector"
    )


def _pad_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), dtype=np.int32)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _build_index_rows(
    references: np.ndarray, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
        return to_binaries(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    for batch in batches:
        vectors = _pad_vectors(batch["vector"], references.shape[1])
        angles, norms = angles_and_norms(vectors, references)
        index_cols = {
            "vector": pack_rows(vectors),
            "angles": pack_rows(angles),
            "norm": norms,
        }
        yield to_batch(
            {"vec_id": batch["vec_id"], "label": batch["label"], **index_cols}, schema
        )


def _build_score_window(
    name: Column, score: Column, low: Column, high: Column
) -> Column:
    """Build a struct for the score range `[low, high]`, tagged with the id and score of the row it was derived from."""
    return F.struct(name, score, low, high).cast(
        "struct<id: long, score: long, low: long, high: long>"
    )


def _search_windows(
    work: Workspace,
    index: AngleIndex,
    n_anchors: int,
    anchors: DataFrame,
    limit: int,
    same_label: bool,
) -> DataFrame:
    """Return the top `limit` rows in each of the anchors' `windows`, as `HITS_SCHEMA` plus a 0-based `position`."""
    n_blocks = max(math.ceil(n_anchors * index.dimensions / ANCHOR_BLOCK_COMPONENTS), 1)
    # Cap the stripe count so that replicating a block to every stripe produces no more rows than the index has.
    n_stripes = max(index.size // max(n_anchors // n_blocks, MIN_STRIPE_ROWS), 1)
    n_stripes = min(n_stripes, get_shuffle_partitions(anchors.sparkSession))
    search_cell = partial(_search_cell, limit, same_label, arrow_schema(HITS_SCHEMA))
    id_hash, pass_results = F.xxhash64("vec_id"), []
    for first_block in range(0, n_blocks, BLOCKS_PER_PASS):
        n_pass_blocks = min(BLOCKS_PER_PASS, n_blocks - first_block)
        pass_anchors = anchors.withColumn(
            "block", F.pmod(id_hash, n_blocks) - first_block
        ).filter(F.col("block").between(0, n_pass_blocks - 1))
        pass_anchors = pass_anchors.withColumn(
            "stripe", F.explode(F.sequence(F.lit(0), F.lit(n_stripes - 1)))
        )
        candidates = index.rows.withColumn("stripe", F.pmod(id_hash, n_stripes))
        candidates = candidates.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_pass_blocks - 1)))
        )
        partition_id = (F.col("block") * n_stripes + F.col("stripe")).cast("int")
        partitioned = pass_anchors.unionByName(
            candidates, allowMissingColumns=True
        ).repartitionById(n_pass_blocks * n_stripes, partition_id)
        anchors_first = partitioned.sortWithinPartitions(
            F.col("windows").isNull(), "label"
        )
        pass_results.append(
            work.store(anchors_first.mapInArrow(search_cell, HITS_SCHEMA))
        )
    sort_order = [F.desc("score"), F.asc("vec_id")]
    return top_per_key(
        reduce(DataFrame.union, pass_results),
        ["anchor_id", "window_id"],
        sort_order,
        limit,
    )


def _search_cell(
    limit: int, same_label: bool, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchors, search = [], None
    for batch in batches:
        if n_anchors := len(batch) - batch["windows"].null_count:
            anchors.append(batch[:n_anchors])
        if anchors and n_anchors < len(batch):
            search = search or WindowSearch(
                pa.concat_batches(anchors), limit, same_label
            )
            search.meet(batch[n_anchors:])
    if search:
        yield to_batch(search.hits(), schema)
    release_memory()


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_idx), dtype=np.int64)
    chunk_size = max(SCORED_COMPONENTS // left.shape[1], 1)
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]], dtype=np.int64
        )
    return scores
