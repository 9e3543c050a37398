"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are hash-partitioned into shards of bounded size, so each shard has the length distribution of the whole corpus
and packs about as well. The least-filled sequences of all shards are then repartitioned into fewer shards and repacked,
repeating until one shard remains. Packing tasks receive the pieces' lengths, not their contents.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import counts_to_bounds, parent_indices, run_bounds
from flowlens.llm.bins import improve_packing, pack_bins
from flowlens.llm.tokens import SEQUENCE_TOKENS
from flowlens.storage.scratch import Workspace, materialize

SHARD_PIECES = 50_000
SEQUENCE_IDS_PER_SHARD = 2**32
# A shard forwards at most `shard_pieces // SHARD_MERGE_FACTOR` pieces to the next round.
SHARD_MERGE_FACTOR = 8

PLACEMENT_SCHEMA = "sequence_id long, offset long, is_loose boolean"


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. A sequence holds at most `capacity` tokens, without gaps.

    `pieces` must have the columns `doc_id`, `piece` and `length`. All input columns are preserved, except that the two
    new ones overwrite any of the same name. Every row is placed once, including duplicates and rows with a null id.
    Ties in length are broken by id, so reruns produce the same sequences. A length that is null or not between 1 and
    `capacity` raises `ValueError`. Empty input returns an empty result.
    """
    row = F.struct("*").alias("row")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            row, F.monotonically_increasing_id().alias("key")
        )
    )
    lengths = keyed_pieces.select("key", "row.doc_id", "row.piece", "row.length")
    n_total, n_valid = lengths.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces have no length between 1 and {capacity}"
        )
    n_shards = max(1, -(-n_total // shard_pieces))
    shard = F.pmod(F.xxhash64(F.coalesce("doc_id", "key"), "piece"), F.lit(n_shards))
    with Workspace() as workspace:
        finalized, first_shard = [], 0
        packed = _pack_shards(
            lengths.withColumn("shard", shard), capacity, shard_pieces
        )
        while n_shards > 1:
            packed = workspace.store(packed)
            finalized.append(packed.filter(~F.col("is_loose")))
            first_shard, n_shards = first_shard + n_shards, -(
                -n_shards // SHARD_MERGE_FACTOR
            )
            shard = first_shard + F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards))
            packed = _pack_shards(
                packed.filter("is_loose").withColumn("shard", shard),
                capacity,
                shard_pieces,
            )
        placements = reduce(DataFrame.union, finalized, packed).select(
            "key", "sequence_id", "offset"
        )
        placements = workspace.keep(workspace.store(placements))
    return keyed_pieces.join(placements.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `sequence_id`, `n_tokens`, `ids` and `pieces`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length"))
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sorted_pieces.alias("pieces"),
    )


def _pack_shards(lengths: DataFrame, capacity: int, shard_pieces: int) -> DataFrame:
    piece_columns = ["key", "doc_id", "piece", "length"]

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(column, "ascending") for column in ("length", "doc_id", "piece", "key")]
        )
        return pa.table(
            {
                **{name: table[name] for name in piece_columns},
                **_compute_placements(table, capacity, shard_pieces),
            }
        )

    return lengths.groupBy("shard").applyInArrow(
        pack_shard,
        f"{lengths.select(piece_columns).schema.toDDL()}, {PLACEMENT_SCHEMA}",
    )


def _compute_placements(
    table: pa.Table, capacity: int, shard_pieces: int
) -> dict[str, np.ndarray]:
    """Pack one shard's pieces, which must be sorted by ascending length.

    Any existing sequence assignment is also tried as a warm start.
    """
    lengths = table["length"].to_numpy()
    bins = pack_bins(lengths.tolist(), capacity)
    if "sequence_id" in table.column_names:
        previous_ids = table["sequence_id"].to_numpy()
        order = np.argsort(previous_ids, kind="stable")
        previous_bins = [
            items.tolist()
            for items in np.split(lengths[order], run_bounds(previous_ids[order])[1:-1])
        ]
        bins = min(bins, improve_packing(previous_bins, capacity), key=len)
    bins = sorted(bins, key=sum)
    packed_lengths = np.concatenate(bins)
    bounds = counts_to_bounds(np.array([len(items) for items in bins]))
    bin_indices = parent_indices(bounds)
    token_offsets = counts_to_bounds(packed_lengths)
    needs_repacking = (np.diff(token_offsets[bounds]) < capacity) & (
        bounds[1:] <= shard_pieces // SHARD_MERGE_FACTOR
    )
    by_length = np.argsort(packed_lengths, kind="stable")
    return {
        "sequence_id": table["shard"][0].as_py() * SEQUENCE_IDS_PER_SHARD
        + bin_indices[by_length],
        "offset": (token_offsets[:-1] - token_offsets[bounds[bin_indices]])[by_length],
        "is_loose": needs_repacking[bin_indices[by_length]],
    }
