"""Detect benchmark contamination with greedy string tiling, which also matches items whose passages are reordered.

A *seed* is an n-gram of `min_tile` words, or the whole item if it is shorter. Every tile consists of seeds that occur
in both the document and the item.

1. A single scan reduces each document to an *excerpt*: the words covered by seeds that pass a Bloom filter of the
   benchmark's seeds. Only the size-bounded filter is broadcast, and no text is shuffled. Identical excerpts, such as
   those of duplicate documents, are deduplicated.
2. Seeds are joined to items to generate candidate pairs. Prefix filtering excludes an item's most frequent seeds as
   long as they cannot reach the threshold on their own, so boilerplate generates no candidates and no match is missed.
3. Each candidate pair is tiled and reported as a leak if the tiles meet the item's coverage threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.arrays import coverage_mask, to_lists
from flowlens.llm.blocks import (
    Columns,
    arrow_schema,
    select_corpus,
    map_blocks,
    make_text_udf,
    text_or_empty,
)
from flowlens.llm.tiling import greedy_tiles
from flowlens.llm.words import Words, byte_class
from flowlens.operators.joins import skew_join
from flowlens.storage.scratch import Workspace

MIN_TILE_WORDS = 4
MIN_COVERAGE_PERCENT = 60

FILTER_BITS_PER_SEED = 64
MAX_FILTER_BITS = 2**28
FILTER_SHIFTS = (0, 18, 36)

WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")

EXCERPTS_SCHEMA = "doc_id long, seeds array<long>, places array<int>, words array<long>"
TILINGS_SCHEMA = """
    excerpt long, item long, item_id long, item_words long, tiled_words long,
    tiles array<struct<item_word: long, doc_word: long, n_words: long>>
"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE_WORDS,
    min_percent: int = MIN_COVERAGE_PERCENT,
) -> DataFrame:
    """Return the (document, benchmark item) pairs where tiles cover at least `min_percent` of the item's words.

    `benchmark` has the columns `(item_id, text)`. The output columns are `doc_id`, `item_id`, `item_words`,
    `tiled_words`, `tiles` and `coverage`. Words are runs of letters and digits, compared case-insensitively, so
    matching ignores punctuation and spacing. In scripts without spaces, each character is a word. An item shorter
    than `min_tile` must match in full.

    Null texts and texts without words never match, and long texts are not truncated. Documents with a null id are
    skipped, while items with a null id are still reported. Duplicate rows in either input count once. If different
    texts share a `doc_id`, all are searched and the highest coverage per item is kept. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if min_tile < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a tile needs a word, and the coverage must be above 0 and at most 100 percent"
        )
    with Workspace() as workspace:
        items = workspace.store(_tokenize_items(benchmark, min_tile, min_percent))
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(items)
        )
        seed_sizes = items.agg(F.collect_set("min_tile")).first()[0] or [min_tile]
        scanned = map_blocks(
            select_corpus(docs),
            partial(_extract_excerpts, bloom_filter, seed_sizes),
            EXCERPTS_SCHEMA,
        )
        candidate_docs = workspace.store(
            scanned.withColumn("excerpt", F.xxhash64("places", "words"))
        )
        excerpts = workspace.store(
            candidate_docs.drop("doc_id").dropDuplicates(["excerpt"])
        )

        seeds = excerpts.select(
            "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        pairs = (
            skew_join(seeds, _select_prefix_seeds(items, seeds), "seed")
            .select("excerpt", "item")
            .distinct()
        )
        with_words = skew_join(
            skew_join(pairs, excerpts.drop("seeds"), "excerpt"),
            items.drop("seeds"),
            "item",
        )
        leaks = _select_best_tilings(candidate_docs, _tile(with_words))
        return workspace.keep(
            workspace.store(
                leaks.withColumn("coverage", F.col("tiled_words") / F.col("item_words"))
            )
        )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a `contaminated` flag, the number of leaked items and the highest-coverage item for each row of `docs`.

    Ties are broken by the lowest item id. A clean document has coverage 0 and a null item.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("negated"), "item_id", "tiles")
    ).alias("best")
    leak_summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.negated"), F.lit(0.0)).alias("coverage"),
            "best.tiles",
        )
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), WORD_BYTES, by_script=True)


def _select_seeds(
    words: Words, sizes: Iterable[int], selector: Callable[..., np.ndarray]
) -> list[np.ndarray]:
    """Return the start offsets, sizes and hashes of the n-grams that `selector` accepts, sorted by start offset."""
    seeds_by_size = []
    for size in sizes:
        starts, seeds = words.windows(size)
        selected = selector(starts, size, seeds)
        seeds_by_size.append(
            (starts[selected], np.full_like(starts[selected], size), seeds[selected])
        )
    columns = [np.concatenate(column) for column in zip(*seeds_by_size)]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _tokenize_items(benchmark: DataFrame, min_tile: int, min_percent: int) -> DataFrame:
    def tokenize(texts: pa.Array) -> Columns:
        words = _tokenize_words(texts)
        seed_sizes = np.minimum(words.counts, min_tile)[words.owner]
        starts, _, seeds = _select_seeds(
            words,
            range(1, min_tile + 1),
            lambda starts, size, _: seed_sizes[starts] == size,
        )
        return {
            "tokens": to_lists(words.hashes.view(np.int64), words.bounds),
            "seeds": to_lists(
                seeds.view(np.int64), np.searchsorted(starts, words.bounds)
            ),
        }

    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    words = make_text_udf(tokenize, "tokens array<long>, seeds array<long>")(
        "text"
    ).alias("words")
    tokenized = items.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", words
    )
    required_words = F.ceil(
        F.size("words.tokens").cast("long") * min_percent / 100
    ).alias("needed")
    item_min_tile = F.least(F.size("words.tokens"), F.lit(min_tile)).alias("min_tile")
    return tokenized.select(
        "item", "item_id", "words.*", required_words, item_min_tile
    ).filter(F.col("min_tile") > 0)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds as an array of 64-bit cells.

    Once the size cap is reached the false positive rate rises, but there are never false negatives.
    """
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_bits = min(
        2 ** (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_FILTER_BITS
    )
    probes = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in FILTER_SHIFTS
    ]
    bits = seeds.select(F.explode(F.array(*probes)).alias("bit"))
    by_cell = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("cell"))
    nonzero_cells = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    cells = np.zeros(n_bits // 64, dtype=np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _extract_excerpts(
    sieve: Broadcast, sizes: list[int], block: pa.RecordBatch
) -> Columns:
    words = _tokenize_words(block["text"])
    cells = sieve.value

    def probe_bloom_filter(
        starts: np.ndarray, size: int, seeds: np.ndarray
    ) -> np.ndarray:
        selected = np.arange(len(seeds))
        for shift in FILTER_SHIFTS:
            bit = (seeds >> np.uint64(shift)).view(np.int64) & (64 * len(cells) - 1)
            hits = np.flatnonzero(cells[bit >> 6] >> (bit & 63) & 1)
            selected, seeds = selected[hits], seeds[hits]
        return selected

    starts, lengths, seeds = _select_seeds(words, sizes, probe_bloom_filter)
    covered = np.flatnonzero(coverage_mask(starts, starts + lengths, len(words.start)))
    doc_indices = np.unique(words.owner[starts])
    doc_bounds = np.append(words.bounds[doc_indices], len(words.start))
    return {
        "doc_id": block["doc_id"].take(doc_indices),
        "seeds": to_lists(seeds.view(np.int64), np.searchsorted(starts, doc_bounds)),
        "places": to_lists(
            covered - words.bounds[words.owner[covered]],
            np.searchsorted(covered, doc_bounds),
        ),
        "words": to_lists(
            words.hashes[covered].view(np.int64), np.searchsorted(covered, doc_bounds)
        ),
    }


def _select_prefix_seeds(items: DataFrame, document_seeds: DataFrame) -> DataFrame:
    """Return each item's prefix seeds as `(item, seed)`. A document must share at least one to reach the threshold."""
    seed_frequencies = document_seeds.groupBy("seed").agg(F.count("*").alias("holders"))
    item_seeds = items.select(
        "item", "needed", "min_tile", F.posexplode("seeds").alias("start", "seed")
    )
    seeds = skew_join(item_seeds, seed_frequencies, "seed")
    words = seeds.withColumn(
        "word", F.explode(F.sequence("start", F.col("start") + F.col("min_tile") - 1))
    )
    max_frequencies = words.groupBy("item", "needed", "word").agg(
        F.max("holders").alias("limit")
    )
    # The word at rank `needed` sets the frequency cutoff: more frequent seeds cover too few words on their own.
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("limit")))
    cutoffs = (
        max_frequencies.withColumn("rank", rank)
        .filter(F.col("rank") == F.col("needed"))
        .select("item", "limit")
    )
    return (
        seeds.join(cutoffs, "item")
        .filter(F.col("holders") <= F.col("limit"))
        .select("item", "seed")
        .distinct()
    )


def _select_best_tilings(candidate_docs: DataFrame, tilings: DataFrame) -> DataFrame:
    """Join excerpt tilings back to their documents and keep the best tiling per (document, item) pair."""
    doc_tilings = skew_join(
        candidate_docs.select("doc_id", "excerpt"), tilings, "excerpt"
    )
    by_pair = doc_tilings.groupBy("doc_id", "item", "item_id", "item_words")
    best = by_pair.agg(F.max(F.struct("tiled_words", "tiles")).alias("best"))
    return best.select("doc_id", "item_id", "item_words", "best.*")


def _tile(pairs: DataFrame) -> DataFrame:
    return pairs.mapInArrow(
        partial(_tile_pairs, arrow_schema(TILINGS_SCHEMA)), TILINGS_SCHEMA
    )


def _tile_pairs(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tilings = (_tile_pair(row.as_py()) for row in batch.to_struct_array())
        yield pa.RecordBatch.from_pylist([leak for leak in tilings if leak], schema)


def _tile_pair(pair: dict) -> dict | None:
    positions, doc_tokens = [], []
    for position, word in zip(pair["places"], pair["words"]):
        if positions and position != positions[-1] + 1:
            positions.append(position - 1)
            doc_tokens.append(None)
        positions.append(position)
        doc_tokens.append(word)
    tiles = sorted(greedy_tiles(pair["tokens"], doc_tokens, pair["min_tile"]))
    tiled_words = sum(tile.length for tile in tiles)
    if tiled_words < pair["needed"]:
        return None
    return {
        "excerpt": pair["excerpt"],
        "item": pair["item"],
        "item_id": pair["item_id"],
        "item_words": len(pair["tokens"]),
        "tiled_words": tiled_words,
        "tiles": [
            (tile.pattern_start, positions[tile.text_start], tile.length)
            for tile in tiles
        ],
    }
