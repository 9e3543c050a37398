"""Size-aware candidate generation for a set similarity join.

With all shingles ordered by ascending frequency, two similar sets share two shingles in their prefixes. These
overlaps are found following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018):

- A *light* set (short prefix) enumerates its prefix's size-2 subsets and is paired with light sets that share one.
- A *heavy* set scans the posting list of each shingle in its prefix and counts co-occurrences with every other set.
- The boundary between them is the prefix length that minimises the total estimated cost.

In both cases a set has entries in posting lists. Sets in the same list are candidate pairs unless they are already in
the same *class* (cluster). Every filter uses an upper bound on a pair's overlap, so there are no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join

SUBSET_SIZE = 2
BOUNDARIES_PER_DOUBLING = 4
SKETCH_CELLS = 16
NUM_LANES = 8
SETS_PER_SALT = 256
# A posting list's entries are hashed into this many salt buckets, one per bit of a 64-bit mask.
NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`.

    `boundary` overrides the cost-based choice of the maximum light prefix length. It does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return F.ceil(size * self.percent / 100).cast("int")

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


def choose_prefix_boundary(sets: DataFrame) -> int:
    """Return the light/heavy boundary with the lowest estimated cost. Log-scale bins keep the collect small."""
    prefix = F.col("prefix").cast("double")
    bins = sets.groupBy(F.ceil(BOUNDARIES_PER_DOUBLING * F.log2(prefix))).agg(
        F.max("prefix").alias("longest"),
        F.sum(prefix * (prefix - 1) / 2 - F.col("scan_cost")).alias("extra_cost"),
    )
    cost, candidates = 0.0, [(0.0, 0)]
    for max_prefix, extra_cost in sorted(
        bins.select("longest", "extra_cost").collect()
    ):
        cost += extra_cost
        candidates.append((cost, max_prefix))
    return min(candidates)[1]


def build_posting_entries(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and posting list, with each set in its own `class`.

    A pair is a candidate only if `scans` is true for at least one of its entries.
    """
    boundary = (
        choose_prefix_boundary(sets)
        if similarity.boundary is None
        else similarity.boundary
    )
    is_light = (F.col("prefix") <= boundary) & (
        similarity.least_overlap(F.col("size")) >= SUBSET_SIZE
    )
    subsets = _explode_prefix_subsets(
        sets.filter(is_light).withColumn("scans", F.lit(True)), SUBSET_SIZE
    )
    return (
        _explode_prefix_subsets(sets.withColumn("scans", ~is_light), 1)
        .unionByName(subsets)
        .withColumn("class", F.col("set_id"))
    )


def filter_unresolved_entries(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the entries of posting lists that may still contain a match between two classes.

    Boilerplate sorts late in every prefix, so its long lists rarely contain a set that passes the positional filter.
    """
    is_unresolved = (
        (F.min("class") < F.max("class"))
        & F.bool_or("scans")
        & F.bool_or(_can_be_smaller(similarity))
    )
    unresolved_lists = (
        entries.groupBy("list")
        .agg(is_unresolved.alias("is_open"), _salt_bucket_mask())
        .filter("is_open")
    )
    return _join_list_aggregates(
        entries, unresolved_lists.drop("is_open"), how="left_semi"
    )


def count_classes_in_skewed_lists(entries: DataFrame) -> int:
    """Sum the class counts of posting lists with more than `SETS_PER_SALT` sets outside their largest class."""
    is_skewed = F.sum("count") - F.max("count") > SETS_PER_SALT
    class_counts = (
        entries.groupBy("list", "class")
        .count()
        .groupBy("list")
        .agg(F.when(is_skewed, F.count("*")).alias("n"))
    )
    return class_counts.agg(F.sum("n")).first()[0] or 0


def with_sketches(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each set's `sketch`, an XOR bitmap in which every shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference. This
    prunes most pairs just below the threshold without shuffling the full sets.
    """
    referenced_sets = sets.join(
        entries.select("set_id").distinct(), "set_id", "left_semi"
    )
    postings = referenced_sets.select("set_id", F.explode("shingles").alias("shingle"))
    cell = F.pmod(F.shiftright("shingle", 6), F.lit(SKETCH_CELLS))
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    cells = [
        F.bit_xor(F.when(cell == index, bit).otherwise(0))
        for index in range(SKETCH_CELLS)
    ]
    sketch = F.struct(
        F.count("*").alias("shingles"), F.array(*cells).alias("cells")
    ).alias("sketch")
    return skew_join(entries, postings.groupBy("set_id").agg(sketch), "set_id")


def pairs_with_centres(
    entries: DataFrame, similarity: SimilarityConfig, seed: int | None = None
) -> DataFrame:
    """Pair each set with the highest-centrality set that scans one of its posting lists and may match it.

    With a `seed`, the lists are hashed into `NUM_LANES` lanes, and each set gets a pseudorandom partner per lane.
    """
    lane = F.lit(0) if seed is None else F.pmod("list", F.lit(NUM_LANES))
    priority = (
        F.col("centrality") if seed is None else F.xxhash64("set_id", lane, F.lit(seed))
    )
    ranked = entries.withColumns(
        {"lane": lane, "merit": F.struct(priority.alias("value"), "set_id")}
    )
    centre = F.max_by(
        _other_entry_struct(ranked), F.when(F.col("scans"), F.col("merit"))
    ).alias("other")
    centres = (
        ranked.groupBy("list")
        .agg(centre, _salt_bucket_mask())
        .filter(F.col("other").isNotNull())
    )
    is_candidate = (F.col("class") != F.col("other.class")) & _may_link(
        entries, similarity
    )
    by_set = (
        _join_list_aggregates(ranked.drop("merit"), centres)
        .filter(is_candidate)
        .groupBy("set_id", "lane")
    )
    return (
        by_set.agg(F.max("other.merit")["set_id"])
        .drop("lane")
        .toDF("one", "other")
        .distinct()
    )


def pairs_across_classes(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all candidate pairs `one < other` from different classes with sufficient prefix overlap.

    In each posting list, the sets that can be the smaller of a pair are split into two sides: the largest class and
    the rest. A set is joined to a side only if the side's summary statistics allow a match, and the largest class is
    never self-joined. Large sides are salted, and the filters run inside the join, so pruned pairs are never
    materialized.
    """
    size, side_keys = F.col("size"), ["list", "side"]
    class_sizes = entries.groupBy("list", "class").agg(
        F.count("*").alias("count"), _salt_bucket_mask()
    )
    combined_mask = F.bit_or("shares").alias("shares")
    largest_classes = class_sizes.groupBy("list").agg(
        F.max(F.struct("count", "class")).alias("largest"), combined_mask
    )
    annotated = _join_list_aggregates(entries, largest_classes)
    in_largest_class = F.col("class") == F.col("largest.class")
    smaller = annotated.filter(_can_be_smaller(similarity)).withColumn(
        "side", in_largest_class
    )
    side_stats = smaller.groupBy(side_keys).agg(
        F.max("reach").alias("best_reach"),
        F.min("size").alias("least_size"),
        F.ceil(F.count("*") / SETS_PER_SALT).alias("salts"),
        combined_mask,
    )
    min_size = F.col("least_size")
    may_match_side = (min_size <= size) & similarity.links(
        F.least("reach", "best_reach"), size, min_size
    )
    larger = _join_list_aggregates(annotated, side_stats).filter(
        ~(F.col("side") & in_largest_class) & may_match_side
    )
    replicated = larger.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salt = F.pmod(F.xxhash64("set_id"), F.col("salts")).alias("salt")
    salted = _join_list_aggregates(smaller, side_stats, side_keys).select(
        *side_keys, salt, _other_entry_struct(entries).alias("other")
    )

    is_larger = (size > F.col("other.size")) | (size == F.col("other.size")) & (
        F.col("set_id") > F.col("other.set_id")
    )
    joined = skew_join(replicated, salted, [*side_keys, "salt"])
    candidates = joined.filter(
        is_larger
        & (F.col("scans") | F.col("other.scans"))
        & _may_link(entries, similarity)
    )
    pair_keys = F.least("set_id", "other.set_id").alias("one"), F.greatest(
        "set_id", "other.set_id"
    ).alias("other")
    min_overlap = F.least(F.lit(SUBSET_SIZE), similarity.least_overlap(F.max(size)))
    return (
        candidates.groupBy(*pair_keys)
        .agg((F.sum("width") >= min_overlap).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _share() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.lit(NUM_SALT_BUCKETS)).cast("int")


def _salt_bucket_mask() -> Column:
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _share())
    ).alias("shares")


def _join_list_aggregates(
    entries: DataFrame,
    aggregates: DataFrame,
    on: Sequence[str] = ("list",),
    how: str = "inner",
) -> DataFrame:
    """Join per-list aggregates back to their entries, salting the join key to avoid skew.

    Each aggregate row is replicated only to the non-empty salt buckets in the `shares` bitmask, so a short list never
    gets more replicas than it has entries.
    """
    exploded = aggregates.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    replicated = exploded.filter(F.getbit("shares", "share") == 1)
    return skew_join(
        entries.drop("shares").withColumn("share", _share()),
        replicated,
        [*on, "share"],
        how,
    ).drop("share")


def _explode_prefix_subsets(sets: DataFrame, subset_size: int) -> DataFrame:
    """Explode each prefix into its subsets of `subset_size` shingles, hashing each subset to a posting list key.

    `reach` is an upper bound on the overlap with another set, given that the subset's last shingle is among the first
    two that the sets have in common.
    """
    subsets = sets.withColumns(
        {"list": F.lit(subset_size).cast("long"), "last": F.lit(-1)}
    )
    for _ in range(subset_size):
        next_positions = F.sequence(F.col("last") + 1, F.col("prefix") - 1)
        subsets = subsets.filter(F.col("last") + 1 < F.col("prefix")).withColumn(
            "last", F.explode(next_positions)
        )
        subsets = subsets.withColumn(
            "list", F.xxhash64("list", F.get("shingles", F.col("last")))
        )
    max_overlap = F.least(
        F.size("shingles") - F.col("last") + SUBSET_SIZE - 1, F.size("shingles")
    ).alias("reach")
    return subsets.select(
        "list",
        F.lit(subset_size).alias("width"),
        "scans",
        "set_id",
        "size",
        "centrality",
        max_overlap,
    )


def _other_entry_struct(entries: DataFrame) -> Column:
    return F.struct(*entries.drop("list", "width", "centrality").columns)


def _can_be_smaller(similarity: SimilarityConfig) -> Column:
    """Check whether a set can be the smaller of a match: its overlap bound must suffice against an equal-sized set."""
    return similarity.links(F.col("reach"), F.col("size"), F.col("size"))


def _may_link(entries: DataFrame, similarity: SimilarityConfig) -> Column:
    """Check whether an entry and `other` are in different classes and may overlap enough. Cheap checks run first."""
    sizes = F.col("size"), F.col("other.size")
    is_candidate = (F.col("class") != F.col("other.class")) & similarity.links(
        F.least("reach", "other.reach"), *sizes
    )
    if "sketch" not in entries.columns:
        return is_candidate
    hamming_distances = F.zip_with(
        "sketch.cells",
        "other.sketch.cells",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    total_shingles = F.col("sketch.shingles") + F.col("other.sketch.shingles")
    twice_max_overlap = F.aggregate(
        hamming_distances, total_shingles, lambda acc, distance: acc - distance
    )
    return is_candidate & similarity.links(F.shiftright(twice_max_overlap, 1), *sizes)
