"""Sets of integer ids, stored exactly as a table of bitmasks and summarized by a few intervals.

Each bitmask covers one `word` of 64 consecutive ids, and its `bits` mark those in the set. Intervals are short lists
of inclusive `(low, high)` pairs. They become predicates that let a scan skip files and a database use its index.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Intervals = Sequence[Sequence[int]]

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
WORD_SHIFT = 6
MAX_SPANS = 48


class Span(NamedTuple):
    """A range of an id set: its first and last id, whether its ids are contiguous, and its bitmask count."""

    low: int
    high: int
    is_solid: bool
    masks: int


def merge_intervals(intervals: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent intervals and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted((low, high) for low, high, *_ in intervals):
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(merged[-1][1], high)
        else:
            merged.append((low, high))
    return merged


def find_gaps(intervals: Intervals) -> list[tuple[int, int]]:
    """Return the id ranges not covered by the intervals."""
    covered = merge_intervals(intervals)
    lows = [LOWEST_ID, *(high + 1 for _, high in covered)]
    highs = [*(low - 1 for low, _ in covered), HIGHEST_ID]
    return [(low, high) for low, high in zip(lows, highs) if low <= high]


def within(column: str, intervals: Intervals) -> Column:
    return F.expr(
        " OR ".join(
            f"`{column}` >= {low}L AND `{column}` <= {high}L" for low, high in intervals
        )
        or "false"
    )


def overlaps_intervals(intervals: Intervals) -> Column:
    """Build a predicate matching the bitmasks that may contain ids within the intervals."""
    return within(
        "word", [(low >> WORD_SHIFT, high >> WORD_SHIFT) for low, high in intervals]
    )


def build_new_bitmasks(
    df: DataFrame, key: Sequence[str], known: DataFrame | None
) -> DataFrame:
    """Build bitmasks of the ids in `df` that are not in `known`. Rows are reduced to bitmasks before the only shuffle.

    The last column of `key` is the id. Any preceding columns, such as a file name, define the scope of the id.
    """
    *scope_columns, id_column = key
    masks = df.select(
        *scope_columns,
        _word_index(id_column).alias("word"),
        _bit_mask(id_column).alias("bits"),
        F.lit(0).alias("old"),
    )
    if known is not None:
        masks = masks.union(known.select(*scope_columns, "word", F.lit(0), "bits"))
    new_bits = F.bit_or("bits").bitwiseAND(F.bitwise_not(F.bit_or("old")))
    return (
        masks.groupBy(*scope_columns, "word")
        .agg(new_bits.alias("bits"))
        .filter(F.col("bits") != 0)
    )


def members(df: DataFrame, key: Sequence[str], masks: DataFrame) -> DataFrame:
    """Return the rows whose ids are in the bitmasks."""
    return _join_bitmasks(df, key, masks, "left_semi")


def filter_members_or_exempt(
    is_exempt: Column, df: DataFrame, key: Sequence[str], masks: DataFrame
) -> DataFrame:
    """Return the rows that match `is_exempt` or whose ids are in the disjoint bitmasks, in one pass over `df`."""
    return (
        _join_bitmasks(df, key, masks, "left")
        .filter(is_exempt | F.col("word").isNotNull())
        .select("row.*")
    )


def spans(masks: DataFrame, split_points: Iterable[int] = ()) -> list[Span]:
    """Summarize disjoint bitmasks as ascending spans with similar bitmask counts, also splitting at `split_points`."""
    percentiles_sql = ", ".join(f"{i / MAX_SPANS}D" for i in range(MAX_SPANS))
    quantiles = masks.agg(
        F.expr(f"percentile_approx(word, array({percentiles_sql}), 1000)")
    ).first()[0]
    if quantiles is None:
        return []
    boundaries_sql = ", ".join(
        f"{word}L"
        for word in {*quantiles, *(point >> WORD_SHIFT for point in split_points)}
    )
    bit_string = F.bin("bits")
    base_id = F.shiftleft("word", WORD_SHIFT)
    span_stats = masks.groupBy(
        F.expr(f"size(filter(array({boundaries_sql}), cut -> cut <= word))").alias(
            "span"
        )
    ).agg(
        F.min(
            base_id + (F.length(bit_string) - F.length(F.rtrim(bit_string, F.lit("0"))))
        ),
        F.max(base_id + (F.length(bit_string) - 1)),
        F.sum(F.bit_count("bits")),
        F.count("*"),
    )
    return sorted(
        Span(low, high, num_ids == high - low + 1, num_masks)
        for _, low, high, num_ids, num_masks in span_stats.collect()
    )


def _join_bitmasks(
    df: DataFrame, key: Sequence[str], masks: DataFrame, how: str
) -> DataFrame:
    *scope_columns, id_column = key
    same_scope = [
        F.col(f"row.{name}") == F.col(f"mask.{name}") for name in scope_columns
    ]
    has_bit = [
        _word_index(id_column) == F.col("word"),
        _bit_mask(id_column).bitwiseAND(F.col("bits")) != 0,
    ]
    return df.alias("row").join(masks.alias("mask"), [*same_scope, *has_bit], how)


def _word_index(id_column: str) -> Column:
    return F.shiftright(id_column, WORD_SHIFT)


def _bit_mask(id_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
