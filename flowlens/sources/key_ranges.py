"""Partition a database table into key ranges with approximately equal row counts.

Equal-width ranges skew on real keys: one distant outlier puts all other rows on a single connection. Instead, the
database computes a key histogram in portable SQL, and any oversized bin that contains a quantile is split and counted
again. Only the histogram leaves the database.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

NEW_BINS_PER_PASS = 256
# Allowed deviation of a boundary from its quantile, as a fraction of the target rows per range.
TOLERANCE = 0.125


class HistogramBin(NamedTuple):
    low: int
    high: int
    rows: int


def compute_range_boundaries(
    fetch_histogram: Callable[[list[int]], list[HistogramBin]], num_ranges: int
) -> list[int]:
    """Return the lower bound of every range but the first. A hot key cannot be split, so it results in fewer ranges.

    `fetch_histogram` takes ascending boundaries and returns the non-empty bins they define.
    """
    boundaries: list[int] = []
    while bins := sorted(fetch_histogram(boundaries)):
        cumulative_rows = list(accumulate(bin_.rows for bin_ in bins))
        rows_per_range = cumulative_rows[-1] / num_ranges
        quantile_bins = {
            bins[bisect_right(cumulative_rows, rows_per_range * i)]
            for i in range(1, num_ranges)
        }
        oversized_bins = {
            bin_
            for bin_ in quantile_bins
            if bin_.rows > max(rows_per_range * TOLERANCE, 1)
        }
        splittable_bins = [bin_ for bin_ in oversized_bins if bin_.low < bin_.high]
        if not splittable_bins:
            hot_key_boundaries = {
                bin_.high + 1
                for bin_ in oversized_bins
                if bin_.rows >= 2 * rows_per_range
            }
            return sorted(
                ({bin_.low for bin_ in quantile_bins} | hot_key_boundaries)
                - {bins[0].low, bins[-1].high + 1}
            )
        num_splits = max(NEW_BINS_PER_PASS // len(splittable_bins), 2)
        split_points = {
            low + (high + 1 - low) * i // num_splits
            for low, high, _ in splittable_bins
            for i in range(num_splits)
        }
        bin_edges = {
            edge for bin_ in quantile_bins for edge in (bin_.low, bin_.high + 1)
        }
        boundaries = sorted((split_points | bin_edges) - {bins[-1].high + 1})
    return []


def build_histogram_query(relation: str, key: str, boundaries: Sequence[int]) -> str:
    """Build a subquery that returns the fields of `HistogramBin`. `key` must already be quoted."""
    binned_query = f"SELECT {key} AS row_key, {_build_bin_index_sql(key, boundaries)} AS key_cell FROM {relation} WHERE {key} IS NOT NULL"
    aggregates = (
        "MIN(row_key) AS low_key, MAX(row_key) AS high_key, COUNT(*) AS key_rows"
    )
    return f"(SELECT {aggregates} FROM ({binned_query}) numbered GROUP BY key_cell) key_cells"


def build_range_predicates(key: str, boundaries: Sequence[int]) -> list[str]:
    """Build one SQL predicate per range. Outer ranges are unbounded and null keys are included, so no row is missed."""
    inner_predicates = [
        f"{key} >= {low} AND {key} < {stop}"
        for low, stop in zip(boundaries, boundaries[1:])
    ]
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]


def _build_bin_index_sql(
    key: str, boundaries: Sequence[int], start_index: int = 0
) -> str:
    """Build a nested CASE expression that finds a key's bin index by binary search over the boundaries."""
    if not boundaries:
        return str(start_index)
    mid = len(boundaries) // 2
    lower_sql = _build_bin_index_sql(key, boundaries[:mid], start_index)
    upper_sql = _build_bin_index_sql(key, boundaries[mid + 1 :], start_index + mid + 1)
    return f"CASE WHEN {key} < {boundaries[mid]} THEN {lower_sql} ELSE {upper_sql} END"
