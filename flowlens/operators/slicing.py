"""Sample-based hot key detection and range partitioning of hot keys into task-sized slices.

A key is hot if its row count exceeds both a configured threshold and half the average partition size. This gives at
most two hot keys and eight slices per task, so the data collected to the driver does not grow with the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowlens.functions.times import EXACT_JSON_TIMES
from flowlens.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.flowlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLES_PER_HOT_KEY = 200
SLICES_PER_SHARE = 4
SAMPLES_PER_SLICE = 20
MAX_SLICES = 65_536


def build_slice_id(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cut_before: Column | None = None,
) -> Column | None:
    """Build a slice id column: 0 for regular keys, and a positive id that increases with `order` for hot keys.

    Returns None if no key is hot. Keys containing nulls are never hot. If `cut_before` is given, slices start only
    at rows that satisfy it, so the rows from one matching row up to the next stay in the same slice.
    """
    spark = df.sparkSession
    max_hot_keys = min(
        2 * get_shuffle_partitions(spark), MAX_SLICES // SLICES_PER_SHARE
    )
    hot_key_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sort_cols = [*keys, *order]
    key_hash = F.xxhash64(*keys)
    has_key = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))

    def sample_by_hash(fraction: float) -> DataFrame:
        # Unlike `DataFrame.sample`, a hash predicate is pushed down through aggregates and unions.
        return df.filter(
            has_key
            & (F.shiftrightunsigned(F.xxhash64(*sort_cols), 32) < fraction * 2**32)
        )

    sample_rate = min(1.0, SAMPLES_PER_HOT_KEY / hot_key_rows)
    counts = (
        sample_by_hash(sample_rate).select(key_hash.alias("key")).rollup("key").count()
    )
    estimated_sizes = {
        key: count / sample_rate
        for key, count in counts.orderBy(F.desc("count")).take(max_hot_keys + 1)
    }
    hot_key_threshold = max(hot_key_rows, estimated_sizes.pop(None, 0) / max_hot_keys)
    hot_key_hashes = [
        key for key, size in estimated_sizes.items() if size > hot_key_threshold
    ]
    if not hot_key_hashes:
        return None

    is_hot = has_key & key_hash.isin(hot_key_hashes)
    rows_per_slice = hot_key_threshold / SLICES_PER_SHARE
    sample_rate = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    can_split = F.lit(True) if cut_before is None else cut_before
    boundaries = _select_boundaries(
        sample_by_hash(sample_rate).filter(is_hot),
        sort_cols,
        can_split,
        step=max(1, int(rows_per_slice * sample_rate)),
    )
    return F.when(
        is_hot, 1 + _search_boundaries(df.select(sort_cols), boundaries)
    ).otherwise(0)


def _select_boundaries(
    sample: DataFrame, sort_cols: list[str], can_split: Column, step: int
) -> list[str]:
    """Return the JSON sort key of the first row satisfying `can_split` in each bucket of `step` sorted sample rows."""
    ranked = sample.select(*sort_cols, can_split.alias("_may_cut")).distinct()
    ranked = ranked.withColumn(
        "_rank", F.row_number().over(Window.orderBy(sort_cols))
    ).filter("_may_cut")
    boundary = F.min_by(
        F.to_json(F.struct(sort_cols), EXACT_JSON_TIMES), "_rank"
    ).alias("cut")
    return [
        row.cut
        for row in ranked.groupBy(F.floor(F.col("_rank") / step))
        .agg(boundary)
        .collect()
    ]


def _search_boundaries(sort_keys: DataFrame, boundaries: list[str]) -> Column:
    """Count the boundaries at or before each row's sort key, using binary search over a constant array."""
    sorted_boundaries = F.sort_array(
        F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(sort_keys.schema),
            EXACT_JSON_TIMES,
        )
    )
    sort_key = F.struct(sort_keys.columns)
    strides = F.array(
        [F.lit(2**power) for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance(offset: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, offset + stride - 1) <= sort_key, offset + stride
        ).otherwise(offset)

    return F.aggregate(strides, F.lit(0), advance)
