"""Table profiling: column statistics and hot key detection."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The count error of a frequent-items sketch that tracks k keys is less than this factor * row count / k.
SKETCH_ERROR_FACTOR = 3.5
SKETCH_MERGE_GROUPS = 512


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def compute_column_stats(table: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and (for strings) character count, in a single scan."""
    column_stats = []
    for field in df.schema:
        is_string = isinstance(field.dataType, StringType)
        char_count = (
            F.zeroifnull(F.sum(F.length(field.name)))
            if is_string
            else F.lit(None).cast("long")
        )
        column_stats.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(field.name)).alias("null_count"),
                char_count.alias("char_count"),
            )
        )
    return df.agg(F.array(column_stats).alias("counts")).select(F.inline("counts"))


def find_hot_keys(table: str, df: DataFrame, key: str, share: float) -> DataFrame:
    """Find hot keys with a frequent-items sketch, in a single scan and without shuffling by key.

    Reports every key with at least `share` of the rows, and no key with less than half that share.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(f"the share must lie between 0.001 and 1, not {share}")
    tolerance = share / 4
    max_tracked = F.lit(int(SKETCH_ERROR_FACTOR / tolerance) + 1)
    top_k = F.lit(int(2 / share))
    # Each input partition builds a sketch. Merge them in two stages so that no single task has to read them all.
    partial_sketches = (
        df.filter(F.col(key).isNotNull())
        .withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_GROUPS))
        )
        .groupBy(F.lit(table).alias("source"), "merger")
        .agg(
            F.call_function("approx_top_k_accumulate", key, max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    frequent_items = partial_sketches.groupBy("source").agg(
        F.call_function("approx_top_k_estimate", sketch, top_k).alias("frequent"),
        F.sum("rows").alias("source_rows"),
    )
    return (
        frequent_items.select("source", "source_rows", F.inline("frequent"))
        .filter(F.col("count") >= (share - tolerance) * F.col("source_rows"))
        .select(
            "source",
            F.col("item").cast("string").alias("hot_key"),
            F.col("count").alias("estimated_rows"),
            "source_rows",
        )
    )
