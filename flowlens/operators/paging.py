"""Sorting, top-k and pagination. Nulls sort last in both directions, and tie-breakers keep pages deterministic."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import get_shuffle_partitions
from flowlens.storage.scratch import checkpoint

DEFAULT_PAGE_SIZE = 10
MAX_MERGED_PARTITIONS = 64
# Pages within this many rows use a top-k, which is merged in one task. Deeper pages use distributed row numbering.
MAX_TOP_K = 10_000


class SortKey(NamedTuple):
    column: str
    ascending: bool = True

    def order(self) -> Column:
        return (
            F.asc_nulls_last(self.column)
            if self.ascending
            else F.desc_nulls_last(self.column)
        )


def sort_keys(
    order_by: str | None, ascending: bool = True, tiebreak: Sequence[str | SortKey] = ()
) -> list[SortKey]:
    """Return the `order_by` sort key followed by the tie-breakers. Tie-breakers given as strings sort ascending."""
    leading_keys = [] if order_by is None else [SortKey(order_by, ascending)]
    return leading_keys + [
        SortKey(key) if isinstance(key, str) else key for key in tiebreak
    ]


def sort_order(
    order_by: str | None, ascending: bool = True, tiebreak: Sequence[str | SortKey] = ()
) -> list[Column]:
    """Return the keys from `sort_keys` as sort expressions."""
    return [key.order() for key in sort_keys(order_by, ascending, tiebreak)]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, with their zero-based `position`.

    Spark applies a small limit within each input partition before the shuffle, so hot keys shuffle few rows. A larger
    limit is first applied per key and salt bucket, with fewer buckets in each round.
    """
    spark = df.sparkSession
    is_small_limit = limit <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_salts = 1 if is_small_limit else get_shuffle_partitions(spark)
    while num_salts > 1:
        salted_df = df.withColumn(
            "_share", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
        )
        df = _rank_and_limit(salted_df, [*keys, "_share"], order, limit).select(
            df.columns
        )
        num_salts //= MAX_MERGED_PARTITIONS
    return _rank_and_limit(df, keys, order, limit)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    ranked_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position") - 1
    )


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Assign global zero-based row numbers in sort order, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered per partition. The result is checkpointed because the sampled
    range boundaries would change on recomputation. Each partition is then offset by the number of preceding rows.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    last_row_number = F.sum("_rows").over(Window.orderBy("_range")) - 1
    # Safe to broadcast: there is one row per shuffle partition, regardless of data size.
    offsets_df = F.broadcast(
        stats_df.select("_range", (last_row_number - F.col("_last")).alias("_shift"))
    )
    numbered_df = partitioned_df.join(offsets_df, "_range").select(
        (F.col("_serial") + F.col("_shift")).alias(name), "*"
    )
    return numbered_df.drop("_range", "_serial", "_shift")


def page_and_position(row_no: Column, page_size: int) -> list[Column]:
    """Derive the `page` and `position` columns from a row number. All three are zero-based."""
    validate_page(0, page_size)
    size = F.lit(page_size)
    return [
        F.call_function("div", row_no, size).alias("page"),
        F.pmod(row_no, size).cast("int").alias("position"),
    ]


def all_pages(
    df: DataFrame, order: Sequence[Column], page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return every row with its `page` number and its `position` in that page."""
    return number_rows(df, order, "_row_no").select(
        *page_and_position(F.col("_row_no"), page_size), *df.columns
    )


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one sorted page, adding each row's `position` in the page."""
    validate_page(page, page_size)
    return get_page_at_offset(df, order, page * page_size, page_size)


def get_page_at_offset(
    df: DataFrame, order: Sequence[Column], offset: int, page_size: int
) -> DataFrame:
    """Return one sorted page, skipping the first `offset` rows."""
    validate_page(0, page_size)
    if offset + page_size > MAX_TOP_K:
        position = F.col("_row_no") - offset
        page_df = number_rows(df, order, "_row_no").filter(
            position.between(0, page_size - 1)
        )
        return (
            page_df.select(position.cast("int").alias("position"), "*")
            .drop("_row_no")
            .orderBy("position")
        )
    page_df = df.orderBy(*order).offset(offset).limit(page_size)
    return page_df.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).alias("position"), "*"
    )


def validate_page(page: int, page_size: int) -> None:
    if page < 0 or page_size < 1:
        raise ValueError(
            f"pages count from 0 and hold at least one row, not page {page} of size {page_size}"
        )
