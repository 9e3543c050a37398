"""Keyset (cursor-based) pagination.

A cursor encodes a row's sort values. The next page is a top-k over the rows that sort at or after those values, so
its cost is independent of page depth, its predicate is pushed down to the scan, and earlier inserts do not shift it.
Duplicate rows tie on all sort values, so a cursor also tracks how many of them have already been returned.

Deep pages requested by number use the same predicates. A sample provides lower and upper bounds, one scan counts the
rows before the lower bound, and only the rows within the bounds are kept and sorted (Floyd and Rivest, 1975).
"""

import base64
import hashlib
import json
import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, TimestampType

from flowlens.operators import paging
from flowlens.operators.paging import DEFAULT_PAGE_SIZE, SortKey
from flowlens.storage.scratch import materialize

CURSOR = "cursor"
START_CURSOR = ""
# Safety margin between the page and its sampled bounds, in standard deviations of a sampled rank.
MARGIN = 4


def get_page_after_cursor(
    df: DataFrame,
    keys: Sequence[SortKey],
    cursor: str = START_CURSOR,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the sorted page after `cursor`, adding each row's `position` in the page and its own `cursor`.

    Rows that tie on all `keys` must be exact duplicates. Raises `ValueError` for a cursor from another sort order.
    """
    key_types = _get_sort_key_types(df, keys)
    signature = hashlib.sha256(
        repr([tuple(key) for key in keys] + key_types).encode()
    ).hexdigest()[:12]
    is_tied, served_count, offset = F.lit(False), 0, 0
    if cursor != START_CURSOR:
        serialized_values, served_count = _decode_cursor(cursor, signature)
        values = [
            _from_text(text, dtype) for text, dtype in zip(serialized_values, key_types)
        ]
        is_tied = _equals_sort_values(keys, values)
        is_after = _sorts_after(keys, values)
        if served_count + page_size <= paging.MAX_TOP_K:
            df = df.filter(is_tied | is_after)
            offset = served_count
        else:
            remaining_ties = max(df.filter(is_tied).count() - served_count, 0)
            df = (
                df.filter(is_tied)
                .limit(min(remaining_ties, page_size))
                .union(df.filter(is_after))
            )

    page_df = paging.get_page_at_offset(
        df, [key.order() for key in keys], offset, page_size
    )
    tie_rank = F.row_number().over(
        Window.partitionBy([key.column for key in keys]).orderBy("position")
    )
    payload = F.struct(
        F.lit(signature).alias("order"),
        F.array(
            [_to_text(F.col(key.column), dtype) for key, dtype in zip(keys, key_types)]
        ).alias("values"),
        (tie_rank + F.when(is_tied, served_count).otherwise(0).cast("long")).alias(
            "served"
        ),
    )
    encoded_cursor = F.translate(
        F.base64(F.to_json(payload).cast("binary")), "+/\r\n", "-_"
    )
    return page_df.withColumn(CURSOR, encoded_cursor).orderBy("position")


def get_page_by_number(
    df: DataFrame,
    keys: Sequence[SortKey],
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one sorted page, adding each row's `position` in the page.

    A deep page takes two scans, then processes about a twelfth of the preceding rows. The result is exact for any
    sample: it falls back to a full sort if the sampled bounds miss the page or a key is an array or struct.
    """
    paging.validate_page(page, page_size)
    offset = page * page_size
    is_seekable = all(
        isinstance(dtype, AtomicType) for dtype in _get_sort_key_types(df, keys)
    )
    while is_seekable and offset + page_size > paging.MAX_TOP_K:
        df, skipped_count = _narrow_to_rank_range(df, keys, offset, offset + page_size)
        offset -= skipped_count
        if skipped_count <= offset:
            break
    return paging.get_page_at_offset(
        df, [key.order() for key in keys], offset, page_size
    )


def _narrow_to_rank_range(
    df: DataFrame, keys: Sequence[SortKey], start: int, stop: int
) -> tuple[DataFrame, int]:
    """Return a contiguous range of rows covering ranks `start` to `stop`, and the number of rows before that range."""
    fraction = paging.MAX_TOP_K / stop
    margin = MARGIN * math.sqrt(paging.MAX_TOP_K)
    first = math.floor(start * fraction - margin)
    last = math.ceil(stop * fraction + margin)
    lower, upper = _get_sort_values_at_ranks(
        df.sample(fraction, seed=0), keys, first, last
    )
    is_before = (
        F.lit(False)
        if lower is None
        else ~(_equals_sort_values(keys, lower) | _sorts_after(keys, lower))
    )
    is_after = F.lit(False) if upper is None else _sorts_after(keys, upper)
    metrics = Observation()
    observed_df = df.filter(~is_after).observe(
        metrics, F.count_if(is_before).alias("early"), F.count("*").alias("reached")
    )
    range_df = materialize(observed_df.filter(~is_before))
    # Spark reports no metrics for a DataFrame that it knows is empty.
    range_start = metrics.get.get("early", 0)
    range_stop = metrics.get.get("reached", 0)
    return (
        (range_df, range_start)
        if range_start <= start and (upper is None or range_stop >= stop)
        else (df, 0)
    )


def _get_sort_values_at_ranks(
    df: DataFrame, keys: Sequence[SortKey], first: int, last: int
) -> list[list[Column] | None]:
    """Return the sort values at the highest rank up to `first` and at rank `last`. Ranks are zero-based."""
    order = [key.order() for key in keys]
    key_types = _get_sort_key_types(df, keys)
    serialized_values = F.array(
        [_to_text(F.col(key.column), dtype) for key, dtype in zip(keys, key_types)]
    )
    rank = F.row_number().over(Window.orderBy(*order)) - 1
    ranked_df = (
        df.orderBy(*order)
        .limit(last + 1)
        .select(serialized_values.alias("texts"), rank.alias("rank"))
    )
    bounds_df = ranked_df.select(
        [
            F.max_by("texts", F.expr(f"if(rank {comparison}, rank, NULL)"))
            for comparison in (f"<= {first}", f"= {last}")
        ]
    )
    return [
        bound and [_from_text(text, dtype) for text, dtype in zip(bound, key_types)]
        for bound in bounds_df.first()
    ]


def _get_sort_key_types(df: DataFrame, keys: Sequence[SortKey]) -> list[DataType]:
    return [field.dataType for field in df.select([key.column for key in keys]).schema]


def _equals_sort_values(keys: Sequence[SortKey], values: Sequence[Column]) -> Column:
    return reduce(
        operator.and_,
        (F.col(key.column).eqNullSafe(value) for key, value in zip(keys, values)),
    )


def _sorts_after(keys: Sequence[SortKey], values: Sequence[Column]) -> Column:
    """Build a predicate for rows that sort after the given values. Nulls sort last in both directions."""
    predicate = F.lit(False)
    for key, value in reversed(list(zip(keys, values))):
        column = F.col(key.column)
        is_after = value.isNotNull() & (
            (column > value if key.ascending else column < value) | column.isNull()
        )
        predicate = is_after | (column.eqNullSafe(value) & predicate)
    return predicate


def _decode_cursor(cursor: str, signature: str) -> tuple[list[str | None], int]:
    try:
        payload = json.loads(base64.urlsafe_b64decode(cursor))
        if payload["order"] == signature and payload["served"] > 0:
            return payload["values"], payload["served"]
    except (ValueError, KeyError, TypeError):
        pass
    raise ValueError(f"{cursor!r} is no cursor of this sort order")


def _to_text(value: Column, kind: DataType) -> Column:
    if isinstance(kind, BinaryType):
        return F.hex(value)
    return (F.unix_micros(value) if isinstance(kind, TimestampType) else value).cast(
        "string"
    )


def _from_text(text: str | None, kind: DataType) -> Column:
    value = F.lit(text).cast("string")
    if isinstance(kind, BinaryType):
        return F.unhex(value)
    return (
        F.timestamp_micros(value.cast("long"))
        if isinstance(kind, TimestampType)
        else value.cast(kind)
    )
