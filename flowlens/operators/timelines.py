"""Skew-aware window functions that spread a hot key's rows across multiple tasks.

`Window.partitionBy(key)` sends all rows of a key to one task, and a runaway process instance or a very large log
file can account for a third of a table. A `Timeline` detects these keys by sampling and splits their rows into
contiguous slices. The window then runs per slice, and state is carried between slices by a second window over
one summary row per slice. Sampling only determines the slice boundaries; results are exact. All other keys
cost the same as with a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.operators.slicing import build_slice_id
from flowlens.storage.scratch import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be computed per slice.

    `local` evaluates the function within a slice. `summary` aggregates a slice to one value, given each row's
    sort key. `carried` computes a slice's carry-over value from the summaries of the key's slices, and
    `combine` merges that value with the local result.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(*columns: Column | str) -> Measure:
    """Build a measure for the previous row's `columns` as a struct; null for a key's first row."""
    row = F.struct(*columns)
    return Measure(
        local=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        carried=lambda summary, summary_window: F.lag(summary).over(summary_window),
        combine=F.coalesce,
    )


def lead(*columns: Column | str) -> Measure:
    """Build a measure for the next row's `columns` as a struct; null for a key's last row."""
    row = F.struct(*columns)
    return Measure(
        local=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        carried=lambda summary, summary_window: F.lead(summary).over(summary_window),
        combine=F.coalesce,
    )


def _running_aggregate(
    aggregate: Callable, combine: Callable, value: Column, include_row: bool = True
) -> Measure:
    frame_end = 0 if include_row else -1
    return Measure(
        local=lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
        summary=lambda sort_key: aggregate(value),
        carried=lambda summary, summary_window: aggregate(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column) -> Measure:
    """Build a measure for the running sum of `value`, including the current row."""
    return _running_aggregate(
        F.sum, lambda local, carried: F.coalesce(local + carried, local, carried), value
    )


def running_max(value: Column, include_row: bool = True) -> Measure:
    """Build a measure for the running maximum of `value`, ignoring nulls."""
    return _running_aggregate(F.max, F.greatest, value, include_row)


def running_min(value: Column, include_row: bool = True) -> Measure:
    """Build a measure for the running minimum of `value`, ignoring nulls."""
    return _running_aggregate(F.min, F.least, value, include_row)


def row_number() -> Measure:
    """Build a measure for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def total(value: Column) -> Measure:
    """Build a measure for the sum of `value` over all rows of each key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Measure(
        local=lambda window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, summary_window: F.sum(summary).over(
            summary_window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


class Timeline:
    """A skew-aware window partitioned by `keys` and sorted ascending by `order`, which must be unique within a key.

    The constructor samples `df`, which triggers a Spark job. Pass the cheapest DataFrame that has the key and
    order columns: the timeline can be applied to any DataFrame with these columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._slice_number = build_slice_id(df, self.keys, self.order)

    @property
    def is_sliced(self) -> bool:
        return self._slice_number is not None

    def prepare(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if there are hot keys, since `annotate` then reads it twice."""
        return materialize(df) if self.is_sliced else df

    def annotate(
        self, df: DataFrame, also_by: Sequence[str] = (), **measures: Measure
    ) -> DataFrame:
        """Add one column per measure. `also_by` lists additional partition columns, which must be non-null.

        The result may include the helper column `SLICE`, so that subsequent calls avoid another shuffle.
        """
        keys = [*self.keys, *also_by]
        if not self.is_sliced:
            window = Window.partitionBy(*keys).orderBy(*self.order)
            return df.withColumns(
                {name: measure.local(window) for name, measure in measures.items()}
            )

        sliced = df if SLICE in df.columns else df.withColumn(SLICE, self._slice_number)
        window = Window.partitionBy(*keys, SLICE).orderBy(*self.order)
        joined = sliced.join(
            self._carried(sliced, keys, measures), [*keys, SLICE], "left"
        )
        return joined.withColumns(
            {
                name: measure.combine(measure.local(window), F.col(f"_carried.{name}"))
                for name, measure in measures.items()
            }
        ).drop("_carried")

    def join_text(self, df: DataFrame, text_col: str, separator: str) -> DataFrame:
        """Concatenate `text_col` in order, returning one row per key. Hot keys are pre-aggregated per slice."""

        def concat_ordered(*order: str) -> Column:
            return F.array_join(
                F.sort_array(F.collect_list(F.struct(*order, text_col)))[text_col],
                separator,
            ).alias(text_col)

        if not self.is_sliced:
            return df.groupBy(self.keys).agg(concat_ordered(*self.order))
        slice_texts = (
            df.withColumn(SLICE, self._slice_number)
            .groupBy(*self.keys, SLICE)
            .agg(concat_ordered(*self.order))
        )
        return slice_texts.groupBy(self.keys).agg(concat_ordered(SLICE))

    def _carried(
        self, sliced: DataFrame, keys: list[str], measures: dict[str, Measure]
    ) -> DataFrame:
        """Return one row per hot key slice, with each measure's carry-over value from the key's other slices."""
        sort_key = F.struct(*self.order)
        summaries = (
            sliced.filter(F.col(SLICE) > 0)
            .groupBy(*keys, SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        summary_window = Window.partitionBy(*keys).orderBy(SLICE)
        carried = [
            measure.carried(F.col(name), summary_window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(*keys, SLICE, F.struct(*carried).alias("_carried"))
