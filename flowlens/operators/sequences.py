"""Operators over ordered rows: runs, bursts, as-of lookups and medians. Each splits hot keys with a `Timeline`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import MICROS_PER_SECOND, micros_between
from flowlens.operators.timelines import (
    Measure,
    Timeline,
    lead,
    lag,
    row_number,
    running_max,
    running_sum,
    total,
)


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: str, value_col: str, time_col: str
) -> DataFrame:
    """Return the first row of each run of consecutive rows with the same `value_col`, using null-safe equality.

    Adds `run_length` and `next_time`, the start time of the key's next run (null for its last run).
    """
    timeline = Timeline(df, keys, [order])
    numbered = timeline.annotate(
        df, _before=lag(value_col), _place=row_number(), _rows=total(F.lit(1))
    )
    run_starts = numbered.filter(
        F.col("_before").isNull()
        | ~F.col("_before")[value_col].eqNullSafe(F.col(value_col))
    )
    runs = timeline.annotate(run_starts, _next=lead("_place", time_col))
    run_length = F.coalesce("_next._place", F.col("_rows") + 1) - F.col("_place")
    return runs.select(
        *df.columns,
        run_length.alias("run_length"),
        F.col("_next")[time_col].alias("next_time"),
    )


def mark_bursts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], max_gap_seconds: float
) -> DataFrame:
    """Sessionize rows into bursts and add `burst_start`, the start time of each row's burst.

    The first column of `order` is the timestamp. A burst continues while the gap between consecutive rows is at most
    `max_gap_seconds`.
    """
    time_col = order[0]
    timeline = Timeline(df, keys, order)
    gap_micros = micros_between(F.col("_before")[time_col], time_col)
    is_burst_start = gap_micros.isNull() | (
        gap_micros > max_gap_seconds * MICROS_PER_SECOND
    )
    with_previous = timeline.annotate(df, _before=lag(time_col))
    sessionized = timeline.annotate(
        with_previous, burst_start=running_max(F.when(is_burst_start, F.col(time_col)))
    )
    return sessionized.select(*df.columns, "burst_start")


def max_as_of(
    df: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add the maximum `value_col` among the key's facts at or before each row's `time_col`, or null if none exist.

    Both inputs must contain `keys` and `time_col`. They are unioned into one timeline rather than joined, so cost
    scales with the sum of their sizes instead of the product. Rows with a null timestamp match no facts.
    """
    return _aggregate_as_of(
        df, facts, keys, time_col, {value_col: running_max(F.col(value_col))}
    )


def sum_as_of(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the as-of sum of each of `value_cols`, matching facts as in `max_as_of`."""
    return _aggregate_as_of(
        df,
        facts,
        keys,
        time_col,
        {name: running_sum(F.col(name)) for name in value_cols},
    )


def _aggregate_as_of(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: dict[str, Measure],
) -> DataFrame:
    valid_facts = facts.select(*keys, time_col, *measures).dropna(
        subset=[*keys, time_col]
    )
    combined = df.withColumns(
        {"_asks": F.lit(True), "_tie": F.xxhash64(*df.columns)}
    ).unionByName(
        valid_facts.withColumns({"_asks": F.lit(False), "_tie": F.xxhash64(*measures)}),
        allowMissingColumns=True,
    )
    aliased_measures = {f"_{name}": measure for name, measure in measures.items()}
    annotated = Timeline(combined, keys, [time_col, "_asks", "_tie"]).annotate(
        combined, **aliased_measures
    )
    return annotated.filter("_asks").select(
        *df.columns, *(F.col(f"_{name}").alias(name) for name in measures)
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute `(keys, median)` from one row per key and non-null value, with its frequency in `weight_col`.

    Uses a sort and cumulative counts because Spark's `median` holds all distinct values of a key in one task's memory.
    """
    cumulative = Timeline(counts, keys, [value_col]).annotate(
        counts, _up_to=running_sum(F.col(weight_col)), _all=total(F.col(weight_col))
    )
    preceding_weight = F.col("_up_to") - F.col(weight_col)
    median_rows = cumulative.filter(
        (2 * F.col("_up_to") >= F.col("_all")) & (2 * preceding_weight <= F.col("_all"))
    )
    return median_rows.groupBy(*keys).agg(F.avg(value_col).alias("median"))
