"""Reduce a change history to its latest state. Each reduction is a single aggregation with a map-side combine."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(
    history: DataFrame, keys: Sequence[str], order: str = "id"
) -> DataFrame:
    """Return the row with the highest `order` per key, preserving nulls. Tied rows must be exact duplicates."""
    value_columns = [
        name for name in history.columns if name not in keys and name != order
    ]
    latest_df = history.groupBy(*keys).agg(
        F.max(order).alias(order),
        *(F.max_by(name, order).alias(name) for name in value_columns)
    )
    return latest_df.select(history.columns)


def pivot_latest_variables(
    history: DataFrame,
    key: str,
    name_column: str,
    column_mapping: Mapping[str, str],
    id_suffix: str | None = None,
    all_keys: bool = False,
) -> DataFrame:
    """Pivot the latest `value` of each requested variable into a column, returning one row per `key`.

    `column_mapping` maps variable names to column names. Keys with none of those variables are omitted unless
    `all_keys` is set. With `id_suffix`, each variable also gets a suffixed column with the `id` of its latest write.
    """
    filtered_df = (
        history
        if all_keys
        else history.filter(F.col(name_column).isin(list(column_mapping)))
    )
    agg_exprs = []
    for variable, column in column_mapping.items():
        write_id = F.when(F.col(name_column) == variable, F.col("id"))
        agg_exprs.append(F.max_by("value", write_id).alias(column))
        if id_suffix:
            agg_exprs.append(F.max(write_id).alias(column + id_suffix))
    return (
        filtered_df.groupBy(key).agg(*agg_exprs)
        if agg_exprs
        else filtered_df.select(key).distinct()
    )
