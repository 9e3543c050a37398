"""Column name resolution and casting to declared types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from flowlens.functions.text import to_timestamp, to_number
from flowlens.functions.times import EPOCH, timestamp_literal

NUMBER, DATE, LABEL = "NUMBER", "DATE", "LABEL"
COLUMN_TYPES = (NUMBER, DATE, LABEL)


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def resolve_column(columns: Sequence[str], name: object) -> str:
    """Resolve `name` to a single column, ignoring case and underscores: `requestId` matches `request_id`."""
    if name in columns:
        return name
    matches = [
        column
        for column in columns
        if isinstance(name, str) and _normalize_name(column) == _normalize_name(name)
    ]
    if len(matches) != 1:
        reason = "ambiguous" if matches else "unknown"
        raise ValueError(
            f"{reason} column {name!r}; the columns are {', '.join(columns)}"
        )
    return matches[0]


def validate_types(types: Mapping[str, str]) -> None:
    for name, declared_type in types.items():
        if declared_type not in COLUMN_TYPES:
            raise ValueError(
                f"column {name!r} has the type {declared_type!r}; use one of {', '.join(COLUMN_TYPES)}"
            )


def typed_projection(
    df: DataFrame, types: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Select `columns` (all by default) and cast those declared as `NUMBER`, `DATE` or `LABEL`.

    Undeclared columns are unchanged, and types declared for missing columns are ignored. Values that cannot
    be cast become null.
    """
    validate_types(types)
    declared_types = {
        _normalize_name(name): declared_type for name, declared_type in types.items()
    }
    selected_columns = (
        df.columns
        if columns is None
        else [resolve_column(df.columns, name) for name in columns]
    )
    return df.select(
        [
            _convert(
                F.col(f"`{name}`"),
                df.schema[name].dataType,
                declared_types.get(_normalize_name(name)),
            ).alias(name)
            for name in selected_columns
        ]
    )


def _convert(value: Column, source_type: DataType, declared_type: str | None) -> Column:
    if declared_type == LABEL:
        return value.cast("string")
    if declared_type == NUMBER and not isinstance(source_type, NumericType):
        return to_number(value.cast("string"))
    if declared_type == DATE and isinstance(source_type, DateType):
        return value.cast("timestamp_ntz")
    if declared_type == DATE and isinstance(source_type, IntegralType):
        return F.timestamp_add("MILLISECOND", value, timestamp_literal(EPOCH))
    if declared_type == DATE and not isinstance(
        source_type, (TimestampNTZType, TimestampType)
    ):
        return to_timestamp(value.cast("string"))
    return value
