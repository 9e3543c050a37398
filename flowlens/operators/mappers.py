"""Format query results for clients as positional JSON arrays, as JSON records, or with a custom mapper."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flowlens.functions.times import epoch_micros, floor_millis
from flowlens.operators.projection import resolve_column

Mapper = Callable[[DataFrame], DataFrame]

LINE = "line"
POSITIONAL = "RawList"
RECORDS = "Records"
TASK_EVENTS = "TaskEvents"

# Client-facing task event schema. `logTime` is in epoch milliseconds.
TASK_EVENT_RECORD = StructType(
    [
        StructField("taskId", LongType()),
        StructField("id", LongType()),
        StructField("logTime", LongType()),
        StructField("type", StringType()),
        StructField("value", StringType()),
        StructField("userId", StringType()),
    ]
)


def positional_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row to a `line` containing a JSON array of its values in column order.

    Numbers are written as doubles, so IDs above 2**53 lose precision. Timestamps become epoch milliseconds, and
    nulls keep their position in the array.
    """
    elements = []
    for field in rows.schema:
        value = _to_client_value(F.col(f"`{field.name}`"), field.dataType)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            elements.append(F.to_variant_object(value))
        else:
            elements.append(
                (
                    value.cast("double")
                    if isinstance(field.dataType, NumericType)
                    else value
                ).cast("variant")
            )
    return rows.select(F.to_json(F.array(elements)).alias(LINE))


def parse_positional(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse positional lines with the given source schema into client-facing columns, followed by the raw `line`."""
    parsed_df = lines_df.select(LINE, F.parse_json(LINE).alias("cells"))
    columns = []
    for index, field in enumerate(schema):
        dtype = (
            DoubleType()
            if isinstance(field.dataType, NumericType)
            else _client_type(field.dataType)
        )
        columns.append(
            F.variant_get("cells", f"$[{index}]", "variant")
            .cast(dtype)
            .alias(field.name)
        )
    return parsed_df.select(*columns, LINE)


def to_records(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Select the fields of `schema` by name, ignoring case and underscores. Defaults to all columns in camelCase."""
    if schema is None:
        schema = StructType(
            [
                StructField(_camel_case(c.name), _client_type(c.dataType))
                for c in rows.schema
            ]
        )
    columns = []
    for field in schema.toNullable():
        source = rows.schema[resolve_column(rows.columns, field.name)]
        columns.append(
            _to_client_value(F.col(f"`{source.name}`"), source.dataType)
            .cast(field.dataType)
            .alias(field.name)
        )
    return rows.select(columns)


def record_lines(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Serialize each record from `to_records` to a `line` containing a JSON object, including null fields."""
    return to_records(rows, schema).select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(LINE)
    )


def as_lines(mapped_df: DataFrame) -> DataFrame:
    """Serialize a mapper's output as JSON records, unless it is already a single `line` column."""
    return mapped_df if mapped_df.columns == [LINE] else record_lines(mapped_df)


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    return lines_df.select(
        F.inline(F.array(F.from_json(LINE, schema, {"mode": "FAILFAST"})))
    )


class Mappers:
    """Registry of named result mappers: `RawList`, `Records`, `TaskEvents` and any user-registered mappers."""

    def __init__(self) -> None:
        self._mappers: dict[str, Mapper] = {
            POSITIONAL: positional_lines,
            RECORDS: record_lines,
            TASK_EVENTS: lambda rows: record_lines(rows, TASK_EVENT_RECORD),
        }

    def register(self, name: str, mapper: Mapper) -> "Mappers":
        if self._mappers.get(name, mapper) is not mapper:
            raise ValueError(f"a mapper named {name!r} is already registered")
        self._mappers[name] = mapper
        return self

    def names(self) -> list[str]:
        return sorted(self._mappers)

    def get(self, name: str) -> Mapper:
        if name not in self._mappers:
            raise ValueError(
                f"unknown mapper {name!r}; the mappers are {', '.join(self.names())}"
            )
        return self._mappers[name]

    def apply(self, name: str, rows: DataFrame) -> DataFrame:
        if not isinstance(rows, DataFrame):
            raise TypeError(f"a mapper takes a DataFrame, not {type(rows).__name__}")
        return rows.transform(self.get(name))


# Registry used by the jobs. Register a custom mapper here before running a job that refers to it by name.
MAPPERS = Mappers()


def _camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word[:1].upper() + word[1:] for word in rest)


def _to_client_value(value: Column, dtype: DataType) -> Column:
    """Recursively convert all dates and timestamps in `value` to epoch milliseconds."""
    if isinstance(dtype, TimestampType):
        return F.unix_millis(value)
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return floor_millis(epoch_micros(value.cast("timestamp_ntz")))
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: _to_client_value(element, dtype.elementType)
        )
    if isinstance(dtype, MapType):
        return F.transform_values(
            value, lambda _, map_value: _to_client_value(map_value, dtype.valueType)
        )
    if isinstance(dtype, StructType):
        fields = [
            _to_client_value(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return F.when(value.isNotNull(), F.struct(fields))
    return value


def _client_type(dtype: DataType) -> DataType:
    """Return the data type that `_to_client_value` produces for `dtype`."""
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return LongType()
    if isinstance(dtype, ArrayType):
        return ArrayType(_client_type(dtype.elementType))
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, _client_type(dtype.valueType))
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(field.name, _client_type(field.dataType)) for field in dtype]
        )
    return dtype
