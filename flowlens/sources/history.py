"""Read the input tables from a folder of Parquet extracts or from a server's database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from flowlens.functions.times import to_timestamp_ntz
from flowlens.session import apply_defaults
from flowlens.sources.footers import read_file_schemas
from flowlens.sources.key_ranges import (
    HistogramBin,
    build_histogram_query,
    compute_range_boundaries,
    build_range_predicates,
)
from flowlens.sources.schemas import get_schema
from flowlens.storage.tables import StoredTable

# Types that can be cast losslessly to each declared type.
NARROWER_TYPES = {
    LongType: (IntegerType, ShortType, ByteType),
    IntegerType: (ShortType, ByteType),
    StringType: (VarcharType, CharType),
}
# Some databases store integers as decimals with scale 0 and up to this precision.
INTEGER_DIGITS = {LongType: 19, IntegerType: 10}


class SchemaError(ValueError):
    """A declared column is missing from a source table or has an incompatible type."""


@dataclass(frozen=True)
class Database:
    """A JDBC source. The JDBC driver jar must be on Spark's classpath.

    `relations` maps each input table name to a database table, or to a parenthesized, aliased subquery
    that renames its columns. `options` are passed to Spark's JDBC reader, for example `user` and `password`.
    """

    url: str = field(repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the raw table in up to `connections` balanced range partitions on its first declared long column."""
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
            "url": self.url,
            "dbtable": self.relations.get(table, table),
        }
        unpartitioned_df = spark.read.format("jdbc").options(**options).load()
        validate_schema(unpartitioned_df.schema, table)
        declared_key = next(
            (
                column.name
                for column in get_schema(table)
                if column.dataType == LongType()
            ),
            None,
        )
        if declared_key is None:
            return unpartitioned_df
        partition_key = next(
            name for name in unpartitioned_df.columns if name.lower() == declared_key
        )
        quoted_key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(partition_key)

        def fetch_histogram(boundaries: list[int]) -> list[HistogramBin]:
            histogram_options = {
                **options,
                "dbtable": build_histogram_query(
                    options["dbtable"], quoted_key, boundaries
                ),
            }
            return [
                HistogramBin(*map(int, row))
                for row in spark.read.format("jdbc")
                .options(**histogram_options)
                .load()
                .collect()
            ]

        if not (
            boundaries := compute_range_boundaries(fetch_histogram, self.connections)
        ):
            return unpartitioned_df
        predicates = build_range_predicates(quoted_key, boundaries)
        return spark.read.options(**options).jdbc(
            self.url, options["dbtable"], predicates=predicates
        )


Source = str | Database


def is_database(source: Source) -> bool:
    return isinstance(source, Database) or source.startswith("jdbc:")


def read_table(
    spark: SparkSession, source: Source, table: str, verify: bool = False
) -> DataFrame:
    """Read one input table with its declared schema.

    `source` is a folder containing `<table>.parquet`, the output folder of an import, a JDBC URL or a
    `Database`. A missing Parquet column is read as nulls; `verify` raises `SchemaError` instead, at the cost of
    reading every file's footer. Database tables are always validated.
    """
    apply_defaults(spark)
    schema = get_schema(table)
    if is_database(source):
        df = (Database(source) if isinstance(source, str) else source).scan(
            spark, table
        )
        df = df.withColumns(
            {
                name: to_timestamp_ntz(name)
                for name, dtype in df.dtypes
                if dtype == "timestamp"
            }
        )
        return df.select(
            [
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in schema
            ]
        )
    imported_table = StoredTable(spark, f"{source}/{table}")
    if imported_table.exists():
        return imported_table.read().select(schema.names)
    path = f"{source}/{table}.parquet"
    if verify:
        for file, file_schema in read_file_schemas(spark, path, schema.names).items():
            validate_schema(file_schema, table, file)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def validate_schema(
    actual_schema: StructType, table: str, file: str | None = None
) -> None:
    """Raise `SchemaError` if a declared column of `table` is missing or incompatible. Extra columns are ignored."""
    actual_types = {column.name.lower(): column.dataType for column in actual_schema}
    errors = []
    for column in get_schema(table):
        actual = actual_types.get(column.name)
        if actual is None:
            errors.append(f"{column.name} is missing")
        elif not _is_compatible_type(actual, column.dataType):
            errors.append(
                f"{column.name} is {actual.simpleString()}, not {column.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"table {table}{f' in {file}' if file else ''}: {'; '.join(errors)}"
        )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(actual, DecimalType):
        return actual.scale == 0 and actual.precision <= INTEGER_DIGITS.get(
            type(declared), 0
        )
    if isinstance(actual, TimestampType):
        return isinstance(declared, TimestampNTZType)
    return actual == declared or isinstance(
        actual, NARROWER_TYPES.get(type(declared), ())
    )
