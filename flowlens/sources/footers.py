"""Read the schema of every file in a Parquet table from the file footers, on the executors."""

import json
import re
import sys
from collections.abc import Collection
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from flowlens.session import run_in_parallel
from flowlens.storage.direct import DirectAccessError, direct_access, get_relative_path

# Serialize this module's code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = ("path", "modificationTime", "length", "content")
FILE_BATCH_SIZE = 1000


def read_file_schemas(
    spark: SparkSession, path: str, columns: Collection[str]
) -> dict[str, StructType]:
    """Return each distinct file schema for the lowercase `columns`, keyed by the URI of one file that has it.

    The table's partition columns are included in every schema. Any path that Spark can open is supported, but one
    without `direct_access` requires a small Spark job per file.
    """
    files = spark.read.format("binaryFile").load(path)
    partition_fields = [
        column for column in files.schema if column.name not in FILE_COLUMNS
    ]
    uris = files.select(F.col("_metadata.file_path").alias("uri"))
    try:
        uri_by_schema = _read_schemas_with_pyarrow(uris, path, columns)
    except DirectAccessError:
        uri_by_schema = _read_schemas_with_spark(uris, columns)
    schemas = {
        uri: StructType.fromJson(json.loads(schema_json))
        for schema_json, uri in uri_by_schema.items()
    }
    return {
        uri: StructType([*schema, *partition_fields])
        for uri, schema in sorted(schemas.items())
    }


def _read_schemas_with_pyarrow(
    uris: DataFrame, path: str, columns: Collection[str]
) -> dict[str, str]:
    filesystem, root = direct_access(uris.sparkSession, path)

    def read_schema_json(relative_paths: pa.Array) -> pa.Array:
        schemas = (
            _read_file_schema(filesystem, root + name, columns)
            for name in relative_paths.to_pylist()
        )
        return pa.array([schema.json() for schema in schemas], pa.string())

    schema_json = F.arrow_udf(read_schema_json, "string")(
        get_relative_path(uris.sparkSession, path, F.col("uri"))
    )
    return dict(
        uris.withColumn("schema", schema_json)
        .groupBy("schema")
        .agg(F.min("uri"))
        .collect()
    )


def _read_schemas_with_spark(
    uris: DataFrame, columns: Collection[str]
) -> dict[str, str]:
    spark, uri_by_schema = uris.sparkSession, {}

    def read_schema_json(uri: str) -> str:
        file_schema = spark.read.parquet(
            re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", unquote(uri))
        ).schema
        return StructType(
            [column for column in file_schema if column.name.lower() in columns]
        ).json()

    uri_iterator = (row.uri for row in uris.toLocalIterator())
    while batch := list(islice(uri_iterator, FILE_BATCH_SIZE)):
        uri_by_schema.update(
            zip(run_in_parallel(spark, read_schema_json, batch), batch)
        )
    return uri_by_schema


def _read_file_schema(
    filesystem: FileSystem, name: str, columns: Collection[str]
) -> StructType:
    arrow_types = {
        field.name.lower(): field.type
        for field in pq.read_schema(name, filesystem=filesystem)
    }
    return StructType(
        [
            StructField(column, _to_spark_type(arrow_types[column]))
            for column in columns
            if column in arrow_types
        ]
    )


def _to_spark_type(kind: pa.DataType) -> DataType:
    try:
        return from_arrow_type(kind, prefer_timestamp_ntz=True)
    except PySparkTypeError:
        return NullType()
