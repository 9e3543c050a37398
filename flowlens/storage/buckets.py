"""Parquet folders bucketed and sorted by a key, so that joins and aggregations on that key avoid a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.storage.files import Folder


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` files, bucketed and sorted by `column`."""

    column: str
    count: int

    def write(self, df: DataFrame, folder: str) -> None:
        writer = (
            df.repartition(self.count, self.column)
            .write.bucketBy(self.count, self.column)
            .sortBy(self.column)
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=Folder(df.sparkSession, folder).absolute(),
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        columns = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in schema
        )
        bucket_clause = f"CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`) INTO {self.count} BUCKETS"
        location = (
            Folder(spark, folder).absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it does not delete its files.
    """
    table_name = f"flowlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
