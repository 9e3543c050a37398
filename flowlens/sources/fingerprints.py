"""Detect whether source tables have changed since a stored result was built, without reading any rows."""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flowlens.session import get_shuffle_partitions
from flowlens.sources.history import Source, is_database
from flowlens.storage.tables import StoredTable


def fingerprint(
    spark: SparkSession, source: Source, tables: Sequence[str]
) -> str | None:
    """Return a digest that changes whenever any of the tables does, or None for a database (updated in place).

    An imported table is identified by the folders of its current version, and an extract by the path, size and
    modification time of each file. Compute the fingerprint before reading the tables, so that a write in between can
    only make the result look stale, never make a stale result look current.
    """
    if is_database(source):
        return None
    parts_by_table = {
        table: StoredTable(spark, f"{source}/{table}").manifest().parts
        for table in sorted(tables)
    }
    file_stats = None
    if extract_paths := [
        f"{source}/{table}.parquet"
        for table, parts in parts_by_table.items()
        if not parts
    ]:
        listing = spark.read.format("binaryFile").load(
            extract_paths, recursiveFileLookup=True
        )
        metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        file_stats = (
            listing.coalesce(get_shuffle_partitions(spark))
            .agg(F.count("*"), metadata_hash)
            .first()
        )
    return hashlib.sha256(json.dumps([parts_by_table, file_stats]).encode()).hexdigest()
