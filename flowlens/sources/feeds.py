"""Incremental table feeds, read in batches or as a stream.

A feed is the directory `<feeds>/<table>`, where each batch lands as one complete subdirectory of Parquet files.
A job with no feeds configured reads a `ReplayFeed` of its source through the same interface.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import apply_defaults
from flowlens.sources.history import Source
from flowlens.sources.replays import ReplayFeed
from flowlens.sources.schemas import get_schema
from flowlens.storage.files import Folder
from flowlens.storage.tables import Store, VersionedTable

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Feed:
    spark: SparkSession
    table: str
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    def exists(self) -> bool:
        return Folder(self.spark, self.folder).has(".")

    def stream(self) -> DataFrame:
        """Stream the feed with the table's declared schema, reading at most `files_per_batch` files per micro-batch."""
        reader = self.spark.readStream.schema(get_schema(self.table)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest one.
        return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
            self.folder
        )

    def unread(self, target: VersionedTable) -> Iterator[DataFrame]:
        """Yield the batches that have not yet been loaded into `target`.

        A batch is marked as processed when the caller requests the next one. After an interruption the last batch
        may be redelivered (at-least-once), so loading it must be idempotent.
        """
        marker_dir = Folder(self.spark, f"{target.path}/receipts")
        for name in Folder(self.spark, self.folder).subfolders():
            batch_path = f"{self.folder}/{name}"
            marker_name = hashlib.sha256(batch_path.encode()).hexdigest()
            if not marker_dir.has(marker_name):
                yield self.spark.read.schema(get_schema(self.table)).parquet(batch_path)
                marker_dir.write_new_text(marker_name, batch_path)


def open_feed(
    store: Store, source: Source, table: str, feeds_dir: str | None = None
) -> Feed | ReplayFeed:
    """Return the table's feed under `feeds_dir`, or a replay of the source table if `feeds_dir` is None."""
    spark = apply_defaults(store.spark)
    return (
        ReplayFeed(spark, source, table)
        if feeds_dir is None
        else Feed(spark, table, f"{feeds_dir}/{table}")
    )
