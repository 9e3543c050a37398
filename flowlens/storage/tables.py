"""Output tables with atomic commits, so readers never see a partial write.

Spark's `overwrite` deletes the old files before writing the new ones, and a retried `append` duplicates rows.
Here each write goes to a new folder (a part) and is then committed by a small manifest that lists the table's
parts. A job that fails midway leaves the previous version intact. No files are ever deleted.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.storage.buckets import BucketSpec
from flowlens.storage.files import Folder, VersionedDocument
from flowlens.storage.scratch import create_scratch_folder

WRITTEN_IN_COLUMN = "_written_in"
TOMBSTONE_COLUMN = "_removed"
MAX_PARTS = 16


@dataclass(frozen=True)
class Manifest:
    """One table version. `tag` identifies the batch or run that wrote it; `notes` holds job-specific metadata."""

    version: int = 0
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    tag: str | None = None
    notes: dict = field(default_factory=dict)
    buckets: dict | None = None


class VersionedTable:
    """Base class for versioned tables, where each version is a list of part folders.

    A write is skipped if its `tag` matches the last committed tag, which makes retries idempotent. When there are
    more than `max_parts` parts, the most recent ones are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        max_parts: int = MAX_PARTS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = list(partition_by)
        self._file_format = file_format
        self._max_parts = max_parts
        self._manifests = VersionedDocument(spark, f"{self.path}/manifests")

    def manifest(self, version: int | None = None) -> Manifest:
        return Manifest(**self._manifests.read(version))

    def exists(self) -> bool:
        return self._manifests.latest_version() > 0

    def folders(self) -> list[str]:
        """Return the data folders of the current version, for non-Spark readers."""
        return [self._part_path(part) for part in self.manifest().parts]

    def unused_folders(self) -> list[str]:
        """Return folders from old versions and uncommitted writes. They can be deleted once no job uses the table."""
        all_parts = Folder(self.spark, f"{self.path}/data").subfolders()
        return [
            self._part_path(part)
            for part in sorted(set(all_parts) - set(self.manifest().parts))
        ]

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of the given version, defaulting to the latest. Later writes do not affect the result.

        `among` is an optional DataFrame of keys. Rows are filtered to those keys before any merge.
        """
        manifest = self.manifest(version)
        if not manifest.version:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        df = self._scan(manifest, manifest.parts)
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return self._rows(manifest, df)

    def _rows(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        return df

    def _part_path(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _scan(self, manifest: Manifest, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if manifest.buckets:
            return BucketSpec(**manifest.buckets).read(
                self.spark, self._part_path(parts[0]), schema
            )
        reader = (
            self.spark.read.format(self._file_format)
            .schema(schema)
            .option("basePath", f"{self.path}/data")
        )
        return reader.load([self._part_path(part) for part in parts]).select(
            [f"`{name}`" for name in schema.names]
        )

    def _commit(
        self,
        df: DataFrame,
        latest: Manifest,
        retained: Sequence[str],
        tag: str | None,
        notes: dict,
        buckets: BucketSpec | None = None,
    ) -> Manifest:
        if retained and _columns(df.schema) != _columns(
            StructType.fromJson(latest.schema)
        ):
            raise ValueError(
                f"rows of {df.schema.simpleString()} do not fit the table at {self.path}"
            )
        version = latest.version + 1
        part = f"table_part=v{version}-{uuid.uuid4().hex[:12]}"
        if buckets:
            buckets.write(df, self._part_path(part))
        else:
            df.write.format(self._file_format).partitionBy(self._partition_by).save(
                self._part_path(part)
            )
        manifest = Manifest(
            version,
            df.schema.jsonValue(),
            [*retained, part],
            tag,
            notes,
            buckets and asdict(buckets),
        )
        self._manifests.write(version, asdict(manifest))
        return manifest

    def _parts_to_keep(self, latest: Manifest) -> list[str]:
        """Return the oldest parts that are each more than twice the size of all later parts combined.

        Excluding them from compaction limits write amplification.
        """
        sizes = [
            Folder(self.spark, self._part_path(part)).size() for part in latest.parts
        ]
        num_retained = 0
        while num_retained < self._max_parts - 1 and sizes[num_retained] > 2 * sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        return latest.parts[:num_retained]


class StoredTable(VersionedTable):
    """A table that supports atomic overwrites and appends."""

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        notes: dict | None = None,
        buckets: BucketSpec | None = None,
    ) -> "StoredTable":
        latest = self.manifest()
        if tag is None or tag != latest.tag:
            self._commit(df, latest, [], tag, notes or {}, buckets)
        return self

    def append(
        self, df: DataFrame, tag: str | None = None, notes: dict | None = None
    ) -> "StoredTable":
        latest = self.manifest()
        if tag is None or tag != latest.tag:
            latest = self._commit(
                df,
                latest,
                latest.parts,
                tag or latest.tag,
                {**latest.notes, **(notes or {})},
            )
        if len(latest.parts) > self._max_parts:
            retained = self._parts_to_keep(latest)
            self._commit(
                self._scan(latest, latest.parts[len(retained) :]),
                latest,
                retained,
                latest.tag,
                latest.notes,
            )
        return self


class UpsertTable(VersionedTable):
    """A merge-on-read table whose upsert cost scales with the size of the changes rather than the table.

    Changes are stored alongside the existing rows and resolved at read time by `merge`, which receives every
    version of every row and returns the current ones. It may use `WRITTEN_IN_COLUMN`, which increases with each
    upsert, and must preserve all columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, max_parts=max_parts)
        self._merge = merge

    def upsert(
        self,
        changes: DataFrame,
        tag: str | None = None,
        remove_if: Column | None = None,
        helpers: Sequence[str] = (),
        notes: dict | None = None,
    ) -> "UpsertTable":
        """Upsert `changes`, which must already be deduplicated so that no row supersedes another.

        Rows matching `remove_if` become tombstones that delete their key. `helpers` lists columns used only by that
        condition, which are dropped before writing.
        """
        latest = self.manifest()
        if tag is None or tag != latest.tag:
            is_deleted = (
                F.lit(False)
                if remove_if is None
                else F.coalesce(remove_if, F.lit(False))
            )
            versioned = changes.withColumns(
                {
                    WRITTEN_IN_COLUMN: F.lit(latest.version + 1).cast("long"),
                    TOMBSTONE_COLUMN: is_deleted,
                }
            )
            notes = {**latest.notes, **(notes or {})}
            latest = self._commit(
                versioned.drop(*helpers), latest, latest.parts, tag or latest.tag, notes
            )
        if len(latest.parts) > self._max_parts:
            self._fold(latest)
        return self

    def replace(self, df: DataFrame, notes: dict | None = None) -> "UpsertTable":
        latest = self.manifest()
        versioned = df.withColumns(
            {
                WRITTEN_IN_COLUMN: F.lit(latest.version + 1).cast("long"),
                TOMBSTONE_COLUMN: F.lit(False),
            }
        )
        self._commit(versioned, latest, [], None, notes or {})
        return self

    def compact(self) -> "UpsertTable":
        """Rewrite the table as a single part without superseded rows, so that reads avoid a shuffle."""
        latest = self.manifest()
        if len(latest.parts) > 1:
            self._commit(
                self._settled(latest, self._scan(latest, latest.parts)),
                latest,
                [],
                latest.tag,
                latest.notes,
            )
        return self

    def _fold(self, latest: Manifest) -> None:
        """Compact the most recent parts. Tombstones must be retained as long as an older part remains."""
        if retained := self._parts_to_keep(latest):
            changes = self._merge(self._scan(latest, latest.parts[len(retained) :]))
            self._commit(changes, latest, retained, latest.tag, latest.notes)
        else:
            self.compact()

    def _settled(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        return (self._merge(df) if len(manifest.parts) > 1 else df).filter(
            ~F.col(TOMBSTONE_COLUMN)
        )

    def _rows(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        return self._settled(manifest, df).drop(WRITTEN_IN_COLUMN, TOMBSTONE_COLUMN)


def _columns(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}


class Store:
    """A job's output folder of named tables. Defaults to a scratch folder that is deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, partition_by: Sequence[str] = (), file_format: str = "parquet"
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), partition_by, file_format)

    def upsert_table(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), merge)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table `name` and return the stored rows."""
        return self.table(name, partition_by).replace(df).read()

    def publish(
        self,
        name: str,
        df: DataFrame,
        input_fingerprint: str | None,
        options: dict | None = None,
    ) -> DataFrame:
        """Like `save`, but also register the table as a temporary view called `name`.

        `input_fingerprint` and the `options` used to build the table are recorded in its manifest.
        """
        stored = (
            self.table(name)
            .replace(df, notes={"inputs": input_fingerprint, "options": options or {}})
            .read()
        )
        stored.createOrReplaceTempView(name)
        return stored

    def export(self, name: str, lines: DataFrame) -> DataFrame:
        """Overwrite the text-format table `name` with a single-column DataFrame and return the stored rows."""
        return self.table(name, file_format="text").replace(lines).read()
