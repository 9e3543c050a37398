"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from flowlens.session import is_single_machine, temporary_defaults
from flowlens.storage.files import TemporaryFolder

# Upstream shuffle files are no longer needed once a table is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder and return its path. It is deleted on application exit."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics.
    """
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve the partitioning and the row order within each partition."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))
    return rows.checkpoint()


class Workspace:
    """A context manager that tracks the intermediate tables of a multi-pass job and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` until they are released, and clean up the upstream shuffle files."""
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF):
            table = _materialize_to_parquet(rows, folder.path)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete materialized tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a materialized table from workspace cleanup, retaining it until the application exits."""
        del self._folders[table]
        return table


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
