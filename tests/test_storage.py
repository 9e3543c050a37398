"""Tests for stored tables: atomic versioning, retries, upserts and compaction."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowlens.operators.latest import latest_rows
from flowlens.storage.files import VersionedDocument
from flowlens.storage.scratch import Workspace, materialize, get_shared_folder
from flowlens.storage.tables import WRITTEN_IN_COLUMN, StoredTable, UpsertTable
from tests.support import collect_tuples

get_latest_by_id = partial(latest_rows, keys=["id"], order=WRITTEN_IN_COLUMN)


def test_replace_preserves_snapshot_for_existing_readers(spark, store):
    table = store.table("numbers").replace(spark.range(3))
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    table.replace(spark.range(10, 12))
    assert table.unused_folders() == snapshot_folders
    assert collect_tuples(table.read()) == [(10,), (11,)]
    assert (
        collect_tuples(snapshot_df)
        == collect_tuples(table.read(version=1))
        == [(0,), (1,), (2,)]
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("numbers").append(spark.range(2))
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 8, numPartitions=4).filter(
                F.assert_true(F.col("id") < 7).isNull()
            )
        )
    assert collect_tuples(table.append(spark.range(2, 3)).read()) == [(0,), (1,), (2,)]


def test_append_rejects_schema_mismatch(spark, store):
    table = store.table("numbers").append(spark.range(1))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_retried_append_is_idempotent(spark, store):
    for tag in ("first", "first", "second"):
        store.table("numbers").append(spark.range(1), tag)
    assert store.table("numbers").read().count() == 2


def test_partitioning_preserves_string_values_and_column_order(spark, store):
    df = spark.createDataFrame(
        [("007", 1), ("a/b=c", 2), (None, 3)], "code string, id long"
    )
    table = store.table("coded", partition_by=["code"]).append(df.limit(0)).append(df)
    assert collect_tuples(table.read()) == collect_tuples(df)


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.table("absent").read()


@pytest.mark.parametrize("base_rows", [3, 50_000])
def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, base_rows):
    table = UpsertTable(spark, str(tmp_path), get_latest_by_id, max_parts=2)
    table.upsert(
        spark.range(base_rows, numPartitions=1).withColumn("state", F.lit("old"))
    )
    base_folders = table.folders()
    for changes in ([(0, "new"), (1, None)], [(2, None), (-1, "added")], [(2, "back")]):
        table.upsert(
            spark.createDataFrame(changes, "id long, state string"),
            remove_if=F.col("state").isNull(),
        )

    expected = [(-1, "added"), (0, "new"), (2, "back")]
    assert collect_tuples(table.read().filter("id < 3")) == expected
    assert len(table.folders()) <= 2
    assert (table.folders()[:1] == base_folders) == (base_rows > 3)
    (folder,) = table.compact().folders()
    assert (
        collect_tuples(spark.read.parquet(folder).filter("id < 3"), "id", "state")
        == expected
    )


def test_appends_are_compacted_and_retries_remain_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["odd"], max_parts=3)
    for batch_id in range(10):
        for _ in range(2):
            table.append(
                spark.range(batch_id, batch_id + 1).withColumn("odd", F.col("id") % 2),
                f"batch {batch_id}",
            )
        assert len(table.folders()) <= 3
    assert collect_tuples(table.read()) == [
        (batch_id, batch_id % 2) for batch_id in range(10)
    ]


def test_latest_version_is_found_when_earlier_versions_are_missing(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    for version in (7, 999, 1000, 12_345):
        document.write(version, {"version": version})
        assert (document.latest_version(), document.read()) == (
            version,
            {"version": version},
        )


def test_workspace_cleans_up_all_but_retained_tables(spark):
    def all_files_exist(files: list[str]) -> bool:
        return all(Path(file.removeprefix("file:")).exists() for file in files)

    with Workspace() as workspace:
        released_df, temp_df, retained_df = (
            workspace.store(spark.range(3)) for _ in range(3)
        )
        files = [
            df.inputFiles()
            for df in (released_df, temp_df, workspace.keep(retained_df))
        ]
        workspace.release(released_df)
        assert list(map(all_files_exist, files)) == [False, True, True]
    assert list(map(all_files_exist, files)) == [False, False, True]


def test_conflicting_write_to_same_version_is_rejected(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    document.write(1, {"owner": "éva"})
    with pytest.raises(FileExistsError):
        document.write(1, {"owner": "bob"})
    assert (document.latest_version(), document.read()) == (1, {"owner": "éva"})


def test_materialize_writes_under_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
