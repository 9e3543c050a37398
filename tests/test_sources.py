"""Tests for reading and importing extracts, databases and raw files."""

import gzip
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowlens.plans.upkeep.jobs import history_import, read_history
from flowlens.sources import footers
from flowlens.sources.feeds import open_feed
from flowlens.sources.files import read_log_files
from flowlens.sources.history import Database, SchemaError, read_table
from flowlens.sources.key_ranges import (
    HistogramBin,
    build_histogram_query,
    compute_range_boundaries,
    build_range_predicates,
)
from flowlens.sources.schemas import HISTORY_TABLES
from flowlens.storage.direct import DirectAccessError
from tests.support import (
    make_arrow_table,
    time_at,
    append_to_feed,
    make_df,
    make_records,
    get_sample_folder,
    collect_tuples,
    write_source,
)
from tests.unruly import generate_edge_case_tables


def test_import_preserves_all_rows_and_is_readable_as_source(spark, store, tmp_path):
    source = write_source(tmp_path / "source", **generate_edge_case_tables(seed=3))
    for _ in range(2):
        history_import(spark, source, store.folder)
    for table in HISTORY_TABLES:
        assert collect_tuples(read_table(spark, store.folder, table)) == collect_tuples(
            read_table(spark, source, table)
        )


def test_restarted_import_skips_completed_tables(spark, store):
    history_import(
        spark, get_sample_folder("sf0.001"), store.folder, ["task"], run_id="monday"
    )
    history_import(
        spark,
        get_sample_folder("sf0.001"),
        store.folder,
        ["task", "audit_task"],
        run_id="monday",
    )
    assert [
        store.table(name).manifest().version for name in ("task", "audit_task")
    ] == [1, 1]


def test_read_table_accepts_narrower_integers_and_timezone_aware_timestamps(
    spark, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = pa.array([time_at(microseconds=7)], pa.timestamp("us", "UTC"))
    columns = {
        "task_id": pa.array([1], pa.int32()),
        "due_date": timestamps,
        "last_modification_date": timestamps,
        "more": [0],
    }
    pq.write_table(pa.table(columns), tmp_path / "audit_task.parquet")
    df = read_table(spark, str(tmp_path), "audit_task", verify=True)
    assert collect_tuples(df) == [(1, time_at(microseconds=7), time_at(microseconds=7))]


def test_schema_mismatch_aborts_import_before_writing(spark, store, tmp_path):
    source = write_source(tmp_path / "source")
    invalid_table = (
        make_arrow_table("audit_task", [])
        .drop(["due_date"])
        .set_column(0, "task_id", pa.array([], pa.string()))
    )
    pq.write_table(invalid_table, f"{source}/audit_task.parquet")
    with pytest.raises(
        SchemaError, match="task_id is string, not bigint; due_date is missing"
    ):
        history_import(spark, source, store.folder)
    assert not store.table("task").exists()


@pytest.mark.parametrize(
    ("column", "problem"),
    [
        ({"userid": ["bob"]}, "user_id is missing"),
        ({"user_id": [7]}, "user_id is bigint"),
    ],
)
def test_schema_mismatch_in_single_file_fails_import(
    spark, store, tmp_path, column, problem
):
    folder = tmp_path / "a source" / "membership.parquet" / "group_id=desk"
    folder.mkdir(parents=True)
    for file_index in (1, 2, 4):
        pq.write_table(pa.table({"user_id": ["ann"]}), folder / f"{file_index}.parquet")
    assert (
        read_history(spark, str(tmp_path / "a source"), "membership").collect()
        == [("ann", "desk")] * 3
    )
    pq.write_table(pa.table(column), folder / "3.parquet")
    with pytest.raises(SchemaError, match=f"3.parquet: {problem}"):
        history_import(spark, str(tmp_path / "a source"), store.folder, ["membership"])
    assert not store.table("membership").exists()


@pytest.mark.parametrize("direct", [True, False])
def test_viewfs_source_schema_is_validated_with_or_without_direct_access(
    spark, tmp_path, monkeypatch, direct
):
    def raise_direct_access_error(*args: object) -> None:
        raise DirectAccessError

    if not direct:
        monkeypatch.setattr(footers, "direct_access", raise_direct_access_error)
    mount = "direct" if direct else "indirect"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./history", tmp_path.as_uri()
    )
    folder = tmp_path / "é +" / "membership.parquet"
    source = f"viewfs://{mount}/history/é +"
    folder.mkdir(parents=True)
    pq.write_table(
        pa.table({"user_id": ["ann"], "group_id": ["desk"]}), folder / "[1] %41.parquet"
    )
    assert read_history(spark, source, "membership").collect() == [("ann", "desk")]
    pq.write_table(pa.table({"user_id": ["bob"]}), folder / "2.parquet")
    with pytest.raises(SchemaError, match="2.parquet: group_id is missing"):
        read_history(spark, source, "membership")


@pytest.mark.parametrize(
    "keys",
    [
        [*range(8000), 2**63 - 1, -(2**63), None],
        [n**5 for n in range(4000)],
        [*range(6000), *[3000] * 3000],
    ],
    ids=["outliers", "ever sparser", "one common key"],
)
def test_key_ranges_are_balanced_and_cover_every_row_once(keys):
    with duckdb.connect() as connection:
        connection.register("history", pa.table({"id": pa.array(keys, pa.int64())}))

        def fetch_histogram(boundaries: list[int]) -> list[HistogramBin]:
            histogram = connection.sql(
                f"SELECT * FROM {build_histogram_query('history', 'id', boundaries)}"
            )
            return [HistogramBin(*row) for row in histogram.fetchall()]

        predicates = build_range_predicates(
            "id", compute_range_boundaries(fetch_histogram, 16)
        )
        partitions = [
            connection.sql(f"SELECT id FROM history WHERE {predicate}").fetchall()
            for predicate in predicates
        ]
    assert Counter(key for rows in partitions for (key,) in rows) == Counter(keys)
    assert len(partitions) <= 16
    assert all(
        len(rows) < 1.3 * len(keys) / 16 or len(set(rows)) == 1 for rows in partitions
    )


@pytest.fixture
def url(spark, tmp_path) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_imports_database_from_jdbc_url(spark, store, url):
    owners_df = make_df(
        spark,
        "potential_owner",
        make_records("task_id entity_id", (1, " éva "), (1, " éva "), (2**62, "")),
    )
    owners_df.coalesce(1).write.jdbc(url, "potential_owner")
    report_df = history_import(spark, url, store.folder, ["potential_owner"])
    assert collect_tuples(report_df, "column_name", "row_count", "char_count") == [
        ("entity_id", 3, 10),
        ("task_id", 3, None),
    ]
    assert collect_tuples(store.table("potential_owner").read()) == collect_tuples(
        owners_df
    )


def test_jdbc_read_is_partitioned_by_key_range(spark, url):
    rows = [
        (task_id, time_at(microseconds=task_id), None) for task_id in range(-5, 94)
    ] + [(2**60, None, None)]
    source_df = make_df(
        spark,
        "audit_task",
        make_records("task_id due_date last_modification_date", *rows),
    )
    source_df.toDF("TASKID", "DUEDATE", "MODIFIED").coalesce(1).write.jdbc(url, "AUDIT")

    subquery = "(SELECT taskid AS task_id, duedate AS due_date, modified AS last_modification_date FROM audit) renamed"
    jdbc_df = read_table(
        spark, Database(url, {"audit_task": subquery}, connections=4), "audit_task"
    )
    partition_sizes = Counter(
        collect_tuples(jdbc_df.selectExpr("spark_partition_id()"))
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 30
    assert (jdbc_df.dtypes, collect_tuples(jdbc_df)) == (
        source_df.dtypes,
        collect_tuples(source_df),
    )
    with pytest.raises(SchemaError, match="task_id is missing"):
        read_table(spark, Database(url, {"audit_task": "audit"}), "audit_task")


def test_log_line_numbers_are_consecutive_across_file_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1024",
            "spark.sql.files.openCostInBytes": "64",
        }
    )
    files = {
        "a/server.log": [f"line {i} é" * (i % 3) for i in range(900)],
        "b 2+/server.log": ["only", "", "three"],
        "b 2+/older.log.gz": [f"packed {i}" for i in range(400)],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        content = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_tuples(read_log_files(spark, str(tmp_path))) == sorted(expected)


def test_replay_delivers_every_row_exactly_once(spark, store):
    source = get_sample_folder("sf0.001")
    batches = [
        collect_tuples(batch_df)
        for batch_df in open_feed(store, source, "task_event").unread(
            store.table("events")
        )
    ]
    assert len(batches) == 3
    assert Counter(sum(batches, [])) == Counter(
        collect_tuples(read_table(spark, source, "task_event"))
    )


def test_ordered_replay_preserves_sequence_across_batches(spark, store):
    source = get_sample_folder("sf0.001")
    target = store.table("commands")
    batches = [
        collect_tuples(batch_df, "seq")
        for batch_df in open_feed(store, source, "task_command").unread(target)
    ]
    assert len(batches) == 3
    assert sum(batches, []) == collect_tuples(
        read_table(spark, source, "task_command"), "seq"
    )


def test_interrupted_batch_is_redelivered(store, tmp_path):
    for user in ("ann", "bob", "cy"):
        append_to_feed(tmp_path, "membership", [{"user_id": user, "group_id": "desk"}])
    feed = open_feed(store, "", "membership", str(tmp_path))
    target = store.table("members")
    interrupted_reader = feed.unread(target)
    next(interrupted_reader)
    next(interrupted_reader)
    assert [batch_df.first().user_id for batch_df in feed.unread(target)] == [
        "bob",
        "cy",
    ]
    assert not list(feed.unread(target))
