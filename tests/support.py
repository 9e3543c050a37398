"""Helpers for building small tables and for comparing results."""

import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from flowlens.sources.schemas import SCHEMAS

START = datetime(2023, 1, 2)

# Default values for non-nullable columns, used when a test row omits them.
COLUMN_DEFAULTS = {
    "process_instance": {
        "process_id": "lending",
        "container_id": "app_1",
        "active": False,
        "start_date": START,
    },
    "task": {
        "status": "Ready",
        "container_id": "app_1",
        "skippable": True,
        "priority": 0,
        "created_on": START,
    },
    "node_instance_log": {
        "process_instance_id": 1,
        "node_instance_id": 1,
        "node_type": "Step",
        "type": 0,
        "log_date": START,
    },
    "task_variable": {"modification_date": START},
    "variable_log": {"process_id": "lending", "log_date": START},
    "task_event": {"log_time": START},
    "task_command": {"requested_at": START, "container_id": "app_1"},
    "http_response": {"pool_id": "pool", "server_id": "a", "fetched_at": START},
}


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`, which is a Monday."""
    return START + timedelta(**offset)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    rows_with_defaults = [
        {**COLUMN_DEFAULTS.get(table_name, {}), **row} for row in rows
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(SCHEMAS[table_name])
    )


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the folder path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def append_to_feed(feeds_folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append a batch to a table's feed atomically, so a running stream never reads a partial write."""
    (feeds_folder / table_name).mkdir(parents=True, exist_ok=True)
    staging_folder = feeds_folder / "draft"
    staging_folder.mkdir()
    pq.write_table(make_arrow_table(table_name, rows), staging_folder / "rows.parquet")
    staging_folder.rename(
        feeds_folder
        / table_name
        / f"{len(list((feeds_folder / table_name).iterdir())):04d}"
    )


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a source folder."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert _columns(actual) == _columns(expected)
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df_or_query: DataFrame | StreamingQuery) -> int:
    """Count the rows shuffled by executing a DataFrame, or by a streaming query's last micro-batch."""
    if isinstance(df_or_query, StreamingQuery):
        return _count_shuffled_rows_in_plan(
            df_or_query._jsq.streamingQuery().lastExecution().executedPlan()
        )
    df_or_query.collect()
    return _count_shuffled_rows_in_plan(
        df_or_query._jdf.queryExecution().executedPlan()
    )


def _count_shuffled_rows_in_plan(plan: JavaObject) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows_in_plan(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows_in_plan(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    children_total = sum(
        _count_shuffled_rows_in_plan(children.apply(index))
        for index in range(children.size())
    )
    return children_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def _columns(table: pa.Table) -> list[tuple]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(dtype: pa.DataType) -> object:
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    return (
        {field.name: _normalize_type(field.type) for field in dtype}
        if pa.types.is_struct(dtype)
        else str(dtype)
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is not None,
            repr(value) if isinstance(value, (list, dict, tuple)) else value,
        )
        for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    both_doubles = isinstance(found, float) and isinstance(wanted, float)
    return (
        math.isclose(found, wanted, rel_tol=1e-8) if both_doubles else found == wanted
    )
