"""Tests for saved queries that depend on other saved queries."""

import pytest

from flowlens.operators.filters import condition, request
from flowlens.plans.search import catalog as catalogs
from flowlens.plans.search.catalog import QueryCatalog
from flowlens.plans.search.dependencies import find_referenced_tables
from flowlens.plans.search.jobs import named_query
from flowlens.plans.search.saved import open_catalog
from tests.support import make_records, collect_tuples, write_source


@pytest.fixture
def catalog(store, tmp_path) -> QueryCatalog:
    return open_catalog(
        store, write_source(tmp_path / "source", task=[{"id": 1}, {"id": 2}])
    )


@pytest.mark.parametrize(
    ("sql", "tables"),
    [
        ("SELECT top AS base, 'FROM base' FROM task AS top -- FROM base", ["task"]),
        (
            "SELECT (SELECT max(id) FROM a) FROM `b, c` WHERE EXISTS (SELECT 1 FROM d JOIN E);",
            ["E", "a", "b, c", "d"],
        ),
        (
            "WITH own AS (SELECT * FROM a), b AS (SELECT * FROM b, own) SELECT * FROM b",
            ["a", "b"],
        ),
        (
            "SELECT * FROM a WHERE id IN (WITH own AS (SELECT 1) SELECT * FROM own)",
            ["a"],
        ),
    ],
)
def test_referenced_tables_exclude_aliases_ctes_literals_and_comments(
    spark, sql, tables
):
    assert find_referenced_tables(spark, sql) == tables


def test_downstream_query_reflects_new_rows_and_redefined_upstream_query(
    spark, store, tmp_path
):
    def write_source_with_stages(*stages: str | None) -> str:
        writes = [
            (write_id, 5, "stage", stage) for write_id, stage in enumerate(stages)
        ]
        return write_source(
            tmp_path / "source",
            task=make_records(
                "id process_instance_id actual_owner_id",
                (1, 5, None),
                (2, 5, "ann"),
                (3, None, None),
            ),
            task_variable=make_records(
                "id task_id name value", (1, 3, "taskType", "adhoc")
            ),
            variable_log=make_records(
                "id process_instance_id variable_id value", *writes
            ),
        )

    def run_workload_query(source: str, *definitions: dict) -> list[tuple]:
        return collect_tuples(
            named_query(spark, source, store.folder, definitions, "workload")
        )

    assert run_workload_query(write_source_with_stages("intake")) == [
        (None, "intake", 2, 1),
        ("adhoc", None, 1, 1),
    ]
    updated_source = write_source_with_stages("intake", "review", None)
    assert run_workload_query(updated_source)[0] == (None, None, 2, 1)
    sql = "SELECT process_instance_id, variable_id AS name, max(value) AS value FROM variable_log GROUP BY ALL"
    assert run_workload_query(updated_source, {"name": "process_values", "sql": sql})[
        0
    ] == (None, "review", 2, 1)
    open_work_df = named_query(
        spark,
        updated_source,
        store.folder,
        name="open_work",
        spec=request(condition("stage", "IS_NULL")),
    )
    assert collect_tuples(open_work_df, "task_id") == [(3,)]


def test_cycles_and_invalid_updates_leave_catalog_unchanged(catalog):
    catalog.register("top", "SELECT * FROM `the {middle}`")
    catalog.register("the {middle}", "SELECT top FROM Base", {"top": "LABEL"})
    catalog.register("base", "SELECT id AS top FROM task")
    for sql in (
        "SELECT * FROM base",
        "SELECT id FROM task WHERE id IN (SELECT top FROM TOP)",
    ):
        with pytest.raises(ValueError, match="cycle"):
            catalog.save(
                [{"name": "beside", "sql": "SELECT 1"}, {"name": "base", "sql": sql}],
                replace=True,
            )
    with pytest.raises(ValueError, match="is read by"):
        catalog.unregister("base")
    with pytest.raises(ValueError, match="not a query"):
        catalog.register("harm", "DROP TABLE task")
    assert catalog.names() == ["base", "the {middle}", "top"]
    assert collect_tuples(catalog.run("top")) == [("1",), ("2",)]


def test_query_shadowing_table_name_reads_underlying_table(catalog):
    catalog.register("task", "SELECT id FROM task WHERE id > 1")
    assert collect_tuples(catalog.run("task")) == [(2,)]


def test_dense_dependencies_do_not_cause_exponential_plan_growth(catalog, monkeypatch):
    monkeypatch.setattr(catalogs, "MAX_INLINED_LAYERS", 6)
    layers = [{"name": "layer_0", "sql": "SELECT max(id) AS id FROM task"}]
    for depth in range(1, 12):
        upstream_sql = " UNION ALL ".join(
            f"SELECT id FROM layer_{i}" for i in range(depth)
        )
        layers.append(
            {
                "name": f"layer_{depth}",
                "sql": f"SELECT max(id) + 1 AS id FROM ({upstream_sql})",
            }
        )
    catalog.save(layers)
    assert collect_tuples(catalog.run("layer_11")) == [(13,)]
