"""End-to-end tests for searches, saved queries and exports, from request to serialized output."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from flowlens.operators import mappers
from flowlens.operators.filters import condition, group, request
from flowlens.plans.search import jobs, saved
from flowlens.plans.statements import get_job_sql
from flowlens.plans.tasks.jobs import task_view
from flowlens.plans.upkeep.jobs import history_import
from flowlens.plans.variables.jobs import latest_process_variables
from flowlens.plans.variables.values import instance_variables
from tests.support import (
    assert_same_table,
    make_records,
    run_sql,
    collect_tuples,
    write_source,
)
from tests.unruly import generate_edge_case_tables


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("source"),
        task=make_records(
            "id description work_item_id process_instance_id",
            (27, "Another human description", 127, 10),
            (28, "Sign", 128, 11),
            (29, "Never entered", None, 11),
        ),
        audit_task=make_records(
            "task_id due_date last_modification_date",
            (27, datetime(2021, 9, 28, 14), datetime(2021, 9, 20, 14, 10, 3)),
            (28, None, None),
            (29, None, None),
        ),
        node_instance_log=make_records(
            "id work_item_id", (1, 127), (2, 128), (3, 128), (4, None)
        ),
        task_variable=make_records(
            "id task_id name value",
            (1, 26, "requestId", "1"),
            (2, 27, "requestId", "2"),
            (3, 27, "facilityId", "old"),
            (4, 27, "facilityId", "2"),
            (5, 27, "partyId", "2"),
            (6, 27, "overview", "2"),
            (7, 28, "facilityId", "2"),
            (8, 28, "facilityId", None),
            (9, 28, "decision", "yes"),
        ),
        variable_log=make_records(
            "id process_instance_id variable_id value",
            (1, 10, "stage", "1"),
            (2, 10, "stage", "2"),
            (3, 11, "count", "10"),
        ),
        potential_owner=make_records(
            "task_id entity_id", (27, "userAdmin"), (27, "group1_3"), (27, "group1_2")
        ),
        task_event=make_records(
            "id task_id log_time type user_id",
            (80, 26, datetime(2021, 9, 20, 13, 27), "ACTIVATED", "userAdmin"),
            (83, 27, datetime(2021, 9, 20, 13, 46, 51), "ACTIVATED", "userAdmin"),
            (84, 27, datetime(2021, 9, 20, 13, 46, 52), "UPDATED", "userAdmin"),
            (85, 26, datetime(2021, 9, 20, 13, 46, 53), "STARTED", "user2"),
        ),
    )


@pytest.fixture(scope="module")
def unruly_report(spark, tmp_path_factory) -> tuple[str, str]:
    """Return an edge-case source and the output folder containing its materialized task report."""
    source = write_source(
        tmp_path_factory.mktemp("unruly"), **generate_edge_case_tables(seed=8)
    )
    report_folder = str(tmp_path_factory.mktemp("report"))
    task_view(spark, source, report_folder)
    return source, report_folder


def read_export_lines(store, name: str) -> list[str]:
    """Read the lines of an export's part files without using Spark."""
    (folder,) = store.table(name).folders()
    return [
        line
        for file in sorted(Path(folder).glob("part-*"))
        for line in file.read_text().split("\n")[:-1]
    ]


def test_task_search_writes_page_as_positional_arrays(spark, source, store):
    jobs.task_search(spark, source, store.folder)
    assert read_export_lines(store, "task_search") == [
        '[27.0,"Another human description",null,"2","2","2","2","2",null,null,1632837600000,1632147003000,'
        '"Ready",null,"group1_2, group1_3, userAdmin"]'
    ]


def test_search_reads_materialized_report_and_compares_counters_numerically(
    spark, source, store, monkeypatch
):
    task_view(spark, source, store.folder)
    monkeypatch.setattr(jobs, "read_tables", None)
    result_df = jobs.task_search(
        spark, source, store.folder, request(condition("counter", "GREATER_THAN", 9))
    )
    assert collect_tuples(result_df, "position", "task_id", "counter") == [
        (0, 28, 10.0),
        (1, 28, 10.0),
    ]
    assert all(
        store.folder in file
        for file in saved.open_catalog(store, source)
        .dataset("task_report")
        .inputFiles()
    )


@pytest.mark.parametrize("imported", [False, True])
def test_source_update_invalidates_materialized_views(spark, store, tmp_path, imported):
    def write_source_with_values(*values: str) -> str:
        writes = [
            {"id": write_id, "value": value} for write_id, value in enumerate(values)
        ]
        extract_folder = write_source(
            tmp_path / "extracts",
            task=[{"id": 1, "work_item_id": 1}],
            audit_task=[{"task_id": 1}],
            node_instance_log=[{"id": 1, "work_item_id": 1}],
            task_variable=[
                {**write, "task_id": 1, "name": "requestId"} for write in writes
            ],
            variable_log=[
                {**write, "process_instance_id": 1, "variable_id": "stage"}
                for write in writes
            ],
        )
        if imported:
            history_import(spark, extract_folder, str(tmp_path / "imported"), buckets=0)
        return str(tmp_path / "imported") if imported else extract_folder

    source = write_source_with_values("1")
    task_view(spark, source, store.folder)
    latest_process_variables(spark, source, store.folder)
    assert all(
        saved.read_published_view(store, source, view) is not None
        for view in saved.PUBLISHED_VIEWS
    )
    assert collect_tuples(
        jobs.task_search(spark, source, store.folder), "request_id"
    ) == [("1",)]

    source = write_source_with_values("1", "overwritten")
    assert collect_tuples(jobs.task_search(spark, source, store.folder)) == []
    catalog = saved.open_catalog(store, source)
    assert collect_tuples(catalog.run("task_report"), "request_id") == [
        ("overwritten",)
    ]
    assert collect_tuples(catalog.run("latest_process_variables"), "value") == [
        ("overwritten",)
    ]


def test_cursor_pagination_works_with_or_without_materialized_report(
    spark, store, unruly_report
):
    source, report_folder = unruly_report
    spec = request(order_by="counter", ascending=False)
    cursor = (
        jobs.task_search(spark, source, report_folder, spec, page_size=7, after="")
        .collect()[-1]
        .cursor
    )
    second_page_df = jobs.task_search(
        spark, source, store.folder, spec, page_size=7, after=cursor
    )
    lines = read_export_lines(store, "task_search")
    assert collect_tuples(second_page_df.drop("cursor")) == collect_tuples(
        jobs.task_search(spark, source, store.folder, spec, 1, page_size=7)
    )
    assert lines == read_export_lines(store, "task_search")


@pytest.mark.parametrize(
    "spec",
    [
        request(order_by="description"),
        request(
            condition("potentialOwners", "LIKE", "%desk%"),
            order_by="counter",
            ascending=False,
        ),
        request(
            group(
                "NOT",
                group(
                    "OR",
                    condition("stage", "EQUALS", "new"),
                    condition("overview", "IS_NOT_NULL"),
                ),
            )
        ),
        request(condition("taskType", "IN")),
    ],
    ids=["no variables", "owners", "nested", "nothing"],
)
def test_prefiltered_search_matches_materialized_report_search(
    spark, unruly_report, spec
):
    source, report_folder = unruly_report
    direct_df, materialized_df = (
        jobs.task_search(spark, source, output, spec, page=1, page_size=7)
        for output in (None, report_folder)
    )
    assert collect_tuples(direct_df) == collect_tuples(materialized_df)


def test_rerun_with_custom_variables_replaces_report(spark, source, store):
    task_view(spark, source, store.folder)
    task_view(
        spark, source, store.folder, {"decision": "verdict"}, {}, one_row_per_task=True
    )
    assert collect_tuples(spark.table("task_report"), "task_id", "verdict") == [
        (27, None),
        (28, "yes"),
    ]
    assert collect_tuples(
        jobs.task_search(spark, source, store.folder, request()), "task_id"
    ) == [(27,), (28,), (28,)]


def test_user_event_search_exports_arrays_and_records(spark, source, store):
    jobs.user_event_search(spark, source, store.folder, "userAdmin", mapper="RawList")
    assert read_export_lines(store, "user_event_search") == [
        '[27.0,83.0,1632145611000,"ACTIVATED","2","userAdmin"]',
        '[26.0,80.0,1632144420000,"ACTIVATED","1","userAdmin"]',
    ]
    jobs.user_event_search(
        spark, source, store.folder, "userAdmin", page=1, page_size=1
    )
    assert read_export_lines(store, "user_event_search") == [
        '{"taskId":26,"id":80,"logTime":1632144420000,"type":"ACTIVATED","value":"1","userId":"userAdmin"}'
    ]


def test_positional_export_round_trips_special_characters_in_non_utc_time_zone(
    spark, configure, store, tmp_path
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    source = write_source(tmp_path / "source", **generate_edge_case_tables(seed=4))
    parsed_df = jobs.export_positional(spark, source, store.folder)
    expected = run_sql(
        source,
        f"SELECT * REPLACE (taskId::DOUBLE AS taskId) FROM ({get_job_sql(jobs.export_records)})",
    )

    assert_same_table(
        parsed_df.drop("line").toArrow(),
        expected.rename_columns(parsed_df.columns[:-1]),
    )
    arrays = [
        repr(json.loads(line))
        for line in read_export_lines(store, "exports/task_dates/RawList")
    ]
    assert sorted(arrays) == sorted(
        repr(list(row.values())) for row in expected.to_pylist()
    )


def test_mappers_handle_nested_columns_and_write_nulls(spark):
    df = spark.createDataFrame(
        [(True, [(datetime(1969, 12, 31, 23, 59, 59, 999_999), None)], {"a": 1}, None)],
        "is_open boolean, the_steps array<struct<at: timestamp_ntz, by: string>>, counts map<string, int>, note string",
    )
    steps = [{"at": -1, "by": None}]
    positional_df = mappers.Mappers().apply("RawList", df)
    assert json.loads(positional_df.first().line) == [True, steps, {"a": 1}, None]
    assert mappers.parse_positional(positional_df, df.schema).first()[:4] == (
        True,
        [(-1, None)],
        {"a": 1},
        None,
    )
    record = json.loads(mappers.Mappers().apply("Records", df).first().line)
    assert record == {
        "isOpen": True,
        "theSteps": steps,
        "counts": {"a": 1},
        "note": None,
    }


def test_search_writes_page_with_custom_mapper(spark, source, store):
    mappers.MAPPERS.register("InstanceVariables", instance_variables)
    jobs.process_variable_search(
        spark, source, store.folder, page_size=1, mapper="InstanceVariables"
    )
    assert read_export_lines(store, "process_variable_search") == [
        '{"processInstanceId":11,"processId":"lending","lastId":3,"variables":[{"name":"count","value":"10"}]}'
    ]


def test_builtin_query_does_not_override_user_query(spark, source, store):
    saved.open_catalog(store, source).register(
        "closings", "SELECT max(id) AS newest FROM task"
    )
    assert collect_tuples(jobs.named_query(spark, source, store.folder, spec={})) == [
        (29,)
    ]
    with pytest.raises(ValueError, match="unknown query"):
        jobs.named_query(spark, source, store.folder, name="openings")


def test_saved_query_export_is_complete_and_ordered_across_partitions(
    spark, configure, store, unruly_report
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source, _ = unruly_report
    expected_records = run_sql(
        source,
        """SELECT process_instance_id AS processInstanceId, process_id AS processId, id,
                  variable_id AS variableId, value
           FROM variable_log WHERE process_instance_id > 9
           QUALIFY id = max(id) OVER (PARTITION BY process_instance_id, variable_id)
           ORDER BY process_instance_id DESC, id""",
    ).to_pylist()
    result_df = jobs.saved_query_export(spark, source, store.folder)
    value_columns = ["process_instance_id", "process_id", "id", "variable_id", "value"]
    assert result_df.columns == ["mapper", "position", *value_columns, "line"]

    record_lines, array_lines = (
        read_export_lines(store, f"exports/process_variables/{name}")
        for name in ("Records", "RawList")
    )
    expected_arrays = [
        [float(value) if isinstance(value, int) else value for value in row.values()]
        for row in expected_records
    ]
    assert (
        list(map(json.loads, record_lines)),
        list(map(json.loads, array_lines)),
    ) == (expected_records, expected_arrays)
    expected_rows = [
        ("Records", position, *row.values(), record_lines[position])
        for position, row in enumerate(expected_records)
    ]
    assert collect_tuples(result_df.filter("mapper = 'Records'")) == expected_rows
    double_casts = {
        name: result_df[name].cast("double") for name in ("process_instance_id", "id")
    }
    positional_df = result_df.filter("mapper = 'RawList'").withColumns(double_casts)
    assert collect_tuples(positional_df) == [
        ("RawList", position, *row, array_lines[position])
        for position, row in enumerate(expected_arrays)
    ]
    (folder,) = store.table("exports/process_variables/Records").folders()
    assert len(list(Path(folder).glob("part-*"))) > 1


def test_exports_client_query_definition_with_custom_mapper(spark, source, store):
    definition = {
        "query-name": "../ids",
        "query-source": "history",
        "query-target": "CUSTOM",
        "query-expression": "SELECT id AS taskId, status FROM task",
        "query-columns": {"taskId": "NUMBER"},
    }
    mappers.MAPPERS.register("OnlyIds", lambda df: df.select("taskId"))
    spec = request(
        condition("taskid", "LESS_THAN", 29), order_by="taskid", ascending=False
    )
    for name, mapper in [("../ids", "Missing"), ("missing", "OnlyIds")]:
        with pytest.raises(ValueError, match="unknown"):
            jobs.saved_query_export(
                spark,
                source,
                store.folder,
                json.dumps(definition),
                name,
                spec,
                [mapper],
            )
        with pytest.raises(ValueError, match="unknown"):
            jobs.named_query(
                spark, source, store.folder, [definition], name, mapper=mapper
            )
    with pytest.raises(ValueError, match="a definition has"):
        jobs.named_query(spark, source, store.folder, [{"query-name": "half"}], "half")
    assert not Path(store.folder).exists()

    result_df = jobs.saved_query_export(
        spark, source, store.folder, json.dumps(definition), "../ids", spec, ["OnlyIds"]
    )
    assert collect_tuples(result_df) == [
        ("OnlyIds", 0, 28, None, '{"taskId":28}'),
        ("OnlyIds", 1, 27, None, '{"taskId":27}'),
    ]
    assert collect_tuples(
        jobs.export_records(spark, source, store.folder, "../ids", spec)
    ) == [(27, "Ready"), (28, "Ready")]
    jobs.named_query(
        spark, source, store.folder, name="../ids", spec=spec, mapper="RawList"
    )
    assert read_export_lines(store, "named_query") == [
        '[28.0,"Ready"]',
        '[27.0,"Ready"]',
    ]


def test_mappers_are_looked_up_by_name(spark):
    registry = mappers.Mappers().register("Doubled", lambda df: df.selectExpr("id * 2"))
    assert registry.names() == ["Doubled", "RawList", "Records", "TaskEvents"]
    assert collect_tuples(registry.apply("Doubled", spark.range(2))) == [(0,), (2,)]
    with pytest.raises(ValueError, match="unknown mapper"):
        registry.apply("Tripled", spark.range(2))
    with pytest.raises(ValueError, match="already registered"):
        registry.register("RawList", lambda df: df)
    with pytest.raises(TypeError, match="takes a DataFrame"):
        registry.apply("Doubled", [(1,)])


def test_saved_queries_persist_across_catalog_instances(source, store):
    catalog = saved.open_catalog(store, source)
    catalog.register("counts", "SELECT * FROM task")
    with pytest.raises(ValueError, match="already registered"):
        catalog.register("counts", "SELECT 1")
    sql = "WITH c AS (SELECT * FROM Latest_Process_Variables) SELECT '{x}' AS mark, value FROM c -- all of them"
    catalog.register("counts", sql, {"VALUE": "NUMBER"}, replace=True)
    catalog.register("plain", "SELECT '{x}' AS mark;")

    reopened = saved.open_catalog(store, source)
    assert reopened.names() == ["counts", "plain"]
    assert collect_tuples(
        reopened.run("counts", request(condition("value", "GREATER_THAN", 9)))
    ) == [("{x}", 10.0)]
    assert collect_tuples(reopened.run("plain")) == [("{x}",)]
    reopened.unregister("counts")
    with pytest.raises(ValueError, match="unknown query"):
        catalog.run("counts")
