"""Tests for the filter request DSL, typed projections and pagination."""

import json
import random
from datetime import date, datetime
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F

from flowlens.operators import paging
from flowlens.operators.filters import (
    condition,
    filter_rows,
    filtered_query,
    group,
    match_requests,
    request,
)
from flowlens.operators.projection import typed_projection
from tests.support import time_at, collect_tuples

SQL_OPERATOR_TEMPLATES = {
    "EQUALS": "{} = {}",
    "NOT_EQUALS": "{} <> {}",
    "GREATER_THAN": "{} > {}",
    "GREATER_OR_EQUAL": "{} >= {}",
    "LESS_THAN": "{} < {}",
    "LESS_OR_EQUAL": "{} <= {}",
    "BETWEEN": "{} BETWEEN {} AND {}",
    "IS_NULL": "{} IS NULL",
    "IS_NOT_NULL": "{} IS NOT NULL",
    "IN": "{} IN ({}, {})",
    "NOT_IN": "{} NOT IN ({}, {})",
}


@pytest.fixture(scope="module")
def tasks(spark):
    rows = [
        (1, "R1", time_at(), True),
        (2, "it's 50%", time_at(hours=1), False),
        (3, "a\\b\nc", None, True),
        (2**53 + 1, None, time_at(days=2), None),
        (2**53, "204", time_at(days=2), None),
    ]
    return spark.createDataFrame(
        rows, "task_id long, request_id string, due_date timestamp_ntz, urgent boolean"
    )


def generate_condition_tree(rng: random.Random, depth: int) -> tuple[dict, str]:
    """Return a random condition tree and its equivalent SQL predicate."""
    if depth == 0 or rng.random() < 0.2:
        column, (operator, template) = rng.choice("abc"), rng.choice(
            list(SQL_OPERATOR_TEMPLATES.items())
        )
        values = [
            rng.choice([0, 1, 2, 1.5, 0, 1, 2, None])
            for _ in range(template.count("{}") - 1)
        ]
        return condition(column, operator, *values), template.format(
            column, *map(json.dumps, values)
        )
    logical_op = rng.choice(["AND", "OR", "NOT"])
    subtrees, predicates = zip(
        *(
            generate_condition_tree(rng, depth - 1)
            for _ in range(1 if logical_op == "NOT" else 2)
        )
    )
    return group(logical_op, *subtrees), (
        f"NOT ({predicates[0]})"
        if logical_op == "NOT"
        else f"({f' {logical_op} '.join(predicates)})"
    )


def test_random_condition_trees_match_sql(spark):
    rng = random.Random(11)
    trees = [generate_condition_tree(rng, depth=4) for _ in range(60)]
    df = spark.createDataFrame(
        list(product([0, 1, 2, None], repeat=3)), "a int, b int, c int"
    )
    matched_df = match_requests(
        df, {tree_id: request(tree) for tree_id, (tree, _) in enumerate(trees)}, "tree"
    )
    table = duckdb.from_arrow(df.toArrow())
    expected = {
        (tree_id, *row)
        for tree_id, (_, sql) in enumerate(trees)
        for row in table.filter(sql).fetchall()
    }
    assert len(expected) > 500
    assert sorted(collect_tuples(matched_df), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ([], [1, 2, 3, 2**53, 2**53 + 1]),
        ([condition("REQUESTID", "IN", "R1", "r1")], [1]),
        ([condition("requestId", "IN")], []),
        ([condition("requestId", "EQUALS", 204)], [2**53]),
        ([condition("requestId", "EQUALS", "' OR ''='")], []),
        ([condition("requestId", "LIKE", r"%'s 50\%")], [2]),
        ([condition("requestId", "LIKE", r"\a\\_%c")], [3]),
        ([condition("taskId", "EQUALS", str(2**53 + 1))], [2**53 + 1]),
        ([condition("taskId", "IN", 1.0, 2**53)], [1, 2**53]),
        ([condition("dueDate", "EQUALS", 1672621200000)], [2]),
        ([condition("dueDate", "LESS_THAN", "2023-01-02T02:00:00+01:00")], [1]),
        ([condition("urgent", "EQUALS", True), condition("dueDate", "IS_NULL")], [3]),
    ],
)
def test_filter_values_are_coerced_to_column_type(tasks, conditions, expected):
    assert collect_tuples(filter_rows(tasks, request(*conditions)), "task_id") == [
        (task_id,) for task_id in expected
    ]


def test_handles_very_wide_and_deep_condition_trees(tasks):
    tree = group(
        "OR", *(condition("taskId", "EQUALS", task_id) for task_id in range(3, 1500))
    )
    for _ in range(100):
        tree = group("NOT", group("AND", tree))
    assert collect_tuples(filter_rows(tasks, request(tree)), "task_id") == [(3,)]


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        (request(condition("owner", "IN", "x")), "unknown column"),
        (request(condition("taskId", "NEAR", 1)), "unknown operator"),
        (request(condition("taskId", "BETWEEN", 1)), "takes 2"),
        (request(condition("taskId", "IS_NULL", 1)), "takes 0"),
        (request(condition("taskId", "EQUALS", [1])), "cannot be compared"),
        (request(condition("taskId", "LIKE", "1%")), "matches text"),
        (request(condition("requestId", "LIKE", "a\\")), "lone backslash"),
        (request(group("NOT")), "takes 1"),
        (request(group("OR", "taskId")), "JSON object"),
        (request(order_by="owner"), "unknown column"),
        ({"order-by-clause": "1"}, "unsupported"),
        ({"order-asc": "no"}, "true or false"),
        ("[]", "JSON object"),
    ],
)
def test_invalid_requests_are_rejected_before_execution(tasks, spec, complaint):
    with pytest.raises(ValueError, match=complaint):
        filtered_query(tasks, spec)


def test_null_request_fields_are_treated_as_missing(tasks):
    assert (
        filtered_query(
            tasks,
            {"order-by": None, "result-column-mapping": None, "query-params": None},
        ).count()
        == 5
    )


def test_projection_casts_strictly_to_declared_types(spark):
    raw_values = [
        " 010 ",
        "-1.5",
        "1e3",
        "NaN",
        "9\n",
        " 2024-02-29 10:00:00 ",
        "2023-02-29 10:00:00",
        "2023-02-28",
    ]
    df = spark.createDataFrame(
        [(value, value, value) for value in raw_values],
        "text string, as_number string, as_date string",
    )
    typed_df = typed_projection(
        df, {"asNumber": "NUMBER", "AS_DATE": "DATE", "absent": "LABEL"}
    )
    assert collect_tuples(typed_df.dropna(thresh=2)) == [
        (" 010 ", 10.0, None),
        (" 2024-02-29 10:00:00 ", None, datetime(2024, 2, 29, 10)),
        ("-1.5", -1.5, None),
    ]


def test_projection_orders_columns_and_preserves_numeric_types(spark):
    df = spark.createDataFrame(
        [(27, 5, 1500, date(2023, 1, 2))], "id long, code int, millis long, day date"
    )
    column_types = {"id": "NUMBER", "code": "LABEL", "millis": "DATE", "day": "DATE"}
    typed_df = typed_projection(df, column_types, ["CODE", "id", "millis", "day"])
    assert typed_df.dtypes[:2] == [("code", "string"), ("id", "bigint")]
    assert collect_tuples(typed_df) == [
        ("5", 27, datetime(1970, 1, 1, 0, 0, 1, 500_000), time_at())
    ]
    with pytest.raises(ValueError, match="TEXT"):
        typed_projection(df, {"id": "TEXT"})


@pytest.mark.parametrize("ascending", [True, False])
def test_paginate_matches_all_pages(spark, configure, monkeypatch, ascending):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(paging, "MAX_TOP_K", 20)
    rows = [(i, [None, "b", "a", "b"][i % 4]) for i in range(37)]
    df = spark.createDataFrame(rows, "id long, name string").orderBy(F.rand(1))
    order = paging.sort_order("name", ascending, ["id"])

    sorted_rows = sorted(
        (row for row in rows if row[1]), key=lambda row: row[1], reverse=not ascending
    )
    sorted_rows += [row for row in rows if row[1] is None]
    expected = [(*divmod(i, 10), *row) for i, row in enumerate(sorted_rows)]
    assert collect_tuples(paging.all_pages(df, order)) == expected
    assert [
        (page, *row)
        for page in range(5)
        for row in paging.paginate(df, order, page).collect()
    ] == expected


def test_invalid_page_arguments_are_rejected(tasks):
    for page, page_size in ((-1, 10), (0, 0)):
        with pytest.raises(ValueError, match="pages count from 0"):
            filtered_query(tasks, None, page, page_size)
