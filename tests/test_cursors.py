"""Tests for cursor-based pagination, using the fully sorted table as the reference."""

import math
from datetime import datetime, timezone
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import DataFrame

from flowlens.operators import cursors, paging
from flowlens.operators.cursors import (
    START_CURSOR,
    get_page_after_cursor,
    get_page_by_number,
)
from flowlens.operators.paging import SortKey
from flowlens.plans.search.jobs import paginate
from tests.support import get_final_plan, get_sample_folder, collect_tuples


def collect_all_pages(
    df: DataFrame, keys: list[SortKey], page_size: int
) -> list[tuple]:
    rows, cursor = [], START_CURSOR
    while page := get_page_after_cursor(df, keys, cursor, page_size).collect():
        assert [row.position for row in page] == list(range(len(page)))
        rows = rows + [row[1:-1] for row in page]
        cursor = page[-1].cursor
    return rows


@pytest.mark.parametrize(("ascending", "top_k"), [(True, paging.MAX_TOP_K), (False, 9)])
def test_pages_match_sorted_table_with_nulls_ties_and_duplicates(
    spark, monkeypatch, ascending, top_k
):
    monkeypatch.setattr(paging, "MAX_TOP_K", top_k)
    values = [
        *product(["NULL", "''", "'é'"], ["NULL", "1", f"{2**62 + 1}"]),
        *[("''", "1")] * 16,
        ("NULL", "NULL"),
    ]
    df = spark.sql(
        f"VALUES {', '.join(f'({name}, {size})' for name, size in values)} AS t(`the.name`, size)"
    )
    keys = [SortKey("`the.name`", ascending), SortKey("size", not ascending)]
    assert collect_all_pages(df, keys, 6) == [
        tuple(row) for row in df.orderBy([key.order() for key in keys]).collect()
    ]


def test_cursor_round_trips_values_of_every_type(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_overlap = datetime(2023, 10, 29, 1, 30, 0, 1, timezone.utc)
    values = (
        0.1 + 0.2,
        math.nan,
        0.1,
        Decimal("1.10"),
        dst_overlap,
        datetime(1, 1, 2, 0, 0, 0, 7),
        b"\xff",
        True,
    )
    schema = "a double, b double, c float, d decimal(5, 2), e timestamp, f timestamp_ntz, g binary, h boolean, id int"
    df = spark.createDataFrame([(*values, 1), (*values, 2)], schema)
    assert [
        row[-1]
        for row in collect_all_pages(df, [SortKey(name) for name in df.columns], 1)
    ] == [1, 2]


def test_next_page_uses_top_k_with_predicate_pushdown(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    source = get_sample_folder("sf0.001")
    options = {"table": "potential_owner", "order_by": "task_id"}
    cursor = paginate(spark, source, **options, after=START_CURSOR).collect()[-1].cursor
    second_page_df = paginate(spark, source, **options, after=cursor)
    assert collect_tuples(second_page_df.drop("cursor")) == collect_tuples(
        paginate(spark, source, **options, page=1)
    )
    plan = get_final_plan(second_page_df)
    assert (
        "TakeOrderedAndProject" in plan
        and "LessThan(task_id," in plan
        and "Exchange" not in plan
    )
    for invalid_cursor in (cursor, "no cursor"):
        with pytest.raises(ValueError, match="no cursor of this sort order"):
            paginate(spark, source, **options, ascending=True, after=invalid_cursor)


@pytest.mark.parametrize(
    ("page", "margin"),
    [(2_000, 4), (6_000, 4), (8_571, 4), (9_000, 4), (90_000, 4), (2_000, -1)],
    ids=[
        "plain",
        "within a hot tie",
        "last",
        "past the end",
        "far past the end",
        "missed by the sample",
    ],
)
def test_deep_page_matches_slice_of_sorted_table(spark, monkeypatch, page, margin):
    monkeypatch.setattr(cursors, "MARGIN", margin)
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 50 > 0 THEN id * 7919 % 9001 END AS `the.size`",
        "if(id % 3 = 0, NULL, string(id % 4)) AS name",
    )
    sorted_rows = sorted(
        zip(*df.toArrow().to_pydict().values()),
        key=lambda row: _desc_asc_sort_key(*row),
    )
    page_df = get_page_by_number(
        df, [SortKey("`the.size`", ascending=False), SortKey("name")], page, 7
    )
    assert [(row.position, row[1:]) for row in page_df.collect()] == list(
        enumerate(sorted_rows[7 * page : 7 * page + 7])
    )


def _desc_asc_sort_key(size: int | None, name: str | None) -> tuple:
    return size is None, -(size or 0), name is None, name or ""


def test_deep_page_materializes_few_rows_and_ends_in_top_k(spark, monkeypatch):
    row_counts = []
    original_materialize = cursors.materialize

    def materialize_and_count(df: DataFrame) -> DataFrame:
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(cursors, "materialize", materialize_and_count)
    df = spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS id")
    page_df = get_page_by_number(df, [SortKey("id")], 50_000)
    assert collect_tuples(page_df) == list(enumerate(range(500_000, 500_010)))
    assert 0 < sum(row_counts) < 60_000 and "Exchange" not in get_final_plan(page_df)
    assert get_page_by_number(df.limit(0), [SortKey("id")], 50_000).collect() == []
