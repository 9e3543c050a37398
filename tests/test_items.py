"""Tests for JSON payload parsing and user-defined handlers. The malformed payloads are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from flowlens.functions.oversized import extract_array_elements
from flowlens.operators.handlers import enrich_rows
from flowlens.plans.inventory.jobs import flatten_inventory
from flowlens.plans.items import jobs, payloads
from tests.support import (
    get_final_plan,
    make_records,
    get_sample_folder,
    collect_tuples,
    write_source,
)

JSON_ARRAY_SIZES = {
    "[]": 0,
    ' [ 1,\n"two", null, [3, 4], {"five": 5} ] ': 5,
    '[{"id": 1, "id": 2}]': 1,
    "[1e400, 123456789012345678901234567890123456789012345]": 2,
    **dict.fromkeys(
        [
            "",
            "null",
            "7",
            '"[]"',
            '{"id": 1}',
            '[{"id":',
            "[1,]",
            "[01]",
            "[NaN]",
            "['a']",
            '["a\nb"]',
        ]
    ),
    **dict.fromkeys(["[1] tail", "[1] [2]", "[1],[2]", "[1]]", "[1],0]", "1],[2"]),
}


def test_only_valid_json_arrays_are_parsed(spark):
    df = spark.createDataFrame(
        [("box", body) for body in JSON_ARRAY_SIZES], "name string, body string"
    )
    actual = collect_tuples(
        payloads.parse_item_lists(df), "body", "no_of_items", "error"
    )
    assert actual == sorted(
        (body, size, "bad_payload" if size is None else None)
        for body, size in JSON_ARRAY_SIZES.items()
    )


def test_parses_arrays_exceeding_spark_parser_limits(spark):
    title = "x" * 21_000_000
    oversized_items = [
        json.dumps({"id": 1, "title": title}),
        "[" * 1500 + "]" * 1500,
        "9" * 5000,
    ]
    oversized_items.append(json.dumps({"k" * 60_000: 1}))
    bodies = [f' [ {item} ,{{"id": 2, "pages": true}}]\n' for item in oversized_items]
    bodies += [
        f"[{oversized_items[2]}{suffix}" for suffix in (",]", ", NaN]", "] [1]", " 1]")
    ]
    parsed_df = payloads.parse_item_lists(
        spark.createDataFrame(pa.table({"name": list("abcdefgh"), "body": bodies}))
    )
    assert collect_tuples(parsed_df, "name", "no_of_items") == [
        (name, 2 if name < "e" else None) for name in "abcdefgh"
    ]
    items_df = payloads.item_rows(parsed_df, "name", jobs.DOCUMENT_FIELDS).filter(
        "item_id IS NOT NULL"
    )
    assert collect_tuples(
        items_df.selectExpr("item_id", "pos", "length(title)", "pages")
    ) == [
        (1, 0, len(title), None),
        *[(2, 1, None, None)] * 4,
    ]
    assert (
        payloads.prepare_for_storage(parsed_df).filter("name = 'c'").first()["items"][0]
        == oversized_items[2]
    )


def test_deep_nesting_parses_and_regular_arrays_avoid_python_udfs(spark):
    bodies = ["[" * depth + "]" * depth for depth in (990, 999, 1000, 1001, 50_000)]
    parsed_df = payloads.parse_item_lists(
        spark.createDataFrame(pa.table({"name": ["deep"] * 5, "body": bodies}))
    )
    assert collect_tuples(parsed_df, "no_of_items", "error") == [(1, None)] * 5
    assert "Python" not in get_final_plan(
        jobs.explode_items(spark, get_sample_folder("sf0.01"))
    )


def test_parses_listings_exceeding_spark_parser_limits(spark, tmp_path):
    def make_container_json(version: str) -> str:
        return f'{{"release-id": {{"group-id": "org", "artifact-id": "app", "version": {version}}}}}'

    containers_json = ", ".join(map(make_container_json, ["9" * 1100, '"2.0"']))
    responses = [
        (1, "controller", '{"container-spec": [' + make_container_json('"1.0"') + "]}"),
        (2, "controller", f'{{"container-spec": [{containers_json}]}}'),
        (
            3,
            "server",
            f'{{"result": {{"kie-containers": {{"kie-container": [{containers_json}]}}}}}}',
        ),
        (4, "server", f'{{"container-spec": [{containers_json}]}}'),
        (5, "controller", f'{{"container-spec": [{containers_json},]}}'),
    ]
    source = write_source(
        tmp_path, http_response=make_records("response_id kind body", *responses)
    )
    actual = collect_tuples(
        flatten_inventory(spark, source), "response_id", "pos", "container_id"
    )
    assert actual == [(1, 0, "app_1.0"), (2, 1, "app_2.0"), (3, 1, "app_2.0")]


@st.composite
def json_texts(draw, depth: int = 5) -> str:
    json_type = (
        draw(st.sampled_from(["array", "object", "scalar"])) if depth else "scalar"
    )
    if json_type == "scalar":
        return draw(
            st.sampled_from(
                ["1", "-0", "2.5", "1e2", "9" * 19, "null", "true", '"x\\"]"', '""']
            )
        )
    values = draw(st.lists(json_texts(depth - 1), max_size=3))
    if json_type == "array":
        return f"[{', '.join(values)}]"
    keys = st.sampled_from(['"a"', '"b"', '"\\u0061"'])
    return "{" + ", ".join(f"{draw(keys)}: {value}" for value in values) + "}"


@settings(max_examples=1000, deadline=None, database=None)
@given(
    json_texts(),
    st.sampled_from([[], ["a"], ["a", "b"]]),
    st.none()
    | st.tuples(
        st.integers(0, 40),
        st.sampled_from(["", ",", "]", "}", "[", ":", '"', "0", "\n"]),
    ),
)
def test_extract_array_elements_matches_json_loads(body, path, mutation):
    def flatten_fields(
        value: object, field_type: type, keys: tuple = ()
    ) -> list[tuple]:
        if isinstance(value, dict) and len(keys) < 2:
            return [
                field
                for key, child in value.items()
                for field in flatten_fields(child, field_type, (*keys, key))
            ]
        if (
            not keys
            or type(value) is not field_type
            or (field_type is int and abs(value) >= 2**63)
        ):
            return []
        return [(json.dumps(keys), value.encode() if field_type is str else value)]

    if mutation:
        body = body[: mutation[0]] + mutation[1] + body[mutation[0] + 1 :]
    try:
        expected = json.loads(body)
        for key in path:
            expected = expected[key]
    except (ValueError, KeyError, TypeError):
        expected = None
    actual = extract_array_elements(body, path)
    assert (actual is not None) == isinstance(expected, list)
    for element, value in (
        zip(actual, expected, strict=True) if actual is not None else ()
    ):
        assert json.loads(element["json"]) == value
        assert dict(element["integer"]) == dict(flatten_fields(value, int))
        assert dict(element["string"]) == dict(flatten_fields(value, str))


def test_type_mismatch_does_not_affect_other_fields(spark):
    body = json.dumps(
        [
            {"id": "7", "title": " aé ", "pages": 2},
            {"id": 7.0, "title": 7, "url": "u"},
            '{"id": 7}',
            None,
        ]
    )
    parsed_df = payloads.parse_item_lists(
        spark.createDataFrame([("box", body)], "name string, body string")
    )
    assert collect_tuples(
        payloads.item_rows(parsed_df, "name", jobs.DOCUMENT_FIELDS).drop("name")
    ) == [
        (0, None, " aé ", None, 2),
        (1, None, None, "u", None),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_load_items_stores_item_lists_and_failed_payloads(spark, store, tmp_path):
    folder = tmp_path / "payloads"
    folder.mkdir()
    (folder / "good.json").write_text('[\n {"id": 2},\n null,\n "1"\n]')
    (folder / "cut.json").write_text("[1,")
    (folder / "empty.json").write_text("")
    loaded_df = jobs.load_items(spark, "", store.folder, payload_folder=str(folder))
    assert collect_tuples(loaded_df) == [
        ("cut.json", None, "bad_payload"),
        ("empty.json", None, "bad_payload"),
        ("good.json", 3, None),
    ]
    assert collect_tuples(
        store.table("item_lists").read().filter("NOT failed"), "items"
    ) == [(['{"id":2}', "null", '"1"'],)]
    assert collect_tuples(store.table("failed_payloads").read(), "name", "body") == [
        ("cut.json", "[1,"),
        ("empty.json", ""),
    ]


def test_unreadable_listings_are_quarantined_with_raw_body(spark, store, tmp_path):
    responses = make_records(
        "response_id kind body",
        (1, "controller", '{"container-spec": []}'),
        (2, "server", "<html>"),
    )
    assert flatten_inventory(
        spark, write_source(tmp_path / "source", http_response=responses), store.folder
    ).isEmpty()
    stored_df = store.table("container_responses").read()
    assert collect_tuples(stored_df, "response_id", "readable", "body") == [
        (1, True, None),
        (2, False, "<html>"),
    ]


@pytest.fixture
def divide():
    def handler(amount: int, parts: int | None) -> dict:
        return {
            "share": (
                "plenty" if parts == -1 else amount // (1 if parts is None else parts)
            )
        }

    return handler


def test_handler_failure_affects_only_its_row(spark, divide):
    rows = [(1, 2**62 + 1, None), (2, None, 2), (3, 6, 0), (4, 6, -1), (5, 6, 3)]
    df = spark.createDataFrame(rows, "id long, amount long, parts long").coalesce(1)
    assert collect_tuples(
        enrich_rows(df, divide, ["amount"], "share long", ["parts"]),
        "id",
        "share",
        "error",
    ) == [
        (1, 2**62 + 1, None),
        (2, None, "missing_parameter"),
        (3, None, "handler_failed"),
        (4, None, "handler_failed"),
        (5, 2, None),
    ]


def test_enrich_rows_can_fail_fast_and_rejects_invalid_columns(spark, divide):
    df = spark.createDataFrame([(6, 0)], "amount long, parts long")
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        enrich_rows(
            df, divide, ["amount", "parts"], "share long", on_error="raise"
        ).collect()
    with pytest.raises(ValueError, match="parameters"):
        enrich_rows(df, divide, ["total"], "share long")
    with pytest.raises(ValueError, match="already have"):
        enrich_rows(df, divide, ["amount"], "parts long")
