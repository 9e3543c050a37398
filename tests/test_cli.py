"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from flowlens.cli import build_parser, main
from flowlens.operators.filters import condition, request
from flowlens.plans.items.payloads import fingerprint
from flowlens.registry import JOBS
from tests.support import make_records, collect_tuples, write_source


def test_writes_result_for_job_without_output_tables(spark, store, tmp_path, capsys):
    source = write_source(
        tmp_path / "source",
        task=make_records("id name", (1, "Check"), (2, "Sign"), (3, "Sign")),
    )
    (tmp_path / "request.json").write_text(
        request(condition("name", "EQUALS", "Sign"), order_by="id", ascending=False)
    )
    main(
        [
            "filtered_query",
            "--source",
            source,
            "--output",
            store.folder,
            "--spec",
            f"@{tmp_path}/request.json",
        ]
    )
    assert collect_tuples(store.table("filtered_query").read(), "position", "id") == [
        (0, 3),
        (1, 2),
    ]
    assert "Sign" in capsys.readouterr().out


def test_named_query_is_saved_listed_and_paginated(spark, store, tmp_path, capsys):
    source = write_source(
        tmp_path / "source", task=make_records("id name", (1, "Check"), (2, "Sign"))
    )
    base_args = [
        "named_query",
        "--source",
        source,
        "--output",
        store.folder,
        "--name",
        "names",
        "--show",
        "0",
    ]
    main(
        [
            *base_args,
            "--definitions",
            json.dumps([{"name": "names", "sql": "SELECT name FROM task"}]),
        ]
    )
    main(["saved_queries", "--output", store.folder])
    assert capsys.readouterr().out.split() == ["names"]
    main([*base_args, "--page", "1", "--page-size", "1", "--mapper", "Records"])
    assert collect_tuples(store.table("named_query", file_format="text").read()) == [
        ('{"name":"Sign"}',)
    ]


def test_options_are_parsed_by_their_declared_types(tmp_path):
    def parse(*args: str) -> dict:
        return vars(build_parser().parse_args(args))

    page_args = parse(
        "active_task_pages", "--source", "in", "--no-ascending", "--page", "3"
    )
    assert (page_args["ascending"], page_args["page"], "page_size" in page_args) == (
        False,
        3,
        False,
    )
    enrich_args = parse(
        "enrich_rows",
        "--source",
        "in",
        "--handler",
        "flowlens.plans.items.payloads:fingerprint",
    )
    assert enrich_args["handler"] is fingerprint
    (tmp_path / "database.json").write_text(
        json.dumps({"url": "jdbc:none", "connections": 3})
    )
    import_args = parse(
        "history_import",
        "--source",
        f"@{tmp_path}/database.json",
        "--tables",
        '["task"]',
    )
    assert (import_args["source"].connections, import_args["tables"]) == (3, ["task"])


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))
