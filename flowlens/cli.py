"""Command-line interface: `flowlens <job> --source <folder> [--output <folder>] [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from flowlens.plans.search.saved import open_catalog
from flowlens.registry import JOBS, JOB_MODULES, Job, discover_jobs
from flowlens.session import build_session
from flowlens.sources.history import Database, Source
from flowlens.storage.tables import Store

LIST_QUERIES = "saved_queries"
SHARED_OPTIONS = {
    "source": "a folder of extracts, the output of an import, a JDBC URL, or @file with a database as JSON",
    "output": "the folder for the job's tables; without it, they are discarded when the job ends",
    "feeds": "the folder in which deliveries arrive; without it, the source's tables are replayed",
    "interval": 'keep running and start a batch this often, for example "1 minute"',
    "delay": 'how late a row may come, for example "30 days"; it is required with an interval',
    "lifetime": "how far apart an event and a write of one task may be dated (default: 366 days if there is a delay)",
    "after": 'begin the page after this cursor, or at the start for "", and give each row its cursor',
    "log_folder": "a folder of <server>/<log file> to read instead of the source's log lines",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    if options["job"] == LIST_QUERIES:
        print(
            "\n".join(
                open_catalog(
                    Store(build_session(), options["output"]), source=""
                ).names()
            )
        )
    else:
        run_job(JOBS, options)


def run_job(jobs: Mapping[str, Job], options: dict) -> None:
    """Run the job selected by the parsed options, then save and display its result as requested."""
    name = options.pop("job")
    num_rows = options.pop("show")
    spark = build_session(options.pop("master"))
    job = jobs[name]
    writes_own_output = "output" in inspect.signature(job).parameters
    output = None if writes_own_output else options.pop("output", None)
    result = job(spark, **options)
    if output is not None:
        result = Store(spark, output).save(name, result)
    if num_rows:
        result.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser, subparsers = build_job_parser(
        JOB_MODULES, "flowlens", "Analytics over the history of business workflows."
    )
    list_parser = subparsers.add_parser(
        LIST_QUERIES, help="list the names of the saved queries"
    )
    list_parser.add_argument(
        "--output",
        required=True,
        help="the output folder in which the queries were saved",
    )
    return parser


def build_job_parser(
    job_modules: Sequence[types.ModuleType], program: str, description: str
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Return a parser with one subcommand per job in `job_modules`, and its subparsers action for adding more."""
    parser = argparse.ArgumentParser(
        prog=program,
        description=description,
        epilog=_format_job_list(job_modules),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="job", help="one of the jobs below"
    )
    for name, job in (
        entry for module in job_modules for entry in discover_jobs(module).items()
    ):
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "--source",
            required=True,
            type=_parse_source_arg,
            help=SHARED_OPTIONS["source"],
        )
        subparser.add_argument("--output", help=SHARED_OPTIONS["output"])
        subparser.add_argument(
            "--master",
            default=None,
            help="the Spark master, unless spark-submit sets it",
        )
        subparser.add_argument(
            "--show",
            default=20,
            type=int,
            help="how many rows of the result to print (default: 20)",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                _add_option(subparser, parameter)
    return parser, subparsers


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _format_job_list(job_modules: Sequence[types.ModuleType]) -> str:
    lines = []
    for module in job_modules:
        lines += [
            "",
            inspect.getdoc(module),
            *(
                f"  {name:31}{summary(job)}"
                for name, job in discover_jobs(module).items()
            ),
        ]
    return "\n".join(lines)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    arg_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, types.UnionType)
        else annotation
    )
    arg_type = typing.get_origin(arg_type) or arg_type
    if arg_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            help=f"default: {parameter.default}",
        )
    elif arg_type in (Mapping, Sequence) or parameter.name == "spec":
        parser.add_argument(
            flag, type=_parse_json_arg, help="JSON, or @file that holds it"
        )
    elif arg_type is Callable:
        parser.add_argument(
            flag, type=pkgutil.resolve_name, help="a function, as package.module:name"
        )
    else:
        parser.add_argument(
            flag,
            type=arg_type,
            help=SHARED_OPTIONS.get(parameter.name, f"default: {parameter.default}"),
        )


def _parse_json_arg(text: str) -> object:
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text.startswith("@") else text
    )


def _parse_source_arg(text: str) -> Source:
    return Database(**_parse_json_arg(text)) if text.startswith("@") else text
