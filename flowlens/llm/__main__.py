"""CLI for the corpus jobs: `python -m flowlens.llm <job> --source <folder> [--output <folder>]`."""

from collections.abc import Sequence

from flowlens.cli import build_job_parser, run_job
from flowlens.llm import jobs
from flowlens.registry import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser, _ = build_job_parser(
        [jobs],
        "flowlens.llm",
        "Preparing text corpora for the training of language models.",
    )
    run_job(discover_jobs(jobs), vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()
