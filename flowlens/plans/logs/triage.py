"""Classify log records against a site's known issues, so only unmatched problems need manual review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.evaluation import evaluate_once
from flowlens.plans.logs.failures import PROBLEM_LEVELS

UNEXPLAINED = "unexplained"

KNOWN_ISSUES = (
    {"name": "lock_conflict", "pattern": "OptimisticLockException"},
    {"name": "denied", "pattern": "PermissionDeniedException"},
    {"name": "failed_commit", "pattern": "^Could not commit"},
    {
        "name": "commit_retry",
        "pattern": "^Attempt [0-9]+",
        "category": "app.tx.RetryGuard",
    },
    {"name": "missing_container", "pattern": "Container '[^']*' is not running here"},
)


def assign_issues(
    records: DataFrame, catalog: Sequence[Mapping[str, str]] = KNOWN_ISSUES
) -> DataFrame:
    """Return the assembled records that are known issues or unexplained problems, labelled with their `issue`.

    An issue has a `name`, a `pattern` matched against each line of a record, and an optional exact `category`.
    The first matching issue is assigned, regardless of log level. Lines before a file's first header are ignored.
    """
    for issue in catalog:
        if (
            not {"name", "pattern"} <= set(issue) <= {"name", "pattern", "category"}
            or issue["name"] == UNEXPLAINED
        ):
            raise ValueError(
                f"an issue has a name of its own, a pattern and optionally a category, unlike {issue}"
            )
    issue_matches = [F.when(_matches_issue(issue), issue["name"]) for issue in catalog]
    first_match = F.coalesce(
        *issue_matches, F.when(F.col("level").isin(PROBLEM_LEVELS), UNEXPLAINED)
    )
    with_lines = records.dropna(subset="level").withColumn(
        "lines", F.split("message", "\n")
    )
    return with_lines.select(
        *records.columns, evaluate_once(first_match).alias("issue")
    ).dropna(subset="issue")


def summarize(triaged: DataFrame) -> DataFrame:
    """Return the record count and the first and last occurrence of each issue per file."""
    return triaged.groupBy("file", "issue", "server_id").agg(
        F.count("*").alias("records"),
        F.min("line_no").alias("first_line_no"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _matches_issue(issue: Mapping[str, str]) -> Column:
    matches_pattern = F.exists("lines", lambda line: line.rlike(issue["pattern"]))
    return (
        matches_pattern
        if issue.get("category") is None
        else (F.col("category") == issue["category"]) & matches_pattern
    )
