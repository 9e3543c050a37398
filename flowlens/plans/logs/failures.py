"""Diagnose logged failures using the logs, the history tables and the deployment inventory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import substring_after, extract_or_null
from flowlens.operators.joins import flag_matches, skew_join
from flowlens.operators.sequences import max_as_of, mark_bursts
from flowlens.plans.inventory.listings import (
    SERVER,
    container_id,
    parse_listings,
    filter_readable,
)
from flowlens.plans.logs.patterns import PREFILTER_SUBSTRINGS, LogPatterns
from flowlens.plans.logs.records import parse_headers, scan_records
from flowlens.plans.tasks.access import is_permitted, add_offered_flag
from flowlens.plans.tasks.report import rename_task_key
from flowlens.plans.vocabulary import COMPLETED
from flowlens.storage.scratch import materialize

PROBLEM_LEVELS = ["WARN", "ERROR", "FATAL"]
CAUSED_BY = "Caused by: "

# The lookbehind anchors matches to the start of a word, which keeps matching linear-time on very long lines.
THROWABLE = r"(?<![A-Za-z0-9_.$])[A-Za-z0-9_.$]*(?:Exception|Error)"


def extract_exception_class() -> Column:
    """Extract the exception class from a warning or error message, or from a `Caused by` line."""
    text = F.col("text")
    is_header = F.col("is_header")
    return F.when(
        F.col("level").isin(PROBLEM_LEVELS), extract_or_null(text, THROWABLE, 0)
    ).when(
        ~is_header & text.startswith(CAUSED_BY),
        F.substring_index(substring_after(text, CAUSED_BY), ":", 1),
    )


def count_root_causes(lines: DataFrame) -> DataFrame:
    """Count warnings and errors by category and root cause: the last `Caused by`, or else the class in the message."""
    records = scan_records(
        lines, first={}, last={"root_cause": extract_exception_class()}
    )
    return (
        records.filter(
            F.col("level").isin(PROBLEM_LEVELS) & F.col("root_cause").isNotNull()
        )
        .groupBy("root_cause", "category")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("server_id").alias("servers"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_lock_bursts(
    lines: DataFrame, max_gap_seconds: float, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Find bursts of optimistic-lock failures on the same session row, across all servers."""
    session_id = F.when(
        F.col("line").contains(patterns.lock_conflict),
        extract_or_null(F.col("line"), patterns.locked_session),
    )
    records = scan_records(lines, first={"session_id": session_id})
    failures = materialize(
        records.dropna(subset=["session_id", "ts"])
        .groupBy("session_id", "ts", "server_id")
        .count()
    )
    return (
        mark_bursts(failures, ["session_id"], ["ts", "server_id"], max_gap_seconds)
        .groupBy("session_id", F.col("burst_start").alias("first_ts"))
        .agg(
            F.max("ts").alias("last_ts"),
            F.sum("count").alias("failures"),
            F.count_distinct("server_id").alias("servers"),
        )
    )


def find_failed_commits(
    lines: DataFrame,
    task: DataFrame,
    task_event: DataFrame,
    patterns: LogPatterns = LogPatterns(),
) -> DataFrame:
    """Summarize failed commits per task, flagging tasks marked Completed despite the failure as `suspect`."""
    task_id = F.regexp_extract("message", patterns.failed_commit, 1).try_cast("long")
    failures = (
        _filter_headers(lines, patterns.failed_commit)
        .filter(task_id.isNotNull())
        .groupBy(task_id.alias("task_id"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("server_id").alias("servers"),
            F.max("ts").alias("last_failure_at"),
        )
    )
    completed = task_event.filter(F.col("type") == "COMPLETED")
    completions = completed.groupBy("task_id").agg(
        F.count_distinct("id").alias("completions")
    )
    return (
        failures.join(
            rename_task_key(task).select("task_id", "status"), "task_id", "left"
        )
        .join(completions, "task_id", "left")
        .fillna({"completions": 0})
        .withColumn("suspect", F.col("status").eqNullSafe(COMPLETED))
    )


def summarize_denials(
    lines: DataFrame,
    task: DataFrame,
    potential_owner: DataFrame,
    membership: DataFrame,
    patterns: LogPatterns = LogPatterns(),
) -> DataFrame:
    """Count permission denials per user, operation and task, and check whether the user would be permitted now."""
    user_id, operation, task_id = (
        F.regexp_extract("message", patterns.denial, group) for group in (1, 2, 3)
    )
    denials = materialize(
        _filter_headers(lines, patterns.denial)
        .groupBy(
            user_id.alias("user_id"),
            operation.alias("operation"),
            task_id.try_cast("long").alias("task_id"),
        )
        .agg(F.count("*").alias("denials"), F.max("ts").alias("last_ts"))
    )
    tasks = rename_task_key(task).select(
        "task_id", "actual_owner_id", F.lit(True).alias("known")
    )
    verdict = (
        F.when(F.col("known").isNull(), "unknown_task")
        .when(is_permitted(), "permitted_now")
        .otherwise("still_denied")
    )
    enriched = skew_join(
        add_offered_flag(denials, potential_owner, membership), tasks, "task_id", "left"
    )
    return enriched.select(*denials.columns, verdict.alias("verdict"))


def find_missing_containers(
    lines: DataFrame, http_response: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Find container-not-running errors and check whether the server's preceding listing included the container."""
    missing_id = F.regexp_extract("message", patterns.missing_container, 1).alias(
        "container_id"
    )
    errors = _filter_headers(lines, patterns.missing_container).select(
        "file", "line_no", "ts", "server_id", missing_id
    )
    containers = F.array_distinct(F.transform("entries", container_id))
    polls = materialize(
        filter_readable(parse_listings(http_response, SERVER)).select(
            "server_id",
            F.col("fetched_at").alias("ts"),
            "response_id",
            containers.alias("containers"),
        )
    )
    errors_with_poll = max_as_of(errors, polls, ["server_id"], "ts", "response_id")
    listed = polls.select("response_id", F.explode("containers").alias("container_id"))
    verdict = (
        F.when(F.col("response_id").isNull(), "no_listing")
        .when(F.col("listed"), "listed")
        .otherwise("not_listed")
    )
    return flag_matches(
        errors_with_poll, listed, ["response_id", "container_id"], "listed"
    ).select(*errors_with_poll.columns, verdict.alias("verdict"))


def _filter_headers(lines: DataFrame, pattern: str) -> DataFrame:
    return parse_headers(
        lines, containing=PREFILTER_SUBSTRINGS.get(pattern, "")
    ).filter(F.col("message").rlike(pattern))
