"""Server log jobs: record parsing, search, request latency and failure analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.plans.logs import (
    failover,
    failures,
    outages,
    records,
    requests,
    templates,
    triage,
)
from flowlens.plans.logs.following import LogFollower
from flowlens.plans.logs.patterns import LogPatterns
from flowlens.sources.files import read_log_files
from flowlens.sources.history import Source, read_table, read_tables
from flowlens.sources.tails import ACTIVE_LOG_NAME
from flowlens.storage.scratch import materialize
from flowlens.storage.tables import Store

CALL_FIELDS = {
    "task_id": {"pattern": r"task ([0-9]+)", "type": "long"},
    "container_id": {"pattern": r"of container ([^ \n]+)"},
    "exception_class": {
        "pattern": r"(?<![A-Za-z0-9_.$])[A-Za-z0-9_.$]*Exception",
        "group": 0,
    },
}

Patterns = Mapping[str, str]


def read_server_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    log_folder: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Parse the log lines, or the daily files in `log_folder`, and upsert them as records with their stack traces.

    Reloading a file replaces only that file's records. With `follow`, the files may still be growing and rotating,
    and each run reads only the data appended since the previous run.
    """
    store = Store(spark, output)
    if follow:
        return _read_followed_records(store, log_folder)
    table = store.upsert_table("log_records", records.newest_loads)
    return table.upsert(
        records.assemble_records(_read_lines(spark, source, log_folder))
    ).read()


def follow_server_logs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    levels: Sequence[str] = ("WARN", "ERROR", "FATAL"),
    live_name: str = ACTIVE_LOG_NAME,
    interval: str | None = None,
    log_folder: str | None = None,
) -> DataFrame:
    """Tail a folder of growing and rotating log files, and maintain a table of their warnings and errors.

    The folder defaults to `source` and contains `<server>/<live_name>` and its rotated files. Each run or streaming
    micro-batch reads only new data. `position` is the record's zero-based line offset in its file.
    """
    follower = LogFollower(
        Store(spark, output), "log_problems", log_folder or source, levels, live_name
    ).catch_up()
    if interval:
        follower.start(interval).awaitTermination()
    position = (F.col("line_no") - 1).alias("position")
    return follower.read().select(
        "file",
        position,
        "server_id",
        "ts",
        "level",
        "category",
        "message",
        "line_count",
    )


def search_log(
    spark: SparkSession,
    source: Source,
    category: str | None = "TaskResource",
    text: str | None = "Exception",
    fields: Mapping[str, Mapping] = CALL_FIELDS,
    log_folder: str | None = None,
    followed_in: str | None = None,
) -> DataFrame:
    """Find log records whose category or text matches a regex, and extract fields from them.

    `followed_in` is the output folder of a `read_server_log` job that follows the log folder. If set, the records
    stored there are updated incrementally and searched, instead of rereading the files.
    """
    if followed_in is not None:
        return records.search_records(
            _read_followed_records(Store(spark, followed_in), log_folder),
            category,
            text,
            fields,
        )
    return records.search(
        _read_lines(spark, source, log_folder), category, text, fields
    )


def log_triage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    catalog: Sequence[Mapping[str, str]] = triage.KNOWN_ISSUES,
    log_folder: str | None = None,
) -> DataFrame:
    """Count known issues per log file, and save unmatched warnings and errors to a separate table."""
    store = Store(spark, output)
    issue_records = triage.assign_issues(
        records.assemble_records(_read_lines(spark, source, log_folder)), catalog
    )
    is_unexplained = F.col("issue") == triage.UNEXPLAINED
    triaged = materialize(
        issue_records.withColumn("message", F.when(is_unexplained, F.col("message")))
    )
    store.save("unexplained_records", triaged.filter(is_unexplained).drop("issue"))
    return store.save("log_triage", triage.summarize(triaged))


def request_latency(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Compute the latency of each get-task and skip-task call by pairing its request with its reply."""
    return requests.compute_latencies(
        _read_lines(spark, source, log_folder), LogPatterns.of(patterns)
    )


def endpoint_health(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Report each server's failed and unanswered task calls, and the latency of its successful calls."""
    return requests.summarize_health(
        request_latency(spark, source, log_folder, patterns)
    )


def server_outages(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """List each server shutdown or crash with its downtime."""
    return outages.find_outages(
        _read_lines(spark, source, log_folder), LogPatterns.of(patterns)
    )


def failover_check(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Check that the rest of the pool served requests without errors during each server startup."""
    lines = _read_lines(spark, source, log_folder)
    responses = read_table(spark, source, "http_response")
    return failover.check_failovers(lines, responses, LogPatterns.of(patterns))


def load_balance_shares(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Compute daily request shares to check that the load balancer uses every server in a pool."""
    lines = _read_lines(spark, source, log_folder)
    responses = read_table(spark, source, "http_response")
    return requests.compute_load_shares(lines, responses, LogPatterns.of(patterns))


def exception_root_causes(
    spark: SparkSession, source: Source, log_folder: str | None = None
) -> DataFrame:
    """Count the logged warnings and errors by their root cause."""
    return failures.count_root_causes(_read_lines(spark, source, log_folder))


def lock_conflicts(
    spark: SparkSession,
    source: Source,
    max_gap_seconds: float = 60,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Find bursts of failed commits on the same session row, and count the servers contending for it."""
    return failures.find_lock_bursts(
        _read_lines(spark, source, log_folder),
        max_gap_seconds,
        LogPatterns.of(patterns),
    )


def failed_commit_tasks(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Reconcile failed commits with the task history to find tasks that completed despite the failure."""
    history_tables = read_tables(spark, source, "task", "task_event")
    return failures.find_failed_commits(
        _read_lines(spark, source, log_folder),
        *history_tables,
        LogPatterns.of(patterns)
    )


def permission_denials(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Compare logged permission denials with current task owners and group memberships."""
    access_tables = read_tables(spark, source, "task", "potential_owner", "membership")
    return failures.summarize_denials(
        _read_lines(spark, source, log_folder), *access_tables, LogPatterns.of(patterns)
    )


def missing_container_errors(
    spark: SparkSession,
    source: Source,
    log_folder: str | None = None,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Diagnose each container-not-running error using the server's last reported deployments."""
    lines = _read_lines(spark, source, log_folder)
    responses = read_table(spark, source, "http_response")
    return failures.find_missing_containers(lines, responses, LogPatterns.of(patterns))


def log_templates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_variants: int = 4,
    rare_share: float = 0.001,
    new_hours: int = 24,
    log_folder: str | None = None,
) -> DataFrame:
    """Learn and store the recurring message templates, assign each record to one, and flag new and rare ones."""
    store = Store(spark, output)
    record_shapes = materialize(
        templates.extract_record_shapes(_read_lines(spark, source, log_folder))
    )
    shape_templates = store.save(
        "log_shapes",
        templates.learn_templates(
            materialize(templates.count_shapes(record_shapes)), min_variants
        ),
    )
    summary = store.save(
        "log_templates", templates.summarize(shape_templates, rare_share, new_hours)
    )
    return templates.assign(record_shapes, shape_templates, summary)


def _read_lines(
    spark: SparkSession, source: Source, log_folder: str | None
) -> DataFrame:
    return (
        read_table(spark, source, "log_line")
        if log_folder is None
        else read_log_files(spark, log_folder)
    )


def _read_followed_records(store: Store, log_folder: str | None) -> DataFrame:
    if log_folder is None:
        raise ValueError("only a log folder can be followed")
    return LogFollower(store, "followed_records", log_folder).catch_up().read()
