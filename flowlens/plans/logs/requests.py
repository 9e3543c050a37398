"""Latency, health and load metrics for the task endpoint, derived from server logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import floor_millis, micros_between
from flowlens.operators.joins import fan_out
from flowlens.operators.sequences import exact_median
from flowlens.operators.timelines import Timeline, lead
from flowlens.plans.inventory.listings import get_pool_servers
from flowlens.plans.logs.patterns import LogPatterns
from flowlens.plans.logs.records import parse_headers
from flowlens.storage.scratch import materialize


def requested_operation(patterns: LogPatterns) -> Column:
    """Return the operation requested in an endpoint log header: `get`, `skip` or null."""
    return F.when(_message_starts_with(patterns.get_request), "get").when(
        _message_starts_with(patterns.skip_request), "skip"
    )


def _message_starts_with(prefix: str) -> Column:
    return F.col("message").startswith(prefix)


def _parse_endpoint_headers(lines: DataFrame, patterns: LogPatterns) -> DataFrame:
    """Parse the endpoint's log headers, adding `operation` for requests, and `answers` and `is_failure` for replies."""
    return (
        parse_headers(lines, containing=patterns.endpoint_category)
        .filter(F.col("category") == patterns.endpoint_category)
        .withColumns(
            {
                "operation": requested_operation(patterns),
                "answers": F.when(_message_starts_with(patterns.get_reply), "get").when(
                    _message_starts_with(patterns.skip_reply), "skip"
                ),
                "is_failure": _message_starts_with(patterns.failure_reply),
            }
        )
    )


def compute_latencies(
    lines: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Compute each request's outcome and latency. Its reply is the endpoint's next log header on the same thread."""
    with_replies = Timeline(lines, ["file"], ["line_no"]).annotate(
        _parse_endpoint_headers(lines, patterns),
        also_by=["thread"],
        reply=lead("ts", "answers", "is_failure"),
    )
    reply_outcome = F.when(F.col("reply.answers") == F.col("operation"), "ok").when(
        F.col("reply.is_failure"), "failed"
    )
    return with_replies.filter(F.col("operation").isNotNull()).select(
        "file",
        "line_no",
        "server_id",
        "ts",
        "operation",
        F.coalesce(reply_outcome, F.lit("unanswered")).alias("outcome"),
        F.when(
            reply_outcome.isNotNull(), floor_millis(micros_between("ts", "reply.ts"))
        ).alias("latency_ms"),
    )


def summarize_health(calls: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_latencies` by server and operation.

    Returns call counts by outcome, and the median and maximum latency of successful calls.
    """
    keys = ["server_id", "operation"]
    outcome = F.col("outcome")
    count = F.col("count")
    latency_counts = materialize(
        calls.groupBy(
            *keys, outcome, F.when(outcome == "ok", F.col("latency_ms")).alias("ms")
        ).count()
    )
    summary = latency_counts.groupBy(keys).agg(
        F.sum(count).alias("requests"),
        *(
            F.sum(F.when(outcome == name, count).otherwise(0)).alias(name)
            for name in ("failed", "unanswered")
        ),
        F.max("ms").alias("max_ms"),
    )
    medians = exact_median(latency_counts.dropna(subset="ms"), keys, "ms", "count")
    return summary.join(medians, keys, "left").select(
        *keys,
        "requests",
        "failed",
        "unanswered",
        F.col("median").alias("median_ms"),
        "max_ms",
    )


def compute_load_shares(
    lines: DataFrame, http_response: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Compare each server's share of its pool's daily requests with an even split, including idle servers."""
    servers = get_pool_servers(http_response)
    daily_server_requests = (
        _parse_endpoint_headers(lines, patterns)
        .dropna(subset=["operation", "ts"])
        .groupBy("server_id", F.to_date("ts").alias("log_day"))
        .agg(F.count("*").alias("requests"))
    )
    daily_pool_requests = (
        daily_server_requests.join(servers, "server_id")
        .groupBy("pool_id", "log_day")
        .agg(F.sum("requests").alias("pool_requests"))
    )
    server_days = fan_out(daily_pool_requests, servers, "pool_id", size="pool_size")
    return (
        server_days.join(daily_server_requests, ["server_id", "log_day"], "left")
        .fillna({"requests": 0})
        .select(
            "pool_id",
            "log_day",
            "server_id",
            "requests",
            (F.col("requests") / F.col("pool_requests")).alias("share"),
            (1 / F.col("pool_size")).alias("even_share"),
        )
    )
