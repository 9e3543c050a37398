"""Detect server outages from shutdown and startup log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import MICROS_PER_SECOND, micros_between
from flowlens.operators.timelines import Timeline, lag, running_sum
from flowlens.plans.logs.patterns import LogPatterns
from flowlens.plans.logs.records import parse_headers


def find_outages(lines: DataFrame, patterns: LogPatterns = LogPatterns()) -> DataFrame:
    """Return one row per outage, from a running server's first stop message until it is next up, across its files.

    `stops` counts the stop messages in that interval. A startup with no preceding stop means the server crashed or
    was killed. Such an outage is not `clean`, and begins at the server's previous record, ignoring boot messages
    other than stop and up. A null `up_at` means the outage is ongoing.
    """
    is_boot = F.col("category") == patterns.boot_category
    ts = F.col("ts")
    is_stop = is_boot & F.col("message").startswith(patterns.server_stopping)
    is_up = is_boot & F.col("message").startswith(patterns.server_up)
    activity_headers = parse_headers(lines).filter(
        ts.isNotNull() & (is_stop | is_up | ~is_boot)
    )
    records = activity_headers.select(
        "server_id",
        ts,
        "file",
        "line_no",
        is_stop.alias("is_stop"),
        is_up.alias("is_up"),
    )

    up_flag = F.col("is_up").cast("int")
    timeline = Timeline(records, ["server_id"], ["ts", "file", "line_no"])
    lifecycle_events = timeline.annotate(
        records, before=lag("ts"), ups=running_sum(up_flag)
    ).filter("is_stop OR is_up")
    outages = lifecycle_events.groupBy("server_id", F.col("ups") - up_flag).agg(
        F.coalesce(F.min(F.when(F.col("is_stop"), ts)), F.max("before.ts")).alias(
            "stopped_at"
        ),
        F.max(F.when(F.col("is_up"), ts)).alias("up_at"),
        F.count_if("is_stop").alias("stops"),
    )
    return outages.dropna(subset="stopped_at").select(
        "server_id",
        "stopped_at",
        "up_at",
        (micros_between("stopped_at", "up_at") / MICROS_PER_SECOND).alias(
            "down_seconds"
        ),
        "stops",
        (F.col("stops") > 0).alias("clean"),
    )
