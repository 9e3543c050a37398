"""Check whether a server's pool kept serving requests while the server was starting.

To avoid joining each startup to every peer, servers with the same set of pools are grouped into a *cohort*, whose
records are counted on one timeline. Peer activity during a gap is the difference between the running totals at the
gap's boundaries, summed over all cohorts that share a pool with the server, minus the server's own activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import epoch_micros
from flowlens.operators.joins import skew_join
from flowlens.operators.sequences import max_as_of, sum_as_of
from flowlens.plans.inventory.listings import get_pool_servers
from flowlens.plans.logs.patterns import LogPatterns
from flowlens.plans.logs.records import parse_headers
from flowlens.plans.logs.requests import requested_operation
from flowlens.storage.scratch import materialize

START_KEY = ["file", "line_no"]
COUNT_COLUMNS = ["requests", "errors"]
MAX_TIMESTAMP = 2**63 - 1


def check_failovers(
    lines: DataFrame, http_response: DataFrame, patterns: LogPatterns = LogPatterns()
) -> DataFrame:
    """Return one row per server startup, with the surrounding gap in its requests and peer activity during that gap.

    The gap runs from `idle_from` to `resumed_at`, both exclusive, and is unbounded on a side with no request. The
    `verdict` is `errors` if a peer logged an error, `covered` if peers took requests without errors, else `unproven`.
    """
    events = materialize(_extract_server_events(lines, patterns))
    activity = events.groupBy("server_id", "ts").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    startups = materialize(
        _add_request_gaps(
            events.filter("is_up"), activity.filter(F.col("requests") > 0)
        )
    )
    members = materialize(_assign_cohorts(get_pool_servers(http_response)))
    startup_cohorts = materialize(
        skew_join(
            skew_join(startups, members, "server_id"),
            _find_neighbour_cohorts(members),
            "cohort",
        )
    )

    peer_counts = startup_cohorts.groupBy(START_KEY).agg(
        (F.sum("servers") - 1).alias("peers")
    )
    joined = startups.join(peer_counts, START_KEY, "left").join(
        _count_peer_activity(startup_cohorts, activity, members), START_KEY, "left"
    )
    verdict = F.when(F.col("peer_errors") > 0, "errors").when(
        F.col("peer_requests") > 0, "covered"
    )
    filled = joined.fillna(0, ["peers", "peer_requests", "peer_errors"])
    return filled.withColumn("verdict", verdict.otherwise("unproven"))


def _extract_server_events(lines: DataFrame, patterns: LogPatterns) -> DataFrame:
    is_up = (F.col("category") == patterns.boot_category) & F.col("message").startswith(
        patterns.server_up
    )
    is_request = (
        F.col("category") == patterns.endpoint_category
    ) & requested_operation(patterns).isNotNull()
    is_error = F.col("level").isin("ERROR", "FATAL")
    counts = is_request.cast("long").alias("requests"), is_error.cast("long").alias(
        "errors"
    )
    events = parse_headers(lines).filter(
        F.col("ts").isNotNull() & (is_up | is_request | is_error)
    )
    return events.select(*START_KEY, "server_id", "ts", is_up.alias("is_up"), *counts)


def _add_request_gaps(startups: DataFrame, requests: DataFrame) -> DataFrame:
    """Find each startup's previous and next request with an as-of join, negating timestamps for the forward lookup."""
    direction = F.explode(F.array(F.lit(1), F.lit(-1))).alias("direction")
    is_forward = F.col("direction") < 0
    signed_ts = epoch_micros("ts") * F.col("direction")
    probes = startups.select(*START_KEY, "server_id", "ts", direction).withColumn(
        "moment", signed_ts - (~is_forward).cast("int")
    )
    request_times = requests.select("server_id", "ts", direction).withColumn(
        "moment", signed_ts
    )
    request_events = request_times.withColumn("request", F.struct("moment", "ts"))
    matched = max_as_of(
        probes, request_events, ["server_id", "direction"], "moment", "request"
    )
    return matched.groupBy(*START_KEY, "server_id", F.col("ts").alias("up_at")).agg(
        F.max(F.when(~is_forward, F.col("request.ts"))).alias("idle_from"),
        F.max(F.when(is_forward, F.col("request.ts"))).alias("resumed_at"),
    )


def _assign_cohorts(servers: DataFrame) -> DataFrame:
    """Return each server with its sorted `pools` and their hash as the `cohort` id."""
    members = servers.groupBy("server_id").agg(
        F.sort_array(F.collect_list("pool_id")).alias("pools")
    )
    return members.withColumn("cohort", F.sha2(F.to_json("pools"), 256))


def _find_neighbour_cohorts(members: DataFrame) -> DataFrame:
    """Pair each cohort with every `neighbour` sharing a pool, including itself. `servers` is the neighbour's size."""
    cohort_sizes = members.groupBy("cohort", "pools").agg(F.count("*").alias("servers"))
    cohort_pools = cohort_sizes.select(
        "cohort", "servers", F.explode("pools").alias("pool_id")
    )
    pairs = skew_join(
        cohort_pools.drop("servers"),
        cohort_pools.withColumnRenamed("cohort", "neighbour"),
        "pool_id",
    )
    return pairs.drop("pool_id").distinct()


def _count_peer_activity(
    startup_cohorts: DataFrame, activity: DataFrame, members: DataFrame
) -> DataFrame:
    """Count peer requests and errors per gap by adding cohort totals (`sign` 1) and subtracting the server's own (-1)."""
    cohort_activity = skew_join(activity, members.drop("pools"), "server_id")
    events = cohort_activity.selectExpr(
        "ts", *COUNT_COLUMNS, "stack(2, cohort, 1, server_id, -1) AS (timeline, sign)"
    )
    gap_cols = [*START_KEY, "idle_from", "resumed_at"]
    gaps = startup_cohorts.selectExpr(
        *gap_cols, "stack(2, neighbour, 1, server_id, -1) AS (timeline, sign)"
    ).distinct()
    gap_end = F.coalesce(epoch_micros("resumed_at") - 1, F.lit(MAX_TIMESTAMP))
    boundaries = F.stack(
        F.lit(2), gap_end, F.lit(1), epoch_micros("idle_from"), F.lit(-1)
    ).alias("moment", "side")
    probes = gaps.select(*START_KEY, "timeline", "sign", boundaries)
    timed_events = events.withColumn("moment", epoch_micros("ts"))
    totals = sum_as_of(
        probes, timed_events, ["timeline", "sign"], "moment", COUNT_COLUMNS
    )
    weight = F.col("sign") * F.col("side")
    return totals.groupBy(START_KEY).agg(
        *(F.sum(weight * F.col(name)).alias(f"peer_{name}") for name in COUNT_COLUMNS)
    )
