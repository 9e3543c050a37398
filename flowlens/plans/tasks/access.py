"""Task access control.

A user may act on a task as its actual owner, as a potential owner, or as a member of a group that is a potential
owner. Large groups are offered many tasks, so this module avoids enumerating all permitted (task, user) pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import timestamp_literal
from flowlens.operators.joins import flag_matches, skew_join
from flowlens.operators.paging import sort_order, top_per_key
from flowlens.plans.tasks.report import get_active_tasks, get_latest_audit_dates
from flowlens.plans.vocabulary import READY, STARTED

GROUP_COUNT_THRESHOLD = 64


def get_user_entities(membership: DataFrame) -> DataFrame:
    """Return distinct `(user_id, entity_id)` pairs mapping each directory user to their own id and their group ids."""
    return membership.select(
        "user_id", F.explode(F.array("user_id", "group_id")).alias("entity_id")
    ).distinct()


def add_offered_flag(
    requests: DataFrame, potential_owner: DataFrame, membership: DataFrame
) -> DataFrame:
    """Add an `offered` flag: whether `user_id` is a potential owner of `task_id`, directly or through a group.

    Each request is normally expanded to its user's entities and matched against the task's owners. The join order is
    reversed for users with more than `GROUP_COUNT_THRESHOLD` groups. This limits join fan-out both for users with
    many groups and for tasks with many owners.
    """
    request_keys = requests.select("task_id", "user_id").dropna().distinct()
    owners = skew_join(
        potential_owner,
        request_keys.select("task_id").distinct(),
        "task_id",
        "left_semi",
    ).distinct()
    groups = membership.select("user_id", F.col("group_id").alias("entity_id"))
    high_fanout_users = (
        groups.groupBy("user_id").count().filter(F.col("count") > GROUP_COUNT_THRESHOLD)
    )

    if high_fanout_users.isEmpty():
        group_candidates = request_keys.join(groups, "user_id")
    else:
        owner_candidates = skew_join(
            skew_join(request_keys, high_fanout_users, "user_id", "left_semi"),
            owners,
            "task_id",
        )
        group_candidates = request_keys.join(
            skew_join(groups, high_fanout_users, "user_id", "left_anti"), "user_id"
        ).unionByName(
            skew_join(
                owner_candidates,
                groups.distinct(),
                ["user_id", "entity_id"],
                "left_semi",
            )
        )
    candidates = request_keys.withColumn("entity_id", F.col("user_id")).unionByName(
        group_candidates
    )
    offers = (
        skew_join(candidates, owners, ["task_id", "entity_id"], "left_semi")
        .select("task_id", "user_id")
        .distinct()
    )
    return flag_matches(requests, offers, ["task_id", "user_id"], "offered")


def is_permitted() -> Column:
    """Return a predicate for whether the user may act on the task. A null user is never permitted.

    Expects the output of `add_offered_flag` joined to the task's `actual_owner_id`.
    """
    return F.col("offered") | F.coalesce(
        F.col("user_id") == F.col("actual_owner_id"), F.lit(False)
    )


def build_user_inboxes(
    membership: DataFrame,
    task: DataFrame,
    potential_owner: DataFrame,
    audit_task: DataFrame,
    page_size: int,
) -> DataFrame:
    """Return the first page of each user's active tasks, most recently modified first.

    A task in a user's top N is also in the top N of the entity through which it is offered. The limit is therefore
    applied per entity first, and only those rows are joined to the members.
    """
    order = sort_order("last_modification_date", ascending=False, tiebreak=["task_id"])
    task_columns = ["task_id", "status", "last_modification_date", "actual_owner_id"]
    tasks = (
        get_active_tasks(task)
        .join(get_latest_audit_dates(audit_task), "task_id", "left")
        .select(task_columns)
    )

    top_entity_tasks = top_per_key(
        skew_join(potential_owner, tasks, "task_id").distinct(),
        ["entity_id"],
        order,
        page_size,
    )
    offered_tasks = skew_join(
        get_user_entities(membership), top_entity_tasks, "entity_id"
    ).select("user_id", *task_columns)
    assigned_tasks = tasks.select(
        F.col("actual_owner_id").alias("user_id"), *task_columns
    ).dropna(subset="user_id")
    known_owner_tasks = skew_join(
        assigned_tasks, membership.select("user_id").distinct(), "user_id", "left_semi"
    )

    return top_per_key(
        offered_tasks.unionByName(known_owner_tasks).distinct(),
        ["user_id"],
        order,
        page_size,
    ).select(
        "user_id",
        "position",
        "task_id",
        "status",
        "last_modification_date",
        F.col("user_id").eqNullSafe(F.col("actual_owner_id")).alias("is_actual_owner"),
    )


def summarize_offered_tasks(
    potential_owner: DataFrame,
    task: DataFrame,
    audit_task: DataFrame,
    membership: DataFrame,
    as_of: str,
) -> DataFrame:
    """Count the active tasks, tasks overdue at `as_of` and members for each potential owner (group or user)."""
    tasks = get_active_tasks(task).join(
        get_latest_audit_dates(audit_task), "task_id", "left"
    )
    offers = skew_join(
        potential_owner,
        tasks.select("task_id", "status", "created_on", "due_date"),
        "task_id",
    )
    backlog = (
        offers.distinct()
        .groupBy("entity_id")
        .agg(
            F.count_if(F.col("status") == READY).alias("ready"),
            F.count_if(F.col("status") == STARTED).alias("started"),
            F.count_if(F.col("due_date") < timestamp_literal(as_of)).alias("overdue"),
            F.min("created_on").alias("oldest_created_on"),
        )
    )
    member_counts = membership.groupBy(F.col("group_id").alias("entity_id")).agg(
        F.count_distinct("user_id").alias("members")
    )
    return backlog.join(member_counts, "entity_id", "left").fillna({"members": 0})


def find_unclaimable_tasks(
    task: DataFrame, potential_owner: DataFrame, membership: DataFrame
) -> DataFrame:
    """Return the active tasks that no user in the directory is permitted to act on."""
    users = membership.select(F.col("user_id").alias("actual_owner_id")).distinct()
    unmatched_tasks = skew_join(
        get_active_tasks(task), users, "actual_owner_id", "left_anti"
    )
    known_entities = membership.select(
        F.explode(F.array("user_id", "group_id")).alias("entity_id")
    ).distinct()
    offers = skew_join(
        potential_owner, get_active_tasks(task), "task_id", "left_semi"
    ).distinct()
    owner_stats = (
        flag_matches(offers, known_entities, "entity_id", "known")
        .groupBy("task_id")
        .agg(
            F.count("*").alias("potential_owner_count"),
            F.bool_or("known").alias("covered"),
        )
    )
    tasks = unmatched_tasks.join(owner_stats, "task_id", "left").fillna(
        {"potential_owner_count": 0, "covered": False}
    )
    has_no_owner = (F.col("potential_owner_count") == 0) & F.col(
        "actual_owner_id"
    ).isNull()
    return tasks.filter(~F.col("covered")).select(
        "task_id",
        "status",
        "actual_owner_id",
        "created_on",
        "potential_owner_count",
        F.when(has_no_owner, "no_owner").otherwise("unknown_owners").alias("reason"),
    )
