"""Predict the owner of a new task from how often each user took similar tasks offered to the same entity.

Tasks are offered to entities, which are either users or groups. The model estimates the probability that a
user takes a task, given the task name and entity. With sparse data, the estimate backs off to the probability
across all task names, and then to the user's overall activity. The suggested owner is the user with the highest
probability across the task's entities. This only needs the top user per entity, so members of a large group are
ranked once and never joined to each of its tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import skew_join
from flowlens.plans.tasks.access import get_user_entities

# Smoothing strength: the weight of the prior, as a pseudo-count of offers.
PRIOR_OFFERS = 5.0
# Prior probability that a task offered to an entity is taken by one of its users.
PRIOR_UPTAKE = 0.5


def _build_offers(
    tasks: DataFrame, potential_owner: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return one row per task and entity. Unnamed tasks are treated as a single category."""
    named_tasks = tasks.select(
        "task_id", F.coalesce("name", F.lit("")).alias("name"), *columns
    )
    return skew_join(potential_owner.distinct(), named_tasks, "task_id")


def train(training_tasks: DataFrame, potential_owner: DataFrame) -> DataFrame:
    """Count historical tasks by entity, name and actual owner, returning `(entity_id, name, user_id, taken)`."""
    offers = _build_offers(
        training_tasks.dropna(subset="actual_owner_id"),
        potential_owner,
        F.col("actual_owner_id").alias("user_id"),
    )
    return offers.groupBy("entity_id", "name", "user_id").agg(
        F.count("*").alias("taken")
    )


def suggest(
    model: DataFrame,
    tasks: DataFrame,
    potential_owner: DataFrame,
    membership: DataFrame,
) -> DataFrame:
    """Return a currently eligible `suggested_user` for each task, null only if there are no eligible candidates."""
    entity_probs = _estimate_entity_probabilities(model, membership)
    top_by_entity = entity_probs.groupBy("entity_id").agg(
        _argmax_user("chance").alias("usual")
    )

    offer_keys = ["entity_id", "name"]
    owner_stats = skew_join(model, entity_probs, ["entity_id", "user_id"], "left")
    top_by_name = owner_stats.groupBy(offer_keys).agg(
        F.sum("taken").alias("offers"),
        _argmax_user(F.col("taken") + PRIOR_OFFERS * F.col("chance")).alias("proven"),
    )

    offers = skew_join(
        skew_join(_build_offers(tasks, potential_owner), top_by_entity, "entity_id"),
        top_by_name,
        offer_keys,
        "left",
    )
    # No user without history for this entity and task name can outscore the entity's overall top user.
    fallback = F.struct(
        (PRIOR_OFFERS * F.col("usual.loss")).alias("loss"), F.col("usual.user_id")
    )
    best = F.least("proven", fallback)
    probability = -best["loss"] / (F.zeroifnull("offers") + PRIOR_OFFERS)
    candidates = offers.select(
        "task_id", best["user_id"].alias("user_id"), probability.alias("chance")
    )
    suggestions = candidates.groupBy("task_id").agg(
        _argmax_user("chance")["user_id"].alias("suggested_user")
    )
    return tasks.join(suggestions, "task_id", "left").select(
        "task_id",
        "actual_owner_id",
        F.col("suggested_user").isNotNull().alias("has_candidates"),
        "suggested_user",
    )


def quality(suggestions: DataFrame) -> DataFrame:
    """Return one row with the task count, the count with both an owner and candidates, and the latter's hit rate."""
    hit = (F.col("suggested_user") == F.col("actual_owner_id")).cast("int")
    return suggestions.agg(
        F.count("*").alias("tasks"),
        F.count(hit).alias("judged"),
        F.avg(hit).alias("hit_rate"),
    )


def _estimate_entity_probabilities(
    model: DataFrame, membership: DataFrame
) -> DataFrame:
    """Return `(entity_id, user_id, chance)` for each current user of each entity, across all task names."""
    activity = model.groupBy("user_id").agg(F.sum("taken").alias("activity"))
    users = skew_join(
        get_user_entities(membership), activity, "user_id", "left"
    ).withColumn("weight", F.zeroifnull("activity") + 1)
    user_stats = (
        users.unionByName(model, allowMissingColumns=True)
        .groupBy("entity_id", "user_id")
        .agg(
            F.sum("weight").alias("weight"), F.zeroifnull(F.sum("taken")).alias("taken")
        )
    )
    totals = user_stats.groupBy("entity_id").agg(
        F.sum("weight").alias("all_weight"), F.sum("taken").alias("offers")
    )
    prior = PRIOR_UPTAKE * F.col("weight") / F.col("all_weight")
    probability = (F.col("taken") + PRIOR_OFFERS * prior) / (
        F.col("offers") + PRIOR_OFFERS
    )
    current_members = skew_join(user_stats.dropna(subset="weight"), totals, "entity_id")
    return current_members.select("entity_id", "user_id", probability.alias("chance"))


def _argmax_user(score: Column | str) -> Column:
    """Aggregate to the `(loss, user_id)` of the highest-scoring user, breaking ties by lowest user id."""
    return F.min(
        F.when(F.isnotnull(score), F.struct(F.negative(score).alias("loss"), "user_id"))
    )
