"""Prediction jobs: train and save a model, score newer tasks and report evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.times import timestamp_literal
from flowlens.plans import periods
from flowlens.plans.models import breaches, durations, owners
from flowlens.plans.models.features import StoredModel
from flowlens.plans.tasks.report import rename_task_key
from flowlens.sources.history import Source, read_tables
from flowlens.storage.scratch import materialize
from flowlens.storage.tables import Store


def sla_breach_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_before: str = periods.TRAIN_BEFORE,
    due_before: str = periods.AS_OF,
    retrain: bool = True,
) -> DataFrame:
    """Train an SLA breach classifier, and score each newer task as of its creation time.

    Saves the model, risk scores and evaluation metrics. If `retrain` is false, uses the stored model.
    """
    store = Store(spark, output)
    train_cutoff = timestamp_literal(train_before)
    tasks = materialize(
        breaches.examples(
            *read_tables(spark, source, "task", "node_instance_log", "task_event")
        )
    )
    model = StoredModel(store, "sla_breach_model")
    if retrain:
        model.save(
            breaches.train(
                tasks.filter(
                    (F.col("created_on") < train_cutoff)
                    & (F.col("sla_due_date") < train_cutoff)
                )
            )
        )
    holdout_tasks = tasks.filter(
        (F.col("created_on") >= train_cutoff)
        & (F.col("sla_due_date") < timestamp_literal(due_before))
    )
    predictions = store.save(
        "sla_breach_risks", breaches.score(model.load(), holdout_tasks)
    )
    store.save(
        "sla_breach_quality", model.with_iterations(breaches.evaluate(predictions))
    )
    return predictions


def task_duration_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_before: str = periods.TRAIN_BEFORE,
    retrain: bool = True,
) -> DataFrame:
    """Train a task duration model, and predict each newer task's time to completion.

    Saves the model, predictions and error metrics. If `retrain` is false, uses the stored model.
    """
    store = Store(spark, output)
    train_cutoff = timestamp_literal(train_before)
    tasks = materialize(
        durations.examples(*read_tables(spark, source, "task", "task_event"))
    )
    model = StoredModel(store, "task_duration_model")
    if retrain:
        model.save(
            durations.train(
                tasks.filter(
                    (F.col("created_on") < train_cutoff)
                    & (F.col("completed_at") < train_cutoff)
                )
            )
        )
    predictions = store.save(
        "task_durations",
        durations.score(
            model.load(), tasks.filter(F.col("created_on") >= train_cutoff)
        ),
    )
    store.save(
        "task_duration_quality", model.with_iterations(durations.quality(predictions))
    )
    return predictions


def owner_recommendation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_before: str = periods.TRAIN_BEFORE,
    retrain: bool = True,
) -> DataFrame:
    """Train a model on historical task ownership, and recommend an eligible user for each newer task.

    Saves the model, recommendations and hit rate. If `retrain` is false, uses the stored model.
    """
    store = Store(spark, output)
    task, potential_owner, membership = read_tables(
        spark, source, "task", "potential_owner", "membership"
    )
    tasks = rename_task_key(task)
    is_training = F.col("created_on") < timestamp_literal(train_before)
    model = store.table("owner_model")
    if retrain:
        model.replace(owners.train(tasks.filter(is_training), potential_owner))
    recommendations = store.save(
        "owner_suggestions",
        owners.suggest(
            model.read(), tasks.filter(~is_training), potential_owner, membership
        ),
    )
    store.save("owner_quality", owners.quality(recommendations))
    return recommendations
