"""Predict the SLA breach risk of new tasks with logistic regression."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.times import MICROS_PER_HOUR, elapsed_micros
from flowlens.operators.joins import skew_join
from flowlens.plans.models.features import creation_features, fit
from flowlens.plans.tasks.workload import compute_sla_outcomes
from flowlens.plans.vocabulary import NODE_ENTERED

RISK_BINS = 10_000


def _features() -> dict[str, Column]:
    log_sla_hours = F.log1p(
        elapsed_micros("created_on", "first_sla_due_date") / MICROS_PER_HOUR
    )
    sla_bucket = F.round(log_sla_hours * 2).cast("string")
    base_features = creation_features()
    # Cross the SLA duration with the start weekday, since both determine whether the SLA overlaps a weekend.
    return {
        **base_features,
        "allowance": sla_bucket,
        "allowance_from": F.concat_ws(" ", sla_bucket, base_features["weekday"]),
    }


def examples(
    task: DataFrame, node_instance_log: DataFrame, task_event: DataFrame
) -> DataFrame:
    """Return the features and `breached` label for each task with an SLA.

    The label uses the final SLA due date. To avoid data leakage from later extensions, the features use only the
    due date assigned on node entry.
    """
    node_entries = node_instance_log.filter(
        (F.col("type") == NODE_ENTERED) & F.col("work_item_id").isNotNull()
    )
    initial_due_dates = node_entries.groupBy("work_item_id").agg(
        F.min_by("sla_due_date", "id").alias("first_sla_due_date")
    )
    tasks = skew_join(
        compute_sla_outcomes(task, node_instance_log, task_event),
        initial_due_dates,
        "work_item_id",
        "left",
    )
    features = [feature.alias(name) for name, feature in _features().items()]
    return tasks.select(
        "task_id",
        "created_on",
        "sla_due_date",
        (~F.col("met")).alias("breached"),
        *features,
    )


def train(training_data: DataFrame) -> PipelineModel:
    estimator = LogisticRegression(family="binomial", standardization=False)
    return fit(
        training_data.withColumn("label", F.col("breached").cast("double")),
        list(_features()),
        estimator,
    )


def score(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    return model.transform(tasks).select(
        "task_id", "breached", vector_to_array("probability")[1].alias("risk")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the task count, breach count, ROC AUC and Brier score.

    Risk scores are grouped into `RISK_BINS` bins to bound the number of rows in the unpartitioned window.
    """
    bins = predictions.groupBy(F.floor(F.col("risk") * RISK_BINS).alias("bin")).agg(
        F.count_if("breached").cast("double").alias("missed"),
        F.count_if(~F.col("breached")).cast("double").alias("met"),
        F.sum((F.col("risk") - F.col("breached").cast("double")) ** 2).alias(
            "squared_error"
        ),
    )
    ranked_bins = bins.withColumn(
        "met_below", F.sum("met").over(Window.orderBy("bin")) - F.col("met") / 2
    )
    task_count = F.sum("missed") + F.sum("met")
    return ranked_bins.agg(
        F.zeroifnull(task_count).cast("long").alias("tasks"),
        F.zeroifnull(F.sum("missed")).cast("long").alias("breaches"),
        F.try_divide(
            F.sum(F.col("missed") * F.col("met_below")), F.sum("missed") * F.sum("met")
        ).alias("roc_auc"),
        F.try_divide(F.sum("squared_error"), task_count).alias("brier_score"),
    )
