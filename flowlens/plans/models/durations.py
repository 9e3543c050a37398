"""Predict the duration of new tasks with ridge regression on log-transformed hours."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.times import MICROS_PER_HOUR, elapsed_micros
from flowlens.plans.models.features import creation_features, fit
from flowlens.plans.tasks.report import rename_task_key


def examples(task: DataFrame, task_event: DataFrame) -> DataFrame:
    """Return each task's features, plus `completed_at` and `actual_hours` for completed tasks."""
    completions = (
        task_event.filter(F.col("type") == "COMPLETED")
        .groupBy("task_id")
        .agg(F.min("log_time").alias("completed_at"))
    )
    actual_hours = elapsed_micros("created_on", "completed_at") / MICROS_PER_HOUR
    features = [feature.alias(name) for name, feature in creation_features().items()]
    tasks = rename_task_key(task).join(completions, "task_id", "left")
    return tasks.select(
        "task_id",
        "created_on",
        "completed_at",
        actual_hours.alias("actual_hours"),
        *features
    )


def train(training_data: DataFrame) -> PipelineModel:
    estimator = LinearRegression(solver="l-bfgs", standardization=False)
    return fit(
        training_data.withColumn("label", F.log1p("actual_hours")),
        list(creation_features()),
        estimator,
    )


def score(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    predicted_hours = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return model.transform(tasks).select(
        "task_id", "actual_hours", predicted_hours.alias("predicted_hours")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return a single row with the task count, completed task count and mean absolute error in `ln(1 + hours)`."""
    abs_log_error = F.abs(F.log1p("predicted_hours") - F.log1p("actual_hours"))
    return predictions.agg(
        F.count("*").alias("tasks"),
        F.count(abs_log_error).alias("completed"),
        F.avg(abs_log_error).alias("mean_log_error"),
    )
