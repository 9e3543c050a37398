"""Features available at task creation time, and the ML pipelines trained on them.

A task's status, owner and events are only known later, so they are excluded to avoid data leakage.
"""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.plans.processes.instances import extract_artifact_id
from flowlens.storage.files import VersionedDocument
from flowlens.storage.tables import Store

# Task names and sites have unbounded cardinality. Feature hashing keeps the model size fixed.
HASHED_FEATURES = 2**14
HOURS_PER_SHIFT = 6
# L2 regularization: each coefficient shrinks towards zero as if this many extra examples had shown no effect.
SHRINKAGE_EXAMPLES = 4
# Training stops once the relative loss improvement is below this. The loss is convex, so no iteration cap is needed.
TOLERANCE = 1e-4
UNLIMITED_ITERATIONS = 2**31 - 1


def creation_features() -> dict[str, Column]:
    """Return feature expressions for a task's name, priority, site, and creation weekday and shift."""
    weekday = F.weekday(F.to_date("created_on"))
    return {
        "kind": F.col("name"),
        "urgency": F.least(F.greatest("priority", F.lit(0)), F.lit(10)) / 10,
        "site": F.substring_index(extract_artifact_id("container_id"), "-", -1),
        "weekday": weekday.cast("string"),
        "shift": F.concat_ws(
            " ", weekday, F.floor(F.hour("created_on") / HOURS_PER_SHIFT)
        ),
    }


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
) -> PipelineModel:
    """Fit a pipeline on rows containing `feature_cols` and a `label`.

    Two synthetic examples with null features, labelled 0 and 1, act as a prior. They keep the fit well defined when
    the training data is empty or has only one distinct label.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    training_data = examples.select(*feature_cols, "label").unionByName(
        prior, allowMissingColumns=True
    )
    estimator.setParams(
        regParam=SHRINKAGE_EXAMPLES / training_data.count(),
        tol=TOLERANCE,
        maxIter=UNLIMITED_ITERATIONS,
    )
    return Pipeline(stages=[hasher, estimator]).fit(training_data)


class StoredModel:
    """A named, versioned pipeline model. Scoring jobs read the previous version until a new one is fully saved."""

    def __init__(self, store: Store, name: str):
        self._path = store.path(name)
        self._pointer = VersionedDocument(store.spark, f"{self._path}/manifests")

    def exists(self) -> bool:
        return self._pointer.latest_version() > 0

    def save(self, model: PipelineModel) -> None:
        version = self._pointer.latest_version() + 1
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        model.save(f"{self._path}/{folder}")
        self._pointer.write(
            version,
            {"folder": folder, "iterations": model.stages[-1].summary.totalIterations},
        )

    def with_iterations(self, metrics: DataFrame) -> DataFrame:
        """Add the number of training `iterations` to the model's evaluation metrics."""
        return metrics.withColumn(
            "iterations", F.lit(self._pointer.read().get("iterations")).cast("int")
        )

    def load(self) -> PipelineModel:
        if not self.exists():
            raise FileNotFoundError(f"no model is stored at {self._path}")
        return PipelineModel.load(f"{self._path}/{self._pointer.read()['folder']}")
