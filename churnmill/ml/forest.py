"""Random forest classification with MLlib."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from churnmill.functions.conditions import any_of
from churnmill.functions.draws import DEFAULT_SEED
from churnmill.ml.training_set import count_examples_per_class

TREES = 100
MAX_DEPTH = 10
# Compute and memory per example scale with the number of trees, so partitions are much smaller than elsewhere.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class ForestModel:
    kind: ClassVar[str] = "random_forest"

    features: Sequence[str]
    forest: RandomForestClassificationModel

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as each feature's share of the total impurity decrease."""
        return dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `churn_probability` and `prediction` columns. Both are null if any feature is null."""
        scored_df = self.forest.transform(_assemble_features(df, self.features))
        probability = when(
            ~any_of(map(isnull, self.features)), vector_to_array(col("_probability"))[1]
        )
        scored_df = scored_df.select(
            *df.columns, probability.alias("churn_probability")
        )
        return scored_df.withColumn(
            "prediction", (col("churn_probability") > 0.5).cast("int")
        )

    def save(self, folder: str) -> dict[str, Any]:
        """Save the model to a new folder and return the metadata required by `load`."""
        self.forest.save(folder)
        return {"features": list(self.features), "folder": folder}

    @classmethod
    def load(cls, metadata: Mapping[str, Any]) -> "ForestModel":
        return cls(
            metadata["features"],
            RandomForestClassificationModel.load(metadata["folder"]),
        )


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> ForestModel:
    """Train a random forest without class weights. The same inputs produce the same model on any cluster.

    MLlib's bootstrap sampling depends on partitioning and row order, so the examples are hash-partitioned by value
    and sorted within partitions. `partitions` defaults to one per `ROWS_PER_PARTITION` rows.
    """
    row_count = sum(count_examples_per_class(examples, label))
    partitions = partitions or max(
        MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION)
    )
    columns = [*features, label]
    partitioned_df = (
        examples.select(columns)
        .repartition(partitions, *columns)
        .sortWithinPartitions(columns)
    )
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol=label,
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        numTrees=trees,
        maxDepth=max_depth,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )
    return ForestModel(
        list(features), classifier.fit(_assemble_features(partitioned_df, features))
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(features), outputCol="_features", handleInvalid="keep"
    ).transform(df)
