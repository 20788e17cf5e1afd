"""Class-balanced, ridge-penalised logistic regression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
)

from churnmill.functions.conditions import translate
from churnmill.ml.training_set import CLASSES, count_examples_per_class

MAX_ITERATIONS = 1000
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model stored as plain coefficients, so batch and streaming scoring use a single column expression."""

    kind: ClassVar[str] = "logistic_regression"

    coefficients: Mapping[str, float]
    intercept: float

    @property
    def importances(self) -> dict[str, float]:
        """Absolute coefficients. They depend on feature scale; see `coefficient_report`."""
        return {
            name: abs(coefficient) for name, coefficient in self.coefficients.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add `churn_probability` and `prediction` columns. Both are null if any feature is null."""
        terms = (
            col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        logit = sum(terms, lit(self.intercept))
        return df.withColumns(
            {
                "churn_probability": 1 / (1 + exp(-logit)),
                "prediction": (logit > 0).cast("int"),
            }
        )

    def save(self, folder: str) -> dict[str, Any]:
        """Return the metadata required by `load`. It is small enough for the registry, so `folder` is unused."""
        return {"coefficients": dict(self.coefficients), "intercept": self.intercept}

    @classmethod
    def load(cls, metadata: Mapping[str, Any]) -> "LogisticModel":
        return cls(**metadata)


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    c: float = 1.0,
    max_iter: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Train on unscaled features, minimising `c` times the weighted log loss plus half the sum of squared coefficients.

    Class weights are balanced so that the minority churn class is not ignored. MLlib averages the loss while
    this objective sums it, so `regParam` is divided by the row count.
    """
    class_counts = count_examples_per_class(examples, label)
    row_count = sum(class_counts)
    weight = translate(
        col(label),
        {value: row_count / (2 * count) for value, count in zip(CLASSES, class_counts)},
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="_features"
    ).transform(examples)
    model = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        weightCol="_weight",
        family="binomial",
        regParam=1 / (c * row_count),
        standardization=False,
        maxIter=max_iter,
        tol=TOLERANCE,
    ).fit(assembled_df.withColumn("_weight", weight))
    return LogisticModel(
        dict(zip(features, model.coefficients.toArray().tolist())), model.intercept
    )


def coefficient_report(model: LogisticModel, examples: DataFrame) -> DataFrame:
    """Return one row per term, ranked by absolute coefficient. The intercept row has only a coefficient.

    `scaled_importance` is the effect of a one-standard-deviation change in the feature, measured on `examples`.
    Unlike the coefficient, it is independent of feature scale.
    """
    ranked_features = sorted(
        model.importances, key=lambda name: (-model.importances[name], name)
    )
    terms = [
        (lit(name), lit(model.coefficients[name]), stddev_samp(name), lit(rank))
        for rank, name in enumerate(ranked_features, start=1)
    ]
    terms.append((lit("intercept"), lit(model.intercept), lit(None), lit(None)))
    fields = ("term", "coefficient", "feature_std", "importance_rank")
    term_structs = [
        struct(*(value.alias(field) for value, field in zip(term, fields)))
        for term in terms
    ]
    importance = when(isnotnull("importance_rank"), F.abs("coefficient"))
    return (
        examples.agg(array(*term_structs).alias("terms"))
        .select(inline("terms"))
        .select(
            "term",
            "coefficient",
            importance.alias("importance"),
            "feature_std",
            (importance * col("feature_std")).alias("scaled_importance"),
            "importance_rank",
        )
    )
