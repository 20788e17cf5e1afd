"""Binary classification metrics. Class 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from churnmill.functions.stats import total
from churnmill.ml.training_set import CLASSES
from churnmill.operators.cumulative import running_totals

# The cells of the confusion matrix as (predicted, actual).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def classification_metrics(
    scored_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group. Zero denominators yield 0."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        *(
            count_if(
                (col("prediction") == predicted) & (col(label_col) == actual)
            ).alias(cell)
            for cell, (predicted, actual) in CONFUSION_CELLS.items()
        )
    )
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return counts_df.withColumns(
        {
            "accuracy": _safe_divide(tp + tn, tp + fp + fn + tn),
            "precision_score": _safe_divide(tp, tp + fp),
            "recall_score": _safe_divide(tp, tp + fn),
            "f1_score": _safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(
    scored_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    score_col: str = "churn_probability",
) -> DataFrame:
    """Compute the exact ROC AUC per group, or null unless both classes are present.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half. To avoid
    a cross join or binning, the positive count at each distinct score is multiplied by the cumulative
    count of lower-scored negatives.
    """
    counts_df = (
        scored_df.filter(isnotnull(score_col))
        .groupBy(*group_cols, score_col)
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        running_totals(counts_df, group_cols, score_col, ["negatives"])
        .groupBy(*group_cols)
        .agg(
            total("positives").alias("positives"),
            total("negatives").alias("negatives"),
            try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        )
    )


def get_labelled_predictions(log_df: DataFrame) -> DataFrame:
    """Return deduplicated predictions that have a model name, model version and ground-truth label.

    The log stores the confidence in the predicted class; `churn_probability` is the probability of class 1.
    """
    confidence = col("prediction_confidence")
    probability = when(col("prediction") == 1, confidence).otherwise(1 - confidence)
    return (
        log_df.filter(
            col("prediction").isin(*CLASSES) & col("actual_label").isin(*CLASSES)
        )
        .dropna(subset=["model_name", "model_version"])
        .withColumn("churn_probability", probability)
        .select(
            "request_id",
            "model_name",
            "model_version",
            "prediction",
            "actual_label",
            "churn_probability",
        )
        .distinct()
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
