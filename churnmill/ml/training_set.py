"""Training sets: labels joined to features, plus the lookups needed to reproduce the join at inference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from churnmill.features.definitions import LABEL
from churnmill.store.lookups import FeatureLookup, Tables, apply_lookups

CLASSES = (0, 1)


class TooFewExamplesError(ValueError):
    """Raised when a class has too few examples for training."""


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data. `rows` contains the keys, the label and the features joined by `lookups`."""

    rows: DataFrame
    lookups: tuple[FeatureLookup, ...]
    label: str = LABEL

    @classmethod
    def create(
        cls,
        labels_df: DataFrame,
        lookups: Sequence[FeatureLookup],
        tables: Tables,
        label_col: str = LABEL,
    ) -> "TrainingSet":
        """Build a training set by joining features to the labels.

        Only the lookup keys, as-of timestamps and label are selected from `labels_df`. Other columns, such
        as a true churn probability, often derive from the label and would cause target leakage.
        """
        timestamp_cols = [
            lookup.as_of_column for lookup in lookups if lookup.as_of_column
        ]
        required_cols = dict.fromkeys(
            [
                *(key for lookup in lookups for key in lookup.keys),
                label_col,
                *timestamp_cols,
            ]
        )
        return cls(
            apply_lookups(labels_df.select(*required_cols), lookups, tables),
            tuple(lookups),
            label_col,
        )

    @property
    def features(self) -> list[str]:
        return [name for lookup in self.lookups for name in lookup.feature_names]

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return [
            name
            for name in self.rows.columns
            if name not in (self.label, *self.features)
        ]

    def without_keys(self) -> DataFrame:
        return self.rows.select(self.label, *self.features)

    def examples(self) -> DataFrame:
        """Return the rows usable for training: labelled 0 or 1, with no missing features."""
        return self.rows.filter(col(self.label).isin(*CLASSES)).dropna(
            subset=self.features
        )


def count_examples_per_class(
    examples_df: DataFrame, label_col: str, at_least: int = 1
) -> tuple[int, ...]:
    """Count the examples in each class. Raises `TooFewExamplesError` if any count is below `at_least`."""
    class_counts = tuple(
        examples_df.agg(
            *(count_if(col(label_col) == value) for value in CLASSES)
        ).first()
    )
    if min(class_counts) < at_least:
        raise TooFewExamplesError(
            f"Each value of {label_col} needs at least {at_least} example(s); found {dict(zip(CLASSES, class_counts))}"
        )
    return class_counts
