"""Jobs that train the churn model from stored labels and features."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnmill.functions.clock import utc_now
from churnmill.functions.draws import DEFAULT_SEED
from churnmill.jobs.feature_table import CurrentTables
from churnmill.jobs.tables import CHURN_LOOKUPS, CHURN_MODEL, CUSTOMER_LABELS
from churnmill.ml.logistic import fit_logistic
from churnmill.ml.metrics import CONFUSION_CELLS, classification_metrics, roc_auc
from churnmill.ml.registry import MODEL_VERSIONS, Model, register_model
from churnmill.ml.search import TRIALS, random_search
from churnmill.ml.training_set import TrainingSet, count_examples_per_class
from churnmill.operators.sampling import TEST_SIZE, stratified_split
from churnmill.sources.catalog import Namespace, TableSpec
from churnmill.sources.ddl import schema_ddl
from churnmill.sources.scratch import cached, materialize
from churnmill.store.lookups import FeatureLookup

logger = logging.getLogger(__name__)

# Fits a model given the training examples, feature column names, label column name and any hyperparameters.
Trainer = Callable[..., Model]

TRAINING_RUNS = TableSpec(
    "training_runs",
    "Parameters, test metrics and feature importances of each training run",
    ("run_id",),
    """run_id string, run_timestamp timestamp, experiment_name string, model_name string, model_version int,
    model_type string, settings map<string, double>, test_size double, seed bigint, num_features int,
    training_rows bigint, test_rows bigint, accuracy double, precision_score double, recall_score double,
    f1_score double, roc_auc double, importances array<struct<feature: string, importance: double>>""",
)


@dataclass(frozen=True)
class HoldoutFit:
    """A model fitted on the training split. `scored` contains all examples with their split and prediction."""

    model: Model
    scored: DataFrame
    examples: int


@dataclass(frozen=True)
class TrainingResult:
    version: int
    metrics: dict[str, float | None]
    scored: DataFrame


def build_churn_training_set(
    namespace: Namespace,
    lookups: Sequence[FeatureLookup] = CHURN_LOOKUPS,
    as_of: date | None = None,
) -> TrainingSet:
    """Join the stored labels to their features as of `as_of`, which defaults to the latest refresh date."""
    return TrainingSet.create(
        namespace[CUSTOMER_LABELS.name], lookups, CurrentTables(namespace, as_of)
    )


def fit_with_holdout(
    training_set: TrainingSet,
    trainer: Trainer,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> HoldoutFit:
    """Create a stratified train/test split and fit the model on the training split only."""
    label = training_set.label
    with cached(training_set.examples()) as examples_df:
        class_counts = count_examples_per_class(examples_df, label, at_least=2)
        split_df = materialize(
            stratified_split(examples_df, training_set.keys, label, test_size, seed)
        )
    model = trainer(
        split_df.filter(col("data_split") == "train"), training_set.features, label
    )
    return HoldoutFit(
        model, model.score(split_df).drop(*training_set.features), sum(class_counts)
    )


def register_with_lookups(
    namespace: Namespace, name: str, model: Model, training_set: TrainingSet
) -> int:
    """Register a model with the feature lookups and input schema of its training set."""
    input_schema = schema_ddl(training_set.rows.select(*training_set.features))
    return register_model(namespace, name, model, training_set.lookups, input_schema)


def train_churn_model(
    namespace: Namespace,
    experiment_name: str,
    *,
    trainer: Trainer = fit_logistic,
    settings: Mapping[str, float] | None = None,
    lookups: Sequence[FeatureLookup] = CHURN_LOOKUPS,
    model_name: str = CHURN_MODEL,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
    as_of: date | None = None,
) -> TrainingResult:
    """Fit a model, evaluate it on the test split, register it as a new version, and log the run."""
    settings = settings or {}
    training_set = build_churn_training_set(namespace, lookups, as_of)
    fit = fit_with_holdout(training_set, partial(trainer, **settings), test_size, seed)

    test_df = fit.scored.filter(col("data_split") == "test")
    metrics = classification_metrics(test_df, training_set.label).first().asDict()
    test_count = sum(metrics.pop(cell) for cell in CONFUSION_CELLS)
    metrics["roc_auc"] = roc_auc(test_df, training_set.label).first().roc_auc

    version = register_with_lookups(namespace, model_name, fit.model, training_set)
    importances = sorted(
        fit.model.importances.items(), key=lambda entry: entry[1], reverse=True
    )
    namespace.ensure(TRAINING_RUNS).append_records(
        {
            "run_id": str(uuid.uuid4()),
            "run_timestamp": utc_now(),
            "experiment_name": experiment_name,
            "model_name": model_name,
            "model_version": version,
            "model_type": fit.model.kind,
            "settings": list(settings.items()),
            "test_size": test_size,
            "seed": seed,
            "num_features": len(training_set.features),
            "training_rows": fit.examples - test_count,
            "test_rows": test_count,
            "importances": importances,
            **metrics,
        }
    )
    logger.info("Registered %s version %d: %s", model_name, version, metrics)
    return TrainingResult(version, metrics, fit.scored)


def train_tuned_model(
    namespace: Namespace,
    experiment_name: str,
    *,
    trials: int = TRIALS,
    lookups: Sequence[FeatureLookup] = CHURN_LOOKUPS,
    model_name: str = CHURN_MODEL,
    seed: int = DEFAULT_SEED,
    as_of: date | None = None,
) -> TrainingResult:
    """Tune the logistic model's hyperparameters, then train with the best. The search excludes the test split."""
    best = (
        random_search(build_churn_training_set(namespace, lookups, as_of), trials, seed)
        .filter("is_best")
        .first()
    )
    settings = {"c": best.c, "max_iter": best.max_iter}
    return train_churn_model(
        namespace,
        experiment_name,
        settings=settings,
        lookups=lookups,
        model_name=model_name,
        seed=seed,
        as_of=as_of,
    )


def build_model_cards(namespace: Namespace) -> DataFrame:
    """Return each trained model version with its run parameters, metrics, feature lookups and input schema."""
    versions_df = namespace[MODEL_VERSIONS.name].select(
        *MODEL_VERSIONS.keys, "lookups", "input_schema"
    )
    return namespace[TRAINING_RUNS.name].join(versions_df, list(MODEL_VERSIONS.keys))
