"""Plans that train, tune, evaluate and apply churn models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline, isnotnull

from churnmill.features.definitions import CUSTOMER_KEY, LABEL
from churnmill.functions.clock import (
    days_before,
    last_instant,
    start_of_day,
    start_of_month,
)
from churnmill.functions.conditions import holds
from churnmill.jobs import daily, prediction_log, scoring, training
from churnmill.jobs.refresh import seed_from_feed
from churnmill.jobs.tables import (
    CHURN_LOOKUPS,
    CHURN_MODEL,
    CUSTOMER_FEATURES,
    POINT_IN_TIME_LOOKUPS,
)
from churnmill.ml import metrics, search
from churnmill.ml.forest import fit_forest
from churnmill.ml.logistic import coefficient_report, fit_logistic
from churnmill.ml.training_set import TrainingSet
from churnmill.monitoring.predictions import MODEL_KEYS
from churnmill.operators import sampling
from churnmill.plans.extract import (
    AS_OF,
    feature_table,
    register_production_model,
    create_workspace,
)
from churnmill.sources.catalog import Namespace
from churnmill.sources.files import read_source
from churnmill.sources.scratch import materialize

EXPERIMENT = "churn-prediction"
SAMPLE_FRACTION = 0.1
CROSS_VALIDATED_C = (0.01, 0.1, 1.0)
# The nightly scoring job runs at 03:00 UTC.
SCORING_TIME = timedelta(hours=3)


def training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each label to its customer's eight features and drop the join key."""
    return _build_training_set(spark, source_dir).without_keys()


def training_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the training set."""
    return sampling.keyed_sample(
        _build_training_set(spark, source_dir).rows, [CUSTOMER_KEY], SAMPLE_FRACTION
    )


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the labelled customers 80/20, stratified by label."""
    labelled = read_source(spark, source_dir, "customer_labels").filter(
        isnotnull(LABEL)
    )
    return sampling.stratified_split(
        labelled.select(CUSTOMER_KEY, LABEL), [CUSTOMER_KEY], LABEL
    )


def train_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and register a logistic regression model, and return each example with its split and prediction."""
    return training.train_churn_model(
        _create_training_workspace(spark, source_dir), EXPERIMENT
    ).scored


def train_point_in_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a model on feature values as of each label timestamp and return the scored examples."""
    namespace = create_workspace(
        spark, source_dir, "customer_labels", "feature_updates"
    )
    return training.train_churn_model(
        namespace, EXPERIMENT, lookups=POINT_IN_TIME_LOOKUPS
    ).scored


def train_tuned_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train with the best hyperparameters from 100 random search trials and return the scored examples."""
    return training.train_tuned_model(
        _create_training_workspace(spark, source_dir), EXPERIMENT
    ).scored


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a model and return the feature importances stored with its version, in descending order."""
    namespace = _create_training_workspace(spark, source_dir)
    training.train_churn_model(namespace, EXPERIMENT)
    importances = namespace[training.TRAINING_RUNS.name].select(
        *MODEL_KEYS, inline("importances")
    )
    return importances.orderBy(desc("importance"), "feature")


def package_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a model and return its model card: parameters, test metrics and feature lookups."""
    namespace = _create_training_workspace(spark, source_dir)
    training.train_churn_model(namespace, EXPERIMENT)
    return training.build_model_cards(namespace).drop(
        "run_id", "run_timestamp", "settings", "importances"
    )


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a logistic regression model on all examples and return its coefficients and feature importances."""
    dataset = _build_training_set(spark, source_dir)
    examples = materialize(dataset.examples())
    return coefficient_report(
        fit_logistic(examples, dataset.features, dataset.label), examples
    )


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a random forest on the training split and return each example with its split and prediction."""
    return training.fit_with_holdout(
        _build_training_set(spark, source_dir), fit_forest
    ).scored


def tune_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validation accuracy of 100 random search trials for logistic regression."""
    return search.random_search(_build_training_set(spark, source_dir))


def cross_validate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five-fold cross-validation accuracy of logistic regression at three regularization strengths."""
    return search.cross_validate(
        _build_training_set(spark, source_dir), CROSS_VALIDATED_C
    )


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each deployed model version."""
    labelled_predictions = metrics.get_labelled_predictions(
        read_source(spark, source_dir, "inference_log")
    )
    return metrics.classification_metrics(
        labelled_predictions, "actual_label", MODEL_KEYS
    )


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each deployed model version."""
    labelled_predictions = metrics.get_labelled_predictions(
        read_source(spark, source_dir, "inference_log")
    )
    return metrics.roc_auc(labelled_predictions, "actual_label", MODEL_KEYS)


def score_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all customers with the production model and return the saved predictions."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "feature_updates")
    seed_from_feed(namespace)
    return scoring.score_batch(
        namespace, CHURN_MODEL, register_production_model(namespace)
    ).read()


def log_predictions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run nightly scoring for the last two days and return the prediction log."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "feature_updates")
    version = register_production_model(namespace)
    for day in (days_before(as_of, 1), as_of):
        run_time = start_of_day(day) + SCORING_TIME
        scoring.log_predictions(
            namespace,
            run_time,
            CHURN_MODEL,
            version,
            scoring.get_feed_as_of(namespace, run_time),
        )
    return namespace[prediction_log.PREDICTION_LOG.name].select(
        CUSTOMER_KEY,
        "prediction_timestamp",
        "prediction_date",
        *MODEL_KEYS,
        "prediction",
        "prediction_confidence",
        "inference_time_ms",
    )


def backfill_prediction_outcomes(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill observed churn labels in two batches and return the logged requests."""
    namespace = Namespace.scratch(spark)
    labels = read_source(spark, source_dir, "customer_labels")
    log_table = prediction_log.import_requests(
        namespace, read_source(spark, source_dir, "inference_log")
    )
    is_first_batch = holds(
        col("label_timestamp") < start_of_month(as_of).replace(day=15)
    )
    for batch in (labels.filter(is_first_batch), labels.filter(~is_first_batch)):
        prediction_log.backfill_prediction_labels(namespace, CHURN_MODEL, batch)
    return log_table.read().select(
        "request_id",
        CUSTOMER_KEY,
        "prediction_date",
        "prediction",
        "actual_label",
        "label_source",
    )


def daily_scoring_cycle(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the prediction log after daily runs for the previous month end, the day before `as_of`, and `as_of`."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    version = register_production_model(namespace)
    for day in (days_before(as_of.replace(day=1), 1), days_before(as_of, 1)):
        daily.run_daily_pipeline(
            namespace, day, CHURN_MODEL, version, through=last_instant(day)
        )
    daily.run_daily_pipeline(namespace, as_of, CHURN_MODEL, version)
    log_df = namespace[prediction_log.PREDICTION_LOG.name]
    return log_df.select(
        CUSTOMER_KEY,
        "prediction_date",
        "is_valid",
        "prediction",
        "prediction_confidence",
    )


def raw_to_predictions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the end-to-end pipeline and return each customer's prediction and feature validity flag."""
    return scoring.run_end_to_end_pipeline(
        Namespace.scratch(spark), source_dir, as_of
    ).read()


def _build_training_set(spark: SparkSession, source_dir: str) -> TrainingSet:
    tables = {CUSTOMER_FEATURES.name: feature_table(spark, source_dir)}
    return TrainingSet.create(
        read_source(spark, source_dir, "customer_labels"), CHURN_LOOKUPS, tables
    )


def _create_training_workspace(spark: SparkSession, source_dir: str) -> Namespace:
    namespace = create_workspace(
        spark, source_dir, "customer_labels", "feature_updates"
    )
    seed_from_feed(namespace)
    return namespace
