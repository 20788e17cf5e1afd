import json
import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from churnmill.features.definitions import FEATURES, FEATURES_DDL, CUSTOMER_KEY, LABEL
from churnmill.jobs import scoring, training
from churnmill.jobs.monitoring import run_monitors
from churnmill.jobs.refresh import seed_from_feed
from churnmill.jobs.tables import CHURN_MODEL, POINT_IN_TIME_LOOKUPS
from churnmill.ml import metrics
from churnmill.ml.forest import fit_forest
from churnmill.ml.logistic import LogisticModel, fit_logistic
from churnmill.ml.multifit import Candidate, fit_candidates
from churnmill.ml.registry import load_model, register_model
from churnmill.ml.training_set import TooFewExamplesError, TrainingSet
from churnmill.monitoring.predictions import prediction_metrics
from churnmill.plans import models as plans
from churnmill.plans.extract import (
    PRODUCTION_MODEL,
    register_production_model,
    create_workspace,
)
from churnmill.plans.statements import load_plan_sql
from churnmill.store.lookups import FeatureLookup
from tests.helpers import (
    TODAY,
    assert_mean,
    utc_timestamp,
    make_df,
    collect_single_record,
    collect_records,
    run_sql,
    collect_tuples,
)

FEATURE_NAMES = list(FEATURES)


def objective(x, y, parameters, c=1.0):
    logit = x @ parameters[:-1] + parameters[-1]
    weight = len(y) / (2 * np.bincount(y)[y])
    return (
        c * weight @ (np.logaddexp(0, logit) - y * logit)
        + parameters[:-1] @ parameters[:-1] / 2
    )


def logistic_probability(x, parameters):
    return np.exp(-np.logaddexp(0, -(x @ parameters[:-1] + parameters[-1])))


def fit_reference_model(x, y, c=1.0):
    """Minimize the objective locally with damped Newton steps and return the parameters."""
    design = np.column_stack([x, np.ones(len(y))])
    weight = c * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    parameters = np.zeros(x.shape[1] + 1)
    for _ in range(300):
        p = logistic_probability(x, parameters)
        hessian = design.T * (weight * p * (1 - p)) @ design + penalty
        parameters -= 0.2 * np.linalg.solve(
            hessian, design.T @ (weight * (p - y)) + penalty @ parameters
        )
    return parameters


def pairwise_auc(scores, labels):
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return np.mean((differences > 0) + (differences == 0) / 2)


def to_training_arrays(examples):
    return examples[FEATURE_NAMES].to_numpy(float), examples[LABEL].to_numpy(int)


@pytest.fixture(scope="module", params=["extract", "awkward_extract"])
def source_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(source_dir):
    query = f"FROM customer_labels JOIN ({load_plan_sql('latest_updates')}) USING ({CUSTOMER_KEY}) WHERE {LABEL} IN (0, 1)"
    return (
        run_sql(source_dir, query)
        .to_pandas()
        .dropna(subset=FEATURE_NAMES)
        .set_index(CUSTOMER_KEY)
        .sort_index()
    )


def to_pandas_by_key(df):
    return df.toPandas().set_index(CUSTOMER_KEY).sort_index()


def assert_stratified(scored_pdf, examples):
    assert scored_pdf[LABEL].to_dict() == examples[LABEL].to_dict()
    for _, group in scored_pdf.groupby(LABEL):
        assert abs((group["data_split"] == "test").sum() - 0.2 * len(group)) < 1
    assert (scored_pdf["prediction"] == (scored_pdf["churn_probability"] > 0.5)).all()


def test_logistic_regression_converges_to_optimum(spark, source_dir, examples):
    report = plans.train_logistic(spark, source_dir).toPandas().set_index("term")
    x, y = to_training_arrays(examples)
    actual_loss = objective(
        x, y, report["coefficient"][[*FEATURE_NAMES, "intercept"]].to_numpy()
    )
    assert actual_loss <= objective(x, y, fit_reference_model(x, y)) * (1 + 1e-7)

    terms = report.loc[FEATURE_NAMES]
    assert terms["scaled_importance"].to_numpy() == pytest.approx(
        terms["coefficient"].abs() * x.std(axis=0, ddof=1)
    )
    assert terms.sort_values("importance_rank")["importance"].is_monotonic_decreasing
    assert report.loc["intercept"].drop("coefficient").isna().all()


def test_churn_model_matches_reference_fit_on_train_split(spark, source_dir, examples):
    scored_pdf = to_pandas_by_key(plans.train_churn_model(spark, source_dir))
    assert_stratified(scored_pdf, examples)
    reference_params = fit_reference_model(
        *to_training_arrays(examples[scored_pdf["data_split"] == "train"])
    )
    assert (
        np.abs(
            scored_pdf["churn_probability"]
            - logistic_probability(to_training_arrays(examples)[0], reference_params)
        ).mean()
        < 1e-4
    )


def test_point_in_time_model_trains_on_features_as_of_label_time(spark, source_dir):
    query = f"FROM ({load_plan_sql('point_in_time_lookup')}) WHERE {LABEL} IN (0, 1)"
    as_of_examples = (
        run_sql(source_dir, query)
        .to_pandas()
        .dropna(subset=FEATURE_NAMES)
        .set_index(CUSTOMER_KEY)
        .sort_index()
    )
    scored_pdf = to_pandas_by_key(plans.train_point_in_time_model(spark, source_dir))
    assert_stratified(scored_pdf, as_of_examples)
    reference_params = fit_reference_model(
        *to_training_arrays(as_of_examples[scored_pdf["data_split"] == "train"])
    )
    assert (
        np.abs(
            scored_pdf["churn_probability"]
            - logistic_probability(
                to_training_arrays(as_of_examples)[0], reference_params
            )
        ).mean()
        < 1e-4
    )


def test_tuned_model_uses_best_trial_regularization(spark, source_dir, examples):
    c = collect_single_record(plans.tune_model(spark, source_dir).where("is_best"))["c"]
    scored_pdf = to_pandas_by_key(plans.train_tuned_model(spark, source_dir))
    reference_params = fit_reference_model(
        *to_training_arrays(examples[scored_pdf["data_split"] == "train"]), c
    )
    assert (
        np.abs(
            scored_pdf["churn_probability"]
            - logistic_probability(to_training_arrays(examples)[0], reference_params)
        ).mean()
        < 1e-4
    )


def test_end_to_end_predictions_match_reference_model(spark, source_dir):
    query = f"FROM ({load_plan_sql('feature_refresh')}) LEFT JOIN customer_labels USING ({CUSTOMER_KEY})"
    valid_pdf = (
        run_sql(source_dir, query).to_pandas().set_index(CUSTOMER_KEY).sort_index()
    )
    reference_params = fit_reference_model(
        *to_training_arrays(valid_pdf[valid_pdf[LABEL].isin([0, 1])])
    )
    scored_pdf = to_pandas_by_key(plans.raw_to_predictions(spark, source_dir))
    assert len(scored_pdf) == run_sql(source_dir, "FROM raw_customers").num_rows
    assert scored_pdf.index[scored_pdf["is_valid"]].equals(valid_pdf.index)
    expected = logistic_probability(
        valid_pdf[FEATURE_NAMES].to_numpy(float), reference_params
    )
    assert np.abs(scored_pdf["churn_probability"].dropna() - expected).mean() < 1e-4


def test_random_forest_holdout_auc_is_comparable_to_best_single_feature(
    spark, source_dir, examples
):
    scored_pdf = to_pandas_by_key(plans.train_random_forest(spark, source_dir))
    assert_stratified(scored_pdf, examples)
    is_test = scored_pdf["data_split"] == "test"
    x, y = to_training_arrays(examples[is_test])
    best_feature_auc = max(
        pairwise_auc(sign * column, y) for column in x.T for sign in (1, -1)
    )
    assert (
        pairwise_auc(scored_pdf["churn_probability"][is_test].to_numpy(), y)
        > best_feature_auc - 0.01 - 2 / len(y) ** 0.5
    )


def test_random_forest_is_deterministic_across_parallelism_and_partitioning(
    spark, monkeypatch
):
    df = spark.range(7_000).selectExpr(
        "id % 97 AS a", "hash(id) AS b", "int(pmod(hash(id, 1), 97) < id % 97) AS y"
    )
    scores = []
    for cores, partitioned_df in (
        (1, df.coalesce(1)),
        (16, df.repartition(7).sortWithinPartitions("b")),
    ):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        scores.append(
            collect_tuples(
                fit_forest(partitioned_df, ["a", "b"], "y", trees=3, max_depth=3).score(
                    df.limit(50)
                )
            )
        )
    assert scores[0] == scores[1]


def test_tuning_covers_search_space_and_flags_first_best_trial(
    spark, source_dir, examples
):
    trials = plans.tune_model(spark, source_dir).toPandas().sort_values("trial")
    assert trials["trial"].tolist() == list(range(1, 101))
    assert trials["c"].between(math.exp(-5), math.exp(2)).all()
    assert_mean(np.log(trials["c"]), -1.5)
    assert set(trials["max_iter"]) == set(range(100, 1001, 100))
    assert (abs(trials["validation_rows"] - 0.16 * len(examples)) < 2).all()
    assert trials.index[trials["is_best"]].tolist() == [trials["accuracy"].idxmax()]
    x, y = to_training_arrays(examples)
    for trial in trials.iloc[::20].itertuples():
        reference_accuracy = np.mean(
            (logistic_probability(x, fit_reference_model(x, y, trial.c)) > 0.5) == y
        )
        assert (
            abs(trial.accuracy - reference_accuracy)
            < 0.01 + 2 / trial.validation_rows**0.5
        )


def test_cross_validation_evaluates_each_example_once_per_candidate(
    spark, source_dir, examples
):
    folds = plans.cross_validate_model(spark, source_dir).toPandas()
    candidates = folds.groupby("candidate")
    assert candidates["validation_rows"].sum().tolist() == [len(examples)] * 3
    assert folds["mean_accuracy"].to_numpy() == pytest.approx(
        candidates["accuracy"].transform("mean")
    )
    assert (
        folds["candidate"][folds["is_best"]].tolist()
        == [candidates["mean_accuracy"].first().idxmax()] * 5
    )


def toy_examples(kind):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(900, 3)) * [1, 1000, 0.01]
    y = (
        x[:, 0] + x[:, 1] / 1000 + (kind != "separable") * rng.normal(size=900) > 1
    ).astype(int)
    if kind == "outliers":
        x[:4, 1] = [1e9, -1e9, 3e8, 5e7]
    if kind == "collinear":
        x[:, 1], x[:, 2] = 2 * x[:, 0], 999.0
    return x, y, np.arange(900) % 3


@pytest.mark.parametrize("kind", ["plain", "separable", "outliers", "collinear"])
def test_fit_candidates_converges_for_each_candidate(spark, kind):
    x, y, fold = toy_examples(kind)
    df = make_df(
        spark, "a double, b double, c double, y int, fold int", zip(*x.T, y, fold)
    )
    candidates = [Candidate(c, held_out) for c in (0.01, 5.0) for held_out in (0, 2)]
    for candidate, fit in zip(
        candidates, fit_candidates(df, "abc", "y", "fold", candidates)
    ):
        is_train = fold != candidate.held_out
        fitted_params = np.array(
            [*fit.model.coefficients.values(), fit.model.intercept]
        )
        reference_params = fit_reference_model(x[is_train], y[is_train], candidate.c)
        loss = partial(objective, x[is_train], y[is_train], c=candidate.c)
        assert loss(fitted_params) <= loss(reference_params) * (1 + 1e-7)
        assert (fit.validation_rows, fit.correct_rows) == (
            300,
            ((logistic_probability(x, fitted_params) > 0.5) == y)[~is_train].sum(),
        )


@pytest.mark.parametrize("kind", ["plain", "separable", "outliers", "collinear"])
def test_fit_logistic_converges_on_ill_conditioned_inputs(spark, kind):
    x, y, _ = toy_examples(kind)
    model = fit_logistic(
        make_df(spark, "a double, b double, c double, y int", zip(*x.T, y)), "abc", "y"
    )
    fitted_params = np.array([*model.coefficients.values(), model.intercept])
    assert objective(x, y, fitted_params) <= objective(
        x, y, fit_reference_model(x, y)
    ) * (1 + 1e-7)


def test_training_raises_when_class_has_too_few_examples(spark):
    tables = {
        "features": make_df(
            spark, f"{CUSTOMER_KEY} bigint, x double", [(key, key) for key in range(5)]
        )
    }
    labels_df = make_df(
        spark,
        f"{CUSTOMER_KEY} bigint, {LABEL} int",
        [(0, 0), (1, 0), (2, 0), (3, 1), (4, None), (9, 1)],
    )
    training_set = TrainingSet.create(
        labels_df, [FeatureLookup("features", ["x"])], tables
    )
    with pytest.raises(TooFewExamplesError, match=r"at least 2 .* \{0: 3, 1: 1\}"):
        training.fit_with_holdout(training_set, fit_logistic)
    with pytest.raises(TooFewExamplesError):
        fit_logistic(training_set.examples().where(f"{LABEL} = 0"), ["x"], LABEL)


def test_extra_label_table_columns_do_not_leak_into_training(spark):
    tables = {
        "features": make_df(spark, f"{CUSTOMER_KEY} bigint, x double", [(1, 2.0)])
    }
    labels_df = make_df(
        spark,
        f"{CUSTOMER_KEY} bigint, churn_probability double, {LABEL} int",
        [(1, 0.95, 1)],
    )
    training_set = TrainingSet.create(
        labels_df, [FeatureLookup("features", ["x"])], tables
    )
    assert collect_records(training_set.without_keys()) == [{LABEL: 1, "x": 2.0}]


def test_training_sample_is_ten_percent_of_training_set(spark, extract):
    sample_counts = Counter(
        collect_tuples(plans.training_sample(spark, extract).drop(CUSTOMER_KEY))
    )
    full_counts = Counter(collect_tuples(plans.training_set(spark, extract)))
    assert sample_counts <= full_counts
    assert abs(sample_counts.total() - 0.1 * full_counts.total()) < 5 * math.sqrt(
        0.09 * full_counts.total()
    )


def test_scoring_saturates_on_extreme_features_and_propagates_nulls(spark):
    scored_df = LogisticModel({"x": 1.0}, 0.0).score(
        make_df(spark, "x double", [(-1e9,), (0.0,), (1e9,), (None,)])
    )
    assert collect_tuples(scored_df) == [
        (-1e9, 0.0, 0),
        (0.0, 0.5, 0),
        (1e9, 1.0, 1),
        (None, None, None),
    ]


def test_roc_auc_matches_pairwise_reference(spark, either_plan):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 400)
    scores = np.floor(rng.normal(labels, 1.0) * 5)
    df = make_df(spark, "churn_probability double, y int", zip(scores, labels))
    assert collect_single_record(metrics.roc_auc(df, "y"))["roc_auc"] == pytest.approx(
        pairwise_auc(scores, labels), rel=1e-12
    )
    assert (
        collect_single_record(metrics.roc_auc(df.where("y = 1"), "y"))["roc_auc"]
        is None
    )


@pytest.mark.parametrize(
    "trainer", [fit_logistic, partial(fit_forest, trees=5, max_depth=3)]
)
def test_reloaded_model_batch_scores_match_training_scores(spark, extract, trainer):
    namespace = create_workspace(spark, extract, "customer_labels", "feature_updates")
    seed_from_feed(namespace)
    register_production_model(namespace)
    result = training.train_churn_model(namespace, "trial", trainer=trainer)
    assert result.version == load_model(namespace, "churn_model").version == 2

    unknown_key_df = spark.range(-1, 0).toDF(CUSTOMER_KEY)
    predictions_table = scoring.score_batch(
        namespace,
        keys=result.scored.select(CUSTOMER_KEY).union(unknown_key_df),
        decimals=None,
    )
    expected = collect_tuples(
        result.scored, CUSTOMER_KEY, "churn_probability", "prediction"
    )
    assert collect_tuples(predictions_table.read()) == [(-1, None, None), *expected]

    model_card = collect_single_record(training.build_model_cards(namespace))
    test_pdf = to_pandas_by_key(result.scored.where("data_split = 'test'"))
    assert (model_card["training_rows"], model_card["test_rows"]) == (
        len(expected) - len(test_pdf),
        len(test_pdf),
    )
    assert model_card["accuracy"] == pytest.approx(
        (test_pdf["prediction"] == test_pdf[LABEL]).mean()
    )
    assert model_card["roc_auc"] == pytest.approx(
        pairwise_auc(test_pdf["churn_probability"].to_numpy(), test_pdf[LABEL])
    )
    importances = [entry["importance"] for entry in model_card["importances"]]
    assert len(importances) == 8 and importances == sorted(importances, reverse=True)
    assert json.loads(model_card["lookups"])[0]["feature_names"] == FEATURE_NAMES


def test_training_run_records_model_card_and_feature_importances(
    spark, awkward_extract
):
    model_card = collect_single_record(plans.package_model(spark, awkward_extract))
    assert (model_card["model_type"], model_card["test_size"], model_card["seed"]) == (
        "logistic_regression",
        0.2,
        42,
    )
    assert sorted(
        row["feature"]
        for row in collect_records(plans.feature_importance(spark, awkward_extract))
    ) == sorted(FEATURE_NAMES)


def test_load_model_raises_on_unknown_version(namespace):
    register_production_model(namespace)
    with pytest.raises(LookupError, match="in version 2"):
        load_model(namespace, "churn_model", 2)


def test_prediction_logging_is_idempotent_and_compatible_with_monitors(
    spark, awkward_extract
):
    namespace = create_workspace(
        spark, awkward_extract, "raw_customers", "feature_updates"
    )
    register_production_model(namespace)
    seed_from_feed(namespace)
    for _ in range(2):
        log_table = scoring.log_predictions(namespace, utc_timestamp(31, 3))
    log_metrics = collect_single_record(
        prediction_metrics(log_table.read(), TODAY, TODAY)
    )
    assert (log_metrics["total_predictions"], log_metrics["p95_latency_ms"]) == (
        namespace["raw_customers"].count(),
        None,
    )

    report = json.loads(
        run_monitors(
            namespace, CHURN_MODEL, 1, "batch", TODAY, log_table=log_table.name
        ).report
    )
    assert not [
        section
        for section, check_result in report["checks"].items()
        if "error" in check_result
    ]


def test_point_in_time_model_uses_features_as_of_scoring_time(spark, awkward_extract):
    namespace = create_workspace(
        spark, awkward_extract, "raw_customers", "feature_updates"
    )
    register_production_model(namespace)
    register_model(
        namespace, CHURN_MODEL, PRODUCTION_MODEL, POINT_IN_TIME_LOOKUPS, FEATURES_DDL
    )
    feed = scoring.get_feed_as_of(namespace, utc_timestamp(15))
    for version in (1, 2):
        log_df = scoring.log_predictions(
            namespace, utc_timestamp(15), version=version, tables=feed
        ).read()
    scores_by_version = [
        collect_tuples(
            log_df.where(f"model_version = {version}"),
            CUSTOMER_KEY,
            "prediction_confidence",
        )
        for version in (1, 2)
    ]
    assert scores_by_version[0] == scores_by_version[1] and any(
        confidence for _, confidence in scores_by_version[0]
    )
