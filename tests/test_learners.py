"""Tests for boosting, logistic regression, the neural network and shared estimator behavior."""

from dataclasses import fields, replace

import numpy as np
import pytest

from firsttry import settings
from firsttry.models.catalog import MODELS
from firsttry.models.logistic import LogisticRegression
from firsttry.models.network import NeuralNetwork
from firsttry.models.training import TrainingSet
from firsttry.models.trees.boosting import (
    AdaptiveBoosting,
    GradientBoosting,
    RegularizedBoosting,
)
from tests.brute_force import (
    chance,
    make_noisy_dataset,
    fit_penalized_logistic,
    predict_tree,
)
from tests.support import collect_in_row_order, make_model_input

X, Y = make_noisy_dataset(500)
INITIAL_LOG_ODDS = np.full(len(Y), np.log(Y.mean() / (1 - Y.mean())))


@pytest.fixture(scope="module")
def train(spark):
    return TrainingSet(make_model_input(spark, X, Y))


def make_small_model(name: str):
    """Return the named model, with ``n_trees`` set to 3 if it is tree-based."""
    has_trees = "n_trees" in {field.name for field in fields(MODELS[name])}
    return replace(MODELS[name], n_trees=3) if has_trees else MODELS[name]


def least_squares_step(log_odds):
    residual = Y - chance(log_odds)
    hessian = chance(log_odds) * chance(-log_odds)
    return predict_tree(
        X,
        merit=lambda rows: residual[rows].sum() ** 2 / len(rows),
        value=lambda rows: residual[rows].sum() / hessian[rows].sum(),
        depth=2,
    )


def second_order_step(log_odds):
    residual = Y - chance(log_odds)
    hessian = chance(log_odds) * chance(-log_odds)
    return predict_tree(
        X,
        merit=lambda rows: residual[rows].sum() ** 2 / (hessian[rows].sum() + 1),
        value=lambda rows: residual[rows].sum() / (hessian[rows].sum() + 1),
        depth=3,
        allowed=lambda rows: hessian[rows].sum() >= 1,
    )


def predict_weighted_tree(weights):
    return predict_tree(
        X,
        merit=lambda rows: (weights * Y)[rows].sum() ** 2 / weights[rows].sum(),
        value=lambda rows: np.average(Y[rows], weights=weights[rows]),
        depth=2,
    )


@pytest.mark.parametrize(
    "learner, step",
    [
        (GradientBoosting(n_trees=18, max_depth=2), least_squares_step),
        (RegularizedBoosting(n_trees=12, max_depth=3), second_order_step),
    ],
)
def test_gradient_boosting_matches_reference_implementation(train, learner, step):
    log_odds = INITIAL_LOG_ODDS.copy()
    for _ in range(learner.n_trees):
        log_odds += learner.learning_rate * step(log_odds)
    result = learner.predict(train, train.rows)
    assert collect_in_row_order(result, "probability") == pytest.approx(
        chance(log_odds), abs=1e-6
    )
    assert (collect_in_row_order(result) == (log_odds > 0)).all()


def test_adaptive_boosting_matches_reference_implementation(train):
    sample_weights = np.ones(len(Y))
    tree_outputs = []
    tree_weights = []
    for _ in range(8):
        output = predict_weighted_tree(sample_weights)
        losses = abs(output - Y) / abs(output - Y).max()
        if (loss := np.average(losses, weights=sample_weights)) >= 0.5:
            break
        tree_outputs.append(output)
        tree_weights.append(np.log((1 - loss) / loss))
        sample_weights = sample_weights * (loss / (1 - loss)) ** (1 - losses)
    assert len(tree_outputs) > 2
    expected = np.quantile(
        tree_outputs, 0.5, axis=0, weights=tree_weights, method="inverted_cdf"
    )
    result = AdaptiveBoosting(n_trees=8, max_depth=2).predict(train, train.rows)
    assert collect_in_row_order(result) == pytest.approx(expected, abs=1e-6)


def test_logistic_regression_converges_on_badly_scaled_features(spark, configure):
    configure({settings.BLOCK_ROWS: 10, settings.MERGE_FAN_IN: 2})
    features = X * 10.0 ** np.arange(-4, 8)
    features[:, 1], features[:, 2], features[:, 4] = 0.1, features[:, 5], Y * 3
    train_set = TrainingSet(make_model_input(spark, features, Y))
    design = np.column_stack([np.ones(len(Y)), features])
    weights = fit_penalized_logistic(design, Y, np.arange(13).clip(max=1))
    result = collect_in_row_order(
        LogisticRegression().predict(train_set, train_set.rows), "probability"
    )
    assert result == pytest.approx(chance(design @ weights), abs=1e-10)


def test_network_gradient_matches_finite_differences():
    network = NeuralNetwork(hidden_units=(4, 3), penalty=0.0)
    parameters = network._initial_parameters(0.5)
    _, gradient = network._loss_and_gradient(parameters, X, Y)
    deltas = np.eye(len(gradient)) * 1e-7
    perturbed_losses = [
        network._loss_and_gradient(parameters + delta, X, Y)[0] for delta in deltas
    ]
    numerical_gradient = (
        np.array(perturbed_losses) - network._loss_and_gradient(parameters, X, Y)[0]
    ) / 1e-7
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_network_outperforms_linear_model_on_feature_interaction(spark):
    train_set = TrainingSet(make_model_input(spark, *make_noisy_dataset(9000, seed=1)))
    holdout_df = make_model_input(spark, X, Y)
    network_predictions = collect_in_row_order(
        NeuralNetwork().predict(train_set, holdout_df)
    )
    linear_predictions = collect_in_row_order(
        LogisticRegression().predict(train_set, holdout_df), "probability"
    )
    assert np.mean((network_predictions - Y) ** 2) < 0.9 * np.mean(
        (linear_predictions - Y) ** 2
    )


def test_network_predictions_are_independent_of_core_count(spark, monkeypatch):
    df = make_model_input(spark, *make_noisy_dataset(14_000))
    results = []
    for n_cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        with pytest.warns(UserWarning, match="still fell after 3 epochs"):
            result = NeuralNetwork(max_epochs=3).predict(
                TrainingSet(df.repartition(n_cores)), df
            )
        results.append(collect_in_row_order(result))
    assert (results[0] == results[1]).all()


@pytest.mark.parametrize("name", MODELS)
def test_predictions_depend_only_on_features(spark, train, name):
    duplicated_df = make_model_input(
        spark, np.tile(X[:37] + 0.03, (2, 1)), np.repeat([0, 1], 37)
    )
    predictions = collect_in_row_order(
        make_small_model(name).predict(train, duplicated_df)
    )
    assert (
        np.isfinite(predictions).all() and (predictions[:37] == predictions[37:]).all()
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_trained_on_single_row_predicts_its_label(spark, name):
    train_set = TrainingSet(make_model_input(spark, X[:1], np.ones(1)))
    assert collect_in_row_order(
        make_small_model(name).predict(train_set, train_set.rows)
    ) == pytest.approx([1], abs=0.02)


@pytest.mark.parametrize("name", MODELS)
def test_empty_train_set_returns_nulls_and_empty_test_set_returns_no_rows(train, name):
    empty_df = train.rows.limit(0)
    predictions = (
        make_small_model(name)
        .predict(TrainingSet(empty_df), train.rows)
        .select("prediction")
    )
    assert predictions.collect() == [(None,)] * len(Y)
    assert make_small_model(name).predict(train, empty_df).collect() == []
