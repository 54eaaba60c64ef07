"""A fully connected tanh network with a linear output, trained by federated averaging."""

import itertools
import math
import warnings
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame

from firsttry.models.binning import N_FEATURES
from firsttry.models.draws import hash_ids
from firsttry.models.records import take_unchecked
from firsttry.models.training import TrainingSet, score_rows, with_prediction

# Adam's beta1, beta2 and epsilon, which prevents division by zero (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8

# Early stopping: training ends when the loss has not improved by TOLERANCE for PATIENCE epochs.
PATIENCE, TOLERANCE = 10, 1e-4

# Tasks have a fixed overhead per epoch, so use one per core, within these bounds on rows per task.
TASK_ROW_BOUNDS = 1 << 14, 1 << 21


@dataclass(frozen=True)
class NeuralNetwork:
    """A multilayer perceptron that minimizes squared error on standardized features.

    In each epoch, every block of rows trains a local copy of the network with Adam, and the copies
    are averaged, weighted by row count (McMahan et al., 2017). An epoch is therefore one pass over
    the data and transfers only the parameters. Training continues until the loss stops improving;
    a warning is issued if ``max_epochs`` is reached first.
    """

    hidden_units: tuple[int, ...] = (100, 5, 100)
    learning_rate: float = 0.001
    penalty: float = 0.0001
    batch_rows: int = 200
    max_epochs: int = 200
    seed: int = 0

    def predict(self, train: TrainingSet, rows: DataFrame) -> DataFrame:
        """Train the network and return its unclipped output for each of ``rows``."""
        if not train.n_rows:
            return with_prediction(rows, None)
        scaling = train.scaling
        layers = self._layers(self._fit(train))

        def forward(features: np.ndarray) -> np.ndarray:
            values = scaling.apply(features)
            for depth, layer in enumerate(layers):
                # Unlike matmul, einsum gives bitwise-identical results for a row in any batch.
                inputs = np.tanh(values) if depth else values
                values = np.einsum("ri,io->ro", inputs, layer[:-1]) + layer[-1]
            return values[:, 0]

        return score_rows(rows, forward)

    def _fit(self, train: TrainingSet) -> np.ndarray:
        """Train and return the parameters from the start of the epoch with the lowest loss."""
        parameters = self._initial_parameters(train.mean_label)
        state = np.stack(
            [parameters, np.zeros_like(parameters), np.zeros_like(parameters)]
        )
        n_steps = 0.0
        losses = []
        best_parameters = parameters
        blocks = train.scaled_blocks.for_many_passes(*TASK_ROW_BOUNDS)
        for epoch in range(self.max_epochs):
            weighted_sum = blocks.total(partial(self._train_on, state, n_steps, epoch))
            loss, n_steps, *flat_state = weighted_sum / train.n_rows
            if loss < min(losses, default=math.inf):
                best_parameters = state[0]
            state = np.reshape(flat_state, state.shape)
            losses.append(loss)
            if (
                min(losses[-PATIENCE:])
                > min(losses[:-PATIENCE], default=math.inf) - TOLERANCE
            ):
                break
        else:
            warnings.warn(
                f"The loss still fell after {self.max_epochs} epochs.", stacklevel=3
            )
        return best_parameters

    def _train_on(
        self, state: np.ndarray, n_steps: float, epoch: int, block: np.ndarray
    ) -> np.ndarray:
        """Train one epoch on a block; return loss, step count and Adam state, times row count."""
        state = state.astype(np.float32)
        parameters, first_moment, second_moment = state
        features = block["features"].astype(np.float32)
        labels = block["label"].astype(np.float32)
        rng = np.random.default_rng([self.seed, epoch, *hash_ids(block["row_id"][0])])
        n_batches = math.ceil(len(block) / self.batch_rows)
        losses = []
        for batch_idx in np.array_split(rng.permutation(len(block)), n_batches):
            batch = take_unchecked(features, batch_idx), take_unchecked(
                labels, batch_idx
            )
            loss, gradient = self._loss_and_gradient(parameters, *batch)
            losses.append(loss)
            n_steps += 1
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - SQUARE_DECAY**n_steps) / (
                1 - MEAN_DECAY**n_steps
            )
            parameters -= (
                self.learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + EPSILON)
            )
        return np.concatenate(
            [[np.mean(losses), n_steps], state.ravel()], dtype=float
        ) * len(block)

    def _loss_and_gradient(
        self, parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return half the batch MSE, and the gradient of that loss plus the L2 penalty."""
        layers = self._layers(parameters)
        activations = [features]
        for layer in layers[:-1]:
            values = activations[-1] @ layer[:-1]
            values += layer[-1]
            activations.append(np.tanh(values, out=values))
        errors = activations[-1] @ layers[-1][:-1] + layers[-1][-1] - labels[:, None]
        gradient = np.empty_like(parameters)
        delta = errors
        for layer, layer_grad, values in reversed(
            list(zip(layers, self._layers(gradient), activations))
        ):
            layer_grad[:-1], layer_grad[-1] = values.T @ delta + self.penalty * layer[
                :-1
            ], delta.sum(axis=0)
            if values is not features:
                # With a single unit this is an outer product, for which numpy's matmul is slow.
                delta = (np.dot if layer.shape[1] == 1 else np.matmul)(
                    delta, layer[:-1].T
                )
                delta *= np.subtract(1, np.square(values, out=values), out=values)
        return float(np.mean(errors**2)) / 2, gradient / len(labels)

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return per-layer views of the flat parameter vector, with biases in the last row."""
        return [parameters[span].reshape(shape) for span, shape in self._layout]

    @cached_property
    def _layout(self) -> list[tuple[slice, tuple[int, int]]]:
        offsets = itertools.accumulate(map(math.prod, self._shapes()), initial=0)
        return list(
            zip(itertools.starmap(slice, itertools.pairwise(offsets)), self._shapes())
        )

    def _shapes(self) -> list[tuple[int, int]]:
        widths = (N_FEATURES, *self.hidden_units, 1)
        return [(n_in + 1, n_out) for n_in, n_out in itertools.pairwise(widths)]

    def _initial_parameters(self, mean_label: float) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        layers = [
            rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
            for shape in self._shapes()
        ]
        layers[-1][-1] = mean_label
        return np.concatenate([layer.ravel() for layer in layers])
