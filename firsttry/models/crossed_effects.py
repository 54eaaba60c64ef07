"""Logistic regression with L2-regularized crossed effects for students and problems.

Each sweep takes one Newton step for all students, then one for all problems. Anderson acceleration
combines the most recent sweeps, reducing the number of sweeps to about a third.

The counts per (student, problem) pair always stay distributed. If the effects are small enough,
they are sent to the executors as a vector; otherwise they stay in a table and each step is a join.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    asinh,
    avg,
    broadcast,
    col,
    count,
    exp,
    lit,
    ln,
    when,
    xxhash64,
)

from firsttry.functions.numeric import sum_or_zero
from firsttry.models.blocks import Blocks
from firsttry.models.logistic import sigmoid
from firsttry.models.records import from_table
from firsttry.operators.keys import KEY_COLUMNS, unpivot_keys, build_key_lookup
from firsttry.operators.lookup import choose_join_strategies, join_lookup_tables
from firsttry.operators.ordering import with_group_position
from firsttry.session import session_defaults
from firsttry.settings import BROADCAST_BYTES
from firsttry.workspace import RollingTable, checkpointed

EFFECT_KEYS = ("student_id", "problem_name")

MIXING_HISTORY_SIZE = 8
MAX_SWEEPS = 1000

# Convergence threshold on the largest step. When convergence is slow, a small step understates the
# distance to the optimum, so the tolerance is tightened after EXPECTED_SWEEPS sweeps.
TOLERANCE = 3e-8
EXPECTED_SWEEPS = 25

# Memory per effect in vector form: its value, its history, and partial sums from many partitions.
BYTES_PER_EFFECT = 512

# Every join key has a match, so a runtime Bloom filter prunes nothing. It only prevents Spark from
# reusing the result of a step.
_NO_BLOOM_FILTER_CONF = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "false"}


class _SweepState(NamedTuple):
    """Convergence statistics for one sweep."""

    longest_step: float
    products: list[float]
    """Weighted inner products of this sweep's steps with those of the most recent sweeps."""
    imbalance: float
    """Sum of student effects minus sum of problem effects, divided by the number of effects."""


def fit_effects(pairs: DataFrame) -> DataFrame:
    """Return each key's ``n_rows`` and ``effect``, given ``n_rows`` and ``n_correct`` per pair."""
    pairs = checkpointed(pairs)
    n_correct = sum_or_zero("n_correct")
    n_rows = sum_or_zero("n_rows")
    log_odds = ln((n_correct + 1) / (n_rows - n_correct + 1))
    n_pairs, intercept = pairs.agg(count("*"), log_odds).first()
    keys = checkpointed(
        unpivot_keys(pairs, EFFECT_KEYS, "n_rows")
        .groupBy(*KEY_COLUMNS)
        .agg(n_rows.alias("n_rows"))
    )
    if not n_pairs:
        return keys.withColumn("effect", lit(0.0))
    if keys.count() * BYTES_PER_EFFECT <= BROADCAST_BYTES.value(pairs.sparkSession):
        return _converge(_EffectVector(pairs, n_pairs, keys, intercept))
    return _converge(_EffectTable(pairs, keys, intercept))


def _converge(effects: "_EffectVector | _EffectTable") -> DataFrame:
    gram_matrix, imbalances = np.zeros((0, 0)), []
    for n_sweeps in range(1, MAX_SWEEPS + 1):
        stats = effects.sweep()
        if stats.longest_step < TOLERANCE * min(1, EXPECTED_SWEEPS / n_sweeps) ** 2:
            return effects.as_table()
        gram_matrix = np.pad(gram_matrix, (1, 0))[
            :MIXING_HISTORY_SIZE, :MIXING_HISTORY_SIZE
        ]
        gram_matrix[0] = gram_matrix[:, 0] = stats.products[: len(gram_matrix)]
        imbalances.insert(0, stats.imbalance)
        weights = _mixing_weights(gram_matrix)
        # Shifting student effects down and problem effects up by the same amount changes only the
        # penalty, which is minimized when both sides have the same sum.
        effects.mix(weights, shift=float(weights @ imbalances[: len(weights)]))
    raise ArithmeticError(f"The effects did not converge in {MAX_SWEEPS} sweeps.")


def _mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return Anderson mixing weights that sum to 1 and minimize the norm of the combined step.

    If the step norm has grown, only the latest sweep is used.
    """
    norms = np.sqrt(gram_matrix.diagonal())
    if norms[0] > 2 * norms.min():
        return np.ones(1)
    similarity = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(similarity, 1 / norms) / norms
    return weights / weights.sum()


def _sign() -> Column:
    return when(col("key_name") == EFFECT_KEYS[0], 1).otherwise(-1)


def _curvature_bound() -> Column:
    """Return an upper bound on the second derivative of the loss with respect to an effect."""
    return 1 + col("n_rows") / 4


def _encode_keys(pairs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pairs with integer-encoded keys, and the keys with their index as ``position``."""
    keys = checkpointed(with_group_position(keys, [], KEY_COLUMNS))
    position_lookups = {
        s: build_key_lookup(keys, s, col("position").alias(f"{s}_at"))
        for s in EFFECT_KEYS
    }
    encoded_pairs = join_lookup_tables(pairs, position_lookups).select(
        xxhash64(*EFFECT_KEYS).alias("row_id"),
        *(col(f"{side}_at").alias(side) for side in EFFECT_KEYS),
        "n_rows",
        "n_correct",
    )
    return encoded_pairs, keys


class _EffectVector:
    """Effects held on the driver and sent to the executors on each pass over the pairs."""

    PAIR = np.dtype(
        [*((side, "i4") for side in EFFECT_KEYS), ("n_rows", "f8"), ("n_correct", "f8")]
    )

    def __init__(
        self, pairs: DataFrame, n_pairs: int, keys: DataFrame, intercept: float
    ):
        self._course, (encoded_pairs, self._keys) = intercept, _encode_keys(pairs, keys)
        key_table = (
            self._keys.select("position", _sign(), _curvature_bound())
            .toArrow()
            .sort_by("position")
        )
        _, self._signs, self._weights = (
            column.to_numpy() for column in key_table.columns
        )
        self._effects = np.zeros(len(key_table))
        self._results = self._steps = np.zeros((0, len(key_table)))
        self._pairs = Blocks.pack(
            encoded_pairs, n_pairs, self.PAIR, partial(from_table, dtype=self.PAIR)
        )

    def sweep(self) -> _SweepState:
        previous_effects = self._effects
        for side, sign in zip(EFFECT_KEYS, (1, -1)):
            compute_derivatives = partial(
                self._derivatives, side, self._course, self._effects
            )
            residual, curvature = self._pairs.total(compute_derivatives).reshape(2, -1)
            # Damping with asinh ensures the step reduces the loss, even far from the minimum.
            step = np.arcsinh((residual - self._effects) / (curvature + 1))
            self._effects = self._effects + step * (self._signs == sign)
        self._results = np.vstack([self._effects, self._results])[:MIXING_HISTORY_SIZE]
        self._steps = np.vstack([self._effects - previous_effects, self._steps])[
            :MIXING_HISTORY_SIZE
        ]
        inner_products = self._steps @ (self._steps[0] * self._weights)
        return _SweepState(
            abs(self._steps[0]).max(),
            inner_products,
            np.mean(self._effects * self._signs),
        )

    @staticmethod
    def _derivatives(
        side: str, intercept: float, effects: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        probability = sigmoid(
            sum((effects[pairs[key]] for key in EFFECT_KEYS), intercept)
        )
        expected = pairs["n_rows"] * probability
        terms = pairs["n_correct"] - expected, expected * (1 - probability)
        return np.array(
            [np.bincount(pairs[side], term, len(effects)) for term in terms]
        )

    def mix(self, weights: np.ndarray, shift: float) -> None:
        self._effects = weights @ self._results[: len(weights)] - shift * self._signs

    def as_table(self) -> DataFrame:
        effect_values = pa.table(
            {"position": np.arange(len(self._effects)), "effect": self._effects}
        )
        return self._keys.join(
            self._keys.sparkSession.createDataFrame(effect_values), "position"
        )


class _EffectTable:
    """Effects stored in a table with their history and joined to the pairs, one query per sweep.

    The pairs are stored twice, range-partitioned by each key. A step can then pre-aggregate within
    partitions and shuffle only about one row per key. A hot key spans several partitions.
    """

    def __init__(self, pairs: DataFrame, keys: DataFrame, intercept: float):
        empty_history = array_repeat(lit(0.0), MIXING_HISTORY_SIZE)
        initial_columns = {
            "effect": lit(0.0),
            "results": empty_history,
            "steps": empty_history,
        }
        self._course, (encoded_pairs, self._keys) = intercept, _encode_keys(pairs, keys)
        encoded_keys = self._keys.select(
            "key_name", col("position").alias("key_value"), "n_rows"
        )
        self._effects, pairs = encoded_keys.withColumns(initial_columns), checkpointed(
            encoded_pairs.drop("row_id")
        )
        key_orders = (EFFECT_KEYS, EFFECT_KEYS[::-1])
        self._pairs = {
            order[0]: checkpointed(pairs.repartitionByRange(*order))
            for order in key_orders
        }
        self._lookups = choose_join_strategies(
            pairs, {s: self._side(self._effects, s) for s in EFFECT_KEYS}
        )
        self._store = RollingTable(pairs.sparkSession)

    def sweep(self) -> _SweepState:
        effects_by_side = dict.fromkeys(EFFECT_KEYS, self._effects)
        for side in EFFECT_KEYS:
            effects_by_side[side] = self._step(side, effects_by_side)
        steps = [col("steps")[lag] for lag in range(MIXING_HISTORY_SIZE)]
        weighted_step = steps[0] * _curvature_bound()
        observation = Observation()
        observed = DataFrame.unionByName(*effects_by_side.values()).observe(
            observation,
            F.max(F.abs(steps[0])).alias("longest_step"),
            array(*(F.sum(weighted_step * step) for step in steps)).alias("products"),
            avg(col("effect") * _sign()).alias("imbalance"),
        )
        with session_defaults(observed.sparkSession, _NO_BLOOM_FILTER_CONF):
            self._effects = self._store.replace(observed)
        return _SweepState(**observation.get)

    def _step(self, side: str, effects_by_side: dict[str, DataFrame]) -> DataFrame:
        pairs = self._pairs[side]
        for key, lookup in self._lookups.items():
            pairs = lookup.join(pairs, self._side(effects_by_side[key], key))
        probability = 1 / (
            1 + exp(-sum((col(f"{key}_effect") for key in EFFECT_KEYS), self._course))
        )
        expected = col("n_rows") * probability
        derivatives = pairs.groupBy(col(side).alias("key_value")).agg(
            F.sum(col("n_correct") - expected).alias("surplus"),
            F.sum(expected * (1 - probability)).alias("curvature"),
        )
        if self._lookups[side].broadcast:
            derivatives = broadcast(derivatives)
        step = asinh((col("surplus") - col("effect")) / (col("curvature") + 1))
        updated_effect = col("effect") + step
        side_effects_df = self._effects.where(col("key_name") == side)
        return side_effects_df.join(derivatives, "key_value").select(
            *KEY_COLUMNS,
            "n_rows",
            updated_effect.alias("effect"),
            F.slice(
                array_prepend("results", updated_effect), 1, MIXING_HISTORY_SIZE
            ).alias("results"),
            F.slice(array_prepend("steps", step), 1, MIXING_HISTORY_SIZE).alias(
                "steps"
            ),
        )

    @staticmethod
    def _side(effects: DataFrame, side: str) -> DataFrame:
        return build_key_lookup(effects, side, col("effect").alias(f"{side}_effect"))

    def mix(self, weights: np.ndarray, shift: float) -> None:
        mixed_effect = sum(
            col("results")[lag] * weight for lag, weight in enumerate(weights.tolist())
        )
        self._effects = self._effects.withColumn(
            "effect", mixed_effect - shift * _sign()
        )

    def as_table(self) -> DataFrame:
        effect_values = self._effects.select(
            col("key_value").alias("position"), "effect"
        )
        return self._keys.join(effect_values, "position")
