"""Sparse multinomial logistic regression, fitted on Spark by follow-the-regularised-leader (FTRL-Proximal).

In each epoch, every shard resumes training from the shared state, and the resulting states are averaged.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tillbook.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tillbook.sources.scratch import cached

# Updates are summed as fixed-point integers in this unit, so task completion order cannot affect the model.
_UNIT = 2.0**-24


class Ftrl(NamedTuple):
    """FTRL hyperparameters: learning rate, elastic-net penalties and training schedule."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 32
    shard_rows: int = 8192

    def leader(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL state. A weight is zero unless its accumulator ``|z|`` exceeds ``l1``."""
        z, grad_sq_sum = state
        denominator = (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


class Vectors(NamedTuple):
    """Sparse rows in CSR format: row ``i`` has the features and values in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Vectors":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return Vectors(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, returning one column per weight row."""
        row_indices = lengths_to_parent_indices(np.diff(self.offsets))
        n_rows = len(self.offsets) - 1
        return np.column_stack(
            [
                np.bincount(row_indices, self.values * w[self.features], n_rows)
                for w in weights
            ]
        )


def fit_weights(
    examples: DataFrame, n_classes: int, n_features: int, params: Ftrl
) -> np.ndarray:
    """Train the model and return a weight matrix with one row per class.

    ``examples`` has a 0-based ``label``, ``features`` and ``values`` arrays, and a ``turn``
    in [0, 1) that determines each example's shard and its order within that shard.
    """
    n_shards = math.ceil(examples.count() / params.shard_rows)
    sharded = examples.withColumn("shard", floor(col("turn") * n_shards)).repartition(
        "shard"
    )
    state = np.zeros((2, n_classes, n_features), np.float32)

    def train_shard(shard: pa.Table) -> pa.Table:
        delta = (_train_one_pass(state, shard, params) - state).ravel()
        indices = np.flatnonzero(delta)
        return pa.table(
            {"cell": indices, "change": (delta[indices] / _UNIT).astype(np.int64)}
        )

    with cached(sharded):
        for _ in range(params.epochs):
            deltas = sharded.groupBy("shard").applyInArrow(
                train_shard, "cell bigint, change bigint"
            )
            delta_sums = (
                deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
            )
            state.flat[delta_sums["cell"].to_numpy()] += (
                delta_sums["change"].to_numpy() * _UNIT / n_shards
            )
    return params.leader(state)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the maximum-likelihood softmax temperature. Return 1 if there are no labels.

    Label smoothing equivalent to about one example prevents overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    return float(
        max(
            np.geomspace(0.05, 20, 241),
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _train_one_pass(state: np.ndarray, shard: pa.Table, params: Ftrl) -> np.ndarray:
    state = state.copy()
    labels = shard["label"].to_numpy()
    order = np.argsort(shard["turn"].to_numpy())
    offsets = lengths_to_offsets(pc.list_value_length(shard["features"]).to_numpy())
    vectors = Vectors(
        offsets,
        *(pc.list_flatten(shard[name]).to_numpy() for name in ("features", "values"))
    )
    for start in range(0, len(order), params.batch_rows):
        batch_indices = order[start : start + params.batch_rows]
        batch = vectors.take(batch_indices)
        active_features, col_indices = np.unique(batch.features, return_inverse=True)
        z, grad_sq_sum = active_state = state[..., active_features]
        weights = params.leader(active_state)
        errors = np.exp(
            log_softmax(batch._replace(features=col_indices).times(weights))
        )
        errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        row_indices = lengths_to_parent_indices(np.diff(batch.offsets))
        gradient = np.array(
            [
                np.bincount(col_indices, batch.values * error[row_indices])
                for error in errors.T
            ]
        )
        new_grad_sq_sum = grad_sq_sum + np.square(gradient)
        proximal_term = (
            (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / params.alpha * weights
        )
        state[..., active_features] = z + gradient - proximal_term, new_grad_sq_sum
    return state
