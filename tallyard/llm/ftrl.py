"""Logistic regression on sparse features using FTRL-Proximal (McMahan et al., 2013).

Each task trains online on one shard of the examples, and the optimizer state is averaged across shards every few
epochs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.tasks import flatten_with_offsets


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal hyperparameters and update rule.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``; ``l1`` induces sparsity.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    shards: int = 4
    averagings: int = 5
    passes_between: int = 2

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal step from each feature's adjusted gradient sum and squared gradient sum."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        importance: float,
    ) -> None:
        """Update ``state`` in place with one example. Its two rows are the arguments of ``weights``."""
        grad_sums, sq_sums = state[:, indices]
        weights = self.weights(grad_sums, sq_sums)
        gradient = importance * (sigmoid(weights @ values) - label) * values
        new_sq_sums = sq_sums + gradient**2
        state[:, indices] = (
            grad_sums
            + gradient
            - weights * (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha,
            new_sq_sums,
        )


def fit_weights(examples: DataFrame, values: np.ndarray, ftrl: Ftrl) -> np.ndarray:
    """Fit one weight per feature. ``values`` holds the value each feature takes when it is active.

    Each example has ``active`` feature indices, a 0/1 ``label``, an ``importance`` weight, and a hash ``key`` that
    determines its shard and training order. The weights are therefore independent of partitioning and task retries.
    """
    sharded = examples.repartitionById(
        ftrl.shards, F.pmod("key", F.lit(ftrl.shards)).cast("int")
    )
    state = np.zeros((2, len(values)))
    for round_index in range(ftrl.averagings):
        train_fn = partial(
            _train_shard, start=state, values=values, ftrl=ftrl, seed=round_index
        )
        if states := [
            np.frombuffer(row["state"])
            for row in sharded.mapInArrow(train_fn, "state binary").collect()
        ]:
            state = np.mean(states, axis=0).reshape(2, -1)
    return ftrl.weights(*state)


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    values: np.ndarray,
    ftrl: Ftrl,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    if not (shard_batches := list(batches)):
        return
    shard = pa.concat_batches(shard_batches).sort_by("key")
    feature_indices, offsets = flatten_with_offsets(shard["active"])
    labels = shard["label"].to_pylist()
    importances = shard["importance"].to_pylist()
    state = start.copy()
    rng = np.random.default_rng(seed)
    for _ in range(ftrl.passes_between):
        for row in rng.permutation(len(shard)):
            indices = feature_indices[offsets[row] : offsets[row + 1]]
            ftrl.learn(state, indices, values[indices], labels[row], importances[row])
    yield pa.record_batch({"state": [state.tobytes()]})
