"""A small neural network that predicts a masked token from its context window using a hierarchical softmax."""

from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from math import e, log2, prod
from typing import NamedTuple

import numpy as np

# Each context token is represented by this many symbols, whose embeddings are concatenated.
SYMBOLS_PER_TOKEN = 2

_MAX_BITS = 30 * log2(e)
# Up to this many multiplications, OpenBLAS multiplies matrices without copying them first.
_MATMUL_CHUNK_OPS = 1_000_000


class SoftmaxLevel(NamedTuple):
    """Targets for one level of the softmax tree. The tokens that reach this level come first in the mini-batch.

    For each token, ``nodes`` holds its tree node, ``branches`` its target branch, and ``priors`` the relative corpus
    frequencies of that node's branches.
    """

    nodes: np.ndarray
    branches: np.ndarray
    priors: np.ndarray

    def taken(self) -> np.ndarray:
        """Return the flat indices of the target branches in a matrix with one row per token."""
        return np.arange(0, self.priors.size, self.priors.shape[1]) + self.branches


def _chunk_slices(rows: int, ops_per_row: int) -> list[slice]:
    num_chunks = rows * ops_per_row // _MATMUL_CHUNK_OPS + 1
    return [
        slice(rows * i // num_chunks, rows * (i + 1) // num_chunks)
        for i in range(num_chunks)
    ]


def _chunked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    product = np.empty((len(rows), matrix.shape[1]), matrix.dtype)
    matrix = np.ascontiguousarray(matrix)
    for chunk in _chunk_slices(len(rows), matrix.size):
        np.matmul(rows[chunk], matrix, out=product[chunk])
    return product


def _add_outer_products(total: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    for chunk in _chunk_slices(len(left), total.size):
        total += left[chunk].T @ right[chunk]


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the ``rows`` of ``table`` in place. Viewing float pairs as complex numbers halves the updates."""
    pairs = table.view(np.result_type(table, np.complex64))
    np.add.at(
        pairs.ravel(),
        _flat_indices(*pairs.shape).take(rows, axis=0).ravel(),
        values.view(pairs.dtype).ravel(),
    )


@dataclass(frozen=True)
class WindowNetwork:
    """A network with embeddings for ``radius`` tokens on each side, one ReLU hidden layer and a softmax per level.

    A token's probability is the product of the branch probabilities along its path through a tree of depth ``levels``
    and branching factor ``branches``. Each node gates the hidden activations; deep nodes share the ``gates`` vectors.

    All weights are stored in one flat vector so that they can be averaged element-wise across tasks.
    """

    radius: int = 2
    symbols: int = 4096
    embedding: int = 8
    hidden: int = 32
    levels: int = 4
    branches: int = 32
    gates: int = 1024

    def __post_init__(self):
        if self.embedding % 2 or self.hidden % 2 or self.gates.bit_count() != 1:
            raise ValueError(
                "embeddings and the hidden layer need even sizes, and gates come in powers of two"
            )

    def initial_weights(self) -> np.ndarray:
        """Return small random weights with all gates set to 1, so initial predictions approximate word frequencies."""
        weights = (
            np.random.default_rng(0)
            .normal(0, 0.1, sum(map(prod, self._shapes())))
            .astype(np.float32)
        )
        self.layers(weights)[3][:] = 1
        return weights

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, hidden weights, hidden bias, gates and per-level output weights."""
        shapes = self._shapes()
        ends = accumulate(map(prod, shapes))
        return [
            weights[end - prod(shape) : end].reshape(shape)
            for end, shape in zip(ends, shapes)
        ]

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, path: list[SoftmaxLevel]
    ) -> np.ndarray:
        """Return, for each row of ``contexts``, the log-probability of the target token given by ``path``."""
        layers = self.layers(weights)
        log_probs = np.zeros(len(contexts))
        _, hidden = self._encode(layers, contexts)
        for level, targets in enumerate(path):
            *_, scores, score_sums = self._choose(layers, hidden, level, targets)
            log_probs[: len(scores)] += np.log(
                scores.take(targets.taken()).astype(float) / score_sums
            )
        return log_probs

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, path: list[SoftmaxLevel]
    ) -> np.ndarray:
        """Return the gradient of the target tokens' mean negative log-likelihood with respect to ``weights``."""
        layers = self.layers(weights)
        grad = np.zeros(len(weights), weights.dtype)
        (
            grad_embeddings,
            grad_hidden_weights,
            grad_bias,
            grad_gates,
            grad_output_weights,
        ) = self.layers(grad)
        inputs, hidden = self._encode(layers, contexts)
        for level, targets in enumerate(path):
            level_hidden, gates, gated, grad_logits, score_sums = self._choose(
                layers, hidden, level, targets
            )
            grad_logits *= (1 / score_sums)[:, None]
            grad_logits.ravel()[targets.taken()] -= 1
            _add_outer_products(grad_output_weights[level], gated, grad_logits)
            grad_gated = _chunked_matmul(grad_logits, layers[4][level].T)
            if level == 0:
                grad_hidden = grad_gated
            else:
                _scatter_add_rows(
                    grad_gates,
                    targets.nodes & self.gates - 1,
                    np.multiply(grad_gated, level_hidden, out=gated),
                )
                grad_hidden[: len(level_hidden)] += np.multiply(
                    grad_gated, gates, out=gated
                )
        grad_hidden *= hidden > 0
        _add_outer_products(grad_hidden_weights, inputs, grad_hidden)
        grad_bias[:] = np.ones(len(hidden), weights.dtype) @ grad_hidden
        _scatter_add_rows(
            grad_embeddings, contexts, _chunked_matmul(grad_hidden, layers[1].T)
        )
        grad *= 1 / len(contexts)
        return grad

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (2 * self.radius * SYMBOLS_PER_TOKEN * self.embedding, self.hidden),
            (self.hidden,),
            (self.gates, self.hidden),
            (self.levels, self.hidden, self.branches),
        ]

    @staticmethod
    def _encode(
        layers: list[np.ndarray], contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        embeddings, hidden_weights, bias, *_ = layers
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = _chunked_matmul(inputs, hidden_weights)
        hidden += bias
        return inputs, hidden.clip(0, np.inf, out=hidden)

    def _choose(
        self,
        layers: list[np.ndarray],
        hidden: np.ndarray,
        level: int,
        targets: SoftmaxLevel,
    ) -> tuple:
        """Compute the unnormalised branch probabilities for one level, along with the intermediate values.

        The root is the only node on its level and needs no gate. ``exp2`` is used because it is faster than ``exp``.
        """
        *_, all_gates, output_weights = layers
        level_hidden = hidden[: len(targets.nodes)]
        gates = (
            all_gates.take(targets.nodes & self.gates - 1, axis=0) if level else None
        )
        gated = level_hidden * gates if level else level_hidden
        scores = _chunked_matmul(gated, output_weights[level] * log2(e))
        np.exp2(scores.clip(-_MAX_BITS, _MAX_BITS, out=scores), out=scores)
        scores *= targets.priors
        return (
            level_hidden,
            gates,
            gated,
            scores,
            scores @ np.ones(self.branches, scores.dtype),
        )
