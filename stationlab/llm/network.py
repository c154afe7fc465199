"""A small neural network that predicts a token from its left and right context."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from stationlab.functions.matrices import CACHE_LINE_BYTES, empty_aligned

# OpenBLAS skips copying the operands of a matmul that needs at most this many multiplications.
DIRECT_PRODUCTS = 10**6


class Layers(NamedTuple):
    """Per-layer views into a flat weight vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    projection: np.ndarray
    forks: np.ndarray


class SoftmaxPaths(NamedTuple):
    """Hierarchical softmax paths from classes to tokens, with one entry per binary decision.

    For each decision, ``owners`` holds the token's index, ``forks`` the tree node's weight row and
    ``sides`` the branch taken (1 or -1). ``priors`` are the context-free log odds of branch 1.
    Trailing entries may be grouped into ``levels`` of the given sizes; a level of size n has the
    same owners as the first n entries. If set, ``hashed`` lists, by level and token, all entries
    whose weight row may also appear on another level.

    Equal-length paths need no ``owners``: they are stored as matrices with one column per token.
    """

    owners: np.ndarray | None
    forks: np.ndarray
    sides: np.ndarray
    priors: np.ndarray
    levels: Sequence[int] = ()
    hashed: np.ndarray | None = None


class RowMergePlan(NamedTuple):
    """Precomputed indices for summing values by row.

    ``firsts`` indexes the first occurrence of each of the distinct ``rows``. Values at ``repeats``
    are added to the first occurrences given by ``onto``.
    """

    rows: np.ndarray
    firsts: np.ndarray
    repeats: np.ndarray
    onto: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, scratch: np.ndarray, order: np.ndarray | None = None
    ) -> RowMergePlan:
        """Build a plan that sums in ``order``. ``scratch`` must fit one index per weight row."""
        if order is None:
            indices = np.arange(len(rows), dtype=scratch.dtype)
            rows = rows.astype(np.intp)
        else:
            indices = order.astype(scratch.dtype)
            rows = rows.take(order, mode="clip")
        scratch[rows[::-1]] = indices[::-1]
        targets = scratch.take(rows, mode="clip")
        (firsts,), (repeats,) = (targets == indices).nonzero(), (
            targets != indices
        ).nonzero()
        rows = rows.take(firsts, mode="clip")
        targets = targets.take(repeats, mode="clip").astype(np.intp)
        if order is not None:
            firsts = order.take(firsts, mode="clip")
            repeats = order.take(repeats, mode="clip")
        return cls(rows, firsts, repeats, targets)

    @classmethod
    def of_forks(cls, paths: SoftmaxPaths, scratch: np.ndarray) -> RowMergePlan:
        """Build a plan that sums in token order, so rounding is independent of the level layout."""
        if paths.hashed is None:
            order = np.argsort(paths.owners, kind="stable")
        else:
            order = np.arange(len(paths.forks))
            order[paths.hashed.ravel()] = paths.hashed.T.ravel()
        return cls.of(paths.forks, scratch, order)

    def slope(self, layer: str, values: np.ndarray) -> SparseGradient:
        """Sum ``values`` by row into a sparse gradient. Modifies ``values`` in place."""
        _scatter_add(values, self.onto, values.take(self.repeats, axis=0, mode="clip"))
        return SparseGradient(
            layer, self.rows, values.take(self.firsts, axis=0, mode="clip")
        )


class SparseGradient(NamedTuple):
    """The gradient for distinct ``rows`` of the named layer. All other rows have zero gradient."""

    layer: str
    rows: np.ndarray | slice
    values: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``reach`` tokens on each side, a ReLU layer, and a hierarchical softmax.

    The hidden layer predicts a class and, through a projection, each branch from class to token.
    ``inputs`` is the number of embeddings and of tree nodes; fitting sizes it to the vocabulary.

    The target token is masked. A batch of ``contexts`` has one row of ``2 * reach`` input ids per
    token. Activations hold one token per column, so sums over units read memory sequentially.
    """

    reach: int = 2
    inputs: int = 4096
    embedding: int = 8
    hidden: int = 32
    classes: int = 64

    def layers(self, weights: np.ndarray) -> Layers:
        """Split ``weights`` into per-layer views that share its memory."""
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return Layers(*map(np.reshape, parts, shapes))

    def initial_weights(self, class_probs: np.ndarray) -> np.ndarray:
        """Return seeded weights that predict ``class_probs`` and the priors for any context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        for layer in (layers.hidden, layers.projection):
            layer[:] = rng.normal(0, layer.shape[1] ** -0.5, layer.shape)
        layers.output_bias[:, 0] = np.log(class_probs)
        return weights

    def log_probabilities(
        self,
        layers: Layers,
        contexts: np.ndarray,
        classes: np.ndarray,
        paths: SoftmaxPaths,
    ) -> np.ndarray:
        """Return the log-probability of each target class and path given its context."""
        batch_size = len(classes)
        hidden, logits = _allocate_activations(
            layers, batch_size, self.hidden, self.classes
        )
        _forward(layers, contexts, hidden)
        class_log_probs = _class_logits(layers, hidden, logits).take(
            _flat_indices(logits, classes)
        )
        class_log_probs -= np.log(np.exp(logits, out=logits).sum(axis=0)[:batch_size])
        return class_log_probs + _path_log_probs(layers, hidden[:, :batch_size], paths)

    def merges(
        self, batches: Sequence[tuple[np.ndarray, SoftmaxPaths]]
    ) -> list[tuple[RowMergePlan, RowMergePlan]]:
        """Build the embedding and tree node merge plans for each batch of contexts and paths."""
        max_entries = max(
            max(contexts.size, len(paths.forks)) for contexts, paths in batches
        )
        scratch = np.empty(self.inputs, np.min_scalar_type(max_entries))
        return [
            (RowMergePlan.of(c.ravel(), scratch), RowMergePlan.of_forks(p, scratch))
            for c, p in batches
        ]

    def gradient(
        self,
        layers: Layers,
        contexts: np.ndarray,
        classes: np.ndarray,
        paths: SoftmaxPaths,
        merge_plans: tuple[RowMergePlan, RowMergePlan] | None = None,
    ) -> Iterator[SparseGradient]:
        """Yield the gradient of the summed ``log_probabilities``, layer by layer.

        A layer is not read after its gradient is yielded, so it can be updated while in CPU cache.
        """
        embedding_plan, node_plan = merge_plans or self.merges([(contexts, paths)])[0]
        batch_size, all_rows = len(classes), slice(None)
        (padded,) = _allocate_activations(layers, batch_size, self.hidden)
        hidden = padded[:, :batch_size]
        window = _forward(layers, contexts, padded)
        ones = np.ones((batch_size, 1), padded.dtype)
        projected_grad, node_grad = _path_gradient(layers, hidden, paths, node_plan)
        yield node_grad
        del node_grad
        logit_grad, padded_grad = _allocate_activations(
            layers, batch_size, self.classes, self.hidden
        )
        hidden_grad = padded_grad[:, :batch_size]
        np.exp(_class_logits(layers, padded, logit_grad), out=logit_grad)
        logit_grad *= -1 / logit_grad.sum(axis=0)
        logit_grad.ravel()[_flat_indices(logit_grad, classes)] += 1
        _blocked_matmul(layers.output.T, logit_grad, padded_grad)
        yield SparseGradient("output", all_rows, logit_grad[:, :batch_size] @ hidden.T)
        yield SparseGradient("output_bias", all_rows, logit_grad[:, :batch_size] @ ones)
        hidden_grad += layers.projection.T @ projected_grad.T
        padded_grad *= padded > 0
        yield SparseGradient("projection", all_rows, (hidden @ projected_grad).T)
        window_grad = (hidden_grad.T @ layers.hidden).reshape(-1, self.embedding)
        yield SparseGradient("hidden", all_rows, hidden_grad @ window)
        yield SparseGradient("hidden_bias", all_rows, hidden_grad @ ones)
        del window, padded, hidden, logit_grad, padded_grad, hidden_grad
        yield embedding_plan.slope("embeddings", window_grad)

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
            (self.embedding, self.hidden),
            (self.inputs, self.embedding),
        ]


def _allocate_activations(
    layers: Layers, batch_size: int, *layer_sizes: int
) -> list[np.ndarray]:
    """Allocate one activation buffer per layer for ``batch_size`` tokens, padded with zero columns.

    Long rows are padded to an odd number of full cache lines, which makes matmuls much faster.
    """
    width, dtype = batch_size, layers.output.dtype
    if layers.output.size * batch_size > DIRECT_PRODUCTS:
        items_per_line = CACHE_LINE_BYTES // dtype.itemsize
        width = (math.ceil(batch_size / items_per_line) | 1) * items_per_line
    buffer = empty_aligned(sum(layer_sizes) * width, dtype).reshape(-1, width)
    buffer[:, batch_size:] = 0
    return [
        buffer[start:end] for start, end in pairwise(accumulate(layer_sizes, initial=0))
    ]


def _forward(layers: Layers, contexts: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Write the hidden activations to ``hidden`` and return the embedded contexts."""
    window = layers.embeddings.take(contexts, axis=0, mode="clip").reshape(
        len(contexts), -1
    )
    np.matmul(layers.hidden, window.T, out=hidden[:, : len(contexts)])
    hidden += layers.hidden_bias
    np.maximum(hidden, np.zeros(hidden.shape[1], hidden.dtype), out=hidden)
    return window


def _blocked_matmul(weights: np.ndarray, inputs: np.ndarray, out: np.ndarray) -> None:
    """Compute ``weights @ inputs`` in row blocks small enough for OpenBLAS to skip copying."""
    min_blocks = math.ceil(weights.size * inputs.shape[1] / DIRECT_PRODUCTS)
    num_blocks = math.gcd(2 ** (min_blocks - 1).bit_length(), len(weights))
    rows = len(weights) // num_blocks
    np.matmul(
        weights.reshape(num_blocks, rows, -1),
        inputs,
        out=out.reshape(num_blocks, rows, -1),
    )


def _flat_indices(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the flat index of ``matrix[rows[i], i]`` for each ``i``."""
    return rows * matrix.shape[1] + np.arange(len(rows))


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, using vectorized pairwise sums for eight float32 columns."""
    if left.shape[-1] != 8 or left.dtype != np.float32:
        return np.einsum("...j,...j->...", left, right)
    pairs = np.frombuffer(left * right, np.complex64)
    partial_sums = np.empty((2, len(pairs) // 4), np.complex64)
    np.add(pairs[0::4], pairs[2::4], out=partial_sums[0])
    np.add(pairs[1::4], pairs[3::4], out=partial_sums[1])
    low, high = partial_sums.real + partial_sums.imag
    return np.add(low, high, out=low).reshape(right.shape[:-1])


def _class_logits(layers: Layers, hidden: np.ndarray, logits: np.ndarray) -> np.ndarray:
    _blocked_matmul(layers.output, hidden, logits)
    logits += layers.output_bias
    logits -= logits.max(axis=0)
    return logits


def _forward_paths(
    layers: Layers, hidden: np.ndarray, paths: SoftmaxPaths
) -> tuple[np.ndarray, ...]:
    """Return the projected hidden activations, node weights and branch 1 logit per decision."""
    projected = hidden.T @ layers.projection.T
    if paths.owners is not None:
        projected = projected.take(paths.owners, axis=0, mode="clip")
    node_weights = layers.forks.take(paths.forks, axis=0, mode="clip")
    logits = _row_dots(projected, node_weights)
    logits += paths.priors
    return projected, node_weights, logits


def _path_log_probs(
    layers: Layers, hidden: np.ndarray, paths: SoftmaxPaths
) -> np.ndarray:
    logits = _forward_paths(layers, hidden, paths)[2]
    logits *= paths.sides
    correction = np.abs(logits)
    np.exp(np.negative(correction, out=correction), out=correction)
    correction += 1
    log_probs = np.minimum(logits, np.zeros(logits.shape[-1], logits.dtype), out=logits)
    log_probs -= np.log(correction, out=correction)
    if paths.owners is None:
        return log_probs.astype(float).sum(axis=0)
    return np.bincount(paths.owners, log_probs, hidden.shape[1])


def _path_gradient(
    layers: Layers, hidden: np.ndarray, paths: SoftmaxPaths, node_plan: RowMergePlan
) -> tuple[np.ndarray, SparseGradient]:
    """Differentiate the summed ``_path_log_probs`` w.r.t. projected activations and node weights."""
    projected, node_vectors, logits = _forward_paths(layers, hidden, paths)
    logits *= 0.5
    logit_grad = np.subtract(paths.sides, np.tanh(logits), out=logits)
    logit_grad *= 0.5
    logit_grad = logit_grad.repeat(node_vectors.shape[1]).reshape(node_vectors.shape)
    projected *= logit_grad
    node_vectors *= logit_grad
    del logit_grad
    prefix_size = start = len(node_vectors) - sum(paths.levels)
    for size in paths.levels:
        sums = node_vectors[:size]
        sums += node_vectors[start : start + size]
        start += size
    projected_grad = np.zeros(
        (hidden.shape[1], node_vectors.shape[1]), node_vectors.dtype
    )
    _scatter_add(projected_grad, paths.owners[:prefix_size], node_vectors[:prefix_size])
    return projected_grad, node_plan.slope("forks", projected)


def _scatter_add(sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to possibly repeated rows, using complex views to add two columns at once."""
    if values.shape[1] % 2 == 0:
        complex_dtype = np.complex64 if values.itemsize == 4 else np.complex128
        sums = sums.view(complex_dtype)
        values = values.view(complex_dtype)
    for column in range(values.shape[1]):
        np.add.at(sums[:, column], rows, values[:, column])
