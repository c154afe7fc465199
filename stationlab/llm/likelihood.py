"""Train a masked language model on a corpus and score documents by pseudo-likelihood."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, lit, pmod, try_divide, xxhash64

from stationlab.functions.matrices import empty_aligned
from stationlab.llm.batches import (
    Batches,
    Columns,
    broadcast,
    to_binary_array,
    rebatch_columns,
    map_batches,
    map_slices,
    owners,
    iter_records,
    slice_batches,
    is_run_start,
)
from stationlab.llm.documents import select_id_and_text
from stationlab.llm.glossary import Entries, RareTokenRanks
from stationlab.llm.network import Layers, RowMergePlan, SoftmaxPaths, WindowNetwork
from stationlab.llm.vocabulary import Vocabulary, build_vocabulary
from stationlab.llm.words import split_words
from stationlab.session import checkpoint, session_setting

# Documents are hashed into 64 buckets, which are split across three training phases. The short
# warm-up phases give all tasks a common starting point, which weight averaging requires.
PHASE_BOUNDS = (0, 4, 20, 64)
SHUFFLE_BUFFER_TOKENS = 2**18
TOKENS_PER_STEP = 1024
MIN_STEPS = 32
# Minibatches prepared at once, so that their lookup tables and the weights don't compete for cache.
PREFETCH_STEPS = 32
# Maximum tokens per scoring batch. All tokens in a batch have the same softmax path length.
SCORING_BATCH_TOKENS = 8192
LEARNING_RATE = 0.1
# Rows per sparse update chunk, sized to stay in the CPU cache until they are written back.
UPDATED_ROWS = 3500
# NumPy copies rows that are shorter than its buffer before it broadcasts over them.
NUMPY_BUFFER = 512
# Tasks emit only the weight groups they changed. Each block of groups is aggregated by one reducer.
WEIGHTS_PER_GROUP = 8
GROUPS_PER_BLOCK = 256
# Makes Spark delete shuffle files after each phase so that they don't accumulate.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class LanguageModel(NamedTuple):
    """A class-factored language model conditioned on both left and right context.

    P(token | context) = P(class | context) * P(token | class, context).
    """

    vocabulary: Vocabulary
    rare_ranks: DataFrame
    network: WindowNetwork
    weights: np.ndarray


class _FittedModel(LanguageModel):
    """A model that caches the ``glossaries`` of its training ``corpus`` for reuse in scoring."""

    corpus: DataFrame | None = None
    glossaries: DataFrame | None = None


class _Examples(NamedTuple):
    """The context window and rank of each token in a batch, with document start offsets."""

    contexts: np.ndarray
    ranks: np.ndarray
    offsets: np.ndarray


def fit_language_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    common_one_in: int = 2**21,
    epochs: int = 1,
) -> LanguageModel:
    """Build a vocabulary from ``docs`` and train the network on all tokens for ``epochs`` epochs.

    Each task runs gradient ascent on its own partition. After each phase the updates are averaged,
    weighted by token count, so the result depends slightly on how ``docs`` is partitioned. Only the
    weights, the distinct counts and at most ``common_one_in`` common tokens are collected and
    broadcast. Rare-token ranks grow with the corpus, so they stay in a DataFrame and are joined to
    the documents that need them.
    """
    texts = select_id_and_text(docs)
    vocabulary, rare_ranks = build_vocabulary(texts, common_one_in, network.classes)
    vocabulary_bc = broadcast(docs.sparkSession, vocabulary)
    network = replace(network, inputs=vocabulary.rows)
    weights = network.initial_weights(vocabulary.class_shares)
    with session_setting(docs.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        glossaries = checkpoint(
            _build_glossaries(texts, vocabulary_bc, vocabulary, rare_ranks)
        )
    bucket = pmod(xxhash64("doc_id"), lit(PHASE_BOUNDS[-1]))
    for phase, (low, high) in enumerate(list(pairwise(PHASE_BOUNDS)) * epochs, 1):
        with session_setting(docs.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
            phase_texts = _with_glossary(
                texts.filter(bucket.between(low, high - 1)), glossaries
            )
            weights = _train(
                phase_texts, vocabulary_bc, network, weights, LEARNING_RATE / phase
            )
    model = _FittedModel(vocabulary, rare_ranks, network, weights)
    model.corpus, model.glossaries = docs, glossaries
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and per-token ``perplexity``.

    The log-likelihood is the sum of the natural log probabilities of all tokens, each masked in
    turn. Null or blank text has a log-likelihood of 0 and a null perplexity. Text is never
    truncated. Duplicate rows and rows with null IDs are all scored, other columns are dropped, and
    empty input produces empty output.

    Each document is joined with its rare-token ranks and then scored by a single task. ``docs``
    must be deterministic across reads. If it is the same DataFrame object that the model was fitted
    on, the rank lookup from training is reused.
    """
    texts = select_id_and_text(docs)
    vocabulary_bc = broadcast(docs.sparkSession, model.vocabulary)
    network = model.network
    weights_bc = broadcast(docs.sparkSession, model.weights)
    if isinstance(model, _FittedModel) and model.corpus is docs:
        glossaries = model.glossaries
    else:
        glossaries = _build_glossaries(
            texts, vocabulary_bc, model.vocabulary, model.rare_ranks
        )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        contexts, ranks, offsets = _build_examples(batch, vocabulary_bc.value, network)
        log_probs = _token_log_probs(
            contexts, ranks, vocabulary_bc.value, network, weights_bc.value
        )
        return (
            batch["doc_id"],
            np.diff(offsets),
            np.bincount(owners(offsets), log_probs, len(batch)),
        )

    schema = "doc_id long, n_tokens long, log_likelihood double"
    scores = map_slices(
        _with_glossary(texts, glossaries, "doc_id"), score_batch, schema
    )
    return scores.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _build_examples(
    batch: pa.RecordBatch, vocabulary: Vocabulary, network: WindowNetwork
) -> _Examples:
    """Build one example per token, looking up rare-token ranks in the batch's glossaries.

    Contexts are padded with input ID 0 at document boundaries.
    """
    tokens = split_words(batch["text"])
    radius = network.reach
    ranks = vocabulary.rank(hashes := tokens.hashes())
    positions = np.arange(len(ranks)) + radius * (owners(tokens.offsets) + 1)
    padded = np.zeros(len(ranks) + radius * (len(batch) + 1), np.int32)
    padded[positions] = vocabulary.inputs(ranks, hashes)
    context_cols = [
        padded[positions + shift] for shift in range(-radius, radius + 1) if shift
    ]
    (rare_idx,), (glossary_hashes, glossary_ranks) = (ranks < 0).nonzero(), batch[
        "glossary"
    ].flatten().flatten()
    rare_ranks = glossary_ranks.take(
        pc.index_in(hashes[rare_idx].view(np.int64), glossary_hashes)
    )
    ranks[rare_idx] = rare_ranks.fill_null(vocabulary.unseen).to_numpy()
    return _Examples(np.column_stack(context_cols), ranks, tokens.offsets)


def _build_glossaries(
    texts: DataFrame,
    vocabulary_bc: Broadcast,
    vocabulary: Vocabulary,
    rare_ranks: DataFrame,
) -> DataFrame:
    """Return a join ``key`` and ``glossary`` (token-to-rank lookup) for each text with rare tokens.

    Texts with the same key share one glossary that covers all of their rare tokens.
    """

    def extract_rare_tokens(batches: Batches) -> Entries:
        for batch in slice_batches(batches):
            tokens = split_words(batch["text"])
            rare_idx = np.flatnonzero(
                vocabulary_bc.value.rank(hashes := tokens.hashes()) < 0
            )
            keys = (
                batch["key"]
                .to_numpy()
                .repeat(np.diff(rare_idx.searchsorted(tokens.offsets)))
            )
            yield np.column_stack([hashes[rare_idx].view(np.int64), keys])

    rank_lookup = RareTokenRanks.of(
        rare_ranks, vocabulary, texts.rdd.getNumPartitions()
    )
    return rank_lookup.glossaries(_with_join_key(texts), extract_rare_tokens)


def _with_glossary(
    texts: DataFrame, glossaries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left-join each ``text`` to its ``glossary``, preserving the partition count if above one."""
    keyed = _with_join_key(texts, *extra_cols)
    if (n_partitions := keyed.rdd.getNumPartitions()) > 1:
        keyed, glossaries = (
            df.repartition(n_partitions, "key") for df in (keyed, glossaries)
        )
    return keyed.join(glossaries.hint("shuffle_hash"), "key", "left")


def _with_join_key(texts: DataFrame, *extra_cols: str) -> DataFrame:
    return texts.select(xxhash64("doc_id", "text").alias("key"), "text", *extra_cols)


def _token_log_probs(
    contexts: np.ndarray,
    ranks: np.ndarray,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the log probability of each target token in ``ranks`` given its context."""
    layers = network.layers(weights)
    log_probs = np.empty(len(ranks))
    classes = vocabulary.classes.take(ranks, mode="clip")
    with _small_numpy_buffer():
        for indices, paths in vocabulary.paths_by_length(ranks, SCORING_BATCH_TOKENS):
            windows = contexts.take(indices, axis=0)
            log_probs[indices] = network.log_probabilities(
                layers, windows, classes.take(indices), paths
            )
    return log_probs


@contextmanager
def _small_numpy_buffer() -> Iterator[None]:
    previous_size = np.setbufsize(NUMPY_BUFFER)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def _iter_shuffled_minibatches(
    contexts: np.ndarray,
    ranks: np.ndarray,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    rng: np.random.Generator,
) -> Iterator[tuple]:
    """Yield shuffled ``(contexts, classes, paths, merge_plans)``, covering each token once."""
    n_steps = min(max(len(ranks) // TOKENS_PER_STEP, MIN_STEPS), len(ranks))
    order = rng.permutation(len(ranks))
    shuffled = (
        np.array_split(array.take(order, axis=0), n_steps)
        for array in (contexts, ranks)
    )
    for minibatches in batched(zip(*shuffled, strict=True), PREFETCH_STEPS):
        windows, targets = zip(*minibatches, strict=True)
        classes = [vocabulary.classes.take(target, mode="clip") for target in targets]
        paths = vocabulary.paths_by_step(
            np.concatenate(targets), list(map(len, targets))
        )
        merge_plans = network.merges(list(zip(windows, paths, strict=True)))
        yield from zip(windows, classes, paths, merge_plans, strict=True)


class _InterleavedAdaGradTable:
    """An AdaGrad table that interleaves weight rows with their squared-gradient accumulators.

    Random row access takes up much of each training step, and interleaving lets one cache line
    load both parts. Weight row ``i`` is stored at index ``2 * i``.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.table = empty_aligned(2 * weights.size, weights.dtype).reshape(
            -1, weights.shape[1]
        )
        self.table[::2], self.table[1::2] = weights, 1
        self.weights = self.table.ravel().view((np.void, self.table.strides[0]))
        self.squares = self.weights[1:]

    def ascend(self, rows: np.ndarray, grad: np.ndarray, learning_rate: float) -> None:
        """Apply a sparse ``_adagrad_step`` to ``rows``, which must be distinct.

        Overwrites ``grad``. One buffer is reused for the accumulators and then the weights.
        """
        for start in range(0, len(rows), UPDATED_ROWS):
            chunk_rows = rows[start : start + UPDATED_ROWS]
            chunk_grad = grad[start : start + UPDATED_ROWS]
            buffer = self.squares.take(chunk_rows, mode="clip")
            buffer_view = np.ndarray(chunk_grad.shape, self.table.dtype, buffer)
            buffer_view += chunk_grad * chunk_grad
            self.squares.put(chunk_rows, buffer, "clip")
            chunk_grad *= learning_rate
            chunk_grad /= np.sqrt(buffer_view, buffer_view)
            self.weights.take(chunk_rows, 0, buffer, "clip")
            buffer_view += chunk_grad
            self.weights.put(chunk_rows, buffer, "clip")


class _AdaGradOptimizer:
    """AdaGrad on a task-local copy of the weights. All dense layers are updated as one vector."""

    def __init__(
        self, network: WindowNetwork, start: np.ndarray, learning_rate: float
    ) -> None:
        self.network, self.rate = network, learning_rate
        layers = network.layers(start)
        self.dense = start[layers.embeddings.size : -layers.forks.size].copy()
        self.dense_squares = np.ones_like(self.dense)
        self.paired = {
            name: _InterleavedAdaGradTable(getattr(layers, name))
            for name in ("embeddings", "forks")
        }
        flat_layers = np.split(
            self.dense, np.cumsum([layer.size for layer in layers[1:-2]])
        )
        dense_layers = map(
            np.reshape, flat_layers, [layer.shape for layer in layers[1:-1]]
        )
        self.layers = Layers(
            self.paired["embeddings"].table, *dense_layers, self.paired["forks"].table
        )

    def step(
        self,
        contexts: np.ndarray,
        classes: np.ndarray,
        paths: SoftmaxPaths,
        merge_plans: tuple[RowMergePlan, RowMergePlan],
    ) -> None:
        """Train on one minibatch from ``_iter_shuffled_minibatches``.

        Row indices are doubled in place for the interleaved tables, so the inputs cannot be reused.
        """
        for rows in (contexts, paths.forks, merge_plans[0].rows, merge_plans[1].rows):
            rows += rows
        dense_grads = {}
        grads = self.network.gradient(
            self.layers, contexts, classes, paths, merge_plans
        )
        for name, rows, grad in grads:
            if name in self.paired:
                self.paired[name].ascend(rows, grad, self.rate)
            else:
                dense_grads[name] = grad
        grad = np.concatenate(
            [
                dense_grads[name].ravel()
                for name in Layers._fields
                if name in dense_grads
            ]
        )
        _adagrad_step(self.dense, self.dense_squares, grad, self.rate)

    def weights(self) -> np.ndarray:
        """Return the current weights as a flat vector."""
        embeddings, node_weights = (layer.table[::2] for layer in self.paired.values())
        return np.concatenate([embeddings, self.dense, node_weights], axis=None)


def _train(
    texts: DataFrame,
    vocabulary_bc: Broadcast,
    network: WindowNetwork,
    start: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Run one AdaGrad pass per partition from the ``start`` weights and return the new weights.

    Each weight group is averaged over only the tasks that updated it.
    """
    weights_bc = texts.sparkSession.sparkContext.broadcast(start)

    def train_partition(batches: Batches) -> Iterator[Columns]:
        optimizer = _AdaGradOptimizer(network, weights_bc.value, learning_rate)
        n_tokens = 0
        vocabulary = vocabulary_bc.value
        rng = np.random.default_rng(0)
        examples = (
            _build_examples(batch, vocabulary, network)[:2]
            for batch in slice_batches(batches)
        )
        for contexts, ranks in rebatch_columns(examples, SHUFFLE_BUFFER_TOKENS):
            with _small_numpy_buffer():
                for minibatch in _iter_shuffled_minibatches(
                    contexts, ranks, vocabulary, network, rng
                ):
                    optimizer.step(*minibatch)
            n_tokens += len(ranks)
        deltas = optimizer.weights()
        del optimizer
        deltas = _reshape_to_groups(np.subtract(deltas, weights_bc.value, out=deltas))
        updated_groups = np.flatnonzero((deltas != 0).view(f"u{WEIGHTS_PER_GROUP}"))
        blocks = _blocks(updated_groups, deltas.take(updated_groups, axis=0))
        yield *blocks, np.full(len(blocks[0]), n_tokens)

    schema = "block long, groups binary, changes binary"
    updates = map_batches(texts, train_partition, f"{schema}, tokens long").repartition(
        "block"
    )
    mean_updates = map_batches(updates, _average_updates, schema).toArrow()
    weights_bc.destroy()
    weights = _reshape_to_groups(start.copy())
    for block_id, groups, deltas in _read_blocks(mean_updates.to_batches()):
        weights[block_id * GROUPS_PER_BLOCK :][groups] += deltas
    return weights.ravel()[: len(start)]


def _adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, grad: np.ndarray, learning_rate: float
) -> None:
    """Apply one AdaGrad ascent step in place, overwriting ``grad``."""
    buffer = np.square(grad)
    accumulator += buffer
    grad *= learning_rate
    grad /= np.sqrt(accumulator, out=buffer)
    weights += grad


def _reshape_to_groups(weights: np.ndarray) -> np.ndarray:
    if padding := -len(weights) % WEIGHTS_PER_GROUP:
        weights = np.pad(weights, (0, padding))
    return weights.reshape(-1, WEIGHTS_PER_GROUP)


def _blocks(groups: np.ndarray, deltas: np.ndarray) -> Columns:
    """Serialize updates by block as uint8 indices and float16 deltas. ``groups`` must be sorted."""
    block_ids, local_indices = np.divmod(groups, GROUPS_PER_BLOCK)
    starts = np.flatnonzero(is_run_start(block_ids))
    offsets = np.append(starts, len(groups))
    delta_bytes = deltas.astype(np.float16).view(np.uint8)
    local_indices = to_binary_array(local_indices.astype(np.uint8), offsets)
    packed_deltas = to_binary_array(delta_bytes.ravel(), offsets * delta_bytes.shape[1])
    return (
        block_ids[starts],
        local_indices.cast(pa.binary()),
        packed_deltas.cast(pa.binary()),
    )


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for block_id, groups, deltas, *rest in iter_records(batches):
        deltas = (
            np.frombuffer(deltas, np.float16)
            .astype(float)
            .reshape(-1, WEIGHTS_PER_GROUP)
        )
        yield block_id, np.frombuffer(groups, np.uint8), deltas, *rest


def _average_updates(batches: Batches) -> Iterator[Columns]:
    """Average each group's deltas, weighted by the token counts of the tasks that updated it."""
    weighted_sums = defaultdict(lambda: np.zeros((GROUPS_PER_BLOCK, WEIGHTS_PER_GROUP)))
    token_totals = defaultdict(lambda: np.zeros(GROUPS_PER_BLOCK))
    for block_id, groups, deltas, n_tokens in _read_blocks(batches):
        groups = (
            slice(None) if len(groups) == GROUPS_PER_BLOCK else groups.astype(np.intp)
        )
        weighted_sums[block_id][groups] += deltas * n_tokens
        token_totals[block_id][groups] += n_tokens
    for block_id, n_tokens in token_totals.items():
        updated = np.flatnonzero(n_tokens)
        yield _blocks(
            block_id * GROUPS_PER_BLOCK + updated,
            weighted_sums[block_id][updated] / n_tokens[updated, None],
        )
