import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stationlab.llm import likelihood
from stationlab.llm.likelihood import fit_language_model, score_documents
from stationlab.llm.network import SoftmaxPaths, WindowNetwork
from stationlab.llm.vocabulary import Vocabulary
from stationlab.llm.words import split_words
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_prose
from tests.support import assert_same_rows

# Synthetic grammar in which only the word after "the" identifies the word before it.
CLAUSES = ["cats chase the mice .", "dogs bury the bones .", "owls watch the night ."]


def generate_clause_text(seed: int) -> str:
    return " ".join(random.Random(seed).choices(CLAUSES, k=40))


def test_gradient_matches_finite_differences():
    network = WindowNetwork(2, 7, 3, 4, 5)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=len(network.initial_weights(np.ones(5))))
    branches = (
        rng.integers(9, size=20),
        rng.integers(7, size=20),
        rng.choice([-1, 1], 20),
    )
    paths = SoftmaxPaths(*branches, rng.normal(size=20))
    batch = rng.integers(7, size=(9, 4)), rng.integers(5, size=9), paths

    def log_likelihood(params: np.ndarray) -> float:
        return network.log_probabilities(network.layers(params), *batch).sum()

    numerical_gradient = [
        (log_likelihood(weights + h) - log_likelihood(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    gradient = np.zeros_like(weights)
    for name, rows, values in network.gradient(network.layers(weights), *batch):
        getattr(network.layers(gradient), name)[rows] = values
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


@pytest.fixture
def large_vocabulary() -> Vocabulary:
    """Synthetic vocabulary: six common tokens and enough rare ones that tree nodes share weight rows."""
    sizes, counts = np.array([[1, 5, 1001, 70_000, 330_003, 1], [90, 20, 7, 2, 1, 1]])
    prefix_sums = (
        np.append(0.0, np.cumsum(lengths)) for lengths in (sizes, sizes * counts)
    )
    classes = np.array([0, 1, 1, 1, 1, 1, 2])
    bounds = np.array([0, 1, 6, sizes.sum()])
    return Vocabulary(pd.Index(range(6)), classes, bounds, *prefix_sums).with_priors()


def test_paths_give_within_class_probabilities_without_recomputing_priors(
    large_vocabulary, monkeypatch
):
    monkeypatch.delattr(Vocabulary, "priors")
    ranks = np.arange(large_vocabulary.unseen + 1)
    paths = large_vocabulary.paths(ranks)
    log_probs = np.bincount(paths.owners, -np.logaddexp(0, -paths.sides * paths.priors))
    counts = np.repeat([90, 20, 7, 2, 1], [1, 5, 1001, 70_000, 330_004])
    classes = large_vocabulary.classes.take(ranks, mode="clip")
    np.testing.assert_allclose(
        np.exp(log_probs), counts / np.bincount(classes, counts)[classes], 1e-5
    )


def test_levelwise_gradient_is_unaffected_by_in_place_layer_updates(large_vocabulary):
    network = WindowNetwork(inputs=large_vocabulary.rows, classes=3)
    rng = np.random.default_rng(2)
    layers = network.layers(
        rng.normal(0, 0.3, len(network.initial_weights(np.ones(3))))
    )
    ranks = rng.permutation(
        [*range(50), *rng.integers(large_vocabulary.unseen, size=200)]
    )
    batch = rng.integers(40, size=(250, 4)), large_vocabulary.classes.take(
        ranks, mode="clip"
    )
    paths = large_vocabulary.paths(ranks)
    reference_gradients = list(
        network.gradient(layers, *batch, paths._replace(levels=()))
    )
    for gradient, expected in zip(
        network.gradient(layers, *batch, paths), reference_gradients, strict=True
    ):
        np.testing.assert_allclose(gradient.values, expected.values, atol=1e-12)
        getattr(layers, gradient.layer)[gradient.rows] = np.nan


def test_batched_paths_match_paths_computed_per_step(large_vocabulary):
    rng = np.random.default_rng(3)
    steps = [
        rng.integers(-1, high, 40) for high in (9, 0, large_vocabulary.unseen, 1, 6)
    ]
    batched_paths = large_vocabulary.paths_by_step(
        np.concatenate(steps), [40] * len(steps)
    )
    for ranks, paths in zip(steps, batched_paths, strict=True):
        for actual, expected in zip(
            paths[:4], large_vocabulary.paths(ranks)[:4], strict=True
        ):
            np.testing.assert_array_equal(actual, expected)


def test_optimizer_with_paired_rows_and_padding_matches_reference_adagrad(
    large_vocabulary, monkeypatch
):
    network = WindowNetwork(inputs=large_vocabulary.rows)
    rng = np.random.default_rng(4)
    weights = rng.normal(0, 0.3, len(network.initial_weights(np.ones(64)))).astype(
        np.float32
    )
    optimizer = likelihood._AdaGradOptimizer(network, weights, 0.1)
    weights, squared_gradient_sum = weights.astype(float), np.ones(len(weights))
    for batch_size in (1027, 600, 3):
        ranks = rng.integers(rng.choice([9, large_vocabulary.unseen], batch_size))
        classes = large_vocabulary.classes[ranks.clip(max=6)]
        paths = large_vocabulary.paths(ranks)
        contexts = rng.integers(9000, size=(batch_size, 4))
        gradient = np.zeros(len(weights))
        with monkeypatch.context() as no_padding_patch:
            no_padding_patch.setattr("stationlab.llm.network.DIRECT_PRODUCTS", 10**12)
            reference_gradients = network.gradient(
                network.layers(weights), contexts, classes, SoftmaxPaths(*paths[:4])
            )
            for name, rows, values in reference_gradients:
                getattr(network.layers(gradient), name)[rows] = values
        squared_gradient_sum += gradient**2
        weights += 0.1 * gradient / np.sqrt(squared_gradient_sum)
        optimizer.step(contexts, classes, paths, network.merges([(contexts, paths)])[0])
    np.testing.assert_allclose(optimizer.weights(), weights, atol=1e-5)


def test_grouping_by_path_length_preserves_token_scores(large_vocabulary):
    network = WindowNetwork(inputs=large_vocabulary.rows, classes=3)
    rng = np.random.default_rng(5)
    weights = rng.normal(0, 0.3, len(network.initial_weights(np.ones(3)))).astype(
        np.float32
    )
    layers = network.layers(weights)
    oov_rank = large_vocabulary.unseen
    ranks = np.append(rng.integers(rng.choice([9, oov_rank], 299)), oov_rank)
    contexts = rng.integers(9000, size=(300, 4))
    classes = large_vocabulary.classes.take(ranks, mode="clip")
    actual = np.zeros(300)
    for indices, paths in large_vocabulary.paths_by_length(ranks, 50):
        assert len(indices) <= 50
        actual[indices] += network.log_probabilities(
            layers, contexts[indices], classes[indices], paths
        )
    expected = network.log_probabilities(
        layers, contexts, classes, large_vocabulary.paths(ranks)
    )
    np.testing.assert_allclose(actual, expected, 1e-6)


def test_scoring_emits_one_row_per_document_when_rare_tokens_span_tasks(
    spark, monkeypatch
):
    docs_df = corpus(
        spark, [(n, generate_prose(n, 200)) for n in range(20)]
    ).repartition(4, "doc_id")
    model = fit_language_model(docs_df, common_one_in=100)
    fresh_lookup_rows = sorted(score_documents(docs_df.select("*"), model).collect())
    output_dfs = []
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(*args):
        output_dfs.append(map_in_arrow(*args))
        return output_dfs[-1]

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    rows = sorted(score_documents(docs_df, model).collect())
    assert [df.count() for df in output_dfs] == [20]
    np.testing.assert_allclose(rows, fresh_lookup_rows, 1e-6)


def test_score_matches_reference_pseudo_log_likelihood(spark):
    train_texts = [generate_prose(n, 100) for n in range(30)]
    model = fit_language_model(corpus(spark, enumerate(train_texts)), common_one_in=500)
    vocabulary, rare_ranks, network, weights = model
    layers = network.layers(weights.astype(float))
    counts = Counter(" ".join(train_texts).split())

    def hash_tokens(text: str) -> np.ndarray:
        return split_words(pa.array([text])).hashes()

    ranked_words = sorted(
        counts, key=lambda word: (-counts[word], hash_tokens(word).view(np.int64)[0])
    )
    counts_by_rank = [*map(counts.get, ranked_words), 1]
    num_common = len(vocabulary.ranks)
    assert sorted(row.rank for row in rare_ranks.collect()) == list(
        range(num_common, len(ranked_words))
    )
    assert any(
        word in ranked_words[num_common:] and counts[word] > 1
        for word in train_texts[0].split()
    )

    def compute_within_class_prob(
        rank: int, low: int, high: int, projected: np.ndarray
    ) -> float:
        if high - low == 1:
            return 1
        split = low + 2 ** ((high - low - 1).bit_length() - 1)
        logit_offset = (
            layers.forks[split if split < num_common else num_common + split]
            @ projected
        )
        left = sum(counts_by_rank[low:split])
        right = sum(counts_by_rank[split:high]) * math.exp(logit_offset)
        branch_weight, bounds = (
            (left, (low, split)) if rank < split else (right, (split, high))
        )
        return (
            branch_weight
            / (left + right)
            * compute_within_class_prob(rank, *bounds, projected)
        )

    texts = [train_texts[0], "Unseen! ba", "ko"]
    rows = sorted(score_documents(corpus(spark, enumerate(texts)), model).collect())
    for text, row in zip(texts, rows, strict=True):
        words, log_likelihood = text.split(), 0
        inputs = [
            0,
            0,
            *vocabulary.inputs(vocabulary.rank(hash_tokens(text)), hash_tokens(text)),
            0,
            0,
        ]
        for i, word in enumerate(words):
            window = layers.embeddings[
                inputs[i : i + 2] + inputs[i + 3 : i + 5]
            ].ravel()
            hidden = np.maximum(layers.hidden @ window + layers.hidden_bias[:, 0], 0)
            exp_logits = np.exp(layers.output @ hidden + layers.output_bias[:, 0])
            rank = ranked_words.index(word) if word in counts else len(ranked_words)
            class_id = vocabulary.classes[min(rank, num_common)]
            bounds = vocabulary.class_bounds[class_id : class_id + 2].tolist()
            within_class_prob = compute_within_class_prob(
                rank, *bounds, layers.projection @ hidden
            )
            log_likelihood += math.log(
                exp_logits[class_id] / exp_logits.sum() * within_class_prob
            )
        assert row[1:] == pytest.approx(
            (len(words), log_likelihood, math.exp(-log_likelihood / len(words))), 1e-4
        )


def test_token_probabilities_sum_to_one(spark):
    train_texts = [generate_prose(n, 100) for n in range(30)]
    model = fit_language_model(
        corpus(spark, enumerate(train_texts)), common_one_in=2000
    )
    words = {*" ".join(train_texts).split(), "Unseen!"}
    rows = score_documents(corpus(spark, enumerate(words)), model).collect()
    assert sum(math.exp(row.log_likelihood) for row in rows) == pytest.approx(1, 1e-5)


@pytest.mark.parametrize("common_one_in", [2**21, 100], ids=["common", "rare"])
def test_context_distinguishes_words_within_a_large_class(spark, common_one_in):
    # Synthetic phrases in which each of 6,000 words appears only between its assigned markers.
    def build_phrase(context_id: int, word_id: int) -> str:
        return f"open{context_id % 2} w{word_id} close{context_id % 2}"

    permutations = [random.Random(seed).sample(range(6000), 6000) for seed in range(48)]
    train_texts = [
        " ".join(build_phrase(n, n) for n in permutation)
        for permutation in permutations
    ]
    model = fit_language_model(
        corpus(spark, enumerate(train_texts)), common_one_in=common_one_in
    )
    word_hashes = split_words(pa.array([f"w{n}" for n in range(6000)])).hashes()
    ranks = model.vocabulary.rank(word_hashes)
    classes = model.vocabulary.classes[ranks]
    last_class_words = np.flatnonzero(classes == classes.max())
    pairs = list(
        zip(
            last_class_words[last_class_words % 2 == 0],
            last_class_words[last_class_words % 2 == 1],
        )
    )
    texts = [f"{build_phrase(a, a)} {build_phrase(b, b)}" for a, b in pairs]
    texts += [f"{build_phrase(a, b)} {build_phrase(b, a)}" for a, b in pairs]
    rows = sorted(score_documents(corpus(spark, enumerate(texts)), model).collect())
    correct_scores, swapped_scores = np.reshape(
        [row.log_likelihood for row in rows], (2, -1)
    )
    assert len(pairs) > 20 and np.mean(correct_scores > swapped_scores + 0.01) > 0.95
    assert len(set(model.vocabulary.inputs(ranks, word_hashes))) > 5800


def test_held_out_text_has_low_perplexity_only_when_grammatical(spark):
    words = generate_clause_text(2000).split()
    texts = [" ".join(words), " ".join(random.Random(1).sample(words, len(words)))]
    model = fit_language_model(
        corpus(spark, [(n, generate_clause_text(n)) for n in range(300)])
    )
    grammatical, shuffled = sorted(
        score_documents(corpus(spark, enumerate(texts)), model).collect()
    )
    # With left context only, each clause has three possible subjects, so perplexity is 3 ** (1 / 5).
    assert grammatical.perplexity < 1.1 < 3 ** (1 / 5) and shuffled.perplexity > 10


def test_handles_edge_case_rows_and_empty_corpus(odd_docs, no_docs):
    for train_df in (odd_docs, no_docs):
        model = fit_language_model(train_df)
        rows = score_documents(odd_docs, model).collect()
        token_counts = [
            (doc_id, len((text or "").encode().split()))
            for doc_id, text in EDGE_CASE_ROWS
        ]
        assert_same_rows([row[:2] for row in rows], token_counts)
        for row in rows:
            assert (
                1 <= row.perplexity < math.inf
                if row.n_tokens
                else row[2:] == (0.0, None)
            )
    assert score_documents(no_docs, model).isEmpty()
