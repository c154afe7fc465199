import random

import numpy as np
import pyarrow as pa
import pytest

from stationlab.llm import alignment, classes, jobs
from stationlab.llm.near_duplicates import (
    OrderSimilarity,
    assign_duplicate_classes,
    remove_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    lcs_length,
    corpus,
    edited,
    generate_prose,
    query,
    brute_force_connected_components,
)
from tests.support import assert_same_rows, to_tuples


def shingles(text: str) -> list[tuple]:
    words = text.lower().split()
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]


def brute_force_classes(texts: list[str]) -> list[tuple]:
    kmers = [[hash(kmer) for kmer in shingles(text)] for text in texts]
    kmer_sets = list(map(set, kmers))

    def is_near_duplicate(a: int, b: int) -> bool:
        total = len(kmers[a]) + len(kmers[b])
        if (
            kmer_sets[a].isdisjoint(kmer_sets[b])
            or 9 * sum(k in kmer_sets[b] for k in kmers[a]) < 4 * total
        ):
            return False
        return kmers[a] == kmers[b] or 9 * lcs_length(kmers[a], kmers[b]) >= 4 * total

    component_ids = brute_force_connected_components(len(texts), is_near_duplicate)
    return [
        (doc_id, component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def test_banded_alignment_matches_full_lcs(monkeypatch):
    monkeypatch.setattr(alignment, "STRIPE_ROWS", 7)
    monkeypatch.setattr(alignment, "FIRST_BAND", 1)
    rng = np.random.default_rng(1)
    for _ in range(300):
        left = rng.integers(rng.integers(1, 30), size=rng.integers(1, 60))
        right = np.roll(left, rng.integers(10))[rng.random(len(left)) < 0.9]
        insertions = rng.integers(5, size=rng.integers(9))
        right = np.insert(right, rng.integers(len(right) + 1), insertions)
        max_matches = lcs_length(left.tolist(), right.tolist())
        assert alignment.has_alignment(
            left, right, max_matches
        ) and not alignment.has_alignment(left, right, max_matches + 1)


@pytest.mark.parametrize(("words", "edits"), [(13, 0), (49, 1), (229, 5)])
def test_pairs_at_the_threshold_become_candidates(words, edits):
    originals = [generate_prose(seed, words) for seed in range(300)]
    copies = [text.split() for text in originals]
    for copy in copies:
        for position in range(20, 45 * edits, 45) or [-1]:
            copy[position] = "edited"
    similarity = OrderSimilarity()
    copies = list(map(" ".join, copies))
    assert similarity.alike(
        similarity.profile(originals[0]), similarity.profile(copies[0])
    )
    bucket_matches = similarity.buckets(pa.array(originals)) == similarity.buckets(
        pa.array(copies)
    )
    assert bucket_matches.any(axis=1).mean() >= 0.99


def test_sketches_and_alignment_are_sensitive_to_passage_order():
    passages = [generate_prose(seed, 100) for seed in range(10)]
    similarity = OrderSimilarity()
    texts = [" ".join(passages), " ".join(passages[::-1])]
    left_shingles, right_shingles = map(set, map(shingles, texts))
    assert (
        len(left_shingles & right_shingles) / len(left_shingles | right_shingles) > 0.9
    )
    assert not np.equal(*similarity.buckets(pa.array(texts))).any()
    assert not similarity.alike(*map(similarity.profile, texts))


def test_group_spanning_many_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(classes, "BLOCK_TEXTS", 3)
    original = generate_prose(1, 150)
    heavily_edited = [edited(original, seed, 5) for seed in range(100, 125)]
    texts = [edited(original, seed) for seed in range(40)] + [original.upper()] * 5
    texts += (
        heavily_edited
        + [f"{text} more" for text in heavily_edited]
        + [generate_prose(n, 80) for n in range(2, 9)]
    )
    random.Random(1).shuffle(texts)
    assert_same_rows(
        assign_duplicate_classes(corpus(spark, enumerate(texts))),
        brute_force_classes(texts),
    )


def test_near_dedup_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        text
        for (text,) in to_tuples(
            query(data_dir, "SELECT text FROM documents ORDER BY doc_id")
        )
    ]
    expected = brute_force_classes(texts)
    assert any(
        texts[doc_id] != texts[component_id] for doc_id, component_id, _ in expected
    )
    assert_same_rows(jobs.near_dedup(spark, data_dir), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_keeps_one_full_row_per_duplicate_class_for_edge_cases(odd_docs, no_docs):
    rows = odd_docs.collect()
    blank_duplicate_indices = range(3)
    duplicate_index = EDGE_CASE_ROWS.index((4, generate_prose(2, 60)))
    expected = [
        row
        for i, row in enumerate(rows)
        if i not in (*blank_duplicate_indices, duplicate_index)
    ]
    assert_same_rows(remove_near_duplicates(odd_docs), expected)
    assert remove_near_duplicates(no_docs).isEmpty()
