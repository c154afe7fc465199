import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlab.llm.lines import (
    LineSimilarity,
    deduplicate_lines,
    remove_repeated_lines,
)
from tests.llm.support import (
    corpus,
    edited,
    generate_prose,
    brute_force_connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        {s[i : i + 5] for i in range(max(len(s) - 4, 1))} for s in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def brute_force_deduplicate(texts: list[str]) -> list[tuple]:
    lines_by_doc = [text.split("\n") if text else [] for text in texts]
    lines = [
        (doc_id, i, s)
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for i, s in enumerate(doc_lines)
        if s.strip()
    ]
    component_ids = brute_force_connected_components(
        len(lines), lambda a, b: jaccard(lines[a][2], lines[b][2]) >= 0.8
    )
    duplicates = {
        line[:2] for index, line in enumerate(lines) if component_ids[index] != index
    }
    rows = []
    for doc_id, doc_lines in enumerate(lines_by_doc):
        removed_indices = [
            i for i in range(len(doc_lines)) if (doc_id, i) in duplicates
        ]
        deduplicated_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )
        rows.append(
            (
                doc_id,
                deduplicated_text,
                len(doc_lines),
                len(removed_indices),
                removed_indices,
            )
        )
    return rows


@pytest.mark.parametrize("shingles", [9, 90, 900])
def test_signatures_estimate_jaccard_and_lsh_finds_pairs_at_threshold(shingles):
    rng, shift = random.Random(1), shingles // 9
    alphabet = list(map(chr, range(48, 5000)))
    texts = ["".join(rng.sample(alphabet, shingles + 4 + shift)) for _ in range(500)]
    pairs = [text[:-shift] for text in texts], [text[shift:] for text in texts]
    assert jaccard(pairs[0][0], pairs[1][0]) == 0.8
    similarity = LineSimilarity()
    columns = list(map(pa.array, pairs))
    assert np.equal(*map(similarity.signatures, columns)).mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert np.equal(*map(similarity.buckets, columns)).any(axis=1).mean() >= 0.98


@settings(deadline=None)
@given(
    st.lists(st.text("abé語😀", max_size=30), min_size=2, max_size=2),
    st.floats(0.01, 1),
)
def test_verification_matches_exact_jaccard_for_unicode_text(texts, threshold):
    similarity = LineSimilarity(threshold)
    lines = [texts[0], "".join(texts)]
    assert similarity.alike(*map(similarity.profile, lines)) == (
        jaccard(*lines) >= threshold
    )


def test_signature_is_independent_of_neighboring_lines():
    lines = ["a", generate_prose(1, 30), "", "né😀", generate_prose(2, 3)]
    similarity = LineSimilarity()
    expected = [similarity.signatures(pa.array([line]))[0] for line in lines]
    np.testing.assert_array_equal(similarity.signatures(pa.array(lines)), expected)


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(1)
    words = generate_prose(1, 80).split()
    # Adjacent lines in the chain are near-duplicates, but the first and last do not overlap.
    chain = [" ".join(words[i : i + 40]) for i in range(41)]
    lines = [edited(generate_prose(n % 9 + 2, 40), n, n % 3) for n in range(60)] + chain
    lines += [generate_prose(n, 12) for n in range(20, 60)] + [
        "",
        " ",
        "ok",
        "OK",
        "all rights kept",
    ] * 8
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)] + [
        "",
        "ok\nok",
    ]
    assert_same_rows(
        deduplicate_lines(corpus(spark, enumerate(texts))),
        brute_force_deduplicate(texts),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_preserves_edge_case_rows_and_drops_emptied_documents(spark, odd_docs, no_docs):
    def with_extra_rows(*rows: tuple):
        return odd_docs.union(with_clashing_columns(corpus(spark, rows)))

    docs_df = with_extra_rows(
        (20, "one\n \none"), (21, f"new\n{generate_prose(1, 50)}\n\nnew")
    )
    assert_same_rows(remove_repeated_lines(docs_df), with_extra_rows((21, "new\n")))
    assert deduplicate_lines(no_docs).isEmpty()
