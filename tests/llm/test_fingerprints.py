from os.path import commonprefix

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, overlay

from stationlab.llm.fingerprints import (
    HASH_PARAMS,
    PrefixHashes,
    compare_spans,
    fingerprint_texts,
    likeness,
    build_power_tables,
)
from stationlab.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, edited, generate_prose
from tests.support import assert_same_rows

TEXT = st.text("ab\x00😀\U0010ffff", max_size=200)


def fingerprints(*texts: str) -> list[str]:
    return PrefixHashes(pa.array(texts), build_power_tables()).fingerprints()


@settings(deadline=None)
@given(TEXT, TEXT)
def test_fingerprint_matches_polynomial_hash_at_any_offset(preceding_text, text):
    high, low = (
        sum((ord(c) + 1) * pow(base, i, prime) for i, c in enumerate(text)) % prime
        for prime, base in HASH_PARAMS
    )
    actual = fingerprints(preceding_text, text)[1]
    assert actual.startswith(f"{len(text):x}:{high << 31 | low:016x}:")
    assert [actual] == fingerprints(text)


@settings(deadline=None)
@given(TEXT, TEXT, TEXT)
def test_similarity_is_within_one_ninth_of_prefix_suffix_overlap(
    prefix, middle, suffix
):
    left = f"{prefix}x{middle}x{suffix}"
    right = f"{prefix}y{suffix}"
    exact = (len(prefix) + len(suffix)) / len(left)
    left_fp, right_fp = fingerprints(left, right)
    assert (
        exact * 8 / 9
        <= likeness(left_fp, right_fp)
        == likeness(right_fp, left_fp)
        <= exact
    )


def test_similarity_counts_shared_text_between_first_and_last_difference():
    first = generate_prose(1, 500)
    second = generate_prose(2, 500)
    variants = (
        f"<{first} {second}>",
        f"{second} {first}",
        f"<{edited(first, 3, 10)} {second}>",
    )
    original_fp, unrelated_fp, *variant_fps = fingerprints(
        f"{first} {second}", generate_prose(4, 1000), *variants
    )
    assert all(
        0.8 < likeness(original_fp, fp) == likeness(fp, original_fp) < 1
        for fp in variant_fps
    )
    assert likeness(original_fp, unrelated_fp) < 0.05


def test_similarity_is_one_only_for_identical_texts():
    assert likeness(*fingerprints("", "")) == likeness(*fingerprints("abc", "abc")) == 1
    assert likeness(*fingerprints("", "a")) == 0
    assert likeness(*fingerprints("aaa", "aaaa")) == 0.75


def test_compare_spans_matches_direct_string_comparison(spark):
    text, other = "abab😀abaab", "babab😀aba"
    spans = [
        (a, b, n)
        for a in range(-1, 12)
        for b in range(-1, 11)
        for n in (-1, 0, 1, 3, 8)
    ]
    is_equal, match_lengths = [], []
    for a, b, n in spans:
        in_bounds = 0 <= a <= len(text) and 0 <= b <= len(other)
        match_lengths.append(
            len(commonprefix([text[a:], other[b:]])) if in_bounds else 0
        )
        is_equal.append(in_bounds and 0 <= n <= match_lengths[-1])
    spans_with_nulls = [(0, 0, 0), None, (0, None, 0)]
    rows = [
        (1, text, other, spans),
        (2, None, "", spans_with_nulls),
        (3, "a", "a", None),
    ]
    schema = "doc_id long, text string, other string, spans array<struct<a int, b int, n int>>"
    expected = [
        (1, is_equal, match_lengths),
        (2, [True, False, False], [0, 0, 0]),
        (3, [], []),
    ]
    assert_same_rows(
        compare_spans(create_small_dataframe(spark, rows, schema)), expected
    )


def test_compares_edge_case_rows_against_second_column(odd_docs, no_docs):
    docs_df = odd_docs.withColumn("other", overlay("text", lit("#"), 20, 1))
    rows = fingerprint_texts(docs_df, against=["other"]).collect()
    for (doc_id, text), row in zip(EDGE_CASE_ROWS, rows, strict=True):
        other, text = "" if text is None else f"{text[:19]}#{text[20:]}", text or ""
        expected_fps = fingerprints(text, other)
        affix_lengths = len(commonprefix([text, other])), len(
            commonprefix([text[::-1], other[::-1]])
        )
        assert row == (
            doc_id,
            len(text),
            *expected_fps,
            likeness(*expected_fps),
            *affix_lengths,
        )
    assert fingerprint_texts(no_docs).isEmpty()
