import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from stationlab.llm import jobs, jobs_sql, stretches, substrings
from stationlab.llm.automaton import SuffixAutomaton
from stationlab.llm.substrings import remove_repeated_spans
from tests.llm.support import EDGE_CASE_ROWS, corpus, generate_prose, query
from tests.support import assert_same_rows

LETTERS = st.text("abc", max_size=14)


@pytest.fixture(params=["broadcast", "routed"])
def either_plan(request, monkeypatch):
    if request.param == "routed":
        monkeypatch.setattr(substrings, "BROADCAST_WORDS", -1)


def brute_force_duplicate_windows(
    rows: list[tuple], window_size: int, reference: list[str] | None = None
) -> list:
    def tokenize(text: str | None) -> list[bytes]:
        return (text or "").encode().split()

    def sliding_windows(words: list[bytes]) -> list[tuple]:
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    sources = [text for _, text in rows] if reference is None else reference * 2
    counts = Counter(w for text in sources for w in sliding_windows(tokenize(text)))
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        starts = [
            i for i, window in enumerate(sliding_windows(words)) if counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ).decode()
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append((doc_id, len(words), len(removed_indices), deduped_text, spans))
    return results


@settings(deadline=None)
@given(st.lists(st.tuples(LETTERS, st.integers(1, 2)), max_size=4), LETTERS)
def test_matching_statistics_match_brute_force(passages, text):
    def count_occurrences(substring: str) -> int:
        return sum(
            n for s, n in passages for i in range(len(s)) if s.startswith(substring, i)
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


@pytest.mark.usefixtures("either_plan")
def test_dedup_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(60)]
    assert_same_rows(
        remove_repeated_spans(corpus(spark, rows), 13),
        brute_force_duplicate_windows(rows, 13),
    )


def test_passage_repeated_in_many_contexts_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(stretches, "CROWDED_STRETCHES", 5)
    monkeypatch.setattr(substrings, "BROADCAST_WORDS", -1)
    monkeypatch.setattr(substrings, "SHARD_WORDS", 100)
    passages = [
        generate_prose(1, 35),
        generate_prose(1, 35).replace(" ", "\n\t"),
        generate_prose(2, 34),
    ]
    rows = [
        (n, f"{generate_prose(n, n % 40)} a{n} {passages[n % 3]} z{n}")
        for n in range(10, 100)
    ]
    rows += [(100, "x " * 35), (101, "y " * 36)]
    original_candidate_stretches = substrings.candidate_stretches

    def get_candidates_with_skew_check(*args):
        candidates_df = original_candidate_stretches(*args)
        anchor_counts_df = candidates_df.groupBy("anchor").agg(
            count_distinct("text").alias("n")
        )
        assert anchor_counts_df.filter("n > 5").isEmpty()
        return candidates_df

    monkeypatch.setattr(
        substrings, "candidate_stretches", get_candidates_with_skew_check
    )
    assert_same_rows(
        remove_repeated_spans(corpus(spark, rows)),
        brute_force_duplicate_windows(rows, 35),
    )


@pytest.mark.usefixtures("either_plan")
def test_removes_only_spans_found_in_reference_corpus(spark):
    reference = [generate_prose(1, 60), generate_prose(2, 34), None]
    rows = [
        (1, f"a {generate_prose(1, 40)} b"),
        (2, generate_prose(2, 50)),
        (3, generate_prose(2, 50)),
    ]
    deduped_df = remove_repeated_spans(
        corpus(spark, rows), reference=corpus(spark, enumerate(reference))
    )
    assert_same_rows(deduped_df, brute_force_duplicate_windows(rows, 35, reference))


@pytest.mark.usefixtures("either_plan", "no_broadcast")
def test_dedup_handles_edge_case_rows_and_empty_corpus(odd_docs, no_docs):
    assert_same_rows(
        remove_repeated_spans(odd_docs),
        brute_force_duplicate_windows(EDGE_CASE_ROWS, 35),
    )
    assert remove_repeated_spans(no_docs).isEmpty()


@pytest.mark.usefixtures("either_plan")
def test_dedup_matches_sql_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = jobs.substring_dedup(spark, data_dir)
    expected = query(data_dir, jobs_sql.SUBSTRING_DEDUP)
    assert result_df.columns == expected.column_names and any(
        expected["n_removed"].to_pylist()
    )
    assert_same_rows(result_df, expected)
