import random
import re

import pytest

from stationlab.llm import index, jobs, jobs_sql, postings
from stationlab.llm.decontamination import measure_contamination, remove_contaminated
from stationlab.llm.index import PositionalIndex
from stationlab.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    generate_prose,
    query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, to_tuples

ITEM_SCHEMA = "item_id long, text string"


def generate_short_text(seed: int, max_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, max_words)))


def brute_force_matches(
    text: str, item: str, window: int, slop: int
) -> set[tuple[int, int]]:
    words = text.split()
    item_words = item.split()
    matches = set()
    for offset in range(max(len(item_words) - window + 1, 1) if item_words else 0):
        for start in range(len(words)):
            remaining = item_words[offset : offset + window]
            end = start
            max_span = len(remaining) + slop if words[start] == remaining[0] else 0
            while remaining and end < min(start + max_span, len(words)):
                remaining = remaining[words[end] == remaining[0] :]
                end = end + 1
            if not remaining:
                matches.add((start, end))
    return matches


TEXTS = [(n, generate_short_text(n, 40)) for n in range(40)]


@pytest.fixture(scope="module")
def small_index(spark):
    return PositionalIndex.build(corpus(spark, TEXTS))


@pytest.mark.parametrize(("window", "slop"), [(1, 0), (4, 0), (5, 2)])
def test_phrase_and_proximity_search_matches_brute_force(
    spark, small_index, monkeypatch, window, slop
):
    monkeypatch.setattr(postings, "CANDIDATES_AT_ONCE", 200)
    monkeypatch.setattr(index, "BLOCK_BYTES", 250)
    items = [(n, generate_short_text(-n, 9)) for n in range(100, 115)] + [
        (115, "a absent a")
    ]
    matches = small_index.search(
        create_small_dataframe(spark, items, ITEM_SCHEMA), window, slop
    )
    assert set(
        to_tuples(matches.select("document.doc_id", "item_id", "start", "end"))
    ) == {
        (doc_id, str(item_id), *span)
        for doc_id, text in TEXTS
        for item_id, item in items
        for span in brute_force_matches(text, item, window, slop)
    }


def test_sample_corpus_matches_reference_sql_across_segments(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(index, "SEGMENT_WORDS", 100_000)
    expected = query(archive, jobs_sql.BENCHMARK_CONTAMINATION)
    result = jobs.benchmark_contamination(spark, archive)
    assert result.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(result, expected)


def test_flags_contamination_at_five_percent_word_overlap(spark):
    passage = generate_prose(10, 13)
    texts = [
        f"{generate_prose(11, 247)} {re.sub('[a-z]', lambda m: m[0].upper(), passage).replace(' ', '_-')}",
        f"{generate_prose(12, 248)} {passage}",
        passage.rpartition(" ")[0],
        f"{passage.split()[-1]} É x",
    ]
    items = [
        (9, passage),
        (10, f"{passage} more"),
        (10, passage),
        (11, "é x"),
        (12, "?!"),
    ]
    corpus_index = PositionalIndex.build(corpus(spark, enumerate(texts)).coalesce(1))
    result = measure_contamination(
        corpus_index, create_small_dataframe(spark, items, ITEM_SCHEMA)
    )
    expected = [
        (0, 260, 13, ["10", "9"], True),
        (1, 261, 13, ["10", "9"], False),
        (2, 12, 0, [], False),
        (3, 3, 0, [], False),
    ]
    assert_same_rows(result.select("document.doc_id", *result.columns[1:]), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, no_docs):
    items = [
        (None, generate_prose(1, 20)),
        *[(1, generate_prose(2, 20))] * 2,
        (2, None),
        (3, ""),
        (4, "again again"),
    ]
    benchmark = with_clashing_columns(create_small_dataframe(spark, items, ITEM_SCHEMA))
    contaminated_texts = (
        generate_prose(1, 50),
        generate_prose(2, 60),
        EDGE_CASE_ROWS[-1][1],
    )
    clean_rows = [
        row for row in odd_docs.collect() if row.text not in contaminated_texts
    ]
    assert_same_rows(remove_contaminated(odd_docs, benchmark), clean_rows)
    assert remove_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert remove_contaminated(no_docs, benchmark).isEmpty()
    assert remove_contaminated(corpus(spark, [(1, None)]), benchmark).count() == 1
