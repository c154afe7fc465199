import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from stationlab.llm import jobs
from stationlab.llm.boosting import fit_boosted_trees
from stationlab.llm.quality import fit_quality, score_quality, remove_low_quality
from stationlab.llm.statistics import compute_text_statistics
from stationlab.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    generate_prose,
    query,
    generate_junk_text,
)
from tests.support import assert_same_rows, to_tuples

# Even IDs are prose. Odd IDs are junk, simulated with uppercase text.
TEXTS = [
    (n, generate_junk_text(n, 40) if n % 2 else generate_prose(n, 40))
    for n in range(80)
]
LABELS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (0, 1), (1, None), (2, 7), (999, 0)]
    return create_small_dataframe(
        spark, [(n, 1 - n % 2) for n in range(60)] + edge_case_labels, LABELS
    )


@pytest.fixture(scope="module")
def forest(spark, labels):
    return fit_quality(corpus(spark, TEXTS), labels)


def test_text_statistics_match_hand_computed_values():
    actual = compute_text_statistics(
        pa.array(["Ab ab ab ab.\nAb ab ab ab.\n$9!", None, "x"])
    )
    expected = {
        "bytes": 29,
        "upper_bytes": 2 / 29,
        "symbol_bytes": 1 / 29,
        "words": 9,
        "word_length": 21 / 9,
        "spelled_words": 8 / 9,
        "repeated_words": 5 / 9,
        "top_word": 4 / 9,
        "repeated_triples": 2 / 7,
        "lines_with_stop": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in actual.values())


def test_boosted_trees_learn_xor_and_match_per_tree_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    targets = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)).astype(int)
    model = fit_boosted_trees(rows[:2000], targets[:2000])
    assert np.mean((model.probabilities(rows[2000:]) >= 0.5) == targets[2000:]) > 0.97

    def predict_row(row: np.ndarray) -> float:
        margin = model.prior
        for features, thresholds, leaves in zip(*model[1:], strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    np.testing.assert_allclose(
        model.probabilities(rows[:50]), list(map(predict_row, rows[:50]))
    )


def test_predicts_held_out_labels_without_leakage(spark, archive, tmp_path):
    scores = {row.doc_id: row for row in jobs.quality_scores(spark, archive).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    true_labels = to_tuples(query(archive, "SELECT doc_id, quality FROM labels"))
    for label in (0, 1):
        held_out = [
            scores[doc_id]
            for doc_id, quality in true_labels
            if quality == label and scores[doc_id].held_out
        ]
        assert (
            np.mean([row.predicted == label for row in held_out]) > (0.7, 0.97)[label]
        )

    flipped_quality = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_labels_df = jobs.read_table(spark, archive, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels"))
    table_paths = {
        "documents": f"{archive}/documents.parquet",
        "labels": tmp_path / "labels",
    }
    assert_same_rows(jobs.quality_scores(spark, table_paths), scores.values())


def test_sampled_fit_is_invariant_to_order_partitioning_and_duplicates(spark, labels):
    baseline_model = fit_quality(corpus(spark, TEXTS), labels, most_examples=30)
    refit_model = fit_quality(
        corpus(spark, TEXTS[::-1] * 2).repartition(5), labels, most_examples=30
    )
    assert all(map(np.array_equal, baseline_model, refit_model))


def test_unlabeled_junk_is_rejected_and_prose_kept(spark, forest):
    assert_same_rows(remove_low_quality(corpus(spark, TEXTS), forest), TEXTS[::2])


def test_scores_edge_case_rows_and_preserves_accepted_rows(odd_docs, no_docs, forest):
    scores = score_quality(odd_docs, forest).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and scores[0].score == scores[1].score
    )
    accepted = [
        row for row, scored in zip(odd_docs.collect(), scores) if scored.predicted
    ]
    assert_same_rows(remove_low_quality(odd_docs, forest), accepted)
    assert score_quality(no_docs, forest).isEmpty()


def test_accepts_all_documents_when_training_set_is_empty(spark, no_docs, labels):
    scores_df = score_quality(corpus(spark, TEXTS[:2]), fit_quality(no_docs, labels))
    assert_same_rows(scores_df, [(0, 0.5, 1), (1, 0.5, 1)])
