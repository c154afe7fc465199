import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from stationlab.llm import jobs
from stationlab.llm.pieces import BYTE_PENALTY, PieceModel
from stationlab.llm.tokenization import decode, encode, explode_segmentations
from stationlab.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, corpus, query
from tests.support import assert_same_rows, to_tuples

# Toy vocabulary with many tied scores. "c" occurs only within longer pieces, and "ü" is out of vocabulary.
SCORES = {
    " ": -2,
    "a": -1,
    "b": -1,
    "é": -3,
    "aa": -2,
    "ab": -1,
    " a": -3,
    "bab": -2,
    "acé": -4,
}
PIECES = {text: (256 + n, score) for n, (text, score) in enumerate(SCORES.items())}
TOY_MODEL = PieceModel(PIECES, range(256))


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


def all_segmentations(text: str) -> list[tuple[float, list[int]]]:
    if not text:
        return [(0, [])]
    prefixes = [
        (len(s), score, [n]) for s, (n, score) in PIECES.items() if text.startswith(s)
    ]
    if text[0] not in PIECES:
        byte_ids = list(text[0].encode())
        prefixes.append(
            (1, (min(SCORES.values()) - BYTE_PENALTY) * len(byte_ids), byte_ids)
        )
    return [
        (score + suffix_score, ids + suffix_ids)
        for length, score, ids in prefixes
        for suffix_score, suffix_ids in all_segmentations(text[length:])
    ]


def get_n_best_segmentations(
    model: PieceModel, texts: list[str], n_best: int
) -> list[list[tuple]]:
    ids, scores, batch_alternatives = model.segment(pa.array(texts), n_best)
    results = []
    for best_ids, best_score, alternatives in zip(
        ids.to_pylist(), scores, batch_alternatives, strict=True
    ):
        results.append([(best_score, best_ids)])
        for score, edits in alternatives:
            path = list(best_ids)
            for start, n_replaced, new_ids in edits:
                path[start : start + n_replaced] = new_ids
            results[-1].append((score, path))
    return results


@settings(deadline=None)
@given(
    st.lists(st.text("aaabb céü", max_size=12), min_size=1, max_size=3),
    st.integers(1, 9),
)
@example(["ab     a"], 6)
def test_n_best_segmentations_match_brute_force(texts, n_best):
    for text, segmentations in zip(
        texts, get_n_best_segmentations(TOY_MODEL, texts, n_best), strict=True
    ):
        candidates = all_segmentations(text and f" {text}")
        top_scores = sorted((score for score, _ in candidates), reverse=True)[:n_best]
        assert [score for score, _ in segmentations] == top_scores
        assert all(path in candidates for path in segmentations)
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
        assert get_n_best_segmentations(TOY_MODEL, [text], n_best) == [segmentations]


def test_unigram_ranking_matches_sentencepiece(model, model_path, tmp_path):
    with open(model_path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece_id, score in model.pieces.values():
        proto.pieces[piece_id].score = score
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [
        "Unbelievably, the thermometer recorded nothing.",
        "Wetterstationen in Östergötland",
    ]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text, segmentations in zip(
        texts, get_n_best_segmentations(PieceModel.load(path), texts, 8), strict=True
    ):
        assert [ids for _, ids in segmentations] == reference_tokenizer.nbest_encode(
            text, nbest_size=8
        )

    proto.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no normalizer"):
        PieceModel.load(path)


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=40) | st.text(" ▁a\n<s>", max_size=40), min_size=1, max_size=3
    )
)
def test_each_segmentation_decodes_to_original_text(model, texts):
    for text, segmentations in zip(
        texts, get_n_best_segmentations(model, texts, 3), strict=True
    ):
        paths = pa.array([ids for _, ids in segmentations], pa.list_(pa.int32()))
        assert model.decode(paths) == [text] * len(segmentations)


def test_sample_corpus_round_trips_to_and_from_sentencepiece(
    spark, data_root, model, model_path
):
    data_dir = str(data_root / "sf0.001")
    texts = dict(to_tuples(query(data_dir, "SELECT doc_id, text FROM documents")))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = jobs.piece_encoding(spark, data_dir).collect()
    assert {row.doc_id: reference_tokenizer.decode(row.ids) for row in rows} == texts
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert model.decode(
        pa.array(reference_tokenizer.encode(list(texts.values())))
    ) == list(texts.values())


def test_explode_segmentations_reconstructs_n_best_sequences(spark):
    texts = ["aab bab aaa", "", "b"]
    expected = [
        (doc_id, rank, float(score), ids)
        for doc_id, segmentations in enumerate(
            get_n_best_segmentations(TOY_MODEL, texts, 7)
        )
        for rank, (score, ids) in enumerate(segmentations, 1)
    ]
    assert_same_rows(
        explode_segmentations(encode(corpus(spark, enumerate(texts)), TOY_MODEL, 7)),
        expected,
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, model):
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(decode(encode(odd_docs, model), model), expected)
    assert decode(encode(no_docs, model), model).isEmpty()


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, model):
    rows = [
        (1, None),
        (2, [1, None, model.pieces[" the"][0], 2]),
        (3, [model.byte_ids[0xC3]]),
    ]
    encoded_df = create_small_dataframe(spark, rows, "doc_id long, ids array<int>")
    assert_same_rows(decode(encoded_df, model), [(1, ""), (2, "the"), (3, "�")])
