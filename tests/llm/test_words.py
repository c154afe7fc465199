import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlab.llm.batches import to_code_points, slice_batches
from stationlab.llm.words import ALPHANUMERIC, NOT_SPACE, split_words

TEXTS = st.lists(
    st.none() | st.text("ab Z9_\n\x0b\x1c\x00é😀 ", max_size=60), max_size=5
)
PATTERNS = {
    NOT_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: "[0-9A-Za-z\x80-\U0010ffff]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_split_words_matches_regex_without_hash_collisions(texts, char_class):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], char_class)
    expected = [re.findall(PATTERNS[char_class], text or "") for text in texts]
    encoded_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.strings().to_pylist() == encoded_words
    assert words.counts().tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(encoded_words))
        == len(set(hashes))
        == len(set(zip(encoded_words, hashes, strict=True)))
    )


def test_hash_depends_on_every_byte_of_long_words():
    words = [
        "a" * i + "b" + "a" * (size - i) for size in range(70) for i in range(size + 1)
    ]
    assert len(np.unique(split_words(pa.array(words)).hashes())) == len(words)


@settings(deadline=None)
@given(TEXTS)
def test_code_points(texts):
    code_points, offsets = to_code_points(pa.array(texts, pa.string()))
    assert code_points.tolist() == [
        ord(character) for text in texts for character in text or ""
    ]
    assert np.diff(offsets).tolist() == [len(text or "") for text in texts]


def test_slice_batches_preserves_rows_and_limits_batch_size():
    texts = [None, "x" * 5000, *["y" * 100] * 50, ""]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(batches, []) == texts
    assert all(sum(len(text or "") for text in batch[1:]) < 1000 for batch in batches)
