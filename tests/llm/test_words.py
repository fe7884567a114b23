"""Tests that word and shingle hashes match if and only if the underlying words match."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import shingle_set, split_words
from tillhouse.llm.batches import split_long_texts, iter_slices
from tillhouse.llm.words import hash_shingles

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\x00 \t\n\x0b\x1c\xa0", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_brute_force(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in hash_shingles(pa.array(texts, pa.string()), width)
        .as_sets()
        .each()
    ]
    exact_sets = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_hashes_are_independent_of_slice_size(texts, size):
    column = pa.array(texts, pa.string())
    sliced_hashes = [
        hashes.tolist()
        for row_slice in iter_slices(column, size)
        for hashes in hash_shingles(column[row_slice], 3).each()
    ]
    assert sliced_hashes == [
        hashes.tolist() for hashes in hash_shingles(column, 3).each()
    ]


@given(TEXTS_STRATEGY, st.integers(1, 20))
def test_split_long_texts_preserves_content_and_word_boundaries(texts, size):
    chunks, offsets = split_long_texts(
        pa.array(["skipped", *texts], pa.string())[1:], size
    )
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        text_chunks = chunks[start:end].to_pylist()
        assert "".join(text_chunks) == (text or "") and [
            word for chunk in text_chunks for word in split_words(chunk)
        ] == split_words(text)
