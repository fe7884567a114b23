"""Check token ids against the reference tokenizer and bin packing against exhaustive search."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, random_text, read_parquet_rows
from tests.support import assert_same_rows, values
from tillhouse.llm import tokens
from tillhouse.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from tillhouse.llm.packing import pack_chunks, tokenize_and_chunk, build_token_sequences
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.recipe import TOKENIZER_FILE
from tillhouse.llm.tokens import TokenEncoder

TEXT_FRAGMENTS = [
    "a",
    "é",
    "漢",
    "😀",
    "1",
    ".",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x85",
    " ",
    "\x1c",
    "<|endoftext|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name=TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_path(name)), TokenEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )


def reference_token_ids(text, name=TOKENIZER_FILE):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def optimal_bin_count(lengths, capacity):
    states = {()}
    for length in lengths:
        next_states = (
            (*loads[:i], load + length, *loads[i + 1 :])
            for loads in states
            for i, load in enumerate((*loads, 0))
        )
        states = {
            tuple(sorted(loads)) for loads in next_states if max(loads) <= capacity
        }
    return min(map(len, states))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoded = loaded(name)[1].encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids.tolist() for ids in encoded.each()] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_token_ids_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2000)
    for text in (random_text(Random(seed), 400) for seed in range(4)):
        assert loaded()[1].encode(
            pa.array([text])
        ).values.tolist() == reference_token_ids(text)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 30) | st.integers(6, 15), max_size=11))
def test_small_pools_are_packed_optimally(lengths):
    bins = pack_bins(lengths, 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(Counter(lengths), 30)
        <= len(bins)
        == optimal_bin_count(lengths, 30)
    )


def test_search_beats_best_fit_and_falls_back_with_zero_budget():
    lengths = [51, 27, 26, 23, 23] * 12
    assert [
        len(bins)
        for bins in (
            best_fit_decreasing(lengths, 100),
            pack_bins(lengths, 100, 0),
            pack_bins(lengths, 100),
        )
    ] == [22, 22, 18]


def test_chunks_cover_documents_and_are_packed_contiguously(spark, corpus):
    expected, sequences = [], defaultdict(list)
    for row in read_parquet_rows(corpus):
        ids = np.array([*reference_token_ids(row["text"]), 2], "<u4")
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    chunks = packed_pieces(spark, corpus).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets and total <= 1024
    assert len(sequences) <= len(
        best_fit_decreasing([chunk.length for chunk in chunks], 1024)
    )


def test_packing_is_deterministic_and_adds_at_most_one_sequence_per_pool(spark):
    rng = Random(9)
    docs = create_documents_df(
        spark, [random_text(rng, rng.randint(0, 60)) for _ in range(1500)]
    )
    chunks_df = tokenize_and_chunk(docs, tokenizer_path(), 2, capacity=128)
    packed_df = pack_chunks(chunks_df, 128, pool_pieces=500)
    lengths = [length for (length,) in values(packed_df, "length")]
    assert (
        len(set(values(packed_df, "sequence_id")))
        <= len(best_fit_decreasing(lengths, 128)) + len(lengths) // 500 + 1
    )
    assert values(
        pack_chunks(chunks_df.repartition(3), 128, pool_pieces=500)
    ) == values(packed_df)


def test_sequences_contain_token_ids_of_every_row(spark):
    docs = create_documents_df(spark, ["one two", None, "three"])
    (sequence,) = build_token_sequences(
        tokenize_and_chunk(docs.union(docs.limit(1)), tokenizer_path(), 2)
    ).collect()
    chunks = [ids.tolist() for ids in np.split(sequence.ids, sequence.offsets[1:])]
    expected = [
        (doc_id, [*reference_token_ids(text), 2])
        for doc_id, text in [(0, "one two"), *values(docs)]
    ]
    assert sorted(zip(sequence.doc_ids, chunks)) == expected
