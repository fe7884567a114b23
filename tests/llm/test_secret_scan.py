"""Check secret detection against reference regexes and the CRF against brute force. All credentials are synthetic."""

import hashlib
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, random_text, read_parquet_rows
from tests.support import assert_same_rows
from tillhouse.llm.crf import INSIDE, OUTSIDE, TokenSequences, Crf
from tillhouse.llm.queries import secret_spans
from tillhouse.llm.secret_examples import inject_random_credential
from tillhouse.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    fit_secret_tagger,
    fit_tagger_from_examples,
    predict_secret_ranges,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return fit_secret_tagger(
        create_documents_df(
            spark, [random_text(rng, 30).capitalize() + "." for _ in range(300)]
        )
    )


def get_tagged_substrings(tagger, *texts):
    return [
        texts[row][start:end]
        for row, start, end in predict_secret_ranges(
            pa.array(texts, pa.string()), tagger
        )
    ]


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    is_continuation = np.array([0, 1, 1, 1, 0, 0, 1], bool)
    model = Crf(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    sequences = TokenSequences(rng.integers(0, 5, (2, 7)), is_continuation)
    transition_indices = np.flatnonzero(is_continuation)
    tag_paths = np.array(list(product(range(3), repeat=7)))
    is_invalid_start = (tag_paths == INSIDE) & (
        ~is_continuation | (np.roll(tag_paths, 1, axis=1) == OUTSIDE)
    )
    tag_paths = tag_paths[~is_invalid_start.any(axis=1)]
    scores = (
        model.weights[sequences.features]
        .sum(axis=0)[np.arange(7), tag_paths]
        .sum(axis=1)
    )
    scores += model.transitions[
        tag_paths[:, transition_indices - 1], tag_paths[:, transition_indices]
    ].sum(axis=1)
    assert model.decode(sequences).tolist() == tag_paths[scores.argmax()].tolist()

    path_probs = np.exp(scores) / np.exp(scores).sum()
    one_hot = np.eye(3)[tag_paths]
    marginals, transition_counts = model.expectations(sequences)
    assert marginals == pytest.approx(np.einsum("t,tpk->pk", path_probs, one_hot))
    assert transition_counts == pytest.approx(
        np.einsum(
            "t,tpj,tpk->jk",
            path_probs,
            one_hot[:, transition_indices - 1],
            one_hot[:, transition_indices],
        )
    )


def test_report_contains_base_spans_for_every_row(spark, corpus):
    rows = secret_spans(spark, corpus).collect()
    expected = []
    for row in read_parquet_rows(corpus):
        spans = brute_force.find_secret_spans(row["text"])
        counts, digest = Counter(span[0] for span in spans), hashlib.sha256(
            brute_force.listed(spans).encode()
        )
        expected.append(
            (row["doc_id"], *(counts[kind] for kind in BASE_KINDS), digest.hexdigest())
        )
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("tagged")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256
    assert sum(row.spans.startswith("tagged") for row in rows) <= 1


def test_base_spans_match_reference_regexes_on_fuzzed_input(spark, tagger):
    rng = Random(2)
    fragments = [
        *"=: '\"é😀\n",
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "AKIA",
        "ABCDEF123",
        "0123456789abcdef",
        "x.-/",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3000)]
    for doc_id, spans in find_secrets(
        create_documents_df(spark, texts), tagger
    ).collect():
        base_spans = [
            (span.kind, span.start, span.end) for span in spans if span.is_base
        ]
        assert base_spans == brute_force.find_secret_spans(texts[doc_id])


def test_held_out_credentials_are_tagged_exactly(tagger):
    rng = Random(3)
    examples = [inject_random_credential(random_text(rng, 30), rng) for _ in range(500)]
    expected = {text[slice(*ranges[0])] for text, ranges in examples}
    predicted = set(get_tagged_substrings(tagger, *(text for text, _ in examples)))
    assert len(predicted & expected) > 0.9 * max(len(expected), len(predicted))


def test_tagger_detects_unseen_formats_and_ignores_hard_negatives(tagger):
    secrets = ["q7Lm2Xv9Rt4Bn8Kc1Zp6Wd3Hs5", "npm_Zk3Vb8Qw1Ry6Tn4Mc9Xh2Lp7Gd5Js0Fa"]
    assert (
        get_tagged_substrings(
            tagger, f"é😀 session {secrets[0]} ends", None, "", f"use {secrets[1]}"
        )
        == secrets
    )
    benign_text = "Internationalization costs 1234567890123456 at 10.0.0.1, see https://example.com/a/b or x = y + 1"
    assert get_tagged_substrings(tagger, benign_text) == []


def test_short_value_is_tagged_only_after_keyword(tagger):
    assert get_tagged_substrings(
        tagger, "see container 3fa9c01b77de and the password is 4be1d02c88af then"
    ) == ["4be1d02c88af"]
    assert (
        get_tagged_substrings(
            tagger, "the password is required", "my password expired yesterday"
        )
        == []
    )


def test_offsets_are_correct_at_end_of_very_long_text(tagger):
    secret = "q7Lm2Xv9Rt4Bn8Kc1Zp6Wd3Hs5"
    assert get_tagged_substrings(
        tagger, "short", f"{'é😀 word ' * 200_000}{secret}", secret
    ) == [secret, secret]


def test_context_disambiguates_tokens_with_same_shape():
    rng = Random(4)
    examples = [
        (f"my {keyword} {rng.randrange(1000, 9999)} ok", keyword)
        for keyword in ["pin", "row"] * 100
    ]
    model = fit_tagger_from_examples(
        (text, [(7, 11)] * (keyword == "pin")) for text, keyword in examples
    )
    assert get_tagged_substrings(model, "my row 1111 ok, my pin 2222 ok") == ["2222"]


def test_batch_predictions_match_single_text_predictions(tagger):
    rng = Random(5)
    texts = [inject_random_credential("", rng)[0].strip() for _ in range(50)]
    assert get_tagged_substrings(tagger, *texts) == [
        secret for text in texts for secret in get_tagged_substrings(tagger, text)
    ]
