"""Check PII detection against reference regexes and handwritten cases. All personal data is synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import listed, find_pii_spans
from tests.llm.corpus import create_documents_df, read_parquet_rows
from tests.support import assert_same_rows
from tillhouse.llm.pii import find_pii, fit_span_classifier
from tillhouse.llm.pii_labelers import BASE_KINDS
from tillhouse.llm.queries import personal_data_spans
from tillhouse.llm.weak_supervision import (
    estimate_accuracies,
    fit_classifier,
    compute_soft_labels,
)

# Maps each text to the spans that the classifier should find in addition to the base spans.
CASES = {
    "Dear Maria Schneider, welcome.": [("name", "Maria Schneider")],
    "é😀 as Dr. Zorba Quillfeather said": [("name", "Zorba Quillfeather")],
    "She lives at 12 Maple Street, apt 4.": [("address", "12 Maple Street")],
    "Call 030 1234567 or (555) 010-0199.": [
        ("phone", "030 1234567"),
        ("phone", "(555) 010-0199"),
    ],
    "write to jo.doe [at] example [dot] org": [
        ("email", "jo.doe [at] example [dot] org")
    ],
    "SSN: 123-45-6789, born 1980-02-29": [
        ("ssn", "123-45-6789"),
        ("birthdate", "1980-02-29"),
    ],
    "+1 (555) 010-0199 4111111111111111": [
        ("phone", "+1 (555) 010-0199"),
        ("card", "4111111111111111"),
    ],
    "phone +1 (555) 010-0199": [],
    "Licensed under the Apache License, published 2004-01-15.": [],
    "order 123-45-6789, card 4111 1111 1111 1112, at Thomas Smith College": [],
}


def collect_spans(spark, texts):
    return [
        row.spans
        for row in find_pii(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def find_adjacent_numbers(text):
    """Find phone and card numbers that are valid on their own, even if a base regex matches into the next number."""
    matches = re.finditer(r"\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b", text or "")
    return [
        (kind, *match.span())
        for match in matches
        for kind, *_ in find_pii_spans(match[0])
    ]


def test_report_contains_base_spans_for_every_row(spark, corpus):
    expected = []
    for row in read_parquet_rows(corpus):
        # Skip the very long texts: they contain no PII, and the reference regexes take quadratic time on them.
        spans = find_pii_spans(row["text"] if len(row["text"] or "") < 50_000 else "")
        counts, digest = (
            Counter(span[0] for span in spans),
            hashlib.sha256(listed(spans).encode()).hexdigest(),
        )
        all_spans = sorted(
            {*spans, *find_adjacent_numbers(row["text"])},
            key=lambda s: (BASE_KINDS.index(s[0]), s[1]),
        )
        expected.append(
            (
                row["doc_id"],
                *(counts[kind] for kind in BASE_KINDS),
                digest,
                listed(all_spans),
            )
        )
    assert_same_rows(personal_data_spans(spark, corpus).collect(), expected)


def test_base_spans_match_reference_regexes_on_fuzzed_input(spark):
    rng = Random(1)
    fragments = [
        *"a@._-+ (é😀\n0",
        "b.c",
        "@x.y",
        "1.2",
        ".255",
        ".256",
        "+1",
        "4111111111111111",
        "555 0100",
        "00",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        assert sorted((s.kind, s.start, s.end) for s in spans if s.is_base) == sorted(
            find_pii_spans(text)
        ), text


def test_long_runs_and_many_matches_take_linear_time(spark):
    long_runs = [
        "a" * 10**6 + "@",
        "1 " * 10**5,
        "1." * 2 + "1" * 10**6,
        "+1" + " " * 10**6,
        "x@" + "a." * 10**5 + "a",
    ]
    spans_per_doc = collect_spans(spark, [*long_runs, "é a@b.c " * 20_000])
    assert [len(spans) for spans in spans_per_doc] == [0, 0, 0, 0, 1, 20_000]
    assert spans_per_doc[-1][-1].end == 8 * 20_000 - 1


def test_classifier_adds_spans_supported_by_labelers(spark):
    for (text, expected), spans in zip(
        CASES.items(), collect_spans(spark, CASES), strict=True
    ):
        assert [
            (span.kind, text[span.start : span.end])
            for span in spans
            if not span.is_base
        ] == expected


def test_conflicting_labeler_is_downweighted(spark):
    texts = [f"order by user{i}@gmail.example" for i in range(300)]
    accuracies = fit_span_classifier(create_documents_df(spark, texts)).accuracies
    assert (
        accuracies["context_before"]
        < 0.6
        < 0.95
        < min(accuracies["format"], accuracies["gazetteer"])
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    estimates = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimates == pytest.approx(accuracies, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    model_preds = compute_soft_labels(votes, estimates) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == is_positive)
        > np.mean(majority_preds == is_positive) + 0.05
    )


@pytest.mark.parametrize("count", [1e4, 1e11])
def test_classifier_reproduces_soft_labels_at_any_sample_size(count):
    weights = fit_classifier(
        [["any", "cue"], ["any"]], np.array([0.99, 0.1]), np.full(2, count)
    )
    assert weights == pytest.approx(
        {"any": np.log(1 / 9), "cue": np.log(99 * 9)}, abs=0.02
    )
