"""PII detection with weak supervision, using only built-in DataFrame functions.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. Spark counts the
vote combinations across the corpus. Expectation-maximization estimates each labeler's accuracy from their agreement,
which gives every candidate a soft label. A span classifier trained on those labels makes the final decision.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are base spans and are always kept.
The classifier adds spans that do not overlap a base span, such as names, street addresses or obfuscated emails, but
never a value that fails format validation.

A null or empty text has no spans. Duplicate rows each appear in the result but count only once during training.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import null_to_false, alias_columns, null_to_zero
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.pii_labelers import (
    CONTEXT_CHARS,
    LABELERS,
    RECOGNIZERS,
    CandidateRecognizer,
    compute_labeler_votes,
)
from tillhouse.llm.weak_supervision import (
    estimate_accuracies,
    fit_classifier,
    compute_soft_labels,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# Set above 0.5 so that spans with tied labeler votes are excluded.
MIN_PROBABILITY = 0.6

_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic span classifier, holding the estimated labeler accuracies and the feature weights."""

    accuracies: Mapping[str, float]
    weights: Mapping[str, float]

    def chance(self, features: Column) -> Column:
        """Return the probability that a span with these features is PII."""
        weights = F.create_map(
            *map(F.lit, chain.from_iterable(({"": 0.0} | dict(self.weights)).items()))
        )
        log_odds = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, feature: acc + null_to_zero(F.try_element_at(weights, feature)),
        )
        return 1 / (1 + F.exp(-log_odds))


def find_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's `doc_id` and sorted `spans` of `start`, `end`, `kind`, `is_base` and probability (`chance`).

    Offsets are in code points and `end` is exclusive. If no `classifier` is given, one is trained on `docs`.
    """
    matches = materialize(_extract_matches(docs))
    candidates = materialize(_build_candidates(matches))
    scored = candidates.withColumn(
        "chance",
        (classifier or _fit_from_candidates(candidates)).chance(F.col("features")),
    )

    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "proposer")
    base_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(doc_window)
    next_base_start = F.expr("lead(if(is_base, start, NULL)) IGNORE NULLS").over(
        doc_window
    )
    overlaps_base = null_to_false(
        (base_end > F.col("start")) | (next_base_start < F.col("end"))
    )
    likely_pii = scored.where(
        F.col("is_base") | (F.col("chance") >= min_probability) & (_format_vote() >= 0)
    )
    accepted = likely_pii.withColumn("on_base", overlaps_base).where(
        "is_base OR NOT on_base"
    )
    span = F.struct("start", "end", "kind", "is_base", "chance")
    spans_by_doc = accepted.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    joined = lookup(
        matches.select(*_DOCUMENT_KEY), spans_by_doc, _DOCUMENT_KEY, nulls_match=True
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train a classifier on all candidates in a corpus, to inspect labeler accuracies or to scan other texts."""
    return _fit_from_candidates(
        materialize(_build_candidates(materialize(_extract_matches(docs))))
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each recognizer's matches per row, with their context and the length of the preceding gap.

    Spark's regex functions don't return match offsets, so these are derived from the lengths of earlier matches and gaps.
    """
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in RECOGNIZERS))
    text = F.col("text")
    df = docs.select("doc_id", text_or_empty().alias("text"))
    df = df.withColumns(
        {
            f"has_{index}": text.rlike(prefilter)
            for index, prefilter in enumerate(prefilters)
        }
    )
    value_columns = {}
    gap_columns = {}
    match_exprs = []
    for index, recognizer in enumerate(RECOGNIZERS):
        extracted = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
        value_columns[f"values_{index}"] = F.when(
            F.col(f"has_{prefilters.index(recognizer.needs)}"), extracted
        ).otherwise(F.array())
        gap_columns[f"gaps_{index}"] = F.when(
            F.size(f"values_{index}") > 0, F.split(text, recognizer.pattern)
        )
        match_exprs.append(f"""transform(values_{index}, (value, i) -> named_struct(
                'proposer', {index}, 'place', i, 'value', value, 'gap', length(gaps_{index}[i]),
                'before', right(gaps_{index}[i], {CONTEXT_CHARS}), 'after', left(gaps_{index}[i + 1], {CONTEXT_CHARS})
            ))""")
    df = df.withColumns(value_columns).withColumns(gap_columns)
    return df.select(
        "doc_id",
        *alias_columns(
            text_hash=F.xxhash64(text), matches=F.concat(*map(F.expr, match_exprs))
        ),
    )


def _build_candidates(matches: DataFrame) -> DataFrame:
    """Return one row per candidate span with its offsets, labeler `votes` and classifier `features`."""

    def dispatch_by_recognizer(
        build_column: Callable[[CandidateRecognizer], Column],
    ) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("proposer") == index, build_column(recognizer))
                for index, recognizer in enumerate(RECOGNIZERS)
            )
        )

    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    candidates = (
        matches.where(F.size("matches") > 0)
        .dropDuplicates(_DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, F.inline("matches"))
    )
    running_window = Window.partitionBy(*_DOCUMENT_KEY, "proposer").orderBy("place")
    candidates = candidates.withColumns(
        {
            "end": F.sum(F.col("gap") + F.length(value)).over(running_window),
            "kind": dispatch_by_recognizer(lambda recognizer: F.lit(recognizer.kind)),
            "votes": dispatch_by_recognizer(
                lambda recognizer: compute_labeler_votes(
                    recognizer, value, before, after
                )
            ),
        }
    )
    is_base = dispatch_by_recognizer(lambda recognizer: F.lit(recognizer.is_base)) & (
        _format_vote() == 1
    )
    span_features = {
        "any": F.lit(True),
        "length": F.least(F.floor(F.length(value) / 8), F.lit(3)),
        "after_colon": before.rlike(r": *\z"),
    }
    features = F.array(
        *(
            F.concat_ws(":", F.lit(name), F.col("votes")[index])
            for index, name in enumerate(LABELERS)
        ),
        *(
            F.concat_ws(":", "proposer", F.lit(name), feature)
            for name, feature in span_features.items()
        ),
    )
    derived_columns = alias_columns(
        start=F.col("end") - F.length(value), is_base=is_base, features=features
    )
    return candidates.select(
        *_DOCUMENT_KEY, "proposer", "kind", "end", "votes", *derived_columns
    )


def _format_vote() -> Column:
    return F.col("votes")[LABELERS.index("format")]


def _fit_from_candidates(candidates: DataFrame) -> SpanClassifier:
    # Safe to collect: each recognizer has at most 3^5 vote combinations times 8 span feature combinations.
    count_rows = sorted(candidates.groupBy("features", "votes").count().collect())
    vote_matrix = np.array([row["votes"] for row in count_rows], int).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([row["count"] for row in count_rows], float)
    accuracies = estimate_accuracies(vote_matrix, counts)
    weights = fit_classifier(
        [row["features"] for row in count_rows],
        compute_soft_labels(vote_matrix, accuracies),
        counts,
    )
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)), weights
    )
