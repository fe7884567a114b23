"""Toxicity scoring with a factorization machine over hashed terms.

Terms are the 64-bit hashes of a text's lowercased words and their prefixes, which let the model generalize to related
words. Term frequency is capped per text. Spark counts the terms in the labeled examples and selects the most
discriminative ones, plus the most frequent ones for use in interactions. The model learns a weight for each term and
for each pair of terms, such as an insult combined with the name of a group. Scoring reads each full text once and
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, alias_columns
from tillhouse.llm.batches import split_long_texts, iter_slices, text_udf
from tillhouse.llm.factorization_machine import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from tillhouse.llm.frames import broadcast_if_small, sample_doc_ids
from tillhouse.llm.words import RaggedArray, Utf8Buffer, build_byte_table, mix64
from tillhouse.session import materialize

DEFAULT_THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_INFORMATIVE_TERMS = 8192
MAX_FREQUENT_TERMS = 128
PREFIX_BYTE_LENGTHS = (4, 5, 6, 7)
MAX_TERM_FREQUENCY = 3
DEFAULT_TRAINING = TrainingConfig()

# G statistic thresholds: the minimum for an informative term, and the value at which a term gets half its full scale.
_LEAST_EVIDENCE, _FAIR_EVIDENCE = 12.0, 40.0
_MIN_TERM_SCALE = 0.005
_WORD_BYTES = build_byte_table(rb"[A-Za-z0-9\x80-\xFF]")
# Non-ASCII dashes, quotes and spaces, which also delimit words.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class ToxicityModel:
    """A bounded-size model: a vocabulary of term hashes and a factorization machine over their indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores as having no known terms."""

        @text_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.machine.chances(_extract_features(texts, self.terms)))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: TrainingConfig = DEFAULT_TRAINING,
) -> ToxicityModel:
    """Train a model on a seeded sample of at most `max_examples` labels (`doc_id`, `toxic` as 0 or 1).

    Only the examples' in-vocabulary terms are collected to the driver. Null labels and ids are ignored, an id with
    conflicting labels counts as toxic, and examples are deduplicated by text and label. Unless both classes are
    present, every text gets the same score.
    """
    labels_by_doc = (
        labels.select("doc_id", F.col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    sample = sample_doc_ids(
        labels_by_doc.agg(F.max("toxic").alias("toxic")), max_examples, config.seed
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sample), "doc_id"
    )
    examples = materialize(labeled_docs.select("text", "toxic").distinct())
    vocabulary, term_scales = _build_vocabulary(examples)

    @text_udf("array<short>")
    def featurize(texts: pa.Array) -> pa.Array:
        return _extract_features(texts, vocabulary).to_arrow()

    train_data = examples.select(
        "toxic",
        *alias_columns(features=featurize("text"), order=F.xxhash64("text", "toxic")),
    )
    train_data = train_data.toArrow().sort_by("order")
    machine = fit_factorization_machine(
        RaggedArray.from_arrow(train_data["features"]),
        train_data["toxic"].to_numpy(),
        term_scales,
        config,
    )
    return ToxicityModel(vocabulary, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for every row, including duplicates."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.where(model.score("text") < threshold)


def _build_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their scales, which grow with each term's G statistic and effect size."""

    @text_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return _extract_capped_occurrences(texts, _hash_terms).to_arrow()

    occurrences = examples.select(
        "toxic", F.explode_outer(extract_terms("text")).alias("term")
    ).dropna()
    counts = occurrences.groupBy("term").agg(
        *alias_columns(uses=F.count("*"), toxic=F.sum("toxic"))
    )
    term_count = F.col("uses")
    toxic_count = F.col("toxic")
    # Require more occurrences than a single text can contribute.
    counts = materialize(counts.where(term_count > MAX_TERM_FREQUENCY))
    base_rate = counts.agg(F.sum(toxic_count) / F.sum(term_count)).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    outcomes = ((toxic_count, base_rate), (term_count - toxic_count, 1 - base_rate))
    g_statistic = 2 * sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (term_count * prior))
        for observed, prior in outcomes
    )
    effect_size = (toxic_count / term_count - base_rate) / max(base_rate, 1 - base_rate)
    scale = F.greatest(
        effect_size**2 * g_statistic**2 / (g_statistic**2 + _FAIR_EVIDENCE**2),
        F.lit(_MIN_TERM_SCALE),
    )
    term_stats = counts.withColumn("leeway", scale)

    informative = (
        term_stats.where(g_statistic >= _LEAST_EVIDENCE)
        .orderBy(F.desc("leeway"), "term")
        .limit(MAX_INFORMATIVE_TERMS)
    )
    frequent = term_stats.orderBy(F.desc("uses"), "term").limit(MAX_FREQUENT_TERMS)
    scale_by_term = dict(
        sorted(informative.unionByName(frequent).select("term", "leeway").collect())
    )
    return np.array(list(scale_by_term), np.int64), np.array(
        list(scale_by_term.values()), float
    )


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the hashes of each text's words and word prefixes."""
    utf8 = Utf8Buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    starts, ends = utf8.runs(_WORD_BYTES)
    leading_bytes = utf8.eights()[starts]
    prefix_hashes = [
        mix64(leading_bytes << np.uint64(64 - 8 * length))
        for length in PREFIX_BYTE_LENGTHS
    ]
    terms = np.stack([utf8.hashes(starts, ends), *prefix_hashes], axis=1)
    is_long_enough = (ends - starts)[:, None] > (0, *PREFIX_BYTE_LENGTHS)
    terms_by_text = RaggedArray(
        terms.ravel().view(np.int64),
        np.searchsorted(starts, utf8.bounds) * terms.shape[1],
    )
    return terms_by_text.where(is_long_enough.ravel())


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> RaggedArray:
    """Return the vocabulary indices of each text's terms, skipping out-of-vocabulary terms."""

    def lookup_indices(chunks: pa.Array) -> RaggedArray:
        terms = _hash_terms(chunks)
        indices = (
            pc.index_in(terms.values, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int16)
        )
        return RaggedArray(indices, terms.bounds).where(indices >= 0)

    return _extract_capped_occurrences(texts, lookup_indices)


def _extract_capped_occurrences(
    texts: pa.Array, extract: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Apply `extract` to each text's chunks, keeping each value at most `MAX_TERM_FREQUENCY` times per text."""
    chunks, offsets = split_long_texts(texts)
    by_chunk = RaggedArray.from_arrow(
        pa.chunked_array(
            extract(chunks[slice_]).as_sets(MAX_TERM_FREQUENCY).to_arrow()
            for slice_ in iter_slices(chunks)
        )
    )
    return RaggedArray(by_chunk.values, by_chunk.bounds[offsets]).as_sets(
        MAX_TERM_FREQUENCY
    )
