"""Settings and steps for building a training set from the corpus, shared by the reports and the corpus pipeline."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.mixing import (
    Source,
    compute_capped_targets,
    compute_source_set_sizes,
    route_tokens,
    build_selection_rule,
    word_count,
)
from tillhouse.llm.packing import pack_chunks, tokenize_and_chunk
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.session import materialize

FOLDS, HELD_OUT_FOLD = 4, 2

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_RATIO = 1.5
MAX_REPEATS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


@dataclass(frozen=True)
class MixPlan:
    """Document word counts, per-source sizes and targets, and the document selection rule."""

    sized: DataFrame
    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    rule: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for model evaluation."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels that aren't held out."""
    return fit_toxicity(docs, labels.where(~is_held_out()))


def document_sources() -> Column:
    """Return a document's sources as a single-element array of its `source`, which may be null."""
    return F.array(F.col("source").cast("string"))


def plan_mix(docs: DataFrame) -> MixPlan:
    """Allocate `MIX_BUDGET_RATIO` times the total word count to sources by weight, capping copies at `MAX_REPEATS`."""
    sized_docs = materialize(
        docs.select(
            "doc_id",
            *alias_columns(size=word_count("text"), sources=document_sources()),
        )
    )
    source_set_sizes = compute_source_set_sizes(sized_docs)
    source_sizes = {source: size for (source,), size in source_set_sizes.items()}
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS)))
    targets = compute_capped_targets(
        source_sizes,
        weights,
        MIX_BUDGET_RATIO * sum(source_sizes.values()),
        MAX_REPEATS,
    )
    return MixPlan(
        sized_docs,
        source_sizes,
        targets,
        build_selection_rule(
            sized_docs,
            source_set_sizes,
            route_tokens(source_set_sizes, targets, MAX_REPEATS),
        ),
    )


def tokenize_and_pack(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize and pack documents; `tokenizer_folder` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_chunks(tokenize_and_chunk(docs, tokenizer_path, EOS_TOKEN_ID))
