"""Build packed training sequences from raw documents: toxicity filtering, deduplication, source mixing and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All but the last return unmodified rows with every column of `docs`. Empty input gives empty output,
and null text is treated as empty. See each operator's docstring for how it handles duplicate rows and null ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import recipe
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labeled documents in `sf_dir`."""
    corpus, labels = (
        recipe.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, recipe.train_toxicity_model(corpus, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words by dropping, keeping or repeating rows."""
    return mix_documents(docs, recipe.document_sources(), recipe.plan_mix(docs).rule)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including repeats, and return each chunk's position in the training sequences."""
    return recipe.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
