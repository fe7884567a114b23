"""Document fingerprinting with scaled MinHash (FracMinHash) sketches.

A sketch contains every word-shingle hash of a text that falls in a fixed lowest fraction of the hash space. Unlike a
fixed-size sketch, it grows with the text, and each shingle is sampled consistently across all sketches. A paragraph's
sketch is therefore a subset of its document's sketch, and a collection's sketch is the union of its document sketches.
An estimate from k hashes has a standard error of at most 1 / (2 sqrt(k)).
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, alias_columns
from tillhouse.llm.batches import text_udf
from tillhouse.llm.words import RaggedArray, hash_shingles
from tillhouse.operators.joins import lookup

SHINGLE_WORDS = 5
SCALE = 8


def compute_sketch(
    text: ColumnOrName, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct shingle hashes of the full text that are in the lowest 1 / `scale` of the hash space.

    The sketch is never null. It is empty if the text is null or has no words, and may be empty for a very short text.
    """
    max_hash = np.uint64((2**63 - 1) // scale)

    @text_udf("array<long>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, shingle_words)
        hashes = shingles.values >> np.uint64(1)
        return (
            RaggedArray(hashes, shingles.bounds)
            .where(hashes <= max_hash)
            .as_sets()
            .to_arrow()
        )

    return scaled_sketch(text)


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and `sketch` for every row, including duplicates, without a shuffle."""
    return docs.select(
        "doc_id", compute_sketch("text", scale, shingle_words).alias("sketch")
    )


def sketch_to_base64(sketch: ColumnOrName) -> Column:
    """Encode a sketch as Base64, with each hash serialized as eight big-endian bytes."""

    @F.arrow_udf("string")
    def sketch_text(sketches: pa.Array) -> pa.Array:
        hashes = RaggedArray.from_arrow(sketches)
        return pa.array(
            map(
                base64.b64encode,
                RaggedArray(hashes.values.astype(">i8"), hashes.bounds).each(),
            ),
            pa.string(),
        )

    return sketch_text(sketch)


def downsample_sketch(sketch: ColumnOrName, scale: int) -> Column:
    """Downsample a sketch to a larger `scale`, so that sketches of different scales can be compared."""
    return F.filter(sketch, lambda value: value <= (2**63 - 1) // scale)


def merge_sketches(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches, which represents the shingles of both texts."""
    return F.sort_array(F.array_union(left, right))


def estimate_containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of `query` shingles that also occur in `reference`; null if the `query` sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(reference, query)), F.size(query))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Equal sketches, including two empty ones, score 1."""
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(
        F.try_divide(F.size(left) + F.size(right) - union_size, union_size), F.lit(1.0)
    )


def build_collection_sketch(fingerprints: DataFrame) -> DataFrame:
    """Merge all sketches in a table. The result grows with the table, so it is returned as one row per `hash`."""
    return fingerprints.select(F.explode("sketch").alias("hash")).distinct()


def estimate_collection_containment(
    fingerprints: DataFrame, collection: DataFrame
) -> DataFrame:
    """Estimate the fraction of each `doc_id`'s shingles that occur in `collection`; null for an empty sketch.

    `collection` is the output of `build_collection_sketch`.
    """
    hashes = fingerprints.select("doc_id", F.explode_outer("sketch").alias("hash"))
    joined = lookup(
        hashes, collection.select("hash", F.lit(True).alias("is_known")), "hash"
    )
    return joined.groupBy("doc_id").agg(
        *alias_columns(containment=F.try_divide(F.count("is_known"), F.count("hash")))
    )
