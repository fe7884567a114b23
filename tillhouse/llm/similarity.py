"""Exact Jaccard similarity checks on shingle sets: pruning bounds with no false negatives, and full verification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.batches import text_udf
from tillhouse.llm.words import RaggedArray, hash_shingles

_PARITY_WORD_COUNT = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their word shingle sets is at least `percent` percent."""

    shingle_words: int = 5
    percent: int = 80

    def shingle_set(self, text_col: str) -> Column:
        """Return the 64-bit hashes of a text's distinct shingles."""

        @text_udf("array<long>")
        def shingle_set(texts: pa.Array) -> pa.Array:
            return self._sets(texts).to_arrow()

        return shingle_set(text_col)

    def outline(self, text_col: str) -> Column:
        """Return a signature of a text's shingle set: its `size` and a `parity` bitmap with one bit flip per shingle."""

        @text_udf("size long, parity array<long>")
        def set_signature(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            word_indices = (
                sets.owners() * _PARITY_WORD_COUNT
                + (sets.values.view(np.int64) >> 40) % _PARITY_WORD_COUNT
            )
            parity = RaggedArray(
                np.zeros(len(texts) * _PARITY_WORD_COUNT, np.uint64),
                np.arange(len(texts) + 1) * _PARITY_WORD_COUNT,
            )
            np.bitwise_xor.at(
                parity.values,
                word_indices,
                np.uint64(1) << (sets.values >> np.uint64(58)),
            )
            return pa.StructArray.from_arrays(
                [pa.array(sets.sizes()), parity.to_arrow()], ["size", "parity"]
            )

        return set_signature(text_col)

    def may_hold(self) -> Column:
        """Return a prefilter on the `outline_columns` of sides a and b that is false only for dissimilar sets."""
        return symmetric_difference_lower_bound() * (100 + self.percent) <= F.expr(
            "a_size + b_size"
        ) * (100 - self.percent)

    def holds(self, left_col: str, right_col: str) -> Column:
        """Return whether two texts are similar, comparing their full shingle sets."""

        @text_udf("boolean")
        def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            left_sets = self._sets(left_texts)
            right_sets = self._sets(right_texts)
            pairs = zip(left_sets.each(), right_sets.each(), strict=True)
            overlap = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in pairs
                ]
            )
            return pa.array(
                (overlap > 0)
                & (
                    100 * overlap
                    >= self.percent * (left_sets.sizes() + right_sets.sizes() - overlap)
                )
            )

        return are_similar(left_col, right_col)

    def _sets(self, texts: pa.Array) -> RaggedArray:
        return hash_shingles(texts, self.shingle_words).as_sets()


def outline_columns(side: str) -> list[Column]:
    """Flatten `outline` into columns for join side a or b; nested columns make the generated code too large to compile."""
    parity_cols = (
        F.col("outline.parity")[word].alias(f"{side}_parity_{word}")
        for word in range(_PARITY_WORD_COUNT)
    )
    return [F.col("outline.size").alias(f"{side}_size"), *parity_cols]


def symmetric_difference_lower_bound() -> Column:
    """Return a lower bound on the size of the symmetric difference, from the `outline_columns` of both sides."""
    hamming_distance_sql = " + ".join(
        f"bit_count(a_parity_{word} ^ b_parity_{word})"
        for word in range(_PARITY_WORD_COUNT)
    )
    return F.expr(f"greatest({hamming_distance_sql}, abs(a_size - b_size))")
