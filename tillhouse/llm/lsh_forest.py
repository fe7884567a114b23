"""MinHash signatures and similarity search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree assigns a set a path of MinHash labels, so sorting the paths gives an in-order traversal of the tree. A region
is a run of paths with a common prefix. Its depth is adaptive: the smallest depth at which it has only a few members.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.words import RaggedArray, mix64, hash_shingles

_LABEL_DTYPE = np.dtype(">u2")
_SCAN_CHUNK_SIZE = 250_000


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters. Regions lie between `min_depth` and `depth` and have up to `region_size` members."""

    trees: int
    min_depth: int = 5
    depth: int = 12
    region_size: int = 8

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-5) -> ForestConfig:
        """Use enough trees that sets at exactly `similarity` share no region with probability at most `miss_rate`."""
        tree_miss_rate = 1 - similarity**cls.min_depth
        return cls(
            trees=(
                math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
                if tree_miss_rate
                else 1
            )
        )


def compute_signatures(
    docs: DataFrame, shingle_words: int, config: ForestConfig
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, 128-bit shingle set hash (`set_key`) and tree paths (`signature`)."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = hash_shingles(batch["text"], shingle_words).as_sets()
        set_keys = [
            hashlib.blake2b(values, digest_size=16).digest()
            for values in shingle_sets.each()
        ]
        signatures = [
            labels.tobytes()
            for labels in _minhash_labels(shingle_sets, config.trees * config.depth)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes(),
            "set_key": set_keys,
            "signature": signatures,
        }
        return pa.record_batch(columns)

    return map_texts(
        docs,
        partial(map, compute_batch_signatures),
        "doc_id long, n_shingles long, set_key binary, signature binary",
    )


def find_candidate_pairs(signatures: DataFrame, config: ForestConfig) -> DataFrame:
    """Return the distinct candidate pairs `a` < `b`, plus the ids of overflowing sets as rows with a null `b`.

    `signatures` has `doc_id` and `signature`. In each tree, a set's candidates are the other members of its region and
    its two adjacent sets, which share the longest prefix with it. A set overflows if this may have omitted a set that
    shares `min_depth` labels with it. Paths are range-partitioned, so even a very large region is spread across tasks.
    """
    path_bytes = config.depth * _LABEL_DTYPE.itemsize
    tree_prefix = F.unhex(F.lpad(F.hex("tree"), 2 * _LABEL_DTYPE.itemsize, "0"))
    path = F.concat(
        tree_prefix,
        F.substring("signature", F.col("tree") * path_bytes + 1, path_bytes),
    )
    exploded = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(config.trees - 1)))
    )
    entries = exploded.select(path.alias("path"), "doc_id")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            labels = np.frombuffer(
                chunk["path"].buffers()[2],
                _LABEL_DTYPE,
                len(chunk) * (1 + config.depth),
            )
            yield from _find_chunk_candidates(
                chunk["doc_id"].to_numpy(), labels.reshape(len(chunk), -1), config
            )

    sorted_entries = entries.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    return sorted_entries.mapInArrow(scan_partition, "a long, b long").distinct()


def _minhash_labels(shingle_sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return 16 bits of each set's minimum hash under each of `num_permutations` permutations."""
    hashes = shingle_sets.values.astype(np.uint32) | 1
    is_nonempty = shingle_sets.sizes() > 0
    starts = shingle_sets.bounds[:-1][is_nonempty]
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    labels = np.zeros((len(is_nonempty), num_permutations), _LABEL_DTYPE)
    labels[is_nonempty] = (
        np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        >> 1
    )
    return labels


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _SCAN_CHUNK_SIZE:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _find_chunk_candidates(
    doc_ids: np.ndarray, paths: np.ndarray, config: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs and overflowing sets in a chunk of sorted paths, each prefixed with its tree index."""
    adjacent_prefix_lengths = (
        np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )
    depths = np.full(len(doc_ids), config.depth + 1)
    for depth in range(config.depth, config.min_depth - 1, -1):
        region_ids = np.concatenate([[0], np.cumsum(adjacent_prefix_lengths < depth)])
        depths[np.bincount(region_ids)[region_ids] <= config.region_size] = depth
    # The first and last regions may continue in another chunk.
    overflow_ids = doc_ids[
        (depths > config.min_depth) | (region_ids == 0) | (region_ids == region_ids[-1])
    ]
    yield pa.record_batch(
        {"a": overflow_ids, "b": pa.nulls(len(overflow_ids), pa.int64())}
    )

    prefix_lengths = adjacent_prefix_lengths
    for offset in range(1, config.region_size):
        indices = np.flatnonzero(
            prefix_lengths >= (config.min_depth if offset == 1 else depths[:-offset])
        )
        pair_ids = doc_ids[indices], doc_ids[indices + offset]
        yield pa.record_batch({"a": np.minimum(*pair_ids), "b": np.maximum(*pair_ids)})
        prefix_lengths = np.minimum(
            prefix_lengths[:-1], adjacent_prefix_lengths[offset:]
        )
