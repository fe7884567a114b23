"""Pack tokenized documents into as few training sequences as possible.

Packing uses only chunk lengths. Chunks are sorted by length and assigned round-robin to pools of bounded size, so each
pool has the same length distribution as the corpus and can be packed independently with negligible loss. Each pool is
packed in one task using bin completion, which starts from the best-fit decreasing solution and never does worse.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.batches import BATCH_BYTES, map_texts
from tillhouse.llm.bin_completion import pack_bins
from tillhouse.llm.frames import with_prefix_sum
from tillhouse.llm.tokens import TokenEncoder
from tillhouse.llm.words import RaggedArray, sizes_to_offsets
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

MAX_SEQUENCE_LENGTH = 1024
CHUNKS_PER_POOL = 16_384

_CHUNK_COLUMN_TYPES = {
    "doc_id": "long",
    "piece": "int",
    "start": "long",
    "length": "long",
    "ids_crc32": "long",
}
_CHUNK_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _CHUNK_COLUMN_TYPES.items()
)
_CHUNK_KEY = ["doc_id", "piece", "length", "ids_crc32"]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split only the documents longer than `capacity`.

    Returns `doc_id`, the chunk index (`piece`), its token offset (`start`), `length`, `ids`, and the CRC-32 of the ids
    as little-endian uint32 values. Only a document's first chunk may be short. A null or empty text yields just the EOS
    token. Duplicate rows and null ids are chunked like any other row. Only the driver reads `tokenizer_path`.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = TokenEncoder(tokenizer_json.value)
        for batch in batches:
            yield _split_into_chunks(
                batch["doc_id"], encoder.encode(batch["text"]), eos_token_id, capacity
            )
            pa.default_memory_pool().release_unused()

    return map_texts(
        docs, tokenize_batches, f"{_CHUNK_SCHEMA}, ids array<int>", BATCH_BYTES
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a `sequence_id` and a contiguous `offset`, dropping its `ids`."""
    chunks = materialize(chunks.select(*_CHUNK_COLUMN_TYPES))
    num_pools = max(1, -(-chunks.count() // pool_pieces))
    # Full-length chunks can dominate a corpus, so rank them in many more buckets than other lengths to avoid skew.
    num_buckets = F.when(F.col("length") == capacity, 4096).otherwise(16)
    bucket = F.col("length") * 4096 + F.pmod(F.xxhash64("doc_id", "piece"), num_buckets)
    ranked = with_prefix_sum(chunks, "rank", F.lit(1), [], bucket, _CHUNK_KEY)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank").select(list(_CHUNK_COLUMN_TYPES))
        sequence_indices, offsets = _assign_sequence_offsets(
            pool["length"].to_pylist(), capacity
        )
        sequence_ids = sequence_indices * num_pools + key[0].as_py()
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    pools = ranked.withColumn("pool", F.col("rank") % num_pools).groupBy("pool")
    return pools.applyInArrow(
        pack_pool, f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    )


def build_token_sequences(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack the output of `tokenize_and_chunk` into rows of `sequence_id`, `ids`, and per-chunk `doc_ids` and `offsets`."""
    chunks = materialize(chunks)
    chunk_tokens = chunks.select(*_CHUNK_KEY, "ids").dropDuplicates(_CHUNK_KEY)
    packed = lookup(
        pack_chunks(chunks, capacity), chunk_tokens, _CHUNK_KEY, nulls_match=True
    )
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        *alias_columns(
            ids=F.flatten("pieces.ids"),
            doc_ids="pieces.doc_id",
            offsets="pieces.offset",
        ),
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: RaggedArray, eos_token_id: int, capacity: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.sizes() + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
    )
    first_lengths = ((doc_lengths - 1) % capacity + 1)[doc_indices]
    lengths = np.where(chunk_indices == 0, first_lengths, capacity)
    chunks = RaggedArray(
        np.insert(token_ids.values, token_ids.bounds[1:], eos_token_id),
        sizes_to_offsets(lengths),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": first_lengths + chunk_indices * capacity - lengths,
            "length": lengths,
            "ids_crc32": pa.array(map(zlib.crc32, chunks.each()), pa.int64()),
            "ids": chunks.to_arrow(),
        }
    )


def _assign_sequence_offsets(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk in a pool."""
    if max(lengths) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens doesn't fit a sequence of {capacity}."
        )
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_index, bin_lengths in enumerate(pack_bins(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            sequence_indices[row], offsets[row] = sequence_index, offset
            offset += length
    return sequence_indices, offsets
