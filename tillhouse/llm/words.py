"""Vectorized word splitting and hashing for a batch of texts inside a task, without a Python object per word."""

from __future__ import annotations

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """One variable-length list of numbers per text, where list i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def each(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at `indices`, in the given order."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        offsets = sizes_to_offsets(sizes)
        return RaggedArray(
            self.values[
                np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the per-list sums of `addends`, which has one row per value."""
        totals = np.zeros((len(self.bounds) - 1, *addends.shape[1:]), addends.dtype)
        is_nonempty = self.sizes() > 0
        totals[is_nonempty] = np.add.reduceat(addends, self.bounds[:-1][is_nonempty])
        return totals

    def as_sets(self, max_count: int = 1) -> RaggedArray:
        """Return each list sorted, keeping at most `max_count` occurrences of each value."""
        sorted_lists = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_lists.each():
            values.sort()
        mask = np.ones(len(self.values) + max_count, bool)
        mask[max_count:-max_count] = (
            sorted_lists.values[max_count:] != sorted_lists.values[:-max_count]
        )
        mask[self.bounds[:, None] + np.arange(max_count)] = True
        return sorted_lists.where(mask[:-max_count])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting the values as signed integers."""
        signed = self.values.view(f"i{self.values.itemsize}")
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), signed)

    @staticmethod
    def from_arrow(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return RaggedArray(
            pc.list_flatten(lists).to_numpy(),
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        )


class Utf8Buffer:
    """A contiguous UTF-8 buffer of newline-terminated texts. Null is treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = (
            terminated.buffers()[2].to_pybytes()[: self.bounds[-1]]
            if len(terminated)
            else b""
        )

    def classes(self, byte_table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(byte_table), np.uint8)

    def eights(self) -> np.ndarray:
        """Return the 8-byte window at each offset as a little-endian uint64, with ASCII letters lowercased."""
        return np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=(1,)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each non-empty byte range, ignoring ASCII case and reading in 8-byte blocks."""
        block_counts = (ends - starts + 7) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        positions = np.repeat(
            starts - 8 * block_offsets[:-1], block_counts
        ) + np.arange(0, 8 * block_offsets[-1], 8)
        remaining = np.repeat(ends, block_counts) - positions
        block_hashes = mix64(
            (self.eights()[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )
        return np.diff(
            np.cumsum(block_hashes)[block_offsets[1:] - 1], prepend=np.uint64(0)
        )

    def runs(self, byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of bytes flagged in `byte_table`."""
        edges = np.flatnonzero(
            np.diff(self.classes(byte_table).view(bool), prepend=False)
        )
        return edges[::2], edges[1::2]


def build_byte_table(*patterns: bytes) -> bytes:
    """Build a 256-entry lookup table in which bit i is set if the byte matches pattern i."""
    return bytes(
        sum(
            1 << bit
            for bit, pattern in enumerate(patterns)
            if re.fullmatch(pattern, bytes([byte]))
        )
        for byte in range(256)
    )


NON_WHITESPACE = build_byte_table(rb"[^\x20\x09-\x0D]")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Null is treated as empty."""
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]), offsets


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's shingles of `shingle_size` consecutive words, in order.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text with fewer than `shingle_size` words yields a
    single shingle containing all of them, and a text with no words yields none.
    """
    utf8 = Utf8Buffer(texts)
    starts, ends = utf8.runs(NON_WHITESPACE)
    word_hashes = RaggedArray(
        utf8.hashes(starts, ends), np.searchsorted(starts, utf8.bounds)
    )
    word_counts = word_hashes.sizes()
    positions = np.arange(len(word_hashes.values))
    remaining_words = np.repeat(word_hashes.bounds[1:], word_counts) - positions
    padded = np.concatenate([word_hashes.values, np.zeros(shingle_size, np.uint64)])
    shingle_hashes = word_hashes.values
    for step in range(1, shingle_size):
        shingle_hashes = shingle_hashes * _HASH_MULTIPLIER + padded[
            step : step + len(positions)
        ] * (remaining_words > step)
    return RaggedArray(mix64(shingle_hashes), word_hashes.bounds).where(
        remaining_words >= np.repeat(np.minimum(word_counts, shingle_size), word_counts)
    )
