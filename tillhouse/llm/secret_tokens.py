"""Tokenization and feature extraction for the secret tagger."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.crf import FEATURE_BITS, TokenSequences
from tillhouse.llm.words import RaggedArray, Utf8Buffer, build_byte_table, mix64

_BYTE_CLASSES = build_byte_table(
    rb"[a-f]",
    rb"[g-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[\x80-\xFF]",
    rb"[!-/:-@\[-`{-~]",
    rb"[:=]",
)
_CAPITAL, _DIGIT, _SIGN, _ASSIGNS, _INNER_CAPITAL = (
    1 << bit for bit in (2, 3, 5, 6, 7)
)
_WORD_MASK = _SIGN - 1
_LENGTH_CLASS = np.searchsorted(
    [2, 4, 8, 12, 16, 20, 28, 40], np.arange(41), side="right"
).astype(np.uint64)


class Tokens:
    """The alphanumeric runs and single punctuation characters of a batch of texts, as byte ranges in `utf8`.

    Contiguous tokens form a chain, which is one CRF sequence. Whitespace ends a chain because secrets never span it,
    but features can use context from the rest of the same text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.utf8 = Utf8Buffer(texts)
        classes = self.utf8.classes(_BYTE_CLASSES)
        in_word = (classes & _WORD_MASK) > 0
        in_token = classes > 0
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        self._classes = classes | (
            (classes == _CAPITAL) & continues_word[:-1]
        ) * np.uint8(_INNER_CAPITAL)
        self.starts = np.flatnonzero(in_token & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1
        self.by_text = RaggedArray(
            self.starts, np.searchsorted(self.starts, self.utf8.bounds)
        )

    def chains(self) -> TokenSequences:
        """Build hashed features from each token's shape and word, its neighbors, its chain and the kind of file."""
        continues_chain = self.starts == np.concatenate([[-1], self.ends])[:-1]
        class_masks = np.bitwise_or.reduceat(self._classes, self.starts).astype(
            np.uint64
        )
        is_punct = (class_masks & np.uint64(_SIGN)) > 0
        word_hashes = self.utf8.hashes(self.starts, self.ends)
        shapes = np.where(
            is_punct,
            word_hashes >> np.uint64(40),
            _encode_shape(class_masks, self.ends - self.starts),
        )
        shapes = shapes * np.uint64(2) + continues_chain
        has_digit_and_letter = ((class_masks & np.uint64(_DIGIT)) > 0) & (
            class_masks != _DIGIT
        )
        looks_random = (has_digit_and_letter | (class_masks >= _INNER_CAPITAL)).astype(
            np.uint64
        )

        chain_bounds = np.append(np.flatnonzero(~continues_chain), len(continues_chain))
        chain_masks = np.bitwise_or.reduceat(class_masks, chain_bounds[:-1])
        chain_lengths = self.ends[chain_bounds[1:] - 1] - self.starts[chain_bounds[:-1]]
        chain_shapes = np.repeat(
            _encode_shape(chain_masks, chain_lengths), np.diff(chain_bounds)
        )

        text_ids = self.by_text.owners()
        prev_shape = _neighbor_values(shapes, text_ids, -1)
        next_shape = _neighbor_values(shapes, text_ids, 1)
        prev_word, second_prev_word = (
            self._earlier_word(word_hashes, ~is_punct, text_ids, lag) for lag in (1, 2)
        )
        templates = (
            np.zeros_like(shapes),
            shapes,
            word_hashes,
            chain_shapes,
            _combine_features(shapes, chain_shapes),
            _combine_features(shapes, prev_shape),
            _combine_features(shapes, next_shape),
            _combine_features(shapes, self._file_kinds(class_masks)[text_ids]),
            _encode_shape(looks_random, self.ends - self.starts),
            _combine_features(looks_random, prev_word),
            _combine_features(looks_random, second_prev_word),
            _neighbor_values(word_hashes, text_ids, 1),
        )
        multipliers = mix64(
            np.arange(1, len(templates) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        features = np.empty((len(templates), len(shapes)), np.int64)
        for row, template, multiplier in zip(
            features, templates, multipliers, strict=True
        ):
            row[:] = (template + np.uint64(1)) * multiplier >> np.uint64(
                64 - FEATURE_BITS
            )
        return TokenSequences(features, continues_chain)

    def code_points(self, byte_offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets from the start of their texts."""
        continuation_bytes = (
            np.flatnonzero(np.frombuffer(self.utf8.data, np.uint8) >> 6 == 2)
            if len(byte_offsets)
            else byte_offsets
        )
        text_starts = self.utf8.bounds[text_ids]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_bytes, byte_offsets)
                - np.searchsorted(continuation_bytes, text_starts)
            )
        )

    def _file_kinds(self, class_masks: np.ndarray) -> np.ndarray:
        """Distinguish prose, config files and dumps by each text's fractions of assignment and digit-containing tokens."""
        token_counts = np.maximum(self.by_text.sizes(), 1)
        ratios = (
            self.by_text.sums(np.sign(class_masks & np.uint64(bit))) / token_counts
            for bit in (_ASSIGNS, _DIGIT)
        )
        return _combine_features(
            *(np.searchsorted([0.05, 0.2], ratio).astype(np.uint64) for ratio in ratios)
        )

    @staticmethod
    def _earlier_word(
        word_hashes: np.ndarray, is_word: np.ndarray, text_ids: np.ndarray, lag: int
    ) -> np.ndarray:
        """Return the hash of the word `lag` words earlier, skipping punctuation, or 0 at the start of a text."""
        word_idx = np.cumsum(is_word) - is_word
        lagged_hashes = np.append(np.zeros(lag, np.uint64), word_hashes[is_word])
        lagged_text_ids = np.append([-1] * lag, text_ids[is_word])
        return lagged_hashes[word_idx] * (lagged_text_ids[word_idx] == text_ids)


def _encode_shape(class_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (
        class_masks * np.uint64(16)
        + _LENGTH_CLASS[np.minimum(lengths, len(_LENGTH_CLASS) - 1)]
    )


def _combine_features(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << np.uint64(26)) + second


def _neighbor_values(
    values: np.ndarray, text_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value of the next (`offset` 1) or previous (-1) token in the same text, or 0 if there is none."""
    window = slice(1 + offset, 1 + offset + len(values))
    return np.pad(values, 1)[window] * (
        np.pad(text_ids, 1, constant_values=-1)[window] == text_ids
    )
