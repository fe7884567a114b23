"""Turning a batch of texts into token ids inside a task."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    to_utf8_buffers,
    from_utf8_buffers,
)

# An encoder forgets the words that it has seen once they take this much memory.
MAX_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 256


class TokenEncoder:
    """Gives exactly the ids of a tokenizer, without added special tokens; a null text is an empty one.

    No token of a byte-level BPE reaches from a word into the space behind it, so each distinct word is encoded only
    once. Other tokenizers get the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        self._splits_at_words = (
            tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or " " in t.content
                for t in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level vocabulary writes each byte as one character, but added tokens as they are.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_))
                for id_ in range(tokenizer.get_vocab_size())
            ]
        )
        for id_, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[id_] = len(token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._splits_at_words:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return RaggedArray(
                np.fromiter(chain.from_iterable(ids), "<u4"),
                sizes_to_offsets([len(own) for own in ids]),
            )
        data, bounds = to_utf8_buffers(texts)
        is_cut = _find_word_boundaries(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        numbers = self._numbers(from_utf8_buffers(data, cuts))
        by_word = self._known_ids.take(numbers)
        return RaggedArray(
            by_word.values, by_word.bounds[np.searchsorted(cuts, bounds)]
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's place among the known words, to which the new ones are added."""
        if self._known.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        words = words.dictionary_encode()
        # The known words are looked up among the batch's, so that the hash table stays as small as the batch.
        in_batch = pc.index_in(self._known, words.dictionary)
        numbers = np.full(len(words.dictionary), -1, np.int32)
        numbers[in_batch.drop_null().to_numpy()] = pc.indices_nonzero(
            in_batch.is_valid()
        ).to_numpy()
        unknown = np.flatnonzero(numbers < 0)
        numbers[unknown] = len(self._known) + np.arange(len(unknown))
        self._remember(words.dictionary.take(unknown))
        return numbers[words.indices.to_numpy()]

    def _remember(self, words: pa.Array) -> None:
        old = self._known_ids
        new = self._encode_words(words)
        bounds = np.append(old.bounds, new.bounds[1:] + old.bounds[-1])
        self._known = pa.concat_arrays([self._known, words])
        self._known_ids = RaggedArray(np.append(old.values, new.values), bounds)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        data, bounds = to_utf8_buffers(words)
        # Words stay joined wherever the tokenizer parts them by itself, because long inputs cost it less.
        is_cut = ~_find_word_boundaries(data)[bounds]
        is_cut[::_WORDS_PER_CALL] = True
        ids = np.fromiter(
            chain.from_iterable(
                map(self._ids, from_utf8_buffers(data, bounds[is_cut]).to_pylist())
            ),
            "<u4",
        )
        return RaggedArray(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = RaggedArray(np.zeros(0, "<u4"), sizes_to_offsets([]))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks each space behind a sign that surely isn't white space: printable ASCII, or U+00C0 to U+07FF."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[2:-1] = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )
    is_end[:-1] &= data == 0x20
    return is_end
