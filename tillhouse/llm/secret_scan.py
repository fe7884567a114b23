"""Secret detection with regex patterns and a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO tag (begin, inside, outside) from its shape, its neighboring words and the kind of
file, using Viterbi decoding. It needs no manual labels: it is trained on corpus excerpts that are labelled by the
base patterns and augmented with synthetic credentials and hard negatives.
Scanning reads each text once, in full, and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import split_long_texts, iter_slices, text_udf
from tillhouse.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from tillhouse.llm.frames import sample_doc_ids, text_or_empty
from tillhouse.llm.secret_examples import (
    BASE_PATTERNS,
    find_base_matches,
    inject_random_credential,
)
from tillhouse.llm.secret_tokens import Tokens
from tillhouse.llm.words import RaggedArray, sizes_to_offsets

MAX_EXAMPLES = 2000
EXCERPT_CHARS = 160
TAGGED_KIND = "tagged"
BASE_KINDS = tuple(BASE_PATTERNS)
KINDS = (*BASE_KINDS, TAGGED_KIND)

_BASE_PATTERN_REGEX = "|".join(BASE_PATTERNS.values())
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "is_base": pa.bool_(),
        }
    )
)

Example = tuple[str, Sequence[tuple[int, int]]]


def fit_secret_tagger(
    docs: DataFrame, num_examples: int = MAX_EXAMPLES, seed: int = 0
) -> Crf:
    """Train on a seeded sample of up to `num_examples` documents, taking one excerpt from each, around a secret if any."""
    # A literal IN list of these few ids is pushed down to the scan, which skips row groups that contain none of them.
    doc_ids = [
        doc_id
        for (doc_id,) in sample_doc_ids(
            docs.select("doc_id").dropna(), num_examples, seed
        ).collect()
    ]
    sample = docs.where(
        f"doc_id IN ({', '.join(str(int(doc_id)) for doc_id in doc_ids) or 'NULL'})"
    )
    start = F.greatest(
        F.regexp_instr(text_or_empty(), F.lit(_BASE_PATTERN_REGEX))
        - EXCERPT_CHARS // 3,
        F.lit(1),
    )
    excerpts = sample.groupBy("doc_id").agg(
        F.max(F.substring(text_or_empty(), start, EXCERPT_CHARS))
    )
    texts = sorted(excerpt for _, excerpt in excerpts.collect()) or [""]
    rng = Random(seed)
    return fit_tagger_from_examples(
        inject_random_credential(text, rng)
        for text in islice(cycle(texts), num_examples)
    )


def fit_tagger_from_examples(examples: Iterable[Example]) -> Crf:
    """Train on texts labelled with secret ranges in code points; overlapping or adjacent ranges are merged."""
    examples = list(examples)
    tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
    is_secret_byte = np.zeros(len(tokens.utf8.data), bool)
    for (text, ranges), text_offset in zip(examples, tokens.utf8.bounds, strict=False):
        for start, end in ranges:
            is_secret_byte[
                text_offset
                + len(text[:start].encode()) : text_offset
                + len(text[:end].encode())
            ] = True
    sequences = tokens.chains()
    is_secret_token = np.logical_or.reduceat(is_secret_byte, tokens.starts)
    tags = np.select(
        [~is_secret_token, np.roll(is_secret_token, 1) & sequences.continues],
        [OUTSIDE, INSIDE],
        BEGIN,
    )
    return fit_crf(sequences, tags)


def find_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return `doc_id` and sorted `spans` (`start`, `end`, `kind`, `is_base`) for every row, including duplicates.

    Offsets are in code points and ends are exclusive. Every base pattern match is a span; for an assignment, the span
    includes the key. Tagger spans are added unless identical to a base span. Null or empty text has no spans.
    """

    @text_udf("array<struct<start: long, end: long, kind: string, is_base: boolean>>")
    def secret_spans(texts: pa.Array) -> pa.Array:
        return _find_spans(texts, tagger)

    return docs.select("doc_id", secret_spans("text").alias("spans"))


def predict_secret_ranges(
    texts: pa.Array, tagger: Crf
) -> Iterable[tuple[int, int, int]]:
    """Yield (row, start, end) for each predicted secret. Each chunk of a very long text is tagged as a separate file."""
    chunks, bounds = split_long_texts(texts)
    offsets_by_text = RaggedArray(
        sizes_to_offsets(pc.utf8_length(chunks).to_numpy()), bounds
    )
    rows = offsets_by_text.owners()
    chunk_offsets = offsets_by_text.values[:-1] - offsets_by_text.values[bounds[rows]]
    for batch in iter_slices(chunks):
        for chunk_idx, start, end in _decode_ranges(chunks[batch], tagger):
            yield int(rows[batch][chunk_idx]), int(
                chunk_offsets[batch][chunk_idx] + start
            ), int(chunk_offsets[batch][chunk_idx] + end)


def _decode_ranges(texts: pa.Array, tagger: Crf) -> Iterable[tuple[int, int, int]]:
    tokens = Tokens(texts)
    tags = tagger.decode(tokens.chains())
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero(
        (tags != OUTSIDE) & (np.append(tags, OUTSIDE)[1:] != INSIDE)
    )
    rows = np.searchsorted(tokens.by_text.bounds, first_tokens, side="right") - 1
    starts = tokens.code_points(tokens.starts[first_tokens], rows)
    ends = tokens.code_points(tokens.ends[last_tokens], rows)
    return zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)


def _find_spans(texts: pa.Array, tagger: Crf) -> pa.Array:
    span_kinds: list[dict[tuple[int, int], str]] = [{} for _ in range(len(texts))]
    for row, start, end in predict_secret_ranges(texts, tagger):
        span_kinds[row][start, end] = TAGGED_KIND
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _BASE_PATTERN_REGEX)
    ).to_pylist():
        span_kinds[row] |= {
            match.span(): kind for kind, match in find_base_matches(texts[row].as_py())
        }
    spans = [
        [(*span, kind, kind != TAGGED_KIND) for span, kind in sorted(row_kinds.items())]
        for row_kinds in span_kinds
    ]
    return pa.array(spans, _SPANS_TYPE)
