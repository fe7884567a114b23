"""Handing texts to Python tasks in pieces of a bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import sizes_to_offsets, to_utf8_buffers, from_utf8_buffers

# Spark cuts Arrow batches by rows, which for documents makes them so large that they dominate an executor's memory.
BATCH_BYTES = 3 << 20
# Batches are worked on in slices of about this size, which keeps the working arrays in the processor's cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE = re.compile(rb"\s")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Bound the bytes of the session's Arrow batches, unless it has a bound of its own."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch between its texts into slices of about `size` bytes."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = [0, *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def split_long_texts(
    texts: pa.Array, size: int = SLICE_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Cut long texts, at white space, into parts of about `size` bytes; also gives the bounds of each text's parts.

    Working on slices of the parts bounds the working memory however long a text is.
    """
    data, bounds = to_utf8_buffers(texts)
    cuts = []
    for row in np.flatnonzero(np.diff(bounds) > size):
        place = bounds[row]
        while blank := _WHITESPACE.search(data, place + size, bounds[row + 1]):
            cuts.append(place := blank.start())
    parts = from_utf8_buffers(
        data, np.sort(np.append(bounds, np.array(cuts, np.int64)))
    )
    return parts, np.arange(len(bounds)) + np.searchsorted(cuts, bounds)


def text_udf(
    result_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Make a Spark function of one that takes slices of a text column, and of any others, and gives a value per row."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def by_slices(texts: pa.Array, *others: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    function(*(one[part] for one in (texts, *others)))
                    for part in iter_slices(texts)
                ]
            )

        by_slices.__name__ = function.__name__
        limit_arrow_batch_size(SparkSession.active())
        return F.arrow_udf(by_slices, result_type)

    return decorate


def map_texts(
    docs: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to each task's stream of slices of `doc_id` and `text`."""

    def by_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(
            batch[part]
            for batch in batches
            for part in iter_slices(batch["text"], slice_bytes)
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        by_slices, schema
    )
