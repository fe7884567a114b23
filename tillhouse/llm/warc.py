"""Write web pages to WARC 1.1 archives and read archives as a DataFrame of chunks.

The reader never buffers a whole record. It streams each payload into rows keyed by record id and chunk number, and
every row carries the running digest of the payload. A record of any size therefore needs only one chunk of memory,
and its last row gives its size and digest without an aggregation.

Tasks open archives with PyArrow, so the folder must be on a PyArrow-supported file system shared by all executors.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from tillhouse.llm.frames import broadcast_if_small
from tillhouse.llm.warc_format import (
    CHUNK_BYTES,
    CHUNK_SCHEMA,
    iter_archive_chunks,
    serialize_record,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import create_report_frame, materialize
from tillhouse.storage.files import Files

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 256 << 20
MANIFEST_FILE = "manifest.parquet"

_BATCH_ROWS = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as a response
    and the others as revisits of it. Null html becomes an empty payload, a null url becomes `about:blank`, and a row
    with a null id is always a response. Duplicate rows are written again with the same record id. `captured_at` is in
    UTC.

    Each task attempt writes its own files. The manifest, which Spark commits last, lists only the files of committed
    attempts, so losing an executor neither drops nor duplicates records.
    """
    hadoop_fs = Files(pages.sparkSession, folder)
    if hadoop_fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    hadoop_fs.make_folder(folder)
    folder_uri = hadoop_fs.absolute(folder)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            serialize_record(page, payload, warc_date)
            for batch in batches
            for page, payload in _iter_pages(batch)
        )
        prefix = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        yield pa.record_batch(
            {
                "name": pa.array(
                    _write_files(records, folder_uri, prefix, file_bytes), pa.string()
                )
            }
        )

    limit_arrow_batch_size(pages.sparkSession)
    _assign_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    ).write.parquet(f"{folder}/{MANIFEST_FILE}")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's archives as rows of `CHUNK_SCHEMA`, one task per file.

    Reads the files listed in the manifest, or all `.warc` and `.warc.gz` files if there is none. The payload of an HTTP
    message is its body as stored. Every record has at least one chunk, which may be empty. Digests are hex SHA-1.
    """
    hadoop_fs = Files(spark, folder)
    folder_uri = hadoop_fs.absolute(folder)
    if not hadoop_fs.exists(folder):
        raise FileNotFoundError(folder)
    if hadoop_fs.exists(f"{folder}/{MANIFEST_FILE}"):
        file_names = spark.read.parquet(f"{folder}/{MANIFEST_FILE}")
    else:
        name_rows = [
            (name,)
            for name in hadoop_fs.names(folder)
            if name.endswith((".warc", ".warc.gz"))
        ]
        file_names = create_report_frame(spark, name_rows, "name string")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_file_system(folder_uri)
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with arrow_fs.open_input_stream(
                f"{path}/{name}", compression=None
            ) as raw_stream:
                stream = (
                    gzip.GzipFile(fileobj=raw_stream, mode="rb")
                    if name.endswith(".gz")
                    else raw_stream
                )
                yield from _iter_record_batches(
                    iter_archive_chunks(
                        io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
                    )
                )

    return file_names.repartition(max(1, file_names.count())).mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A revisit takes
    the size and digest of the payload read for the response it references, and that response's page id as `refers_to`.
    All three are null if the response is missing from `chunks`.
    """
    payload_columns = alias_columns(
        payload_bytes="bytes_so_far", payload_digest="digest_so_far"
    )
    last_chunks = chunks.where("is_last").select(
        "record_id",
        "refers_to_record",
        "page_id",
        *payload_columns,
        "record_type",
        "url",
    )
    records = materialize(last_chunks)
    responses = records.where("record_type = 'response'")
    target_columns = alias_columns(refers_to_record="record_id", refers_to="page_id")
    targets = responses.select(
        *target_columns, "payload_bytes", "payload_digest"
    ).distinct()
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    pages = responses.unionByName(
        lookup(revisits, targets, "refers_to_record"), allowMissingColumns=True
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _assign_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the id of the page that each page revisits, if any. Only hashes are shuffled to find it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    content_hash = F.unhex(F.sha2(payload, 256))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        *alias_columns(payload=payload, content=content_hash),
    )
    candidates = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "content"
        )
    )
    originals = candidates.groupBy("content").agg(F.max("page_id").alias("original"))
    revisits = materialize(
        lookup(candidates, originals, "content").where("page_id != original").distinct()
    )
    return hashed_pages.join(
        broadcast_if_small(revisits), ["page_id", "content"], "left"
    )


def _iter_pages(batch: pa.RecordBatch) -> Iterable[tuple[dict, memoryview]]:
    """Pair each page with a zero-copy view of its payload."""
    payloads = (memoryview(payload.as_buffer()) for payload in batch["payload"])
    return zip(batch.drop_columns("payload").to_pylist(), payloads, strict=True)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, "/:@"))


def _write_files(
    records: Iterator[Iterable], folder_uri: str, prefix: str, file_bytes: int
) -> list[str]:
    """Write each record as a separate gzip member, rolling over to a new file once `file_bytes` is reached."""
    arrow_fs, path = _resolve_file_system(folder_uri)
    file_names = []
    for first_record in records:
        file_names.append(f"{prefix}-{len(file_names):04d}.warc.gz")
        with arrow_fs.open_output_stream(
            f"{path}/{file_names[-1]}", compression=None, buffer_size=BATCH_BYTES
        ) as file:
            for record in chain([first_record], records):
                compressor = zlib.compressobj(
                    zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS
                )
                file.writelines(filter(None, map(compressor.compress, record)))
                file.write(compressor.flush())
                if file.tell() >= file_bytes:
                    break
    return file_names


def _iter_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for first_row in rows:
        batch, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            batch_bytes += len(row[-1])
            if batch_bytes >= BATCH_BYTES or len(batch) >= _BATCH_ROWS:
                break
        yield pa.record_batch(
            [list(column) for column in zip(*batch, strict=True)], schema=CHUNK_SCHEMA
        )
