"""Reports that run each corpus operator on a folder of tables and return one row per document, page or chunk.

The folder holds `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id, toxic) and `pages.parquet`
(page_id, url, html). Reports contain digests instead of full texts, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_TIME
from tillhouse.functions.columns import alias_columns
from tillhouse.llm import pii_labelers, recipe, secret_scan
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.fingerprints import sketch_to_base64, fingerprint_documents
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.mixing import with_copy_counts
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.pii import find_pii
from tillhouse.llm.recipe import read_table
from tillhouse.llm.sharding import assign_shards, build_star_links
from tillhouse.llm.similarity import JaccardSimilarity
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.llm.warc import summarize_archived_pages, read_chunks, write_archives
from tillhouse.session import create_report_frame, create_scratch_folder, materialize

SHARDS = 24
ID_BYTES = 8
NEAR_DUPLICATE_SIMILARITY = JaccardSimilarity(shingle_words=3, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, recipe.train_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch folder, then read them back and summarize each page."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir, RUN_TIME)
    return summarize_archived_pages(read_chunks(spark, archive_dir)).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.tokenize_and_pack(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts where capacity allows."""
    text_bytes = text_or_empty().cast("binary")
    metrics = alias_columns(
        size=F.length(text_bytes).cast("long") + ID_BYTES,
        text_crc32=F.crc32(text_bytes),
        digest=F.sha2(text_bytes, 256),
    )
    docs = materialize(
        read_table(spark, folder, "documents").select("doc_id", *metrics)
    )
    sharded = assign_shards(
        docs.drop("digest"), build_star_links(docs, "digest"), SHARDS
    )
    law_col, grown_shard_col = alias_columns(
        law=F.lit("bytes"), grown_shard=F.lit(None).cast("int")
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with the size and target of its source."""
    mix_plan = recipe.plan_mix(read_table(spark, folder, "documents"))
    source_rows = [
        ([source], size, mix_plan.targets[source])
        for source, size in mix_plan.source_sizes.items()
    ]
    sources = create_report_frame(
        spark, source_rows, "sources array<string>, source_size long, target double"
    )
    docs = with_copy_counts(mix_plan.sized, F.col("sources"), mix_plan.rule).join(
        F.broadcast(sources), "sources"
    )
    return docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    detections = find_pii(read_table(spark, folder, "documents"))
    return _build_span_report(
        detections, pii_labelers.BASE_KINDS, pii_labelers.KINDS, order=("rank", "start")
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's scaled sketch as Base64, for comparison with documents in other corpora."""
    sketches = fingerprint_documents(read_table(spark, folder, "documents"))
    return sketches.select("doc_id", sketch_to_base64("sketch").alias("fingerprint"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base spans."""
    docs = read_table(spark, folder, "documents")
    detections = secret_scan.find_secrets(docs, secret_scan.fit_secret_tagger(docs))
    return _build_span_report(
        detections, secret_scan.BASE_KINDS, secret_scan.KINDS, order=("start", "rank")
    )


def _build_span_report(
    detections: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Format spans as a list of kind:start:end, sorted by the keys in `order`: `start` and the `rank` of their kind."""

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "rank": F.array_position(F.lit(list(kinds)), span["kind"]),
            "start": span["start"],
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(sort_keys[name].alias(name) for name in order), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["label"], ","
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    summary_cols = alias_columns(
        base_sha256=F.sha2(format_spans(base_spans), 256),
        spans=format_spans(F.col("spans")),
    )
    return detections.select(
        "doc_id", *map(count_base_spans, base_kinds), *summary_cols
    )
