"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

# Row limit for broadcasting a table with a few long columns, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast `ids` if it is small, to avoid shuffling texts. Runs a count, so `ids` should be cheap to re-read."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


def filter_documents_by_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose `doc_id` is in the single-column `ids`, or exclude them if `how` is `left_anti`."""
    filter_ids = broadcast_if_small(ids.toDF("wanted"))
    return docs.join(filter_ids, docs["doc_id"] == filter_ids["wanted"], how)


def sample_doc_ids(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """Sample up to `most` rows by a seeded hash of `doc_id`, which must be unique, and materialize the result."""
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    # Pre-filter so that each task doesn't send `most` rows to the global limit.
    fraction = min(1.0, (2 * most + 100) / max(rows.count(), 1))
    return materialize(
        rows.where(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(most)
    )


def get_shuffle_partitions() -> int:
    """Return the active session's initial number of shuffle partitions."""
    return int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(draw: str) -> Column:
    """Bucket the 64-bit hash column `draw` by its leading bits.

    Buckets are evenly sized and preserve hash order. There is roughly one per shuffle partition.
    """
    return F.shiftright(draw, 64 - get_shuffle_partitions().bit_length())


def with_prefix_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    groups: Sequence[str],
    lot: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `value` per group, ordered by bucket `lot`, then by `order`.

    Rows are sorted per bucket rather than per group; only bucket totals are combined per group. `rows` is read twice.
    """
    rows = rows.withColumn("_lot", F.struct(*groups, lot.alias("_number")))
    bucket_totals = rows.groupBy(F.col("_lot").alias("_total_of")).agg(
        F.sum(value).alias("_total")
    )
    group_window = Window.partitionBy(
        *(f"_total_of.{group}" for group in groups)
    ).orderBy("_total_of._number")
    bucket_offsets = bucket_totals.select(
        "_total_of",
        (F.sum("_total").over(group_window) - F.col("_total")).alias("_start"),
    )
    bucket_window = (
        Window.partitionBy("_lot")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.join(
        bucket_offsets.hint("shuffle_hash"), F.col("_lot") == F.col("_total_of")
    )
    prefix_sum = F.col("_start") + F.sum(value).over(bucket_window) - value
    return joined.withColumn(name, prefix_sum).drop("_lot", "_total_of", "_start")
