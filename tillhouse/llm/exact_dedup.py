"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: map-side within each task, by digest and salt, and across a digest's salts.
Every stage also groups by the full text, so a hash collision never merges different texts. Only hot digests are
salted. All other texts are fully deduplicated by the second stage and are shuffled only once.

Null text is treated as empty, and no normalization is applied. The row with the largest `doc_id` in each group is kept;
a null ID is kept only if the group has no other ID. Identical rows each count as a separate duplicate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.frames import column_named, text_or_empty
from tillhouse.operators.joins import semi_join_keys, anti_join_keys, lookup
from tillhouse.session import materialize

# A digest is hot if it is duplicated and covers more than 1 / MAX_HOT_DIGESTS of all rows, which bounds their number.
MAX_HOT_DIGESTS = 65_536
SALT_BUCKETS = 256

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text, as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and its `digest`.

    All identical copies of the retained row are flagged as kept.
    """
    rows = docs.select(
        "doc_id", *alias_columns(text=text_or_empty(), digest=digest(text_or_empty()))
    )
    doc_digests = materialize(rows.drop("text"))
    hot_digests = _find_hot_digests(doc_digests)
    groups = materialize(
        _winners(rows, hot_digests, F.max("doc_id").alias("doc_id")).drop("text")
    )
    groups = groups.withColumnRenamed("doc_id", "keep_id")

    # A digest with multiple groups is a hash collision. Only rows with those digests need the text as a join key.
    collisions = groups.groupBy("digest").count().where("count > 1").select("digest")
    if collisions.isEmpty():
        assigned = _skew_join_groups(doc_digests, groups, hot_digests)
    else:
        collision_rows = semi_join_keys(rows, collisions)
        text_groups = _winners(
            collision_rows, hot_digests, F.max("doc_id").alias("doc_id")
        ).withColumnRenamed("doc_id", "keep_id")
        resolved = lookup(collision_rows, text_groups, ["digest", "text"]).drop("text")
        assigned = _skew_join_groups(
            anti_join_keys(doc_digests, collisions), groups, hot_digests
        ).unionByName(resolved)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return assigned.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, digest: DigestFunction = sha256
) -> DataFrame:
    """Return one row per distinct text, with all columns of `docs` unchanged."""
    other_columns = [name for name in docs.columns if name != "text"]
    payload = F.struct(
        *map(column_named, other_columns), F.col("text").isNotNull().alias("text")
    )
    rows = docs.select(
        *alias_columns(
            text=text_or_empty(), digest=digest(text_or_empty()), rest=payload
        )
    )
    hot_digests = _find_hot_digests(materialize(rows.select("digest")))
    deduplicated = _winners(
        rows, hot_digests, F.max_by("rest", F.struct("rest.doc_id")).alias("rest")
    )
    output_columns = {name: F.col("rest")[name] for name in other_columns} | {
        "text": F.when(F.col("rest.text"), F.col("text"))
    }
    return deduplicated.select(
        *(output_columns[name].alias(name) for name in docs.columns)
    )


def _find_hot_digests(doc_digests: DataFrame) -> DataFrame:
    threshold = max(1, doc_digests.count() // MAX_HOT_DIGESTS)
    return F.broadcast(
        materialize(
            doc_digests.groupBy("digest")
            .count()
            .where(F.col("count") > threshold)
            .select("digest")
        )
    )


def _skew_join_groups(
    doc_digests: DataFrame, groups: DataFrame, hot_digests: DataFrame
) -> DataFrame:
    """Join documents to their groups on digest, broadcasting the groups of hot digests to avoid a skewed shuffle."""
    hot_joined = doc_digests.join(
        F.broadcast(groups.join(hot_digests, "digest", "left_semi")), "digest"
    )
    return (
        doc_digests.join(hot_digests, "digest", "left_anti")
        .join(groups, "digest")
        .unionByName(hot_joined)
    )


def _winners(rows: DataFrame, hot_digests: DataFrame, agg_expr: Column) -> DataFrame:
    """Compute `group_size` and `agg_expr` per digest and text. `agg_expr` must be aliased to its input column name."""
    group_size = F.count("*").alias("group_size")
    unsalted_groups = (
        rows.join(hot_digests, "digest", "left_anti")
        .groupBy("digest", "text")
        .agg(agg_expr, group_size)
    )
    # Salt by partition ID so that map-side partial aggregation emits only one row per text from each task.
    salted_rows = rows.join(hot_digests, "digest", "left_semi").withColumn(
        "salt", F.spark_partition_id() % SALT_BUCKETS
    )
    salted_groups = salted_rows.groupBy("digest", "salt", "text").agg(
        agg_expr, group_size
    )
    hot_groups = salted_groups.groupBy("digest", "text").agg(
        agg_expr, F.sum("group_size").alias("group_size")
    )
    return unsalted_groups.unionByName(hot_groups)
