"""Exact set-similarity join across groups, using prefix filtering on shingle sets.

With shingles sorted by ascending frequency, two similar sets share a shingle in their prefixes, and the smaller set has
it in an even shorter prefix (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
The join key is that shingle plus the size class of the smaller set, called the anchor. Common boilerplate produces no
candidates, nor does a template from which all documents differ too much. Sets in a key's largest group are not compared
with each other, so a huge group of near duplicates generates no pairs within itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.frames import get_shuffle_partitions
from tillhouse.llm.similarity import JaccardSimilarity, outline_columns
from tillhouse.operators.joins import semi_join_keys, lookup
from tillhouse.session import create_empty_frame, materialize

# Approximate number of sets per block; each task compares blocks pairwise.
SETS_PER_BLOCK = 256
_TRIES_PER_BLOCK = 4
_SIZE_CLASS_RATIO = 1.02
_JOIN_KEY = ["shingle", "size_class"]
_BLOCK_JOIN_KEY = [*_JOIN_KEY, "for_insiders", "a_block", "b_block"]


def build_prefix_index(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Materialize the join keys on which each of the `docs` (doc_id, text, outline) may match a similar document."""
    percent = similarity.percent
    size = F.col("size")
    max_overlap = F.col("reach")
    postings = docs.select(
        "doc_id",
        "outline.size",
        F.explode_outer(similarity.shingle_set("text")).alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    # If this is the rarest shingle that two sets share, their overlap is at most `reach`.
    position = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    ranked = lookup(postings, shared_shingles, "shingle", "inner").withColumn(
        "reach", position.cast("long")
    )
    prefixes = materialize(
        ranked.where(max_overlap * 100 >= size * percent).drop("count")
    )

    max_match_size = F.least(
        size, F.expr(f"reach * {100 + percent} div {percent} - size")
    )
    anchors = prefixes.where(max_match_size == size).select(
        "shingle", _size_class(size).alias("size_class")
    )
    size_classes = F.sequence(
        _size_class(F.expr(f"(size * {percent} + 99) div 100")),
        _size_class(max_match_size),
    )
    entries = semi_join_keys(
        prefixes.withColumn("size_class", F.explode(size_classes)), anchors.distinct()
    )
    is_anchor = (max_match_size == size) & (F.col("size_class") == _size_class(size))
    return materialize(
        entries.select("doc_id", *_JOIN_KEY, "reach", is_anchor.alias("is_anchor"))
    )


def pairs_across_groups(
    entries: DataFrame,
    members: DataFrame,
    similarity: JaccardSimilarity,
    max_blocks: int,
    block: int = SETS_PER_BLOCK,
) -> tuple[DataFrame, bool]:
    """Return cross-group candidate pairs (`a`, `b`) of `members` (doc_id, group, outline) and whether they are complete.

    For each join key, sets are compared with at most `max_blocks` anchor blocks. If no key has more, the candidates
    include every similar pair. Otherwise a few are sampled per pair of groups, which lets the caller merge most groups
    cheaply before retrying with more blocks.
    """
    entries = lookup(entries, members.select("doc_id", "group"), "doc_id", "inner")
    join_plan = materialize(_plan_join_blocks(entries, block))
    required_blocks = join_plan.agg(F.max("b_blocks")).first()[0]
    if required_blocks is None:
        return create_empty_frame(entries.sparkSession, "a long, b long"), True
    is_complete = required_blocks <= max_blocks

    enriched = lookup(
        lookup(entries, join_plan, _JOIN_KEY, "inner"),
        members.select("doc_id", "outline"),
        "doc_id",
        "inner",
    )
    probes = enriched.where(
        "if(for_insiders, group = largest AND NOT is_anchor, group != largest)"
    )
    anchors = enriched.where("is_anchor AND NOT (for_insiders AND group = largest)")
    percent = similarity.percent
    positional_filter = (
        F.least("a_reach", "b_reach") * (100 + percent)
        >= F.expr("a_size + b_size") * percent
    )
    joined = _replicate_across_blocks(probes, "a", "b", max_blocks).join(
        _replicate_across_blocks(anchors, "b", "a", max_blocks), _BLOCK_JOIN_KEY
    )
    pairs = joined.where(
        F.expr("a_group != b_group") & positional_filter & similarity.may_hold()
    )
    if not is_complete:
        pair_hash = F.xxhash64("a", "b", F.lit(max_blocks))
        buckets = pairs.groupBy(
            "a_group",
            "b_group",
            F.pmod(pair_hash, F.lit(_TRIES_PER_BLOCK * max_blocks)),
        )
        pairs = buckets.agg(
            F.min_by("a", pair_hash).alias("a"), F.min_by("b", pair_hash).alias("b")
        )
    return (
        pairs.select(
            *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
        ).distinct(),
        is_complete,
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log(_SIZE_CLASS_RATIO, size))


def _plan_join_blocks(entries: DataFrame, block: int) -> DataFrame:
    """Return each join key's `largest` group and the probe and anchor block counts of its two sub-joins.

    The first sub-join compares sets outside that group with all anchors. The `for_insiders` sub-join covers the
    remaining pairs: it compares the group's non-anchor sets with the anchors of other groups.
    """
    group_counts = entries.groupBy(*_JOIN_KEY, "group").agg(
        *alias_columns(sets=F.count("*"), anchors=F.count_if("is_anchor"))
    )
    key_counts = group_counts.groupBy(*_JOIN_KEY).agg(
        *alias_columns(
            sets=F.sum("sets"),
            anchors=F.sum("anchors"),
            inside=F.max(F.struct("sets", "anchors", "group")),
        )
    )
    sub_joins = key_counts.selectExpr(
        *_JOIN_KEY,
        "inside.group AS largest",
        "stack(2, false, sets - inside.sets, anchors, true, inside.sets - inside.anchors, anchors - inside.anchors)"
        " AS (for_insiders, guests, met_anchors)",
    )
    block_counts = alias_columns(
        a_blocks=F.ceil(F.col("guests") / block),
        b_blocks=F.ceil(F.col("met_anchors") / block),
    )
    return sub_joins.where("guests > 0 AND met_anchors > 0").select(
        *_JOIN_KEY, "largest", "for_insiders", *block_counts
    )


def _replicate_across_blocks(
    entries: DataFrame, side: str, other_side: str, max_blocks: int
) -> DataFrame:
    """Hash each entry to a block on its own side and replicate it for every active block on the other side."""
    active_blocks = {
        "a": F.col("a_blocks"),
        "b": F.least("b_blocks", F.lit(max_blocks)),
    }
    own_block = F.pmod(F.xxhash64("doc_id", "shingle"), F.col(f"{side}_blocks"))
    replicated = entries.where(own_block < active_blocks[side]).select(
        *_JOIN_KEY,
        "for_insiders",
        own_block.alias(f"{side}_block"),
        F.explode(F.sequence(F.lit(0), active_blocks[other_side] - 1)).alias(
            f"{other_side}_block"
        ),
        *alias_columns(
            **{side: "doc_id", f"{side}_group": "group", f"{side}_reach": "reach"}
        ),
        *outline_columns(side),
    )
    # Blocks take far more compute than their byte size suggests, so stop AQE from coalescing them into a few tasks.
    return replicated.repartition(get_shuffle_partitions(), *_BLOCK_JOIN_KEY)
