"""Near-duplicate detection with a MinHash LSH forest.

Documents with identical shingle sets are indexed once. Candidate pairs are verified against their full sets in three
stages. Each stage skips pairs that earlier stages already connected, so a large cluster of near duplicates costs only a
few comparisons per member:

1. Each document's top-ranked candidates.
2. All remaining candidates.
3. Pairs from an exact prefix join over documents in overflowing regions, where the forest had to go deeper. The join
   starts with a few candidates per document and expands, for those still unconnected, until all have been tried.

Sets are compared by the 64-bit hashes of their shingles. A match can be missed only if its sets collide in no tree. By
default, this has a probability of 1e-5 at the similarity threshold and drops steeply above it.

Rows with a null id, a null text or no words never match. Rows that share an id are treated as copies of one document,
and each appears in the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.llm.frames import filter_documents_by_ids
from tillhouse.llm.lsh_forest import (
    ForestConfig,
    find_candidate_pairs,
    compute_signatures,
)
from tillhouse.llm.prefix_join import pairs_across_groups, build_prefix_index
from tillhouse.llm.similarity import (
    JaccardSimilarity,
    symmetric_difference_lower_bound,
    outline_columns,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import create_empty_frame, materialize

INITIAL_CANDIDATES = 2
CANDIDATE_GROWTH_FACTOR = 16
DEFAULT_SIMILARITY = JaccardSimilarity()


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    forest_config: ForestConfig | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and `kept` flag."""
    forest_config = forest_config or ForestConfig.for_similarity(
        similarity.percent / 100
    )
    signatures = materialize(
        compute_signatures(docs, similarity.shingle_words, forest_config)
    )
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = eligible.groupBy("set_key").agg(
        *alias_columns(doc_id=F.min("doc_id"), signature=F.any_value("signature"))
    )
    groups = _find_duplicate_groups(
        docs,
        materialize(find_candidate_pairs(distinct_sets, forest_config)),
        similarity,
    )

    min_ids = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = lookup(groups, min_ids, "group").select(
        F.col("doc_id").alias("first_id"), "component_id"
    )
    keyed_docs = signatures.select(
        "doc_id", "n_shingles", F.expr("if(doc_id IS NULL, NULL, set_key) AS set_key")
    )
    keyed_docs = lookup(
        keyed_docs,
        distinct_sets.select("set_key", F.col("doc_id").alias("first_id")),
        "set_key",
    )
    component_id = F.coalesce("component_id", "first_id", "doc_id")
    return lookup(keyed_docs, components, "first_id").select(
        "doc_id",
        "n_shingles",
        *alias_columns(
            component_id=component_id, kept=component_id.eqNullSafe(F.col("doc_id"))
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest id in each near-duplicate group unchanged."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    return filter_documents_by_ids(docs, duplicate_ids, "left_anti")


def _find_duplicate_groups(
    docs: DataFrame, candidate_pairs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the `group` of each `doc_id` that has a verified match."""
    texts = (
        _filter_documents_in_pairs(candidate_pairs, docs.select("doc_id", "text"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    candidate_docs = materialize(
        texts.withColumn("outline", similarity.outline("text"))
    )
    ranked_pairs = materialize(
        _rank_candidate_pairs(candidate_pairs.dropna(), candidate_docs, similarity)
    )

    groups = create_empty_frame(docs.sparkSession, "doc_id long, group long")
    for condition in ("is_promising", "NOT is_promising"):
        groups = _verify_and_merge_groups(
            groups, ranked_pairs.where(condition), candidate_docs, similarity
        )
    overflow_docs = materialize(
        filter_documents_by_ids(
            candidate_docs, candidate_pairs.where("b IS NULL").select("a")
        )
    )
    prefix_index = build_prefix_index(overflow_docs, similarity)
    num_blocks = 1
    is_complete = False
    while not is_complete:
        members = _with_group_id(overflow_docs, groups, "doc_id", "group")
        pairs, is_complete = pairs_across_groups(
            prefix_index, members, similarity, num_blocks
        )
        groups = _verify_and_merge_groups(groups, pairs, candidate_docs, similarity)
        num_blocks = num_blocks * CANDIDATE_GROWTH_FACTOR
    return groups


def _rank_candidate_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the pairs that may be similar, flagging those among either document's closest few as `is_promising`."""
    filtered_pairs = _join_both_sides(pairs, candidate_docs, outline_columns).where(
        similarity.may_hold()
    )
    endpoints = filtered_pairs.select(
        "a",
        "b",
        *alias_columns(
            distance=symmetric_difference_lower_bound(),
            end=F.explode(F.array("a", "b")),
        ),
    )
    rank = F.row_number().over(Window.partitionBy("end").orderBy("distance", "a", "b"))
    return (
        endpoints.withColumn("place", rank)
        .groupBy("a", "b")
        .agg(*alias_columns(is_promising=F.min("place") <= INITIAL_CANDIDATES))
    )


def _verify_and_merge_groups(
    groups: DataFrame,
    pairs: DataFrame,
    candidate_docs: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Verify the pairs whose documents are in different groups, and merge the groups of those that match."""
    labeled_pairs = _with_group_id(
        _with_group_id(pairs.select("a", "b"), groups, "a", "a_group"),
        groups,
        "b",
        "b_group",
    )
    cross_group_pairs = materialize(labeled_pairs.where("a_group != b_group"))
    if cross_group_pairs.isEmpty():
        return groups
    text_pairs = _join_both_sides(
        cross_group_pairs,
        _filter_documents_in_pairs(cross_group_pairs, candidate_docs),
        _text_column,
    )
    edges = text_pairs.where(similarity.holds("a_text", "b_text")).select(
        *alias_columns(a="a_group", b="b_group")
    )
    merges = connected_components(edges).select(
        *alias_columns(doc_id="node", group="component")
    )
    relabeled = _with_group_id(groups, merges, "group", "merged").select(
        "doc_id", F.col("merged").alias("group")
    )
    return materialize(relabeled.unionByName(merges).distinct())


def _filter_documents_in_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the documents that appear on either side of the materialized `pairs`."""
    return filter_documents_by_ids(
        docs, pairs.select(F.explode(F.array("a", "b"))).distinct()
    )


def _with_group_id(
    rows: DataFrame, groups: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column `name` with the group of the id in `key`, defaulting to the id itself if it has no group yet."""
    labels = groups.select(F.col("doc_id").alias(key), F.col("group").alias(name))
    return lookup(rows, labels, key).withColumn(name, F.coalesce(name, key))


def _join_both_sides(
    pairs: DataFrame,
    candidate_docs: DataFrame,
    get_columns: Callable[[str], list[Column]],
) -> DataFrame:
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            candidate_docs.select(F.col("doc_id").alias(side), *get_columns(side)),
            side,
            "inner",
        )
    return pairs


def _text_column(side: str) -> list[Column]:
    return [F.col("text").alias(f"{side}_text")]
