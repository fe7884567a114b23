"""Sharding by balanced label propagation, which co-locates linked documents while keeping shard sizes even.

Linked documents start evenly distributed. In each pass, a document proposes a move to the shard with most of its
neighbors, and quotas per shard pair accept the best moves up to capacity (after Ugander and Backstrom, "Balanced
label propagation for partitioning massive graphs", 2013). Every pass reduces the edge cut. Unlinked documents are
assigned last to balance the shards. Only per-shard totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.llm.frames import hash_bucket, with_prefix_sum
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import semi_join_keys, anti_join_keys, lookup
from tillhouse.session import materialize

TOLERANCE = 0.01
MAX_PASSES = 10
# Broadcast up to this many proposed moves (tens of megabytes) to avoid shuffling the edges.
MAX_BROADCAST_WISHES = 250_000
# With up to this many shard pairs, a single task computes all quotas from the per-pair totals.
MAX_GATHERED_ROUTES = 10_000
# Size tier thresholds, as multiples of the mean. Larger tiers are assigned first so small documents can even out loads.
_SIZE_TIER_FACTORS = (2.0, 0.5)


def build_star_links(docs: DataFrame, key: str) -> DataFrame:
    """Link (`a`, `b`) each document to the smallest `doc_id` with its non-null `key`: n - 1 links for a group of n."""
    members = docs.select(*alias_columns(a="doc_id", key=key))
    hubs = (
        members.groupBy("key")
        .agg(F.min("a").alias("b"), F.count("*").alias("members"))
        .where("members > 1")
    )
    return lookup(members, hubs, "key", "inner").where("a != b").select("a", "b")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Add or replace a zero-based `shard` and a consecutive `slot` within it, on rows with a `doc_id` and a `size`.

    `links` are undirected pairs of ids, `a` and `b`. Moves fill a shard to at most `tolerance` above the mean, subject
    to document granularity, so a group that exceeds this capacity is split. `docs` is read several times.

    Null or negative sizes count as 0. Self-links, duplicate links and links to null or unknown ids are ignored.
    Duplicate rows each get a slot, and move together if they are linked.
    """
    size = F.greatest("size", F.lit(0)).cast("long")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = docs.select(
        "doc_id", *alias_columns(size=size, draw=row_hash, row=F.struct("*"))
    )
    edges = _build_symmetric_edges(links, rows.select("doc_id"))
    linked_ids = edges.select("doc_id").distinct()
    linked = materialize(semi_join_keys(rows, linked_ids))
    unlinked = materialize(anti_join_keys(rows, linked_ids))

    unlinked_size = _total_size(unlinked)
    mean_load = (_total_size(linked) + unlinked_size) / num_shards
    load_limits = (
        mean_load * (1 - tolerance) - unlinked_size,
        mean_load * (1 + tolerance),
    )
    nodes = linked.groupBy("doc_id").agg(
        *alias_columns(size=F.sum("size"), draw=F.min("draw"))
    )
    assignments = materialize(_fill_least_loaded_shards(nodes, [0] * num_shards))
    for iteration in range(max_passes):
        proposals = materialize(_propose_moves(assignments, edges, iteration))
        if not (num_proposals := proposals.count()):
            break
        maybe_broadcast = (
            F.broadcast if num_proposals <= MAX_BROADCAST_WISHES else lambda df: df
        )
        moves = _apply_move_quotas(
            materialize(_filter_unblocked_moves(proposals, edges, maybe_broadcast)),
            _get_shard_loads(assignments, num_shards),
            *load_limits,
        )
        updated = materialize(
            assignments.join(maybe_broadcast(moves), "doc_id", "left").withColumn(
                "shard", F.coalesce("target", "shard")
            )
        )
        if updated.where("target IS NOT NULL").isEmpty():
            break
        assignments = updated.drop("target")

    linked_sharded = lookup(linked, assignments.select("doc_id", "shard"), "doc_id")
    sharded = linked_sharded.unionByName(
        _fill_least_loaded_shards(unlinked, _get_shard_loads(assignments, num_shards))
    )
    # Each shard holds a range of the first hash, so rehash to order its slots independently.
    rehashed = sharded.withColumn("draw", F.xxhash64("draw"))
    with_slots = with_prefix_sum(
        rehashed, "slot", F.lit(1), ["shard"], hash_bucket("draw"), ["draw", "size"]
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return with_slots.select(output_row.alias("row")).select("row.*")


def _build_symmetric_edges(links: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return each valid link once in each direction, as `doc_id` and `neighbor`."""
    valid_links = semi_join_keys(
        semi_join_keys(links.select("a", "b").where("a != b"), doc_ids.toDF("a")),
        doc_ids.toDF("b"),
    )
    return materialize(
        valid_links.selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbor)").distinct()
    )


def _total_size(df: DataFrame) -> int:
    return df.agg(null_to_zero(F.sum("size"))).first()[0]


def _total_size_by(df: DataFrame, group_col: str) -> dict[int, int]:
    """Return the total size per shard or tier. Partial aggregation leaves few rows, so one final task is enough."""
    return dict(df.groupBy(group_col).agg(F.sum("size")).coalesce(1).collect())


def _get_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    sizes = _total_size_by(assignments, "shard")
    return [sizes.get(shard, 0) for shard in range(num_shards)]


def _fill_least_loaded_shards(df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign each row a `shard` by water-filling: rows, in hash order, bring the least loaded shards to an equal load."""
    mean_size = df.agg(null_to_zero(F.avg("size"))).first()[0]
    tier = sum(
        (F.col("size") <= mean_size * factor).cast("int")
        for factor in _SIZE_TIER_FACTORS
    )
    with_offsets = with_prefix_sum(
        df.withColumn("tier", tier),
        "before",
        F.col("size"),
        ["tier"],
        hash_bucket("draw"),
        ["draw"],
    )
    with_offsets = materialize(with_offsets)
    tier_dfs = [with_offsets.limit(0).withColumn("shard", F.lit(0))]
    for tier_id, tier_size in sorted(_total_size_by(with_offsets, "tier").items()):
        target_load = min(
            (tier_size + cumulative_load) / count
            for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
        )
        boundaries = F.lit(
            [*accumulate(max(target_load - load, 0.0) for load in loads)][:-1]
        ).cast("array<double>")
        shard = F.size(
            F.filter(
                boundaries,
                lambda boundary: boundary <= F.col("before") + F.col("size") / 2,
            )
        )
        tier_dfs.append(
            with_offsets.where(F.col("tier") == tier_id).withColumn("shard", shard)
        )
        loads = [
            current + added
            for current, added in zip(
                loads, _get_shard_loads(tier_dfs[-1], len(loads)), strict=True
            )
        ]
    return union_all(tier_dfs).drop("tier", "before")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Return the documents that would `gain` co-located neighbors in a `target` shard, with a priority `rank`."""
    neighbor_shards = assignments.select(
        *alias_columns(neighbor="doc_id", target="shard")
    )
    neighbor_counts = (
        lookup(edges, neighbor_shards, "neighbor", "inner")
        .groupBy("doc_id", "target")
        .count()
    )
    tiebreaker = F.xxhash64("draw", "target", F.lit(iteration)).alias("luck")
    scored = (
        neighbor_counts.join(assignments, "doc_id")
        .groupBy(*assignments.columns)
        .agg(
            F.max(F.struct("count", tiebreaker, "target")).alias("best"),
            null_to_zero(
                F.sum(F.when(F.col("target") == F.col("shard"), F.col("count")))
            ).alias("at_home"),
            F.sum("count").alias("degree"),
        )
    )
    gain = F.col("best.count") - F.col("at_home")
    rank = F.struct(
        *alias_columns(share=gain / F.col("degree"), gain=gain, luck="best.luck")
    )
    proposal_cols = alias_columns(target="best.target", gain=gain, rank=rank)
    return scored.where(gain > 0).select(*assignments.columns, *proposal_cols)


def _filter_unblocked_moves(
    proposals: DataFrame,
    edges: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop moves that conflict with a higher-ranked neighbor's. `maybe_broadcast` hints proposal-sized join inputs.

    If a document moved toward a neighbor that leaves in the same pass, the two could swap shards forever. The
    lower-ranked move is deferred, so the leaves of a star move to its hub.
    """
    neighbor_moves = maybe_broadcast(
        proposals.select(
            *alias_columns(neighbor="doc_id", target="shard", other_rank="rank")
        )
    )
    proposal_edges = lookup(
        edges,
        maybe_broadcast(proposals.select("doc_id", "target", "rank")),
        "doc_id",
        "inner",
    )
    lower_ranked_id = F.when(
        F.col("rank") < F.col("other_rank"), F.col("doc_id")
    ).otherwise(F.col("neighbor"))
    blocked_ids = (
        lookup(proposal_edges, neighbor_moves, ["neighbor", "target"], "inner")
        .select(lower_ranked_id.alias("doc_id"))
        .distinct()
    )
    return proposals.drop("rank").join(
        maybe_broadcast(blocked_ids), "doc_id", "left_anti"
    )


def _apply_move_quotas(
    proposals: DataFrame, loads: Sequence[int], min_load: float, max_load: float
) -> DataFrame:
    """Return the `doc_id` and `target` of the moves that fit their route's quota, accepting the highest gains first.

    A route is a (source, target) pair of shards. Two shards within the load limits can swap equal amounts freely.
    Beyond that, routes share their target's spare capacity and their source's load above `min_load`.
    """

    def get_load(shard_col: str) -> Column:
        return F.lit([float(size) for size in loads])[F.col(shard_col)]

    def capacity_ratio(available: Column, shard_col: str) -> Column:
        return F.try_divide(
            F.greatest(available, F.lit(0)),
            F.sum("rest").over(Window.partitionBy(shard_col)),
        )

    shard_pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    is_balanced = get_load("shard").between(min_load, max_load) & get_load(
        "target"
    ).between(min_load, max_load)
    swapped_size = F.when(
        is_balanced,
        F.least("flow", F.sum("flow").over(shard_pair_window) - F.col("flow")),
    ).otherwise(0)
    routes = proposals.groupBy("shard", "target").agg(F.sum("size").alias("flow"))
    if len(loads) ** 2 <= MAX_GATHERED_ROUTES:
        routes = routes.coalesce(1)
    routes = routes.withColumn("rest", F.col("flow") - swapped_size)
    accepted_ratio = F.least(
        F.lit(1),
        capacity_ratio(max_load - get_load("target"), "target"),
        capacity_ratio(get_load("shard") - min_load, "shard"),
    )
    quotas = routes.select(
        "shard",
        "target",
        (F.col("flow") - F.col("rest") * (1 - accepted_ratio)).alias("quota"),
    )

    priority_bucket = F.struct(
        *alias_columns(gain_class=-F.floor(F.log2("gain") * 2), lot=hash_bucket("draw"))
    )
    with_offsets = with_prefix_sum(
        proposals,
        "before",
        F.col("size"),
        ["shard", "target"],
        priority_bucket,
        ["draw"],
    )
    return (
        lookup(with_offsets, quotas, ["shard", "target"])
        .where("before + size <= quota")
        .select("doc_id", "target")
    )
