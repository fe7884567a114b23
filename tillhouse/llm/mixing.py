"""Mix possibly overlapping sources to target sizes using minimum-cost flow.

Spark aggregates document sizes by source set (the `pattern` column), the set of sources a document belongs to. Tokens
then flow from source sets to source quotas at a cost that rises with each repetition of a source set, so a shared
document counts toward only one source and nothing is repeated while unused text can fill the quota. Finally, Spark
finds a cutoff in a seeded ordering of each source set's documents. The result is a small selection rule that samples
documents without shuffling any text.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, null_to_false, alias_columns
from tillhouse.llm.frames import hash_bucket, with_prefix_sum
from tillhouse.operators.frames import collect_bounded
from tillhouse.session import create_report_frame, materialize

# The flow is solved on the driver and its selection rule is broadcast, so exceeding this limit raises an error.
MAX_SOURCE_SETS = 100_000
# Number of times the per-token cost increases during each pass over a source set.
COST_STEPS = 8

Source = str | None
SourceSet = tuple[Source, ...]
TokenFlows = dict[SourceSet, dict[Source, int]]


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def to_source_set(sources: Column) -> Column:
    """Deduplicate and sort an array of sources. A null element is a valid source; a null array becomes empty."""
    return F.sort_array(F.array_distinct(F.coalesce(sources, F.array())))


def compute_source_set_sizes(doc_sizes: DataFrame) -> dict[SourceSet, int]:
    """Return the total `size` for each distinct set of `sources`."""
    totals = (
        _with_source_sets(doc_sizes)
        .groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
    )
    return {
        tuple(source_set): size
        for source_set, size in collect_bounded(
            totals, "patterns of sources", MAX_SOURCE_SETS
        )
    }


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at `max_repeats` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (source for source in sizes if weights.get(source)),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = float(
            min(
                max_repeats * sizes[source], budget * weights[source] / remaining_weight
            )
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def route_tokens(
    sizes: Mapping[SourceSet, int], targets: Mapping[Source, float], max_repeats: int
) -> TokenFlows:
    """Compute the minimum-cost maximum flow of tokens from each source set to its sources, bounded by `targets`.

    Uses the successive shortest path algorithm. Only edges into source sets have a cost, so a path costs the same as
    its first edge, and opening those edges from the cheapest step upward visits the paths in the correct order.
    """
    demand = defaultdict(
        int, {source: round(target) for source, target in targets.items()}
    )
    flows: dict[Source, dict[SourceSet, int]] = defaultdict(lambda: defaultdict(int))
    saturated: set[Source] = set()
    for step in range(COST_STEPS * max_repeats):
        # Break cost ties in favor of smaller source sets, since they rarely need rerouting.
        for source_set in sorted(sizes, key=len):
            supply = (
                sizes[source_set] * (step + 1) // COST_STEPS
                - sizes[source_set] * step // COST_STEPS
            )
            while supply and (
                path := _find_augmenting_path(source_set, flows, demand, saturated)
            ):
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:], strict=False)
                ]
                bottleneck = min(
                    supply,
                    demand[path[-1][1]],
                    *(flows[source][supplier] for supplier, source in reverse_edges),
                )
                for supplier, source in path:
                    flows[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flows[source][supplier] -= bottleneck
                demand[path[-1][1]] -= bottleneck
                supply -= bottleneck
    return {
        source_set: {source: flows[source][source_set] for source in source_set}
        for source_set in sizes
    }


def build_selection_rule(
    doc_sizes: DataFrame,
    sizes: Mapping[SourceSet, int],
    flows: TokenFlows,
    seed: int = 0,
) -> DataFrame:
    """Materialize one row per source set describing which documents supply its flow, for use by `with_copy_counts`.

    `doc_sizes` has `doc_id`, `size` and `sources`; a null or negative size counts as 0. Every document in a source set
    is selected once for each of its full `passes`. The remainder is filled in seeded hash order while documents fit,
    up to the hash `cutoff`, plus the one document (`closer`) that brings the total closest to the target. Rows with
    the same id are selected together.
    """
    quota_rows = [
        (source_set, *divmod(sum(flows[source_set].values()), max(size, 1)))
        for source_set, size in sizes.items()
    ]
    quotas = F.broadcast(
        create_report_frame(
            doc_sizes.sparkSession,
            quota_rows,
            "pattern array<string>, passes long, rest long",
        )
    )
    hashed = (
        _with_source_sets(doc_sizes)
        .groupBy("pattern", _sampling_hash(F.lit(seed)).alias("draw"))
        .agg(F.sum("size").alias("size"))
    )
    cumulative = with_prefix_sum(
        hashed, "before", F.col("size"), ["pattern"], hash_bucket("draw"), ["draw"]
    )
    cumulative = materialize(
        cumulative.join(quotas, "pattern").withColumn(
            "fits", F.expr("before + size <= rest")
        )
    )

    cutoffs = cumulative.groupBy("pattern").agg(
        *alias_columns(
            cutoff=F.max(F.when(F.col("fits") & (F.col("rest") > 0), F.col("draw"))),
            gap=F.max("rest")
            - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)),
        )
    )
    gap_candidates = cumulative.join(F.broadcast(cutoffs), "pattern").where(
        "NOT fits AND size > 0 AND size < 2 * gap"
    )
    best_fits = gap_candidates.groupBy("pattern").agg(
        F.expr("min_by(draw, struct(abs(size - gap), draw)) AS closer")
    )
    rule = cutoffs.join(best_fits, "pattern", "left").join(quotas, "pattern")
    return materialize(
        rule.select("pattern", "passes", "cutoff", "closer", F.lit(seed).alias("seed"))
    )


def with_copy_counts(docs: DataFrame, sources: Column, rule: DataFrame) -> DataFrame:
    """Add or replace `copies`, the number of times `rule` selects the document (0 for an unknown source set)."""
    row_with_copies = F.col("row").withField("copies", F.col("copies"))
    return (
        _apply_selection_rule(docs, sources, rule)
        .select(row_with_copies.alias("row"))
        .select("row.*")
    )


def mix_documents(docs: DataFrame, sources: Column, rule: DataFrame) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as the `rule` from `build_selection_rule` selects it."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return (
        _apply_selection_rule(docs, sources, rule)
        .select("row", repeats)
        .select("row.*")
    )


def _apply_selection_rule(
    docs: DataFrame, sources: Column, rule: DataFrame
) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", *alias_columns(row=F.struct("*"), pattern=to_source_set(sources))
    )
    sample_hash = _sampling_hash(F.col("seed"))
    has_extra_copy = null_to_false(
        (sample_hash <= F.col("cutoff")) | (sample_hash == F.col("closer"))
    )
    copies = F.coalesce(F.col("passes") + has_extra_copy.cast("long"), F.lit(0)).cast(
        "int"
    )
    return keyed_docs.join(F.broadcast(rule), "pattern", "left").select(
        "row", copies.alias("copies")
    )


def _with_source_sets(doc_sizes: DataFrame) -> DataFrame:
    size = F.greatest("size", F.lit(0)).cast("long")
    return doc_sizes.select(
        "doc_id", *alias_columns(size=size, pattern=to_source_set(F.col("sources")))
    )


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed.cast("long"), "doc_id")


def _find_augmenting_path(
    start: SourceSet,
    flows: Mapping[Source, Mapping[SourceSet, int]],
    demand: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[SourceSet, Source]]:
    """Find a path from `start` to a source with unmet demand; each later edge reroutes flow from the previous source.

    Sources that cannot reach unmet demand will never reach it later, so they are added to `saturated`.
    """
    paths = {source: [(start, source)] for source in start if source not in saturated}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if demand[source] > 0:
            return paths[source]
        for supplier, flow in flows[source].items():
            for neighbor in supplier if flow else ():
                if neighbor not in paths and neighbor not in saturated:
                    paths[neighbor] = [*paths[source], (supplier, neighbor)]
                    queue.append(neighbor)
    saturated.update(paths)
    return []
