"""Connected components by randomized contraction.

Each node is contracted into the node with the lowest hash among itself and its neighbors. This shrinks the graph by
a constant factor per iteration, so even a long chain needs only a logarithmic number of increasingly cheap iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in an undirected edge list (`a`, `b`) with its `component`, identified by a member node.

    Nodes that have only self-loops are omitted.
    """
    graph = _to_simple_graph(edges)
    contractions = []
    for seed in count():
        if graph.isEmpty():
            break
        contractions.append(_choose_representatives(graph, seed))
        graph = _to_simple_graph(
            _relabel_endpoint(
                _relabel_endpoint(graph, "a", contractions[-1]), "b", contractions[-1]
            )
        )
    if not contractions:
        return graph.select(*alias_columns(node="a", component="b"))

    # Propagate labels from the smallest graph back to the original, so that each node takes part in only one join.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.select(
            *alias_columns(component="node", _final="component")
        )
        labels = lookup(contraction, final_labels, "component").select(
            "node", *alias_columns(component=F.coalesce("_final", "component"))
        )
    return materialize(labels)


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
        ).distinct()
    )


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64("a", F.lit(seed))
    rank_b = F.xxhash64("b", F.lit(seed))
    candidates = graph.select(
        *alias_columns(
            node=F.explode(F.array("a", "b")),
            leader=F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")),
            rank=F.least(rank_a, rank_b),
        )
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("component"))


def _relabel_endpoint(
    graph: DataFrame, endpoint: str, representatives: DataFrame
) -> DataFrame:
    return (
        lookup(graph, representatives.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("component", endpoint)
    )
