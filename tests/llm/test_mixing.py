"""Check mixing targets against iterative redistribution, flows against exhaustive search, and the resulting samples."""

from collections import Counter
from itertools import cycle, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import split_words
from tests.llm.corpus import read_parquet_rows
from tests.support import assert_same_rows, values
from tillhouse.llm.mixing import (
    compute_capped_targets,
    compute_source_set_sizes,
    route_tokens,
    build_selection_rule,
    with_copy_counts,
)
from tillhouse.llm.queries import source_mix
from tillhouse.session import create_report_frame


def redistribute_budget(sizes, weights, budget):
    capped = {}
    while uncapped_weights := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        shares = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped
    return capped


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 3)), max_size=6),
    st.integers(0, 400),
)
def test_capped_targets_match_iterative_redistribution(sources, budget):
    sizes, weights = (
        {name: source[index] for name, source in enumerate(sources)} for index in (0, 1)
    )
    assert compute_capped_targets(sizes, weights, budget, 2) == pytest.approx(
        redistribute_budget(sizes, weights, budget)
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from(["a", "b", "c", "ab", "bc", "abc"]),
        min_size=1,
        max_size=3,
        unique=True,
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 20))),
)
def test_routing_is_min_cost_max_flow(names, targets):
    source_sets = [tuple(name) for name in names]
    routes = route_tokens(dict.fromkeys(source_sets, 8), targets, max_repeats=2)
    assert all(
        0 <= sum(flows.get(source, 0) for flows in routes.values()) <= targets[source]
        for source in targets
    )

    def is_feasible(totals):
        subsets = [
            [i for i, included in enumerate(mask) if included]
            for mask in product((0, 1), repeat=len(source_sets))
        ]
        quotas = (
            sum(
                targets[source]
                for source in {s for i in subset for s in source_sets[i]}
            )
            for subset in subsets
        )
        return all(
            sum(totals[i] for i in subset) <= quota
            for subset, quota in zip(subsets, quotas)
        )

    def objective(totals):
        return sum(totals), -sum(total**2 for total in totals)

    optimum = max(
        map(objective, filter(is_feasible, product(range(17), repeat=len(source_sets))))
    )
    assert (
        objective([sum(routes[source_set].values()) for source_set in source_sets])
        == optimum
    )


def test_multi_source_documents_are_routed_to_minimize_repetition(spark):
    rng = Random(3)
    memberships = [["web"], ["web"], ["web", "books", "web"], ["books"], None]
    rows = [
        (doc_id, rng.randint(1, 99), memberships[doc_id % 5], "stale")
        for doc_id in range(2000)
    ]
    docs = create_report_frame(
        spark, rows, "doc_id long, size long, sources array<string>, copies string"
    )
    sizes = compute_source_set_sizes(docs)
    routes = route_tokens(sizes, {"web": 20_000, "books": 50_000}, max_repeats=3)
    assert routes["books", "web"]["web"] == 0

    sampled_dfs = [
        with_copy_counts(
            docs, F.col("sources"), build_selection_rule(docs, sizes, routes, seed)
        )
        for seed in (1, 1, 2)
    ]
    assert values(sampled_dfs[0]) == values(sampled_dfs[1]) != values(sampled_dfs[2])
    sampled_sizes = Counter()
    for row in sampled_dfs[0].collect():
        sampled_sizes[tuple(sorted(set(row.sources or ())))] += row.size * row.copies
    assert sampled_sizes == pytest.approx(
        {source_set: sum(routes[source_set].values()) for source_set in sizes}, abs=3
    )


def test_each_source_is_within_tolerance_of_target(spark, corpus):
    docs = read_parquet_rows(corpus)
    sizes = Counter()
    max_doc_sizes = Counter()
    for doc in docs:
        doc["size"] = len(split_words(doc["text"]))
        sizes[doc["source"]] += doc["size"]
        max_doc_sizes |= Counter({doc["source"]: doc["size"]})
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = redistribute_budget(sizes, weights, 1.5 * sizes.total())
    rows = source_mix(spark, corpus).collect()
    expected = [
        (doc["doc_id"], doc["size"], sizes[doc["source"]], targets[doc["source"]])
        for doc in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    source_by_doc = {(doc["doc_id"], doc["size"]): doc["source"] for doc in docs}
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        sampled_size = sum(
            row.taken for row in rows if source_by_doc[row.doc_id, row.size] == source
        )
        assert abs(sampled_size - target) <= max_doc_sizes[source] / 2 + 1
