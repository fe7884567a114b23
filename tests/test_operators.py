"""Tests that compare generic operators with brute force, forcing the large-input and skew plans on small data."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.geometry import distance_km
from tests.support import assert_same_rows, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.cube import cube_with_distinct_counts
from tillhouse.operators.frames import collect_bounded
from tillhouse.operators.joins import semi_join_keys, anti_join_keys, lookup
from tillhouse.operators.nearest import with_nearest_site
from tillhouse.operators.ordered import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    find_hot_keys,
    with_window_measures,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranks import exact_percentiles
from tillhouse.session import create_report_frame

SITES_SCHEMA = "site_id bigint, name string, latitude double, longitude double"
POINTS_SCHEMA = "id int, latitude double, longitude double"


def test_null_join_keys_match_only_when_enabled(spark):
    df = create_report_frame(spark, [[1], [1], [2], [None]], "key int")
    labels = create_report_frame(
        spark, [(1, "one"), (None, "none")], "key int, label string"
    )
    assert values(lookup(df, labels, "key")) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert values(semi_join_keys(df, labels.select("key"), nulls_match=True)) == [
        (1,),
        (1,),
        (None,),
    ]
    assert values(anti_join_keys(df, labels.select("key"))) == [(2,), (None,)]


@pytest.mark.parametrize("hot", [[], [0], [0, 1, 2]])
def test_window_measures_are_unaffected_by_hot_key_splitting(spark, hot):
    rng = Random(3)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, None]), step, rng.choice([None] * 9 + [step]))
        for step in range(300)
    ]
    expected = []
    for key, step, value in rows:
        non_null_values = [
            other
            for other_key, _, other in rows
            if other_key == key and other is not None
        ]
        preceding = [other for other in non_null_values if other < step]
        following = [other for other in non_null_values if other > step]
        expected.append(
            (
                key,
                step,
                value,
                max(preceding, default=None),
                min(following, default=None),
                sum(preceding),
            )
        )

    df_with_duplicates = create_report_frame(
        spark, rows + rows[::3], "key int, step int, value int"
    )
    measures = {
        "previous": PreviousValue("value"),
        "following": NextValue("value"),
        "before": PrecedingSum("value"),
    }
    assert_same_rows(
        with_window_measures(
            df_with_duplicates, "key", ["step"], measures, hot, drop_copies=True
        ).collect(),
        expected,
    )


def test_key_is_hot_only_when_it_exceeds_partition_size(spark):
    assert find_hot_keys(
        spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key"), "key"
    ) == [-1]
    assert find_hot_keys(spark.range(100).selectExpr("0 AS key"), "key") == []


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 540)),
        (700, 701),
        (701, 700),
        (900, 900),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in values(
        connected_components(create_report_frame(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(500, 540)),
        {700, 701},
    ]


@pytest.mark.parametrize("items_per_block", [3, 256])
def test_frequent_pairs_are_counted_exactly(spark, items_per_block):
    rng = Random(5)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in (55, 20, 20, *rng.choices(range(1, 5), k=80))
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_pairs(
        create_report_frame(spark, basket_items, "basket bigint, item bigint"),
        items_per_block,
    )
    assert values(actual_df) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = create_report_frame(
        spark, [(1, 7), (1, 9), (2, 9)], "basket bigint, item bigint"
    )
    assert values(find_frequent_pairs(large_basket_df.union(small_baskets_df))) == [
        (7, 9, 2, 2, 3)
    ]


@pytest.mark.parametrize("block_width", [0.3, 1000.0])
def test_percentiles_are_exact_at_any_block_width(spark, block_width):
    rng = Random(6)
    groups = {
        name: [rng.randrange(-40, 40) / 4 for _ in range(size)]
        for name, size in {"a": 200, None: 10}.items()
    }
    rows = [
        (name, value) for name, numbers in groups.items() for value in [*numbers, None]
    ]
    df = create_report_frame(spark, rows, "name string, value double")
    assert values(
        exact_percentiles(
            df, ["name"], "value", {"median": 50, "tail": 90}, block_width
        )
    ) == [
        (
            name,
            *(
                sorted(numbers)[math.ceil(len(numbers) * percent / 100) - 1]
                for percent in (50, 90)
            ),
        )
        for name, numbers in groups.items()
    ]


def test_cube_matches_builtin_spark_cube(spark):
    rng = Random(7)
    rows = [[rng.choice([None, 1, 2, 3]) for _ in range(5)] for _ in range(60)]
    df = create_report_frame(
        spark, rows, "a int, b int, buyer int, basket int, price int"
    )
    actual_df = cube_with_distinct_counts(
        df, {"a": "all_a", "b": "all_b"}, {"n": "buyer", "m": "basket"}, ["price"]
    )
    aggregates = F.count_distinct("buyer"), F.count_distinct("basket"), F.sum("price")
    assert values(actual_df) == values(
        df.cube("a", "b").agg(F.grouping("a") == 1, F.grouping("b") == 1, *aggregates)
    )


@pytest.mark.parametrize("sites_per_pass", [40, 100])
def test_nearest_site_matches_brute_force_across_multiple_passes(spark, sites_per_pass):
    rng = Random(8)
    locations = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    sites = [
        (site_id, f"site {site_id}", *location)
        for site_id, location in enumerate(locations[:60] * 2 + locations[60:61])
    ]
    points = create_report_frame(
        spark,
        [(point_id, *location) for point_id, location in enumerate(locations)]
        + [(-1, 5.0, None)],
        POINTS_SCHEMA,
    )
    actual_df = with_nearest_site(
        points,
        create_report_frame(spark, [(-1, None, None, 0.0), *sites], SITES_SCHEMA),
        sites_per_pass,
    )
    expected = [
        (point_id, *min((distance_km(location, site[2:]), *site[:2]) for site in sites))
        for point_id, location in enumerate(locations)
    ]
    assert_same_rows(actual_df.select("id", "nearest.*").collect(), expected)


def test_nearest_site_breaks_ties_by_lowest_id(spark):
    points = create_report_frame(
        spark,
        [(latitude, float(latitude), 20.0) for latitude in range(-80, 80, 7)],
        POINTS_SCHEMA,
    )
    for longitudes in ((15.0, 25.0), (25.0, 15.0)):
        sites = create_report_frame(
            spark,
            [
                (site_id, None, 10.0, longitude)
                for site_id, longitude in enumerate(longitudes)
            ],
            SITES_SCHEMA,
        )
        assert set(values(with_nearest_site(points, sites), "nearest.site_id")) == {
            (0,)
        }
    assert with_nearest_site(points, sites.where("false")).isEmpty()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "runs", most=3)) == 3
    with pytest.raises(ValueError, match="over 3 runs"):
        collect_bounded(spark.range(4), "runs", most=3)
