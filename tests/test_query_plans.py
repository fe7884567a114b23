"""Tests for the physical plan properties needed to scale to large and skewed tables."""

import re

import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_reference_sql,
    make_timestamp,
    get_physical_plan,
    session_settings,
)
from tillhouse.operators import ordered
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import get_latest_per_key, deduplicate_by_key
from tillhouse.queries import QUERIES
from tillhouse.sources.feeds import ChangeAppliedSource
from tillhouse.sources.readers import ParquetFolder

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "tillhouse.analytics.queries"
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_cross_join_broadcast_or_python_udf(spark, odd_folder, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(QUERIES[name](spark, odd_folder))
    assert not re.findall(
        "Cartesian|Broadcast|SinglePartition|EvalPython|InPandas", plan
    )


def test_report_prunes_unused_columns(spark, odd_folder):
    plan = get_physical_plan(QUERIES["monthly_revenue_by_calendar"](spark, odd_folder))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:bigint,cost:double",
        "id:bigint,order_id:bigint,inventory_item_id:bigint,sale_price:double",
        "order_id:bigint,created_at:timestamp_ntz",
    ]


def test_updated_at_filter_is_pushed_down_to_both_scans(spark, odd_folder):
    updated_df = ChangeAppliedSource(ParquetFolder(spark, odd_folder)).read_updated(
        "shop_orders", make_timestamp()
    )
    assert (
        get_physical_plan(updated_df).count("GreaterThan(updated_at,2025-01-01T00:00)")
        == 2
    )


def test_deduplication_applies_window_group_limit_before_shuffle(spark, odd_folder):
    events = ParquetFolder(spark, odd_folder).read("web_events")
    for deduplicated_df in (
        get_latest_per_key(events, ["user_id"], ["created_at"]),
        deduplicate_by_key(events, "id"),
    ):
        _, before_shuffle = get_physical_plan(deduplicated_df).split("Exchange")
        assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    ("how", "scans"), [("inner", 2), ("left_semi", 2), ("left", 1), ("left_anti", 1)]
)
def test_lookup_pushes_down_not_null_filter_on_join_key(spark, odd_folder, how, scans):
    items, orders = map(
        ParquetFolder(spark, odd_folder).read, ("order_items", "shop_orders")
    )
    plan = get_physical_plan(lookup(items, orders.select("order_id"), "order_id", how))
    assert plan.count("PushedFilters: [IsNotNull(order_id)]") == scans


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_uses_skew_join_even_between_aggregations(spark, hot_key):
    settings = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    with session_settings(spark, settings):
        joined_df = (
            lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
            .groupBy("key")
            .max("id", "count")
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "order_attribution",
        "ordered_funnel",
        "product_view_conversion",
        "page_purchase_probability",
    ],
)
def test_result_is_unaffected_by_hot_key_splitting(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(ordered, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(ordered, "SAMPLED_SHARE", 1.0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert_matches_reference_sql(
            QUERIES[name](spark, odd_folder), QUERIES[name], odd_folder
        )
