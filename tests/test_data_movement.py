"""Tests that fact table builds, compaction, snapshots and backfills shuffle and rewrite as few full rows as possible."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    ID_RANGE_LAYOUT,
    NO_BROADCAST_CONF,
    make_timestamp,
    get_physical_plan,
    session_settings,
    table,
    values,
)
from tillhouse.defaults import RUN_TIME
from tillhouse.models.histories import ALL_SNAPSHOTS
from tillhouse.operators.lots import Lots
from tillhouse.plans.build import Build
from tillhouse.plans.snapshots import get_history_table, take_snapshot
from tillhouse.sources.readers import ParquetFolder
from tillhouse.storage.warehouse import MARTS


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of DataFrames written as Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.mark.parametrize(("name", "lookups"), [("fact_orders", 1), ("fact_sales", 2)])
def test_full_fact_build_uses_one_shuffle_for_joins_and_write(
    spark, warehouse, odd_folder, written_plans, name, lookups
):
    build = Build(ParquetFolder(spark, odd_folder), warehouse, RUN_TIME)
    build.write("order_items_enriched")
    with session_settings(spark, NO_BROADCAST_CONF):
        build.write(name)
    plan_above_fact_scan = written_plans[-1].split("FileScan")[0]
    after_shuffle, *upstream_stages = plan_above_fact_scan.split("Exchange")
    assert (len(upstream_stages), after_shuffle.count("Join")) == (1, lookups)
    fact_table = warehouse.table(MARTS, name)
    assert len(fact_table.read().inputFiles()) == len(fact_table.version().folders) > 1


def test_bucketing_splits_large_partition_and_joins_skewed_null_and_duplicate_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.lots.ROWS_PER_LOT", 100)
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(45).selectExpr(
        "nullif(id % 40, 9) AS key", "string(id) AS name"
    )
    bucketed = Lots.of(df, F.expr("if(id < 800, 'large', string(id % 7))"), "id")
    joined_rows = values(
        bucketed.lookup(bucketed.rows(), lookup_df, "key"),
        "id",
        "key",
        "name",
        F.spark_partition_id(),
    )
    assert [row[:3] for row in joined_rows] == values(
        df.join(lookup_df, "key", "left"), "id", "key", "name"
    )
    assert max(Counter({row[0]: row[3] for row in joined_rows}.values()).values()) < 150


@pytest.mark.parametrize("few_keys", [True, False])
def test_compaction_shuffles_existing_rows_only_above_broadcast_limit(
    spark, warehouse, written_plans, monkeypatch, few_keys
):
    if not few_keys:
        monkeypatch.setattr("tillhouse.storage.table.MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr("tillhouse.operators.joins.MAX_BROADCAST_KEYS", 0)
    target_table = warehouse.table(MARTS, "numbers", ID_RANGE_LAYOUT)
    target_table.replace(spark.range(33).withColumn("run", F.lit(0)))
    for run in (1, 2, 3):
        base_dir = target_table.version().folders["0"][0]
        target_table.amend(
            spark.range(50)
            .where(f"id IN ({run}, 32, 49)")
            .withColumn("run", F.lit(run)),
            ["id"],
        )
        target_table.fold()
        (rewrite_plan,) = [
            plan for plan in written_plans if base_dir in plan and "run:int" in plan
        ]
        assert ("Exchange" not in rewrite_plan.split("FileScan")[0]) == few_keys
        assert len(target_table.read(["0"]).inputFiles()) <= 2
    expected = dict.fromkeys(range(33), 0) | {1: 1, 2: 2, 3: 3, 32: 3, 49: 3}
    assert values(target_table.read()) == sorted(expected.items())


@pytest.mark.parametrize("few_keys", [True, False])
@pytest.mark.parametrize(
    ("name", "column"), [("snapshot_products", "brand"), ("snapshot_users", "city")]
)
def test_snapshot_rewrites_current_versions_only_on_change(
    spark, warehouse, monkeypatch, name, column, few_keys
):
    if not few_keys:
        monkeypatch.setattr("tillhouse.plans.snapshots.MAX_BROADCAST_KEYS", 0)
    snapshot = ALL_SNAPSHOTS[name]
    history_table = get_history_table(warehouse, snapshot)

    def run_snapshot(day, *records):
        rows = [
            {"id": key, column: value, "updated_at": make_timestamp(days=updated_day)}
            for key, value, updated_day in records
        ]
        assert take_snapshot(
            warehouse,
            snapshot,
            table(spark, snapshot.table.name, rows),
            make_timestamp(days=day),
        )
        return history_table.version().folders

    initial_records = [(1, "same", 1), (2, "old", 1), (3, "gone", 1)]
    assert run_snapshot(1, *initial_records) == run_snapshot(2, *initial_records)
    run_snapshot(3, (1, "same", 1), (2, None, 3), (4, "new", 3))
    assert values(history_table.read(), "id", column, "valid_from", "valid_to") == [
        (1, "same", make_timestamp(days=1), None),
        (2, "old", make_timestamp(days=1), make_timestamp(days=3)),
        (2, None, make_timestamp(days=3), None),
        (3, "gone", make_timestamp(days=1), make_timestamp(days=3)),
        (4, "new", make_timestamp(days=3), None),
    ]
