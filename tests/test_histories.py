"""Tests for SCD Type 2 histories: incremental snapshots, full rebuilds and as-of joins."""

import pytest

from tests.support import (
    SimulatedCrash,
    make_timestamp,
    stopping_before_commit,
    table,
    values,
)
from tillhouse.models.histories import ALL_SNAPSHOTS, PRODUCT_SNAPSHOT, USER_SNAPSHOT
from tillhouse.operators.history import current_versions, join_version_as_of
from tillhouse.plans.snapshots import (
    OutdatedRunError,
    get_history_table,
    rebuild_history,
    take_snapshot,
)
from tillhouse.session import create_report_frame
from tillhouse.sources.feeds import iter_extracts
from tillhouse.sources.readers import ParquetFolder


def day_timestamp(day):
    return make_timestamp(days=day)


def run_snapshot(warehouse, snapshot, day, *rows):
    return take_snapshot(
        warehouse,
        snapshot,
        table(warehouse.spark, snapshot.table.name, rows),
        day_timestamp(day),
    )


def test_product_changes_are_detected_by_tracked_columns(warehouse):
    run_snapshot(
        warehouse,
        PRODUCT_SNAPSHOT,
        1,
        {"id": 1, "brand": "Ash"},
        {"id": 2},
        {"id": 3},
        {"id": None},
    )
    run_snapshot(
        warehouse,
        PRODUCT_SNAPSHOT,
        2,
        {"id": 1, "brand": "ash"},
        {"id": 3, "updated_at": day_timestamp(2)},
    )
    run_snapshot(warehouse, PRODUCT_SNAPSHOT, 3, {"id": 1}, {"id": 2}, {"id": 3})
    history = get_history_table(warehouse, PRODUCT_SNAPSHOT).read()
    assert values(history, "id", "valid_from", "valid_to", "brand") == [
        (1, day_timestamp(1), day_timestamp(2), "Ash"),
        (1, day_timestamp(2), day_timestamp(3), "ash"),
        (1, day_timestamp(3), None, None),
        (2, day_timestamp(1), day_timestamp(2), None),
        (2, day_timestamp(3), None, None),
        (3, day_timestamp(1), None, None),
    ]
    assert values(current_versions(history), "id") == [(1,), (2,), (3,)]


def test_user_changes_are_detected_by_updated_at(warehouse):
    returning_user = {"id": 2, "updated_at": day_timestamp(1)}
    run_snapshot(
        warehouse,
        USER_SNAPSHOT,
        10,
        {"id": 1, "city": "x", "updated_at": day_timestamp(5)},
        returning_user,
        {"id": 3},
    )
    run_snapshot(
        warehouse,
        USER_SNAPSHOT,
        20,
        {"id": 1, "city": "unnoticed", "updated_at": day_timestamp(5)},
        {"id": 3},
    )
    run_snapshot(
        warehouse,
        USER_SNAPSHOT,
        30,
        {"id": 1, "city": "y", "updated_at": day_timestamp(25)},
        returning_user,
    )
    history = get_history_table(warehouse, USER_SNAPSHOT).read()
    assert values(history, "id", "valid_from", "valid_to", "city") == [
        (1, day_timestamp(5), day_timestamp(25), "x"),
        (1, day_timestamp(25), None, "y"),
        (2, day_timestamp(1), day_timestamp(20), None),
        (2, day_timestamp(30), None, None),
        (3, day_timestamp(10), day_timestamp(30), None),
    ]
    assert len(set(values(history, "scd_id"))) == 5


def test_snapshot_is_atomic_and_idempotent(warehouse):
    history_table = get_history_table(warehouse, PRODUCT_SNAPSHOT)
    run_snapshot(warehouse, PRODUCT_SNAPSHOT, 1, {"id": 1})
    run_snapshot(warehouse, PRODUCT_SNAPSHOT, 2, {"id": 2})
    version_before = history_table.version()
    assert not run_snapshot(warehouse, PRODUCT_SNAPSHOT, 2, {"id": 2})
    with stopping_before_commit(PRODUCT_SNAPSHOT.name), pytest.raises(SimulatedCrash):
        run_snapshot(warehouse, PRODUCT_SNAPSHOT, 3, {"id": 3})
    assert history_table.version() == version_before

    assert run_snapshot(warehouse, PRODUCT_SNAPSHOT, 3, {"id": 3})
    assert (
        history_table.version().folders["closed"][0]
        == version_before.folders["closed"][0]
    )


@pytest.mark.parametrize("snapshot", ALL_SNAPSHOTS.values(), ids=ALL_SNAPSHOTS)
def test_corrected_extract_replaces_latest_run(spark, warehouse, odd_folder, snapshot):
    source = ParquetFolder(spark, odd_folder)
    extracts = dict(
        iter_extracts(
            source.read(
                "product_extracts" if snapshot is PRODUCT_SNAPSHOT else "user_extracts"
            )
        )
    )
    for (taken_at, extract), wrong_extract in zip(
        extracts.items(), reversed(extracts.values()), strict=True
    ):
        take_snapshot(warehouse, snapshot, wrong_extract, taken_at)
        assert take_snapshot(warehouse, snapshot, extract, taken_at)
    assert values(get_history_table(warehouse, snapshot).read()) == values(
        snapshot.replayed(source)
    )


def test_stale_run_with_changes_raises(warehouse):
    run_snapshot(warehouse, PRODUCT_SNAPSHOT, 2, {"id": 1})
    assert not run_snapshot(warehouse, PRODUCT_SNAPSHOT, 1, {"id": 1})
    with pytest.raises(OutdatedRunError):
        run_snapshot(warehouse, PRODUCT_SNAPSHOT, 1, {"id": 1, "brand": "Ash"})


@pytest.mark.parametrize("snapshot", ALL_SNAPSHOTS.values(), ids=ALL_SNAPSHOTS)
def test_full_rebuild_matches_incremental_snapshots(
    spark, warehouse, odd_folder, snapshot
):
    source = ParquetFolder(spark, odd_folder)
    extracts = source.read(
        "product_extracts" if snapshot is PRODUCT_SNAPSHOT else "user_extracts"
    )
    for taken_at, extract in iter_extracts(extracts):
        take_snapshot(warehouse, snapshot, extract, taken_at)
    incremental_rows = values(get_history_table(warehouse, snapshot).read())
    assert values(rebuild_history(warehouse, snapshot, source)) == incremental_rows
    assert not take_snapshot(warehouse, snapshot, extract, taken_at)


def test_as_of_join_matches_at_most_one_version_per_row(spark):
    history = create_report_frame(
        spark,
        [
            (1, day_timestamp(1), day_timestamp(3), day_timestamp(1), "old"),
            (1, day_timestamp(5), day_timestamp(9), day_timestamp(5), "lasting"),
            (1, day_timestamp(7), None, day_timestamp(7), "new"),
        ],
        "id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, recorded_at timestamp_ntz, name string",
    )
    lookup_rows = [
        (1, None),
        (None, day_timestamp(1)),
        (2, day_timestamp(1)),
        *((1, day_timestamp(day)) for day in (0, 1, 3, 6, 8)),
    ]
    df = create_report_frame(spark, lookup_rows, "id bigint, time timestamp_ntz")
    joined_df = join_version_as_of(df, history, "id", "time", ["name"])
    assert joined_df.count() == len(lookup_rows)
    expected = [
        (day_timestamp(1), "old"),
        (day_timestamp(6), "lasting"),
        (day_timestamp(8), "new"),
    ]
    assert values(joined_df.dropna(subset=["name"]), "time", "name") == expected
